SELECT source_file, line_no, effective_date, market, tier, new_applied_margin_rate, previous_applied_margin_rate, percentage_change FROM first_published
