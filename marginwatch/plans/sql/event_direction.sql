SELECT source_file, line_no, market, tier, new_margin, previous_margin, CASE WHEN new_margin >= previous_margin THEN 'Increase' ELSE 'Decrease' END AS direction FROM (SELECT source_file, line_no, market, tier, CASE WHEN regexp_full_match(new_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(new_applied_margin_rate AS DOUBLE) END AS new_margin, CASE WHEN regexp_full_match(previous_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(previous_applied_margin_rate AS DOUBLE) END AS previous_margin FROM first_published)
