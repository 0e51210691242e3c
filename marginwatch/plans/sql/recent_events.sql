SELECT market, tier, event_rank, eff_date, direction, new_applied_margin_rate, previous_applied_margin_rate, percentage_change FROM (
    SELECT f.market, f.tier, d.eff_date,
        CASE WHEN (CASE WHEN regexp_full_match(f.new_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(f.new_applied_margin_rate AS DOUBLE) END)
                  >= (CASE WHEN regexp_full_match(f.previous_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(f.previous_applied_margin_rate AS DOUBLE) END)
             THEN 'Increase' ELSE 'Decrease' END AS direction,
        f.new_applied_margin_rate, f.previous_applied_margin_rate, f.percentage_change,
        CAST(row_number() OVER (PARTITION BY f.market, f.tier ORDER BY d.eff_date DESC, f.source_file, f.line_no) AS INTEGER) AS event_rank
    FROM first_published f
    JOIN date_texts d ON d.effective_date = f.effective_date AND d.eff_date >= (SELECT cutoff FROM cutoff)
    WHERE EXISTS (SELECT 1 FROM report_history h WHERE h.market = f.market AND h.tier = f.tier)
) WHERE event_rank <= 20
