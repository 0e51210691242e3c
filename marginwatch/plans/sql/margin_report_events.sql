SELECT source_file, line_no, market, tier, eff_date, new_margin, previous_margin,
    CASE WHEN new_margin >= previous_margin THEN 'Increase' ELSE 'Decrease' END AS direction, flat_at_event
FROM (
    SELECT f.source_file, f.line_no, f.market, f.tier, d.eff_date,
        CASE WHEN regexp_full_match(f.new_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(f.new_applied_margin_rate AS DOUBLE) END AS new_margin,
        CASE WHEN regexp_full_match(f.previous_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(f.previous_applied_margin_rate AS DOUBLE) END AS previous_margin,
        h.flat_close AS flat_at_event
    FROM first_published f
    JOIN date_texts d ON d.effective_date = f.effective_date AND d.eff_date >= (SELECT cutoff FROM cutoff)
    JOIN report_history h ON h.market = f.market AND h.tier = f.tier
    QUALIFY row_number() OVER (PARTITION BY f.source_file, f.line_no ORDER BY abs(h.date - d.eff_date), h.date DESC) = 1
)
