SELECT source_file, line_no, market, tier, eff_date, matched_date, flat_at_event FROM (
    SELECT f.source_file, f.line_no, f.market, f.tier, d.eff_date, v.date AS matched_date, v.flat_close AS flat_at_event
    FROM first_published f
    JOIN date_texts d ON d.effective_date = f.effective_date AND d.eff_date IS NOT NULL
    JOIN margin_var v ON v.market = f.market AND v.tier = f.tier
    QUALIFY row_number() OVER (PARTITION BY f.source_file, f.line_no ORDER BY abs(v.date - d.eff_date), v.date DESC) = 1
)
