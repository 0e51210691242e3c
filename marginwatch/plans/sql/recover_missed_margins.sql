SELECT market, tier, from_date, until_date, recorded_margin, recovered_margin,
    EXISTS (FROM typed t WHERE t.market = p.market AND t.tier = p.tier AND t.eff_date = from_date AND t.initial_margin = recovered_margin) AS republished
FROM (
    SELECT d.market, d.tier, lag(d.eff_date) OVER w AS from_date, CAST(d.eff_date - INTERVAL 1 DAY AS DATE) AS until_date,
        lag(d.initial_margin) OVER w AS recorded_margin,
        CASE WHEN regexp_full_match(s.previous_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?') THEN CAST(s.previous_applied_margin_rate AS DOUBLE) END AS recovered_margin
    FROM dedup d JOIN (SELECT DISTINCT source_file, line_no, previous_applied_margin_rate FROM scanning) s USING (source_file, line_no)
    WINDOW w AS (PARTITION BY d.market, d.tier ORDER BY d.eff_date)
) p
WHERE from_date IS NOT NULL AND recovered_margin IS NOT NULL AND recorded_margin IS DISTINCT FROM recovered_margin
