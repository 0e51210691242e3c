SELECT market, tier, eff_date, initial_margin, previous_margin, valid_until, CAST(valid_until - eff_date + 1 AS INTEGER) AS days_in_force, CASE WHEN previous_margin <> 0 THEN (initial_margin / previous_margin - 1) * 100 END AS change_pct FROM (SELECT market, tier, eff_date, initial_margin, lag(initial_margin) OVER w AS previous_margin, CAST(lead(eff_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_until FROM dedup WINDOW w AS (PARTITION BY market, tier ORDER BY eff_date))
