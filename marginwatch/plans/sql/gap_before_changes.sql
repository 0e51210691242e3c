SELECT market, CAST(greatest(-100, least(90, floor((gap + 1e-9) / 10) * 10)) AS INTEGER) AS band, count(*) AS tested_days,
       count(*) FILTER (WHERE new_margin > m) AS raises, count(*) FILTER (WHERE new_margin < m) AS cuts
FROM (
    SELECT d.market, d.m, (d.m - d.a - d.b * d.var_daily) / d.m * 100 AS gap,
           (SELECT arg_min(round(n.initial_margin), n.eff_date) FROM dedup n
            WHERE n.market = d.market AND n.tier = d.tier AND n.eff_date > d.date AND n.eff_date <= d.date + INTERVAL 30 DAY AND round(n.initial_margin) <> d.m) AS new_margin
    FROM (
        SELECT v.market, v.tier, v.date, v.initial_margin AS m, any_value(s.var_daily) AS var_daily,
               regr_intercept(t.initial_margin, t.var_daily) AS a, regr_slope(t.initial_margin, t.var_daily) AS b
        FROM margin_var v
        JOIN refit_var s ON s.market = v.market AND s.date = v.date
        JOIN refit_training t ON t.market = v.market AND t.tier = v.tier AND t.eff_date <= v.date
        WHERE v.initial_margin > 0 AND v.date <= (SELECT max(date) - INTERVAL 30 DAY FROM margin_var)
        GROUP BY v.market, v.tier, v.date, v.initial_margin
        HAVING count(*) >= 3 AND min(t.var_daily) < max(t.var_daily)
    ) d
)
WHERE gap IS NOT NULL
GROUP BY ALL
