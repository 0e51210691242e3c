SELECT market, date, CASE WHEN count(r) OVER w = 60 THEN stddev_samp(r) OVER w * sqrt(252) * 100 END AS rv_win FROM aligned_returns WINDOW w AS (PARTITION BY market ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
