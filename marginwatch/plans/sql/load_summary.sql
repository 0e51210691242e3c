SELECT 'margin_scanning' AS table_name, market, count(*) AS row_count, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM scanning GROUP BY ROLLUP (market)
UNION ALL
SELECT 'prices', market, count(*), min(date), max(date) FROM prices GROUP BY ROLLUP (market)
UNION ALL
SELECT 'margin_var', market, count(*), min(date), max(date) FROM stored GROUP BY ROLLUP (market)
