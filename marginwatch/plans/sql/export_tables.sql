SELECT 'margin_scanning' AS table_name, CAST(year(CAST(strptime(regexp_extract(source_file, '_([0-9]{8})\.CSV$', 1), '%Y%m%d') AS DATE)) AS INTEGER) AS year, count(*) AS row_count
FROM scanning GROUP BY 2
UNION ALL
SELECT 'prices', CAST(year(date) AS INTEGER), count(*) FROM prices GROUP BY 2
UNION ALL
SELECT 'margin_var', CAST(year(date) AS INTEGER), count(*) FROM stored GROUP BY 2
