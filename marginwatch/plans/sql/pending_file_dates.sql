SELECT venue, d AS date, 'MARGINSCAN_' || venue || '_' || strftime(d, '%Y%m%d') || '.CSV' AS file_name
FROM (
    SELECT venue, CAST(unnest(generate_series(max(file_date) + 1, DATE '2027-01-08', INTERVAL 1 DAY)) AS DATE) AS d
    FROM files GROUP BY venue HAVING max(file_date) + 1 <= DATE '2027-01-08'
) cal
WHERE isodow(d) < 6 AND NOT EXISTS (SELECT 1 FROM files f WHERE f.venue = cal.venue AND f.file_date = cal.d)
