SELECT s.venue, s.year, s.files, s.empty_files, s.weekend_files, coalesce(m.missing_weekdays, 0) AS missing_weekdays, s.max_delay_days
FROM (
    SELECT venue, CAST(year(file_date) AS INTEGER) AS year, count(*) AS files,
        count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
        count(*) FILTER (WHERE isodow(file_date) >= 6) AS weekend_files,
        CAST(max(CAST(landed_at AS DATE) - file_date) AS INTEGER) AS max_delay_days
    FROM files GROUP BY venue, year(file_date)
) s
LEFT JOIN (
    SELECT venue, CAST(year(d) AS INTEGER) AS year, count(*) AS missing_weekdays
    FROM (
        SELECT venue, CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS d
        FROM files GROUP BY venue
    ) cal
    WHERE isodow(d) < 6 AND NOT EXISTS (SELECT 1 FROM files f WHERE f.venue = cal.venue AND f.file_date = cal.d)
    GROUP BY venue, year(d)
) m ON m.venue = s.venue AND m.year = s.year
