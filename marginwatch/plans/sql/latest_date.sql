SELECT max(date) AS latest_date, count(*) AS row_count FROM stored
