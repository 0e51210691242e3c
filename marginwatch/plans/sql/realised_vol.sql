SELECT market, date, win, rv FROM (SELECT market, date, 20 AS win, rv_20 AS rv FROM index_vol UNION ALL SELECT market, date, 60, rv_60 FROM index_vol UNION ALL SELECT market, date, 120, rv_120 FROM index_vol UNION ALL SELECT market, date, 240, rv_240 FROM index_vol UNION ALL SELECT market, date, 500, rv_500 FROM index_vol)
