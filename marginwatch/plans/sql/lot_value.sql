SELECT p.market, p.date, CAST(round(p.flat_close * m.lot) AS BIGINT) AS nominal_value FROM prices p LEFT JOIN markets m ON m.market = p.market
