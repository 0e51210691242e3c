SELECT p.market, p.date, CAST(round(p.flat_close * m.lot * p.rv_20 / 100) AS BIGINT) AS var_20, CAST(round(p.flat_close * m.lot * p.rv_60 / 100) AS BIGINT) AS var_60, CAST(round(p.flat_close * m.lot * p.rv_120 / 100) AS BIGINT) AS var_120, CAST(round(p.flat_close * m.lot * p.rv_240 / 100) AS BIGINT) AS var_240, CAST(round(p.flat_close * m.lot * p.rv_500 / 100) AS BIGINT) AS var_500 FROM prices p LEFT JOIN markets m ON m.market = p.market
