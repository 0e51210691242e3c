SELECT p.market, p.date, p.flat_close, m.lot FROM prices p LEFT JOIN markets m ON m.market = p.market
