SELECT delivery_id, fetched_at, market, role, date, close FROM history WHERE date BETWEEN DATE '2015-01-01' AND DATE '2027-01-08'
