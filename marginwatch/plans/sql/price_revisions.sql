SELECT symbol, trade_date, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT close) AS n_values,
    arg_min(close, (fetched_at, delivery_id)) FILTER (WHERE close IS NOT NULL) AS first_close,
    arg_max(close, (fetched_at, delivery_id)) AS last_close
FROM (SELECT DISTINCT symbol, trade_date, delivery_id, fetched_at, CASE WHEN NOT isnan(close) THEN close END AS close FROM vendor_quotes)
GROUP BY symbol, trade_date HAVING count(DISTINCT close) >= 2
