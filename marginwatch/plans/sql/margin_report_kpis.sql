SELECT market, tier, date, initial_margin, model_margin, gap, CASE WHEN gap >= 0 THEN 'above' ELSE 'below' END AS gap_side, flat_close FROM report_history QUALIFY row_number() OVER (PARTITION BY market, tier ORDER BY date DESC) = 1
