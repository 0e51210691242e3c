SELECT market, tier, date, initial_margin, model_margin, initial_margin - model_margin AS gap, CASE WHEN initial_margin - model_margin >= 0 THEN 'above' ELSE 'below' END AS gap_side, flat_close FROM stored QUALIFY row_number() OVER (PARTITION BY market, tier ORDER BY date DESC) = 1
