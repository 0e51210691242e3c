SELECT market, tier, date, CASE WHEN gap IS NULL THEN NULL WHEN gap > 0 THEN gap ELSE 0 END AS gap_above, CASE WHEN gap IS NULL THEN NULL WHEN gap < 0 THEN gap ELSE 0 END AS gap_below FROM (SELECT market, tier, date, initial_margin - model_margin AS gap FROM stored)
