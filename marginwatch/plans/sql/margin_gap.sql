SELECT market, tier, date, initial_margin - model_margin AS gap FROM stored
