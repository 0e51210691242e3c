SELECT market, tier, date, model_margin FROM stored
