SELECT market, tier, date, (SELECT cutoff FROM cutoff) AS cutoff, initial_margin, model_margin, flat_close FROM stored WHERE date >= (SELECT cutoff FROM cutoff)
