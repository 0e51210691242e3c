SELECT market, tier, date, contract, initial_margin, nominal_value, var_60, var_120, model_margin FROM stored
