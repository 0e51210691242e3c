SELECT market, tier, date, eff_date, initial_margin FROM in_force
