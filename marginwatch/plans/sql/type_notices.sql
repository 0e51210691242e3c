SELECT source_file, line_no, effective_date, eff_date, market, tier, contract, initial_margin FROM typed
