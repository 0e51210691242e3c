SELECT market, tier, date, contract FROM expanded
