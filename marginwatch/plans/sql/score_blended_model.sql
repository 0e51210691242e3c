SELECT market, tier, date, raw_model_margin, CAST(round_even(raw_model_margin, 0) AS BIGINT) AS model_margin FROM blended
