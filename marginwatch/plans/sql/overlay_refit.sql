SELECT v.market, v.tier, v.date, v.initial_margin, r.model_margin FROM margin_var v LEFT JOIN refit r ON r.market = v.market AND r.tier = v.tier AND r.date = v.date
