SELECT later.market, later.tier, span,
    max((later.initial_margin / earlier.initial_margin - 1) * 100) AS margin_rise,
    arg_max(later.date, ((later.initial_margin / earlier.initial_margin - 1) * 100, -epoch(later.date))) AS margin_date,
    max((later.var_60 / earlier.var_60 - 1) * 100) AS var_rise,
    arg_max(later.date, ((later.var_60 / earlier.var_60 - 1) * 100, -epoch(later.date))) AS var_date
FROM (SELECT *, row_number() OVER (PARTITION BY market, tier ORDER BY date) AS place FROM margin_var WHERE initial_margin > 0 AND var_60 > 0) later JOIN (VALUES (1), (5), (20), (60)) spans(span) ON true
JOIN (SELECT *, row_number() OVER (PARTITION BY market, tier ORDER BY date) AS place FROM margin_var WHERE initial_margin > 0 AND var_60 > 0) earlier ON earlier.market = later.market AND earlier.tier = later.tier AND earlier.place = later.place - span
GROUP BY ALL
