SELECT market, tier, date, margin_currency, price_currency, margin_currency = price_currency AS same_currency,
    initial_margin * margin_rate AS initial_margin, nominal_value * price_rate AS nominal_value, var_60 * price_rate AS var_60, var_120 * price_rate AS var_120
FROM (
    SELECT *,
        CASE WHEN margin_currency = 'USD' THEN 1 ELSE (SELECT arg_max(usd_rate, rate_date) FROM fx_rates
            WHERE currency = margin_currency AND rate_date <= date AND usd_rate > 0 AND isfinite(usd_rate)) END AS margin_rate,
        CASE WHEN price_currency = 'USD' THEN 1 ELSE (SELECT arg_max(usd_rate, rate_date) FROM fx_rates
            WHERE currency = price_currency AND rate_date <= date AND usd_rate > 0 AND isfinite(usd_rate)) END AS price_rate
    FROM (
        SELECT v.*, c.margin_currency, nullif(trim(i.currency), '') AS price_currency
        FROM margin_var v
        ASOF JOIN (SELECT market, tier, eff_date FROM dedup) d ON d.market = v.market AND d.tier = v.tier AND d.eff_date <= v.date
        LEFT JOIN (
            SELECT t.market, t.tier, t.eff_date, arg_min(s.currency, (t.source_file, t.line_no)) AS margin_currency
            FROM typed t JOIN (SELECT DISTINCT source_file, line_no, currency FROM scanning WHERE currency <> '') s USING (source_file, line_no) GROUP BY ALL
        ) c ON c.market = d.market AND c.tier = d.tier AND c.eff_date = d.eff_date
        LEFT JOIN markets m ON m.market = v.market
        LEFT JOIN instruments i ON i.symbol = m.flat_symbol
    )
)
