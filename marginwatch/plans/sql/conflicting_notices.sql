SELECT t.market, t.tier, t.eff_date, count(DISTINCT t.rate_text) AS n_texts, count(DISTINCT t.initial_margin) AS n_values, min(t.source_file) AS first_file, max(t.source_file) AS last_file, any_value(d.initial_margin) AS kept_margin FROM typed t LEFT JOIN dedup d ON d.market = t.market AND d.tier = t.tier AND d.eff_date = t.eff_date GROUP BY t.market, t.tier, t.eff_date HAVING count(DISTINCT t.rate_text) > 1
