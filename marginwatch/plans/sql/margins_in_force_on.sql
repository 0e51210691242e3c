SELECT c.market, c.tier, cur.eff_date, cur.initial_margin,
    CAST(DATE '2026-12-31' - cur.eff_date AS INTEGER) AS days_in_force,
    nxt.eff_date AS next_eff_date, nxt.initial_margin AS next_margin
FROM contracts c
JOIN (SELECT * FROM dedup WHERE eff_date <= DATE '2026-12-31'
      QUALIFY row_number() OVER (PARTITION BY market, tier ORDER BY eff_date DESC) = 1) cur
    ON cur.market = c.market AND cur.tier = c.tier
LEFT JOIN (SELECT * FROM dedup WHERE eff_date > DATE '2026-12-31'
           QUALIFY row_number() OVER (PARTITION BY market, tier ORDER BY eff_date) = 1) nxt
    ON nxt.market = c.market AND nxt.tier = c.tier
