SELECT market, tier, date, initial_margin, flat_close, model_margin, gap, CASE WHEN gap IS NOT NULL THEN greatest(gap, 0) END AS gap_above, CASE WHEN gap IS NOT NULL THEN least(gap, 0) END AS gap_below FROM report_history
