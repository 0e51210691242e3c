SELECT market, tier, count(*) AS n FROM scanning GROUP BY market, tier ORDER BY market, tier
