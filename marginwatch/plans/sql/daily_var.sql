SELECT market, tier, date, var_60 / sqrt(252) AS var_daily_60, var_120 / sqrt(252) AS var_daily_120, CAST(round(var_60 / sqrt(252)) AS BIGINT) AS var_daily_60_r, CAST(round(var_120 / sqrt(252)) AS BIGINT) AS var_daily_120_r FROM margin_var
