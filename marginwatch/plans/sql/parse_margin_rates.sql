SELECT rate_text, CASE WHEN regexp_full_match(rate_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rate_text AS DOUBLE) END AS value, coalesce(rate_text = '', false) AS blank FROM (SELECT new_applied_margin_rate AS rate_text FROM scanning UNION SELECT previous_applied_margin_rate FROM scanning)
