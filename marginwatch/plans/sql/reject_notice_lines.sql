SELECT source_file, line_no, reason FROM (
    SELECT c.source_file, c.line_no,
        CASE
            WHEN c.commodity_code IS NULL OR c.commodity_code NOT IN (SELECT market FROM markets WHERE market IS NOT NULL) THEN 'unknown_market'
            WHEN NOT coalesce(regexp_full_match(c.tier, '[0-9]+'), false) THEN 'bad_tier'
            WHEN NOT coalesce(TRY_CAST(c.tier AS BIGINT) IN (1, 2), false) THEN 'other_tier'
            WHEN c.new_applied_margin_rate IS NULL OR c.new_applied_margin_rate = '' THEN 'blank_rate'
            WHEN d.eff_date IS NULL THEN 'bad_date'
        END AS reason
    FROM clean c LEFT JOIN date_texts d ON d.effective_date = c.effective_date
) WHERE reason IS NOT NULL
