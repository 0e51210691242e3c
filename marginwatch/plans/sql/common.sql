WITH
clean AS (
    SELECT source_file, line_no,
        regexp_replace(effective_date, '^\s+|\s+$', '', 'g') AS effective_date,
        regexp_replace(commodity_code, '^\s+|\s+$', '', 'g') AS commodity_code,
        regexp_replace(contract_name, '^\s+|\s+$', '', 'g') AS contract_name,
        regexp_replace(currency, '^\s+|\s+$', '', 'g') AS currency,
        regexp_replace(tier, '^\s+|\s+$', '', 'g') AS tier,
        regexp_replace(new_scanning_range, '^\s+|\s+$', '', 'g') AS new_scanning_range,
        regexp_replace(previous_scanning_range, '^\s+|\s+$', '', 'g') AS previous_scanning_range,
        regexp_replace(new_applied_margin_rate, '^\s+|\s+$', '', 'g') AS new_applied_margin_rate,
        regexp_replace(previous_applied_margin_rate, '^\s+|\s+$', '', 'g') AS previous_applied_margin_rate,
        regexp_replace(percentage_change, '^\s+|\s+$', '', 'g') AS percentage_change,
        regexp_replace(margin_units, '^\s+|\s+$', '', 'g') AS margin_units,
        regexp_replace(multiplier, '^\s+|\s+$', '', 'g') AS multiplier
    FROM notice_lines
),
scanning AS (
    SELECT source_file, line_no, effective_date, commodity_code AS market, contract_name, currency,
        TRY_CAST(tier AS INTEGER) AS tier, new_scanning_range, previous_scanning_range,
        new_applied_margin_rate, previous_applied_margin_rate, percentage_change, margin_units, multiplier
    FROM clean
    WHERE regexp_full_match(source_file, 'MARGINSCAN_[^_/]+_[0-9]{8}\.CSV')
      AND try_strptime(regexp_extract(source_file, '_([0-9]{8})\.CSV$', 1), '%Y%m%d') IS NOT NULL
      AND regexp_full_match(tier, '[0-9]+') AND TRY_CAST(tier AS BIGINT) IN (1, 2)
      AND commodity_code IN (SELECT market FROM markets WHERE market IS NOT NULL)
),
date_texts AS (
    SELECT effective_date,
        CASE WHEN regexp_full_match(effective_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
            AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(effective_date, '-([A-Za-z]{3})-', 1))) > 0
        THEN CAST(try_strptime(printf('%04d-%02d-%02d',
                CASE WHEN CAST(regexp_extract(effective_date, '-([0-9]{2})$', 1) AS INTEGER) >= 69
                     THEN 1900 ELSE 2000 END + CAST(regexp_extract(effective_date, '-([0-9]{2})$', 1) AS INTEGER),
                list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(effective_date, '-([A-Za-z]{3})-', 1))),
                CAST(regexp_extract(effective_date, '^([0-9]{1,2})-', 1) AS INTEGER)), '%Y-%m-%d') AS DATE)
        END AS eff_date
    FROM (SELECT DISTINCT effective_date FROM scanning)
),
typed AS (
    SELECT s.source_file, s.line_no, s.effective_date, d.eff_date, s.market, s.tier,
        s.market || CAST(s.tier AS VARCHAR) AS contract,
        CASE WHEN regexp_full_match(s.new_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?')
             THEN CAST(s.new_applied_margin_rate AS DOUBLE) END AS initial_margin,
        s.new_applied_margin_rate AS rate_text
    FROM scanning s JOIN date_texts d ON d.effective_date = s.effective_date
    WHERE s.new_applied_margin_rate IS NOT NULL AND s.new_applied_margin_rate <> '' AND d.eff_date IS NOT NULL
),
dedup AS (
    SELECT market, tier, eff_date, contract, initial_margin, source_file, line_no
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY market, tier, eff_date ORDER BY effective_date DESC, source_file, line_no) = 1
),
contracts AS (SELECT DISTINCT market, tier, contract FROM dedup),
first_published AS (
    SELECT * FROM scanning
    QUALIFY row_number() OVER (PARTITION BY market, tier, effective_date ORDER BY source_file, line_no) = 1
),
valid AS (
    SELECT f.source_file, f.line_no, f.market, f.tier, d.eff_date,
        CAST(f.new_applied_margin_rate AS DOUBLE) AS initial_margin
    FROM first_published f JOIN date_texts d ON d.effective_date = f.effective_date
    WHERE d.eff_date IS NOT NULL AND regexp_full_match(f.new_applied_margin_rate, '-?[0-9]+(\.[0-9]+)?')
      AND CAST(f.new_applied_margin_rate AS DOUBLE) > 0
),
roles AS (
    SELECT index_symbol AS symbol, market, 'index' AS role FROM markets WHERE index_symbol IS NOT NULL
    UNION ALL
    SELECT flat_symbol AS symbol, market, 'flat' AS role FROM markets WHERE flat_symbol IS NOT NULL
),
history AS (
    SELECT q.delivery_id, q.fetched_at, r.market, r.role, q.trade_date AS date, q.close
    FROM vendor_quotes q JOIN roles r ON r.symbol = q.symbol
    WHERE q.close IS NOT NULL AND NOT isnan(q.close)
),
carried AS (
    SELECT market, date, delivery_id, fetched_at,
        max(CASE WHEN role = 'index' THEN close END) AS gsci_close,
        max(CASE WHEN role = 'flat' THEN close END) AS flat_close
    FROM history GROUP BY market, date, delivery_id, fetched_at
),
closes AS (
    SELECT market, date, gsci_close, flat_close, fetched_at, delivery_id FROM carried
    QUALIFY row_number() OVER (PARTITION BY market, date ORDER BY fetched_at DESC, delivery_id DESC) = 1
),
aligned AS (
    SELECT market, date, gsci_close, flat_close FROM closes
    WHERE market IN (SELECT market FROM closes WHERE gsci_close IS NOT NULL)
),
index_returns AS (
    SELECT market, date, gsci_close,
        CASE WHEN gsci_close > 0 AND lag(gsci_close) OVER w > 0 THEN ln(gsci_close / lag(gsci_close) OVER w) END AS log_return
    FROM aligned WHERE gsci_close IS NOT NULL
    WINDOW w AS (PARTITION BY market ORDER BY date)
),
index_vol AS (
    SELECT market, date,
        CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 * sqrt(252) * 100 END AS rv_20,
        CASE WHEN count(log_return) OVER w60 = 60 THEN stddev_samp(log_return) OVER w60 * sqrt(252) * 100 END AS rv_60,
        CASE WHEN count(log_return) OVER w120 = 120 THEN stddev_samp(log_return) OVER w120 * sqrt(252) * 100 END AS rv_120,
        CASE WHEN count(log_return) OVER w240 = 240 THEN stddev_samp(log_return) OVER w240 * sqrt(252) * 100 END AS rv_240,
        CASE WHEN count(log_return) OVER w500 = 500 THEN stddev_samp(log_return) OVER w500 * sqrt(252) * 100 END AS rv_500
    FROM index_returns
    WINDOW w20 AS (PARTITION BY market ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY market ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w120 AS (PARTITION BY market ORDER BY date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW),
           w240 AS (PARTITION BY market ORDER BY date ROWS BETWEEN 239 PRECEDING AND CURRENT ROW),
           w500 AS (PARTITION BY market ORDER BY date ROWS BETWEEN 499 PRECEDING AND CURRENT ROW)
),
prices AS (
    SELECT a.market, a.date, a.gsci_close, a.flat_close, v.rv_20, v.rv_60, v.rv_120, v.rv_240, v.rv_500
    FROM aligned a LEFT JOIN index_vol v ON v.market = a.market AND v.date = a.date
),
expanded AS (
    SELECT p.*, c.tier, c.contract FROM prices p JOIN contracts c ON c.market = p.market
),
in_force AS (
    SELECT e.*, n.eff_date, n.initial_margin
    FROM expanded e ASOF JOIN dedup n ON n.market = e.market AND n.tier = e.tier AND e.date >= n.eff_date
),
margin_var AS (
    SELECT f.market, f.tier, f.date, f.contract, f.gsci_close, f.flat_close,
        f.rv_20, f.rv_60, f.rv_120, f.rv_240, f.rv_500,
        CAST(round(f.initial_margin) AS BIGINT) AS initial_margin,
        CAST(round(f.flat_close * m.lot) AS BIGINT) AS nominal_value,
        CAST(round(f.flat_close * m.lot * f.rv_20 / 100) AS BIGINT) AS var_20,
        CAST(round(f.flat_close * m.lot * f.rv_60 / 100) AS BIGINT) AS var_60,
        CAST(round(f.flat_close * m.lot * f.rv_120 / 100) AS BIGINT) AS var_120,
        CAST(round(f.flat_close * m.lot * f.rv_240 / 100) AS BIGINT) AS var_240,
        CAST(round(f.flat_close * m.lot * f.rv_500 / 100) AS BIGINT) AS var_500
    FROM in_force f LEFT JOIN markets m ON m.market = f.market
),
training AS (
    SELECT e.market, e.tier, e.eff_date AS event_date, v.date AS matched_date,
        round(e.initial_margin) AS initial_margin,
        round(v.var_60 / sqrt(252)) AS var_daily_60,
        round(v.var_120 / sqrt(252)) AS var_daily_120
    FROM dedup e ASOF JOIN margin_var v ON v.market = e.market AND v.tier = e.tier AND e.eff_date >= v.date
    WHERE round(e.initial_margin) > 0 AND v.var_60 IS NOT NULL AND v.var_120 IS NOT NULL
),
market_models AS (
    SELECT market, 60 AS win, count(*) AS n,
        CASE WHEN count(*) >= 2 AND min(var_daily_60) < max(var_daily_60) THEN regr_intercept(initial_margin, var_daily_60) END AS intercept,
        CASE WHEN count(*) >= 2 AND min(var_daily_60) < max(var_daily_60) THEN regr_slope(initial_margin, var_daily_60) END AS slope
    FROM training GROUP BY market
    UNION ALL
    SELECT market, 120 AS win, count(*) AS n,
        CASE WHEN count(*) >= 2 AND min(var_daily_120) < max(var_daily_120) THEN regr_intercept(initial_margin, var_daily_120) END AS intercept,
        CASE WHEN count(*) >= 2 AND min(var_daily_120) < max(var_daily_120) THEN regr_slope(initial_margin, var_daily_120) END AS slope
    FROM training GROUP BY market
),
coefficients AS (
    SELECT market,
        max(CASE WHEN win = 60 THEN intercept END) AS a60, max(CASE WHEN win = 60 THEN slope END) AS b60,
        max(CASE WHEN win = 120 THEN intercept END) AS a120, max(CASE WHEN win = 120 THEN slope END) AS b120
    FROM market_models GROUP BY market
),
blended AS (
    SELECT v.*,
        ((c.a60 + c.b60 * (v.var_60 / sqrt(252))) + (c.a120 + c.b120 * (v.var_120 / sqrt(252)))) / 2 AS raw_model_margin
    FROM margin_var v LEFT JOIN coefficients c ON c.market = v.market
),
stored AS (
    SELECT * EXCLUDE (raw_model_margin), CAST(round_even(raw_model_margin, 0) AS BIGINT) AS model_margin FROM blended
),
aligned_returns AS (
    SELECT market, date, gsci_close, flat_close,
        CASE WHEN gsci_close > 0 AND lag(gsci_close) OVER w > 0 THEN ln(gsci_close / lag(gsci_close) OVER w) END AS r
    FROM prices WINDOW w AS (PARTITION BY market ORDER BY date)
),
refit_series AS (
    SELECT a.market, a.date, a.flat_close, m.lot,
        CASE WHEN count(a.r) OVER w = 60 THEN stddev_samp(a.r) OVER w * sqrt(252) * 100 END AS rv_win
    FROM aligned_returns a JOIN markets m ON m.market = a.market AND m.lot IS NOT NULL
    WINDOW w AS (PARTITION BY a.market ORDER BY a.date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
refit_var AS (
    SELECT market, date, rv_win, flat_close * lot * rv_win / 100 / sqrt(252) AS var_daily FROM refit_series
),
refit_training AS (
    SELECT v.source_file, v.line_no, v.market, v.tier, v.eff_date, s.date AS matched_date, v.initial_margin, s.var_daily
    FROM valid v ASOF JOIN (SELECT market, date, var_daily FROM refit_var WHERE var_daily IS NOT NULL) s
        ON s.market = v.market AND v.eff_date >= s.date
),
contract_fits AS (
    SELECT c.market, c.tier, coalesce(f.n, 0) AS n, f.intercept, f.slope
    FROM (SELECT DISTINCT market, tier FROM valid) c
    LEFT JOIN (
        SELECT market, tier, count(*) AS n,
            CASE WHEN count(*) >= 3 AND min(var_daily) < max(var_daily) THEN regr_intercept(initial_margin, var_daily) END AS intercept,
            CASE WHEN count(*) >= 3 AND min(var_daily) < max(var_daily) THEN regr_slope(initial_margin, var_daily) END AS slope
        FROM refit_training GROUP BY market, tier
    ) f ON f.market = c.market AND f.tier = c.tier
),
refit AS (
    SELECT r.market, c.tier, r.date, r.rv_win, r.var_daily, f.intercept + f.slope * r.var_daily AS model_margin
    FROM refit_var r
    JOIN (SELECT DISTINCT market, tier FROM scanning) c ON c.market = r.market
    LEFT JOIN contract_fits f ON f.market = r.market AND f.tier = c.tier
),
cutoff AS (
    SELECT CAST(max(date) - INTERVAL 10 YEAR AS DATE) AS cutoff FROM stored
),
report_history AS (
    SELECT v.market, v.tier, v.date, v.initial_margin, v.flat_close, r.model_margin,
        v.initial_margin - r.model_margin AS gap
    FROM stored v LEFT JOIN refit r ON r.market = v.market AND r.tier = v.tier AND r.date = v.date
    WHERE v.date >= (SELECT cutoff FROM cutoff)
),
files AS (
    SELECT file_name, size_bytes, landed_at,
        regexp_extract(file_name, '^MARGINSCAN_([^_/]+)_[0-9]{8}\.CSV$', 1) AS venue,
        CAST(try_strptime(regexp_extract(file_name, '^MARGINSCAN_[^_/]+_([0-9]{8})\.CSV$', 1), '%Y%m%d') AS DATE) AS file_date
    FROM landed_files
    WHERE regexp_full_match(file_name, 'MARGINSCAN_[^_/]+_[0-9]{8}\.CSV')
      AND try_strptime(regexp_extract(file_name, '_([0-9]{8})\.CSV$', 1), '%Y%m%d') IS NOT NULL
)
