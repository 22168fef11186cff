"""SQL definitions of the data quality checks."""

from quotelake.plans.common_sql import (
    HAS_VALID_NUMBERS,
    HOUR,
    PAIR_TIME_WINDOW,
    POSITIVE_HISTORY,
    SLOT,
    as_json_object,
    hour_start,
    parse_iso_timestamp,
    parse_payloads,
)

QUALITY_REPORT = f"""
WITH objects AS (SELECT *, doc ->> 'extracted_at' AS polled FROM {parse_payloads("bronze_objects")}),
counts AS (
    SELECT pair, count(*) AS n_rows,
        count(*) FILTER (length(pair) > 20) AS pair_too_long,
        count(*) FILTER (doc IS NULL) AS not_json_object,
        count(doc) FILTER (NOT list_has_all(json_keys(doc), ['price', 'bid', 'ask', 'volume']))
            AS defaulted_number,
        count(doc) FILTER (NOT ({HAS_VALID_NUMBERS})) AS bad_number,
        count(doc) FILTER (greatest(abs(price), abs(bid), abs(ask), abs(volume_24h)) >= 1e12)
            AS out_of_range,
        count(doc) FILTER (polled IS NULL) AS missing_extracted_at,
        count(doc) FILTER (polled IS NOT NULL AND {parse_iso_timestamp("polled")} IS NULL
            OR exchange_time IS NOT NULL AND {parse_iso_timestamp("exchange_time")} IS NULL) AS bad_time
    FROM objects GROUP BY pair)
SELECT pair, rule_name, n_failed, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (pair, n_rows)) INTO NAME rule_name VALUE n_failed)
"""

PAYLOAD_SCHEMA_DRIFT = f"""
SELECT key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(type) END AS json_type,
    count(*) AS n_objects, count(DISTINCT pair) AS n_pairs,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    key IN ('price', 'bid', 'ask', 'volume', 'trade_id', 'time', 'extracted_at') AS used_by_silver
FROM (
    SELECT pair, run_id, key, type FROM bronze_objects, json_each({as_json_object("payload")})
    QUALIFY row_number() OVER (PARTITION BY object_id, key ORDER BY id DESC) = 1)
GROUP BY ALL
"""

GOLD_CONSTRAINT_VIOLATIONS = f"""
SELECT load_seq, column_name, pair,
    CASE WHEN isfinite(amount) THEN 'out_of_range' ELSE 'not_finite' END AS violation
FROM (UNPIVOT silver_quotes ON price, bid, ask, volume_24h INTO NAME column_name VALUE amount)
WHERE NOT isfinite(amount) OR abs(amount) >= 1e12
UNION ALL
SELECT load_seq, column_name, pair, 'bad_time'
FROM (UNPIVOT silver_quotes ON exchange_time, extracted_at INTO NAME column_name VALUE spelled)
WHERE {parse_iso_timestamp("spelled")} IS NULL
UNION ALL SELECT load_seq, 'pair', pair, 'too_long' FROM silver_quotes WHERE length(pair) > 20
UNION ALL
SELECT load_seq, 'extracted_at', pair, 'missing' FROM silver_quotes WHERE extracted_at IS NULL
"""

EXCHANGE_CLOCK_LAG = f"""
SELECT pair, count(age) AS n_timed, count(*) - count(age) AS n_untimed,
    count(*) FILTER (age < 0) AS n_ahead, count(*) FILTER (age > {SLOT}) AS n_stale,
    list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_lag_micros,
    max(age) AS max_lag_micros
FROM (
    SELECT pair, epoch_us({parse_iso_timestamp("extracted_at")}) - epoch_us({parse_iso_timestamp("exchange_time")}) AS age
    FROM silver_quotes)
GROUP BY pair
"""

HOURLY_SPREAD_STATS = f"""
SELECT pair, {hour_start("polled_at")} AS hour_start, count(*) AS n_quotes,
    count(*) FILTER (bid > ask) AS n_crossed,
    avg(spread) AS avg_spread_bps, max(spread) AS max_spread_bps
FROM (
    SELECT *, {parse_iso_timestamp("extracted_at")} AS polled_at,
        CASE WHEN bid <= ask THEN (ask - bid) / ((ask + bid) / 2) * 10000 END AS spread
    FROM silver_quotes WHERE isfinite(bid + ask) AND bid > 0 AND bid < 1e12 AND ask > 0 AND ask < 1e12)
WHERE polled_at IS NOT NULL GROUP BY ALL
"""

GOLD_KEY_AUDIT = """
SELECT 'current_quotes' AS table_name, count(*) AS n_rows,
    count(*) - count(DISTINCT pair) AS n_repeated_keys,
    count(*) FILTER (pair IS NULL OR price IS NULL OR updated_at IS NULL) AS n_with_null,
    count(*) FILTER (length(pair) > 20) AS n_pair_too_long
FROM current_quotes
UNION ALL
SELECT 'quote_history', count(*), count(*) - count(DISTINCT id),
    count(*) FILTER (
        id IS NULL OR pair IS NULL OR price IS NULL OR extracted_at IS NULL OR inserted_at IS NULL),
    count(*) FILTER (length(pair) > 20)
FROM quote_history
"""

GOLD_CONSISTENCY_AUDIT = """
WITH loaded AS (SELECT DISTINCT ON (pair) * FROM quote_history ORDER BY id DESC),
newest AS (SELECT DISTINCT ON (pair) * FROM quote_history ORDER BY extracted_at DESC, id DESC)
SELECT pair, c.price AS stored_price, l.price AS last_loaded_price, n.price AS newest_price,
    CASE WHEN l.id IS NULL THEN 'no_history' WHEN c.price IS NULL THEN 'no_current'
        WHEN c.price <> l.price OR c.volume_24h IS DISTINCT FROM l.volume_24h THEN 'drifted'
        WHEN l.extracted_at < n.extracted_at THEN 'late_load' ELSE 'ok' END AS finding
FROM loaded l JOIN newest n USING (pair) FULL JOIN current_quotes c USING (pair)
"""

LATE_LOADS = """
SELECT id, pair, extracted_at, price,
    max(extracted_at) OVER (PARTITION BY pair ORDER BY id) AS newest_before,
    epoch_us(newest_before) - epoch_us(extracted_at) AS behind_micros
FROM quote_history QUALIFY behind_micros > 0
"""

FROZEN_TICKERS = f"""
SELECT first(id ORDER BY extracted_at, id) AS first_id, pair, min(extracted_at) AS frozen_from,
    max(extracted_at) AS frozen_to, count(*) AS n_rows, price, volume_24h
FROM (
    SELECT *, row_number() OVER ({PAIR_TIME_WINDOW})
        - row_number() OVER (PARTITION BY pair, price, volume_24h ORDER BY extracted_at, id) AS stretch
    FROM quote_history)
GROUP BY pair, price, volume_24h, stretch
HAVING epoch_us(frozen_to) - epoch_us(frozen_from) >= {HOUR}
"""

BAD_TICKS = f"""
SELECT id, pair, extracted_at, price, around[(len(around) + 1) // 2] AS local_median,
    'spike' AS reason
FROM (
    SELECT *, list_sort(list(price) OVER (
        {PAIR_TIME_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM {POSITIVE_HISTORY})
WHERE len(around) >= 4 AND (2 * price > 3 * local_median OR 3 * price < 2 * local_median)
UNION ALL
SELECT id, pair, extracted_at, price, NULL, 'not_positive' FROM quote_history WHERE price <= 0
"""
