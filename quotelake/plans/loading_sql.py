"""SQL definitions of the Gold load queries."""

from quotelake.plans.common_sql import (
    HAS_VALID_NUMBERS,
    IS_LOADABLE,
    IS_TRACKED,
    LOAD_CLOCK,
    LOADED_RECORDS,
    GOLD_RECORDS,
    latest_price_aggregates,
    hour_start,
    select_loadable,
    parse_payloads,
    pct_change,
    stored_pct_change,
)

_PCT_CHANGE = stored_pct_change("current_price", "previous_price")
_LAST_LOADED = (
    "QUALIFY row_number() OVER (PARTITION BY pair ORDER BY load_seq DESC) = 1"
)

# Both subqueries expect the loaded rows in a relation named `batch`.
_CURRENT_AFTER_BATCH = f"""(
    SELECT pair, price, bid, ask, volume_24h, exchange_time, {LOAD_CLOCK} AS updated_at
    FROM batch {_LAST_LOADED}
    UNION ALL SELECT * FROM current_quotes WHERE pair NOT IN (SELECT pair FROM batch))"""
_HISTORY_AFTER_BATCH = f"""(
    SELECT pair, price, extracted_at, inserted_at, false AS is_new, id AS seq FROM quote_history
    UNION ALL SELECT pair, price, extracted_at, {LOAD_CLOCK}, true, load_seq FROM batch)"""

TICKER_TO_GOLD = f"""
WITH responses AS (SELECT DISTINCT * FROM ticker_responses),
bronze AS (SELECT * FROM {parse_payloads("responses", "body")} WHERE http_status < 400 AND doc IS NOT NULL),
silver AS (
    SELECT * REPLACE (strftime(timezone('UTC', extracted_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at)
    FROM bronze WHERE {HAS_VALID_NUMBERS}),
gold AS (
    SELECT pair, count(*) AS n_gold, arg_max(price, response_id) AS last_price, {latest_price_aggregates("response_id")}
    FROM {select_loadable("silver")} GROUP BY pair)
SELECT pair,
    (SELECT count(*) FROM responses WHERE pair = listed.pair) AS n_responses,
    (SELECT count(*) FROM bronze WHERE pair = listed.pair) AS n_bronze,
    (SELECT count(*) FROM silver WHERE pair = listed.pair) AS n_silver,
    coalesce(n_gold, 0) AS n_gold, last_price AS price, current_price, previous_price,
    {_PCT_CHANGE} AS pct_change
FROM (SELECT DISTINCT pair FROM tracked_pairs) listed LEFT JOIN gold USING (pair)
"""

TICKER_TO_DATABASE = f"""
SELECT pair, last.*, history_rows, {_PCT_CHANGE} AS pct_change
FROM (
    SELECT pair, arg_max(struct_pack(price, bid, ask, volume_24h), response_id) AS last,
        count(*) AS history_rows, {latest_price_aggregates("response_id")}
    FROM {LOADED_RECORDS} GROUP BY pair)
"""

SILVER_TO_GOLD = f"""
WITH entries AS (SELECT * FROM stage_manifests WHERE stage = 'silver' AND object_path <> ''),
batch AS (
    SELECT * FROM {GOLD_RECORDS} SEMI JOIN entries USING (run_id, pair, object_path) WHERE {IS_TRACKED}),
cards AS (
    SELECT pair, count(*) AS n, {latest_price_aggregates("(is_new, seq)")} FROM {_HISTORY_AFTER_BATCH} GROUP BY pair)
SELECT merged.*, coalesce(n, 0) AS history_rows, current_price, previous_price,
    {_PCT_CHANGE} AS pct_change
FROM {_CURRENT_AFTER_BATCH} merged LEFT JOIN cards USING (pair)
"""

REPLAY_SAFE_LOAD = f"""
WITH batch AS {GOLD_RECORDS},
totals AS (
    SELECT pair, count(*) AS n, sum(price) AS total, max(extracted_at) AS newest_at
    FROM {_HISTORY_AFTER_BATCH} GROUP BY pair)
SELECT pair, coalesce(n, 0) AS history_rows, coalesce(total, 0) AS price_sum, newest_at, price
FROM totals FULL JOIN {_CURRENT_AFTER_BATCH} USING (pair)
"""

STRICT_RUN_LOAD = f"""
SELECT run_id, CASE WHEN bool_or(is_bad) THEN 'failed' ELSE 'loaded' END AS outcome,
    count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad,
    min(load_seq) FILTER (is_bad) AS first_bad_seq,
    arg_min(pair, load_seq) FILTER (is_bad) AS first_bad_pair,
    CASE WHEN bool_or(is_bad) THEN 0 ELSE count(*) END AS n_loaded
FROM (SELECT *, NOT {IS_LOADABLE} AS is_bad FROM silver_quotes) GROUP BY run_id
"""

GOLD_DATABASE_PUBLISH = f"""
WITH batch AS {GOLD_RECORDS},
cards AS (SELECT pair, count(*) AS n, {latest_price_aggregates("load_seq")} FROM batch GROUP BY pair)
SELECT pair, price, volume_24h, updated_at, coalesce(n, 0) AS history_rows,
    history_rows >= 2 AS has_change, {_PCT_CHANGE} AS pct_change
FROM {_CURRENT_AFTER_BATCH} LEFT JOIN cards USING (pair)
"""

CURRENT_QUOTE_UPSERT = f"""
WITH batch AS {GOLD_RECORDS}
SELECT *, CASE WHEN pair NOT IN (SELECT pair FROM batch) THEN 'kept'
    WHEN pair IN (SELECT pair FROM current_quotes) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM {_CURRENT_AFTER_BATCH}
"""

HISTORY_APPEND = f"""
SELECT load_seq, (SELECT greatest(max(id), 0) FROM quote_history) + row_number() OVER (ORDER BY load_seq) AS id,
    pair, price, volume_24h, extracted_at, {LOAD_CLOCK} AS inserted_at
FROM {GOLD_RECORDS}
"""

HISTORY_IDS = f"SELECT load_seq, pair, id FROM ({HISTORY_APPEND})"

PRICE_CHANGE_UPSERT = f"""
WITH batch AS {GOLD_RECORDS}
SELECT pair, current_price, previous_price, {_PCT_CHANGE} AS pct_change,
    coalesce(abs({pct_change("current_price", "previous_price")}) >= 1000000, false) AS too_large,
    computed_at
FROM (
    SELECT pair, {latest_price_aggregates("(is_new, seq)")},
        CASE WHEN bool_or(is_new) THEN {LOAD_CLOCK} ELSE max(inserted_at) END AS computed_at
    FROM {_HISTORY_AFTER_BATCH} GROUP BY pair HAVING count(*) >= 2)
"""

HISTORY_BACKFILL = f"""
SELECT pair, extracted_at, load_seq, price, volume_24h FROM {GOLD_RECORDS} r
WHERE EXISTS (FROM quote_history h WHERE h.pair = r.pair AND h.extracted_at > r.extracted_at)
    AND NOT EXISTS (FROM quote_history h WHERE h.pair = r.pair AND h.extracted_at = r.extracted_at)
QUALIFY row_number() OVER (PARTITION BY pair, extracted_at ORDER BY load_seq DESC) = 1
"""

HISTORY_DEDUP = """
SELECT *, count(*) OVER copies AS n_copies FROM quote_history
WINDOW copies AS (PARTITION BY pair, extracted_at, price, volume_24h)
QUALIFY id = min(id) OVER copies
"""

HOURLY_AGGREGATES = f"""pair, {hour_start("extracted_at")} AS hour_start, count(*) AS n_rows,
    CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
    min(price) AS min_price, max(price) AS max_price"""

HOURLY_PRICE_STATS = f"SELECT {HOURLY_AGGREGATES} FROM quote_history GROUP BY ALL"

HOURLY_TABLE_MERGE = f"""
WITH batch AS {GOLD_RECORDS}
SELECT {HOURLY_AGGREGATES}, CASE WHEN bool_and(is_new) THEN 'inserted'
    WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM {_HISTORY_AFTER_BATCH} GROUP BY ALL
"""

_RECORD_COLUMNS = (
    "load_seq, run_id, pair, price, bid, ask, volume_24h, exchange_time, extracted_at"
)

GOLD_RECORD = (
    f"SELECT {_RECORD_COLUMNS}, {LOAD_CLOCK} AS updated_at FROM {GOLD_RECORDS}"
)

LAST_QUOTE_PER_PAIR = f"""
SELECT pair, * EXCLUDE (pair) FROM (SELECT {_RECORD_COLUMNS} FROM {GOLD_RECORDS} {_LAST_LOADED})
"""
