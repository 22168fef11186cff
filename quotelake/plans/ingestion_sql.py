"""SQL definitions of the ingestion queries."""

from quotelake.plans.common_sql import (
    HAS_VALID_NUMBERS,
    IS_TRACKED,
    TRACKED_RESPONSES,
    as_json_object,
    parse_payloads,
)

_PATH_DATE = r"""CASE WHEN starts_with(object_path, 'ticker/' || pair || '/') THEN TRY_CAST(
    regexp_extract(object_path[length(pair) + 9:], '^(\d{4}/\d\d/\d\d)/', 1) AS DATE) END"""

TICKER_SOURCE = f"""
SELECT response_id, pair, extracted_at,
    'https://exchange.invalid/products/' || pair || '/ticker' AS url,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
        WHEN {as_json_object("body")} IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN body END AS body
FROM (SELECT DISTINCT * FROM ticker_responses) WHERE {IS_TRACKED}
"""

_REQUESTS = f"(SELECT * FROM {TRACKED_RESPONSES} JOIN ({TICKER_SOURCE}) USING (response_id, pair, extracted_at))"

EXTRACT_WITH_RETRIES = f"""
WITH answers AS (
    SELECT * FROM {_REQUESTS}
    QUALIFY row_number() OVER (PARTITION BY run_id, pair, attempt, extracted_at ORDER BY response_id DESC) = 1)
SELECT poll.run_id, poll.pair, poll.extracted_at AS due_at, coalesce(min(good.attempt), 3) AS n_tries,
    CASE WHEN count(good.attempt) = 0 THEN 'gave_up' WHEN n_tries = 1 THEN 'first_try' ELSE 'recovered' END AS outcome,
    arg_min(good.response_id, good.attempt) AS response_id, min(good.extracted_at) AS extracted_at
FROM answers poll LEFT JOIN (SELECT * FROM answers WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) good
    ON good.run_id = poll.run_id AND good.pair = poll.pair
    AND good.extracted_at - to_minutes(5 * (good.attempt - 1)) = poll.extracted_at
WHERE poll.attempt = 1 GROUP BY poll.run_id, poll.pair, poll.extracted_at
"""

STRICT_EXTRACT = f"""
SELECT run_id, extracted_at, CASE WHEN n_errors > 0 THEN 'failed' ELSE 'landed' END AS outcome, n_requests, n_errors,
    first_error, first_error_pair, CASE WHEN n_errors > 0 THEN 0 ELSE n_requests END AS n_handed_over
FROM (
    SELECT run_id, extracted_at, count(*) AS n_requests, count(*) FILTER (outcome <> 'ok') AS n_errors,
        arg_min(outcome, response_id) FILTER (outcome <> 'ok') AS first_error,
        arg_min(pair, response_id) FILTER (outcome <> 'ok') AS first_error_pair
    FROM {_REQUESTS} GROUP BY ALL)
"""

QUARANTINE_REPLAY = f"""
SELECT object_id, pair, CASE WHEN price IS NULL THEN 'quarantined' ELSE 'recovered' END AS outcome, price,
    CASE WHEN price IS NOT NULL THEN coalesce(bid, 0) END AS bid,
    CASE WHEN price IS NOT NULL THEN coalesce(ask, 0) END AS ask,
    CASE WHEN price IS NOT NULL THEN coalesce(volume_24h, 0) END AS volume_24h
FROM (SELECT * FROM {parse_payloads("bronze_objects")} WHERE NOT ({HAS_VALID_NUMBERS}))
"""

LAKE_PATHS = """
SELECT response_id, pair, extracted_at, stem || '.json' AS bronze_path,
    stem || '.parquet' AS silver_path
FROM (
    SELECT DISTINCT response_id, pair, extracted_at,
        'ticker/' || pair || strftime(timezone('UTC', extracted_at), '/%Y/%m/%d/') || pair
        || strftime(timezone('UTC', extracted_at), '_%Y%m%dT%H%M%S') AS stem
    FROM ticker_responses)
"""

BRONZE_JSON_SCAN = "SELECT * FROM bronze_objects"

SILVER_PARQUET_SCAN = "SELECT * FROM silver_quotes"

SILVER_NORMALIZE = rf"""
SELECT object_id AS load_seq, run_id,
    regexp_replace(object_path, '\.[^.]*$', '') || '.parquet' AS object_path,
    pair, price, bid, ask, volume_24h,
    CASE WHEN regexp_full_match(doc ->> 'trade_id', ' *[+-]?\d+ *')
        THEN TRY_CAST(doc ->> 'trade_id' AS BIGINT) END AS trade_id,
    exchange_time, doc ->> 'extracted_at' AS extracted_at
FROM {parse_payloads("bronze_objects")} WHERE {HAS_VALID_NUMBERS}
"""

BRONZE_TO_SILVER = f"""
SELECT load_seq AS object_id, pair, price, bid, ask, volume_24h, trade_id, exchange_time,
    extracted_at, object_path AS silver_path
FROM ({SILVER_NORMALIZE})
WHERE {IS_TRACKED} AND load_seq IN (
    SELECT object_id FROM bronze_objects JOIN stage_manifests USING (run_id, pair, object_path)
    WHERE stage = 'bronze' AND object_path <> '')
"""

INVALID_PAYLOADS = f"""
SELECT object_id, run_id, pair,
    CASE WHEN doc IS NULL THEN 'not_json_object'
        WHEN (doc ->> bad_key) IS NULL THEN 'null_number' ELSE 'bad_number' END AS reason,
    bad_key, payload
FROM (
    SELECT *, CASE WHEN doc IS NULL THEN NULL WHEN price IS NULL THEN 'price'
        WHEN bid IS NULL THEN 'bid' WHEN ask IS NULL THEN 'ask' ELSE 'volume' END AS bad_key
    FROM {parse_payloads("bronze_objects")} WHERE NOT ({HAS_VALID_NUMBERS}))
"""

FIRST_ROW_PER_FILE = """
SELECT object_path, load_seq, pair, price, bid, ask, volume_24h, trade_id, exchange_time,
    extracted_at, count(*) OVER (PARTITION BY object_path) - 1 AS n_ignored
FROM silver_quotes QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY load_seq) = 1
"""

PAIR_FILTER = f"SELECT * FROM silver_quotes WHERE {IS_TRACKED}"

MANIFEST_LOOKUP = (
    f"SELECT DISTINCT * FROM stage_manifests WHERE object_path <> '' AND {IS_TRACKED}"
)

BRONZE_COMPACTION = f"""
SELECT pair, {_PATH_DATE} AS lake_date, count(*) FILTER (survives) AS n_objects,
    CAST(coalesce(sum(strlen(payload)) FILTER (survives), 0) AS BIGINT) AS n_bytes,
    count(*) FILTER (NOT survives) AS n_overwritten
FROM (
    SELECT *, object_id = max(object_id) OVER (PARTITION BY object_path) AS survives
    FROM bronze_objects)
GROUP BY ALL
"""
