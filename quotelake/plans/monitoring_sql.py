"""SQL definitions of the pipeline monitoring queries."""

from quotelake.plans.common_sql import (
    IS_TRACKED,
    LANDED_RESPONSES,
    LOAD_CLOCK,
    LOADED_RECORDS,
    SLOT,
    instant,
    period,
    utc_date,
)

_STORED_ENTRIES = """(
    SELECT 'bronze' AS stage, run_id, pair, object_path FROM bronze_objects
    UNION ALL SELECT 'silver', run_id, pair, object_path FROM silver_quotes)"""
_MANIFEST_ENTRIES = (
    "(SELECT * FROM stage_manifests WHERE stage IN ('bronze', 'silver'))"
)
_SLOTS = f"""(
    SELECT pair, {period("extracted_at", SLOT)} AS slot, count(*) AS n FROM quote_history GROUP BY ALL)"""

EMPTY_HANDOVER_REPORT = f"""
SELECT stage, run_id, coalesce(n_rows, 0) AS n_stored, coalesce(entries, 0) AS n_entries,
    coalesce(pairs, 0) AS n_pairs, entries IS NULL AS must_stop
FROM (SELECT stage, run_id, count(*) AS n_rows FROM {_STORED_ENTRIES} GROUP BY ALL)
FULL JOIN (
    SELECT stage, run_id, count(DISTINCT (pair, object_path)) AS entries,
        count(DISTINCT pair) FILTER (object_path <> '') AS pairs
    FROM {_MANIFEST_ENTRIES} GROUP BY ALL) USING (stage, run_id)
"""

MISSING_PAIRS = """
SELECT stage, run_id, pair,
    CASE WHEN count(object_path) > 0 THEN 'empty_path' ELSE 'no_entry' END AS reason
FROM (
    SELECT stage, run_id, unnest((SELECT list(DISTINCT pair) FROM tracked_pairs)) AS pair
    FROM (SELECT DISTINCT stage, run_id FROM stage_manifests))
LEFT JOIN stage_manifests USING (stage, run_id, pair)
GROUP BY ALL HAVING count(*) FILTER (object_path <> '') = 0
"""

MANIFEST_RECONCILIATION = f"""
SELECT stage, run_id, pair, object_path, 'dangling' AS finding, count(*) AS n_rows
FROM {_MANIFEST_ENTRIES} ANTI JOIN {_STORED_ENTRIES} USING (stage, run_id, pair, object_path)
WHERE object_path <> '' GROUP BY ALL
UNION ALL
SELECT stage, run_id, pair, object_path, 'unlisted', count(*)
FROM {_STORED_ENTRIES} ANTI JOIN {_MANIFEST_ENTRIES} USING (stage, run_id, pair, object_path)
WHERE object_path <> '' GROUP BY ALL
"""

STALE_PAIR_ALERTS = """
SELECT pair, updated_at,
    (SELECT count(*) FROM silver_quotes WHERE pair = listed.pair) AS n_silver,
    (SELECT count(*) FROM bronze_objects WHERE pair = listed.pair) AS n_bronze,
    (SELECT count(DISTINCT response_id) FROM ticker_responses WHERE pair = listed.pair) AS n_responses,
    (SELECT last(http_status ORDER BY response_id) FROM ticker_responses WHERE pair = listed.pair)
        AS last_status
FROM (SELECT DISTINCT pair FROM tracked_pairs) listed LEFT JOIN current_quotes USING (pair)
WHERE updated_at IS NULL
    OR updated_at < (SELECT max(updated_at) FROM current_quotes) - INTERVAL 30 MINUTE
"""

FAILED_RUN_ALERTS = """
WITH runs AS (
    SELECT run_id, pair, count(*) AS n_requests, max(attempt) AS max_attempt,
        last(http_status ORDER BY response_id) AS last_status,
        count(*) FILTER (http_status < 400) AS n_good
    FROM (SELECT DISTINCT * FROM ticker_responses) GROUP BY ALL)
SELECT run_id, pair, n_requests, max_attempt, last_status,
    row_number() OVER (PARTITION BY pair, streak ORDER BY run_id) AS failed_in_a_row
FROM (SELECT *, sum(n_good) OVER (PARTITION BY pair ORDER BY run_id) AS streak FROM runs)
WHERE n_good = 0
"""

POLLING_GAPS = f"""
SELECT pair, {instant(f"(slot + 1) * {SLOT}")} AS gap_start,
    {instant(f"next_slot * {SLOT}")} AS gap_end, next_slot - slot - 1 AS missed_slots
FROM (SELECT *, lead(slot) OVER (PARTITION BY pair ORDER BY slot) AS next_slot FROM {_SLOTS})
WHERE missed_slots > 0
"""

DAILY_SLOT_COVERAGE = f"""
WITH filled AS {_SLOTS},
expected AS (
    SELECT pair, unnest(generate_series(min(slot), (SELECT max(slot) FROM filled))) AS slot
    FROM filled WHERE {IS_TRACKED} GROUP BY pair)
SELECT pair, {utc_date(instant(f"slot * {SLOT}"))} AS quote_date,
    CAST(count(*) AS INT) AS expected_slots, CAST(count(n) AS INT) AS filled_slots,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(n) / count(*) AS coverage
FROM expected LEFT JOIN filled USING (pair, slot) GROUP BY ALL
"""

LOAD_LATENCY_DAILY = f"""
SELECT quote_date, n_rows, delays[(50 * n_rows + 99) // 100] AS p50_micros,
    delays[(95 * n_rows + 99) // 100] AS p95_micros, delays[(99 * n_rows + 99) // 100] AS p99_micros,
    delays[n_rows] AS max_micros, n_over_interval
FROM (
    SELECT {utc_date("extracted_at")} AS quote_date, count(*) AS n_rows,
        list(delay ORDER BY delay) AS delays, count(*) FILTER (delay > {SLOT}) AS n_over_interval
    FROM (SELECT *, epoch_us(inserted_at) - epoch_us(extracted_at) AS delay FROM quote_history)
    GROUP BY ALL)
"""

LAKE_HEALTH_REPORT = f"""
WITH landed AS (SELECT DISTINCT run_id, pair FROM {LANDED_RESPONSES}),
failed AS (SELECT run_id, pair FROM ticker_responses GROUP BY ALL HAVING count(*) FILTER (http_status < 400) = 0),
points AS (
    SELECT pair, count(*) AS n, count(DISTINCT {period("extracted_at", SLOT)}) AS n_slots,
        CAST(floor((epoch_us({LOAD_CLOCK}) - epoch_us(max(extracted_at))) / 6e7) AS BIGINT) AS minutes_since_poll
    FROM {LOADED_RECORDS} GROUP BY pair)
SELECT pair, (SELECT count(*) FROM failed WHERE pair = listed.pair) AS failed_runs,
    (SELECT count(*) FROM (SELECT run_id FROM landed EXCEPT SELECT run_id FROM landed WHERE pair = listed.pair))
        AS missing_runs,
    coalesce(n, 0) AS n_points, coalesce(n_slots, 0) AS filled_slots, minutes_since_poll,
    coalesce(minutes_since_poll > 30, true) AS is_stale
FROM (SELECT DISTINCT pair FROM tracked_pairs) listed LEFT JOIN points USING (pair)
"""
