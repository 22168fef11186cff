"""SQL definitions of the streaming jobs' final results, independent of batch boundaries."""

from quotelake.plans.common_sql import (
    IS_TRACKED,
    GOLD_RECORDS,
    SLOT,
    latest_price_aggregates,
    instant,
    select_loadable,
    pct_change,
    period,
    stored_pct_change,
)
from quotelake.plans.ingestion_sql import SILVER_NORMALIZE
from quotelake.plans.loading_sql import HOURLY_AGGREGATES, LAST_QUOTE_PER_PAIR

INCREMENTAL_BRONZE_TO_GOLD = f"""
SELECT load_seq AS object_id, pair, price, volume_24h, extracted_at
FROM {select_loadable(f"({SILVER_NORMALIZE})")} WHERE {IS_TRACKED}
"""

STREAMING_GOLD_STATE = f"""
SELECT pair, price, bid, ask, volume_24h, exchange_time, history_rows, current_price, previous_price,
    {stored_pct_change("current_price", "previous_price")} AS pct_change
FROM ({LAST_QUOTE_PER_PAIR})
JOIN (SELECT pair, count(*) AS history_rows, {latest_price_aggregates("load_seq")} FROM {GOLD_RECORDS} GROUP BY pair)
    USING (pair)
"""

STREAM_HOURLY_PRICE_STATS = f"""
SELECT {HOURLY_AGGREGATES}, last(price ORDER BY extracted_at, id) AS last_price
FROM quote_history GROUP BY ALL
"""

STREAM_DISTINCT_TRADES = """
SELECT pair, trade_id, load_seq, price, exchange_time, extracted_at FROM silver_quotes
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair, trade_id ORDER BY load_seq) = 1
"""

STREAM_PRICE_ALERTS = f"""
SELECT id, pair, newest.price AS current_price, runner_up.price AS previous_price,
    {pct_change("newest.price", "runner_up.price")} AS pct_change
FROM (
    SELECT id, pair,
        nth_value(h, 1 ORDER BY extracted_at DESC, id DESC) OVER arrived AS newest,
        nth_value(h, 2 ORDER BY extracted_at DESC, id DESC) OVER arrived AS runner_up
    FROM quote_history h WINDOW arrived AS (PARTITION BY pair ORDER BY id))
WHERE id IN (newest.id, runner_up.id) AND abs(pct_change) >= 5
"""

STREAM_POLLING_SESSIONS = """
WITH polls AS (
    SELECT pair, extracted_at,
        extracted_at > lag(extracted_at) OVER (PARTITION BY pair ORDER BY extracted_at)
            + INTERVAL 25 MINUTE AS opens
    FROM quote_history)
SELECT pair, min(extracted_at) AS session_start, max(extracted_at) AS session_end, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pair ORDER BY extracted_at) AS nth FROM polls)
GROUP BY pair, nth
"""

STREAM_FETCH_ERROR_RATES = f"""
SELECT {instant(f"slot * {SLOT}")} AS window_start, count(*) AS n_requests,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS n_other_errors,
    (n_timeouts + n_throttled + n_other_errors) / n_requests AS error_rate,
    avg(elapsed_ms) AS avg_elapsed_ms
FROM (
    SELECT *, {period("extracted_at", SLOT)} - unnest([0, 1, 2, 3]) AS slot
    FROM (SELECT DISTINCT * FROM ticker_responses))
GROUP BY slot
"""
