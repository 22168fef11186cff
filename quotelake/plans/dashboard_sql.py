"""Reference SQL for the dashboard queries."""

from quotelake.plans.common_sql import (
    DASHBOARD_CLOCK,
    PAIR_TIME_WINDOW,
    IS_TRACKED,
    POSITIVE_HISTORY,
    latest_price_aggregates,
    pct_change,
    utc_date,
)


def _change_series(history: str) -> str:
    return f"""
    SELECT *, {pct_change("price", "previous_price")} AS pct_change FROM (
        SELECT id, pair, extracted_at, price, lag(price) OVER ({PAIR_TIME_WINDOW}) AS previous_price
        FROM {history})"""


LAST_TWO_PRICES = """
SELECT id, pair, extracted_at, price,
    CAST(row_number() OVER (PARTITION BY pair ORDER BY extracted_at DESC, id DESC) AS INT) AS recency
FROM quote_history QUALIFY recency <= 2
"""

NEWEST_PRICE = f"SELECT * EXCLUDE (recency) FROM ({LAST_TWO_PRICES}) WHERE recency = 1"

PREVIOUS_PRICE = (
    f"SELECT * EXCLUDE (recency) FROM ({LAST_TWO_PRICES}) WHERE recency = 2"
)

LATEST_PRICE_CHANGE = f"""
SELECT pair, a.price AS current_price, b.price AS previous_price, a.extracted_at AS current_at,
    b.extracted_at AS previous_at, {pct_change("a.price", "b.price")} AS pct_change
FROM ({NEWEST_PRICE}) a JOIN ({PREVIOUS_PRICE}) b USING (pair)
"""

CHANGE_CARDS = f"SELECT pair, pct_change FROM ({LATEST_PRICE_CHANGE})"

CURRENT_PRICES = (
    "SELECT pair, price, bid, ask, exchange_time FROM current_quotes ORDER BY pair"
)

PRICE_HISTORY = f"""
SELECT id, pair, extracted_at, price FROM quote_history WHERE {IS_TRACKED}
ORDER BY pair, extracted_at, id
"""

CHART_DOWNSAMPLE = """
SELECT id, pair, pixel, extracted_at, price FROM (
    SELECT *, epoch_us(extracted_at) AS t,
        CAST(200 * (t - min(t) OVER chart) // (max(t) OVER chart - min(t) OVER chart + 1) AS INT) AS pixel
    FROM quote_history WINDOW chart AS (PARTITION BY pair))
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY pair, pixel ORDER BY t, id),
    row_number() OVER (PARTITION BY pair, pixel ORDER BY t DESC, id DESC),
    row_number() OVER (PARTITION BY pair, pixel ORDER BY price, t, id),
    row_number() OVER (PARTITION BY pair, pixel ORDER BY price DESC, t, id))
"""

PRICE_CHANGE_SERIES = _change_series("quote_history")

VOLATILITY_PEAKS = f"""
SELECT pair, CAST(row_number() OVER sharpest AS INT) AS peak_rank, * EXCLUDE (pair)
FROM ({_change_series(POSITIVE_HISTORY)}) WHERE pct_change <> 0
WINDOW sharpest AS (PARTITION BY pair ORDER BY abs(pct_change) DESC, extracted_at, id)
QUALIFY peak_rank <= 10
"""

VOLUME_COMPARISON = """
SELECT pair, volume_24h, CASE WHEN volume_24h IS NOT NULL
    THEN rank() OVER (ORDER BY volume_24h DESC NULLS LAST) END AS volume_rank
FROM current_quotes
"""

PAIR_FRESHNESS = f"""
SELECT pair, updated_at,
    CAST(floor((epoch_us({DASHBOARD_CLOCK}) - epoch_us(updated_at)) / 60e6) AS BIGINT)
        AS minutes_since_update
FROM current_quotes
"""

GOLD_DAILY_SNAPSHOTS = f"""
WITH loads AS (SELECT *, {utc_date("inserted_at")} AS known_on FROM quote_history),
days AS (
    SELECT CAST(unnest(generate_series(min(known_on), max(known_on), INTERVAL 1 DAY)) AS DATE)
        AS snapshot_date
    FROM loads)
SELECT pair, snapshot_date, n_known, last_loaded AS price, current_price, previous_price,
    {pct_change("current_price", "previous_price")} AS pct_change
FROM (
    SELECT pair, snapshot_date, count(*) AS n_known, arg_max(price, id) AS last_loaded, {latest_price_aggregates("id")}
    FROM days JOIN loads ON known_on <= snapshot_date GROUP BY pair, snapshot_date)
"""

DASHBOARD_REFRESH = f"""
SELECT pair, price, volume_24h, minutes_since_update, coalesce(n, 0) AS n_points,
    last_change AS pct_change, peak_change
FROM current_quotes JOIN ({PAIR_FRESHNESS}) USING (pair)
FULL JOIN (
    SELECT pair, count(*) AS n, last(pct_change ORDER BY extracted_at, id) AS last_change,
        max(abs(pct_change)) AS peak_change
    FROM ({PRICE_CHANGE_SERIES}) GROUP BY pair) USING (pair)
"""
