"""SQL definitions of the trend queries."""

from quotelake.plans.common_sql import (
    DAY,
    PAIR_TIME_WINDOW,
    POSITIVE_HISTORY,
    SLOT,
    hour_start,
    instant,
    parse_iso_timestamp,
    pct_change,
    period,
    utc_date,
)

_OPEN = "first(price ORDER BY extracted_at, id) AS open_price"
_CLOSE = "last(price ORDER BY extracted_at, id) AS close_price"

PRICE_CANDLES = " UNION ALL ".join(f"""
    SELECT pair, '{unit}' AS resolution,
        timezone('UTC', date_trunc('{unit}', timezone('UTC', extracted_at))) AS period_start,
        {_OPEN}, max(price) AS high_price, min(price) AS low_price, {_CLOSE}, count(*) AS n_rows,
        last(volume_24h ORDER BY extracted_at, id) AS volume_24h
    FROM {POSITIVE_HISTORY} GROUP BY ALL""" for unit in ("hour", "day", "week"))

REGULAR_PRICE_GRID = f"""
WITH filled AS (
    SELECT *, {period("extracted_at", SLOT)} AS slot FROM {POSITIVE_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY pair, slot ORDER BY extracted_at DESC, id DESC) = 1),
grid AS (SELECT pair, unnest(generate_series(min(slot), max(slot))) AS slot FROM filled GROUP BY pair)
SELECT g.pair, {instant(f"g.slot * {SLOT}")} AS slot_start, price, id AS source_id,
    CAST(g.slot - f.slot AS INT) AS age_slots
FROM grid g ASOF JOIN filled f ON g.pair = f.pair AND g.slot >= f.slot WHERE age_slots <= 96
"""

ROLLING_24H_STATS = f"""
SELECT id, pair, extracted_at, count(*) OVER day AS n_rows, avg(price) OVER day AS avg_price,
    min(price) OVER day AS low_price, max(price) OVER day AS high_price
FROM {POSITIVE_HISTORY}
WINDOW day AS (
    PARTITION BY pair ORDER BY epoch_us(extracted_at) RANGE BETWEEN {DAY - 1} PRECEDING AND CURRENT ROW)
"""

CHANGE_24H = f"""
WITH in_force AS (
    SELECT * FROM {POSITIVE_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY pair, extracted_at ORDER BY id DESC) = 1)
SELECT a.id, a.pair, a.extracted_at, a.price, b.extracted_at AS reference_at,
    b.price AS reference_price, {pct_change("a.price", "b.price")} AS pct_change
FROM {POSITIVE_HISTORY} a ASOF LEFT JOIN in_force b
    ON a.pair = b.pair AND epoch_us(a.extracted_at) - {DAY} >= epoch_us(b.extracted_at)
"""

DAILY_TOP_MOVERS = f"""
WITH days AS (
    SELECT {utc_date("extracted_at")} AS quote_date, pair, {_OPEN}, {_CLOSE}
    FROM {POSITIVE_HISTORY} GROUP BY ALL),
moves AS (SELECT *, {pct_change("close_price", "open_price")} AS pct_change FROM days)
SELECT quote_date, CASE WHEN pct_change > 0 THEN 'gainer' ELSE 'loser' END AS direction,
    CAST(row_number() OVER greatest_first AS INT) AS mover_rank, * EXCLUDE (quote_date)
FROM moves WHERE pct_change <> 0
WINDOW greatest_first AS (PARTITION BY quote_date, pct_change > 0 ORDER BY abs(pct_change) DESC, pair)
QUALIFY mover_rank <= 10
"""

MAX_DRAWDOWN = f"""
WITH points AS (
    SELECT *, max(price) OVER ({PAIR_TIME_WINDOW}) AS peak, row_number() OVER ({PAIR_TIME_WINDOW}) AS nth
    FROM {POSITIVE_HISTORY}),
troughs AS (
    SELECT *, CAST({pct_change("price", "peak")} AS DECIMAL(10,4)) AS drawdown_pct FROM points
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY drawdown_pct, nth) = 1)
SELECT pair, drawdown_pct, t.peak AS peak_price,
    min(p.extracted_at) FILTER (p.price = t.peak) AS peak_at,
    t.price AS trough_price, t.extracted_at AS trough_at,
    min(p.extracted_at) FILTER (p.nth > t.nth AND p.price >= t.peak) AS recovered_at
FROM troughs t JOIN points p USING (pair) GROUP BY ALL
"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH closes AS (
    SELECT pair, {hour_start("extracted_at")} AS hour_start, {_CLOSE}
    FROM {POSITIVE_HISTORY} GROUP BY ALL),
sums AS (
    SELECT *, sum(close_price) OVER (by_hour ROWS 5 PRECEDING) AS short_sum,
        sum(close_price) OVER (by_hour ROWS 23 PRECEDING) AS long_sum
    FROM closes WINDOW by_hour AS (PARTITION BY pair ORDER BY hour_start)
    QUALIFY row_number() OVER by_hour >= 24)
SELECT pair, hour_start, CASE WHEN 4 * short_sum > long_sum THEN 'up' ELSE 'down' END AS direction,
    close_price, CAST(short_sum AS DOUBLE) / 6 AS short_avg, CAST(long_sum AS DOUBLE) / 24 AS long_avg
FROM sums WHERE 4 * short_sum <> long_sum
QUALIFY direction <> lag(direction) OVER (PARTITION BY pair ORDER BY hour_start)
"""

VOLUME_SURGES = f"""
WITH days AS (
    SELECT pair, {utc_date("extracted_at")} AS quote_date,
        last(volume_24h ORDER BY extracted_at, id) AS volume
    FROM quote_history WHERE volume_24h > 0 GROUP BY ALL)
SELECT a.pair, a.quote_date, a.volume AS volume_24h, CAST(count(b.volume) AS INT) AS n_prior_days,
    avg(b.volume) AS prior_avg, a.volume / avg(b.volume) AS volume_ratio,
    coalesce(a.volume * n_prior_days >= 2 * sum(b.volume), false) AS is_surge
FROM days a LEFT JOIN days b ON a.pair = b.pair AND a.quote_date - b.quote_date BETWEEN 1 AND 7
GROUP BY a.pair, a.quote_date, a.volume
"""

HOURLY_TRADE_ACTIVITY = f"""
SELECT pair, {hour_start("polled_at")} AS hour_start, count(*) AS n_polls,
    CAST(sum(greatest(trade_id - mark, 0)) AS BIGINT) AS n_trades,
    count(*) FILTER (trade_id = mark) AS n_idle, count(*) FILTER (trade_id < mark) AS n_backwards
FROM (
    SELECT *, max(trade_id) OVER (PARTITION BY pair ORDER BY polled_at, load_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT *, {parse_iso_timestamp("extracted_at")} AS polled_at FROM silver_quotes)
    WHERE trade_id >= 0 AND polled_at IS NOT NULL)
GROUP BY ALL
"""

PEG_BREAKS = f"""
WITH points AS (
    SELECT *, price BETWEEN 0.995 AND 1.005 AS at_parity,
        count(*) FILTER (at_parity) OVER ({PAIR_TIME_WINDOW}) AS episode,
        lead(extracted_at) OVER ({PAIR_TIME_WINDOW}) AS next_at
    FROM {POSITIVE_HISTORY} QUALIFY avg(CAST(at_parity AS INT)) OVER (PARTITION BY pair) > 0.5)
SELECT first(id ORDER BY extracted_at, id) AS first_id, pair, min(extracted_at) AS started_at,
    last(next_at ORDER BY extracted_at, id) AS recovered_at, count(*) AS n_rows,
    CAST(max(abs(price - 1)) AS DECIMAL(20,8)) AS max_deviation
FROM points WHERE NOT at_parity GROUP BY pair, episode
"""
