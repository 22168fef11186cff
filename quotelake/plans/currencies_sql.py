"""Reference SQL for the cross-pair queries."""

from quotelake.plans.common_sql import (
    CURRENCIES,
    IS_CURRENCY_PAIR,
    POSITIVE_HISTORY,
    SLOT,
    SLOT_PRICES,
    instant,
    utc_date,
)

_QUOTES = f"""(
    SELECT {CURRENCIES}, CAST(price AS DOUBLE) AS price, volume_24h FROM current_quotes
    WHERE price > 0 AND {IS_CURRENCY_PAIR})"""

LOCAL_CURRENCY_PRICES = f"""
WITH rates AS (
    SELECT pair, extracted_at, arg_max(price, id) AS price FROM {POSITIVE_HISTORY} GROUP BY ALL)
SELECT h.id, h.pair, h.extracted_at,
    CASE WHEN ends_with(h.pair, '-DALC') THEN 1
        WHEN p.extracted_at >= h.extracted_at - INTERVAL 60 MINUTE THEN p.price END AS peg_rate,
    CASE WHEN l.extracted_at >= h.extracted_at - INTERVAL 60 MINUTE THEN l.price END AS local_rate,
    CAST(h.price AS DOUBLE) * peg_rate * local_rate AS local_price
FROM {POSITIVE_HISTORY} h
ASOF LEFT JOIN (FROM rates WHERE pair = 'DALT-DALC') p ON h.extracted_at >= p.extracted_at
ASOF LEFT JOIN (FROM rates WHERE pair = 'DALC-RUMA') l ON h.extracted_at >= l.extracted_at
WHERE ends_with(h.pair, '-DALT') OR ends_with(h.pair, '-DALC')
"""

TURNOVER_BY_CURRENCY = f"""
WITH quotes AS {_QUOTES},
valued AS (
    SELECT base, CASE WHEN volume_24h >= 0 THEN volume_24h END * price * CASE
        WHEN quote = 'DALT' THEN 1 ELSE coalesce(
            (SELECT price FROM quotes WHERE base = q.quote AND quote = 'DALT'),
            (SELECT 1 / price FROM quotes WHERE base = 'DALT' AND quote = q.quote)) END AS worth
    FROM quotes q)
SELECT base AS base_currency, count(*) AS n_pairs, count(worth) AS n_valued, sum(worth) AS turnover,
    sum(worth) / nullif(sum(sum(worth)) OVER (), 0) AS market_share
FROM valued GROUP BY base
"""

CROSS_RATE_DEVIATION = f"""
WITH prices AS (
    SELECT {CURRENCIES}, slot, CAST(price AS DOUBLE) AS price FROM {SLOT_PRICES}
    WHERE {IS_CURRENCY_PAIR} AND base <> quote)
SELECT base_currency, via_currency, quote_currency,
    {utc_date(instant(f"slot * {SLOT}"))} AS quote_date, CAST(count(*) AS INT) AS n_slots,
    avg(ratio) AS avg_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (
    SELECT ab.base AS base_currency, ab.quote AS via_currency, bc.quote AS quote_currency, ab.slot,
        ab.price * bc.price / ac.price AS ratio
    FROM prices ab JOIN prices bc ON bc.base = ab.quote AND bc.slot = ab.slot
    JOIN prices ac ON ac.base = ab.base AND ac.quote = bc.quote AND ac.slot = ab.slot)
GROUP BY ALL
"""

CONVERSION_ROUTES = f"""
WITH RECURSIVE steps AS (
    SELECT base AS currency, quote AS neighbour, false AS inverse, price AS worth FROM {_QUOTES}
    UNION ALL SELECT quote, base, true, 1 / price FROM {_QUOTES}),
routes (currency, hops, next_currency, rate) USING KEY (currency) AS (
    SELECT 'DALT', 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE)
    UNION ALL
    SELECT s.currency, min(r.hops) + 1, min(s.neighbour),
        first(s.worth * r.rate ORDER BY s.neighbour, s.inverse)
    FROM steps s JOIN routes r ON r.currency = s.neighbour
    WHERE s.currency NOT IN (SELECT currency FROM recurring.routes) GROUP BY s.currency)
SELECT * FROM (SELECT DISTINCT currency FROM steps) LEFT JOIN routes USING (currency)
"""

CURRENCY_MARKETS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT {utc_date("extracted_at")} AS quote_date, {CURRENCIES}
    FROM {POSITIVE_HISTORY} WHERE {IS_CURRENCY_PAIR}),
links AS (SELECT * FROM pairs UNION SELECT quote_date, quote, base FROM pairs),
reached (quote_date, origin, currency) AS (
    SELECT quote_date, base, base FROM links GROUP BY quote_date, base HAVING base <= min(quote)
    UNION
    SELECT r.quote_date, r.origin, l.quote
    FROM reached r JOIN links l ON l.quote_date = r.quote_date AND l.base = r.currency
    WHERE l.quote > r.origin)
SELECT quote_date, currency, min(origin) AS market_name,
    count(*) OVER (PARTITION BY quote_date, min(origin)) AS n_currencies
FROM reached GROUP BY quote_date, currency
"""
