"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance."""

LOAD_CLOCK = "TIMESTAMPTZ '2026-01-01 04:00:00+00'"
DASHBOARD_CLOCK = "TIMESTAMPTZ '2025-12-30 20:00:00+00'"
SLOT = 900_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000
PAIR_TIME_WINDOW = "PARTITION BY pair ORDER BY extracted_at, id"
IS_TRACKED = "pair IN (SELECT pair FROM tracked_pairs)"
IS_CURRENCY_PAIR = "regexp_full_match(pair, '[^-]+-[^-]+')"
CURRENCIES = "split_part(pair, '-', 1) AS base, split_part(pair, '-', 2) AS quote"


def instant(micros: str) -> str:
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"


def period(timestamp: str, length_micros: int) -> str:
    return f"(epoch_us({timestamp}) // {length_micros})"


def hour_start(timestamp: str) -> str:
    return instant(f"{period(timestamp, HOUR)} * {HOUR}")


def utc_date(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def pct_change(current: str, previous: str) -> str:
    """Return SQL for the exact percent change, computed with integer arithmetic."""
    new, old = (
        f"CAST(CAST({x} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
        for x in (current, previous)
    )
    magnitude = (
        f"((abs({new} - {old}) * 2000000 + abs({old})) // (2 * abs(nullif({old}, 0))))"
    )
    signed_change = (
        f"CAST(sign({new} - {old}) * sign({old}) * {magnitude} AS DECIMAL(30,0))"
    )
    return f"CAST({signed_change} * 0.0001 AS DECIMAL(30,4))"


def stored_pct_change(current: str, previous: str) -> str:
    return f"TRY_CAST({pct_change(current, previous)} AS DECIMAL(10,4))"


def parse_iso_timestamp(text: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


def as_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def number(key: str) -> str:
    """Return SQL that parses a numeric field of the JSON column ``doc``: 0 if missing, null if invalid."""
    text = f"(doc ->> '{key}')"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN NOT json_exists(doc, '{key}') THEN 0
        WHEN regexp_full_match({text}, '{pattern}') AND isfinite(TRY_CAST({text} AS DOUBLE))
        THEN TRY_CAST({text} AS DOUBLE) END"""


def parse_payloads(source: str, payload_col: str = "payload") -> str:
    """Return a subquery that adds the JSON object ``doc`` and its parsed fields to ``source``."""
    return f"""(SELECT *, {number("price")} AS price, {number("bid")} AS bid,
        {number("ask")} AS ask, {number("volume")} AS volume_24h, doc ->> 'time' AS exchange_time
        FROM (SELECT *, {as_json_object(payload_col)} AS doc FROM {source}))"""


def amount(name: str) -> str:
    return f"TRY_CAST(CAST({name} AS VARCHAR) AS DECIMAL(20,8)) AS {name}"


def select_loadable(quotes: str) -> str:
    """Return a subquery that selects the Silver-like rows passing Gold validation, cast to Gold types."""
    return f"""(SELECT * REPLACE ({amount("price")}, {amount("bid")}, {amount("ask")},
        {amount("volume_24h")}, {parse_iso_timestamp("exchange_time")} AS exchange_time,
        {parse_iso_timestamp("extracted_at")} AS extracted_at)
        FROM (SELECT * FROM {quotes} WHERE {IS_LOADABLE}))"""


def latest_price_aggregates(tiebreaker: str) -> str:
    """Return SQL aggregates for the latest two prices, ordered by time and then by ``tiebreaker``."""
    prices = f"list(price ORDER BY extracted_at DESC, {tiebreaker} DESC)"
    return f"{prices}[1] AS current_price, {prices}[2] AS previous_price"


HAS_VALID_NUMBERS = "price IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND volume_24h IS NOT NULL"

# isfinite is needed because DuckDB may evaluate range predicates from file statistics, which exclude NaN.
IS_LOADABLE = f"""(length(pair) <= 20 AND isfinite(price + bid + ask + volume_24h)
    AND abs(price) < 1e12 AND abs(bid) < 1e12 AND abs(ask) < 1e12 AND abs(volume_24h) < 1e12
    AND {parse_iso_timestamp("extracted_at")} IS NOT NULL
    AND (exchange_time IS NULL OR {parse_iso_timestamp("exchange_time")} IS NOT NULL))"""

GOLD_RECORDS = select_loadable("silver_quotes")

TRACKED_RESPONSES = f"(SELECT DISTINCT * FROM ticker_responses WHERE {IS_TRACKED})"

LANDED_RESPONSES = f"(SELECT * FROM {parse_payloads(TRACKED_RESPONSES, 'body')} WHERE http_status < 400 AND doc IS NOT NULL)"

LOADED_RECORDS = select_loadable(f"""(
    SELECT * REPLACE (strftime(timezone('UTC', extracted_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at)
    FROM {LANDED_RESPONSES} WHERE {HAS_VALID_NUMBERS})""")

POSITIVE_HISTORY = "(SELECT * FROM quote_history WHERE price > 0)"

SLOT_PRICES = f"""(SELECT pair, {period("extracted_at", SLOT)} AS slot,
    first(price ORDER BY extracted_at, id) AS price FROM {POSITIVE_HISTORY} GROUP BY ALL)"""

ALL_RETURNS = f"""(SELECT a.pair, a.slot, {instant(f"a.slot * {SLOT}")} AS slot_start,
    ln(CAST(a.price AS DOUBLE) / CAST(b.price AS DOUBLE)) AS log_return, a.price - b.price AS move
    FROM {SLOT_PRICES} a JOIN {SLOT_PRICES} b ON a.pair = b.pair AND a.slot = b.slot + 1)"""

RETURNS = f"(SELECT * FROM {ALL_RETURNS} WHERE abs(log_return) <= 0.3)"
