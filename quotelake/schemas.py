"""Explicit schemas. Types are never inferred, so empty or malformed files cannot change them."""

PRICE_TYPE = "decimal(20,8)"

TRACKED_PAIRS = "pair string"

TICKER_REQUESTS = (
    "response_id bigint, run_id bigint, pair string, attempt int, extracted_at timestamp, "
    "http_status int, elapsed_ms int"
)

TICKER_RESPONSES = f"{TICKER_REQUESTS}, body string"

BRONZE_OBJECTS = (
    "object_id bigint, run_id bigint, pair string, object_path string, payload string"
)

SILVER_QUOTES = (
    "load_seq bigint, run_id bigint, object_path string, pair string, price double, bid double, "
    "ask double, volume_24h double, trade_id bigint, exchange_time string, extracted_at string"
)

STAGE_MANIFESTS = "run_id bigint, stage string, pair string, object_path string"

QUOTE_HISTORY = (
    f"id bigint, pair string, price {PRICE_TYPE}, volume_24h {PRICE_TYPE}, "
    "extracted_at timestamp, inserted_at timestamp"
)

CURRENT_QUOTES = (
    f"pair string, price {PRICE_TYPE}, bid {PRICE_TYPE}, ask {PRICE_TYPE}, volume_24h {PRICE_TYPE}, "
    "exchange_time timestamp, updated_at timestamp"
)
