"""Fixed default timestamps and currencies that keep the built-in queries reproducible."""

from datetime import UTC, datetime

from quotelake.sources.ticker import Endpoint

LOAD_CLOCK = datetime(2026, 1, 1, 4, tzinfo=UTC)
DASHBOARD_CLOCK = datetime(2025, 12, 30, 20, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 12, 30, tzinfo=UTC)

ENDPOINT = Endpoint("https://exchange.invalid")

MAIN_COIN = "DALT"
BRIDGE_COIN = "DALC"
LOCAL_CURRENCY = "RUMA"
BENCHMARK_PAIR = "KORV-DALT"
