"""Streaming market data tables: hourly prices, deduplicated trades and price alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from quotelake.jobs.hourly import HourlyPrices
from quotelake.operators.dashboard import select_price_points
from quotelake.operators.gold import get_latest_two_per_pair
from quotelake.operators.snapshots import compute_changes_per_load
from quotelake.runtime import run_concurrently
from quotelake.schemas import PRICE_TYPE
from quotelake.sources.tables import TableSet, Transaction
from quotelake.streaming.runner import start_foreach_batch
from quotelake.streaming.state import start_deduplication


def follow_hourly_prices(
    history: DataFrame, progress: str, table: HourlyPrices, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of history rows into the hourly table, updating past hours when data arrives late."""
    return start_foreach_batch(history, table.merge, progress, every)


class Trades(TableSet):
    """The ``trades`` table, holding the first occurrence of each trade."""

    def __init__(self, spark: SparkSession, root: str):
        trades_schema = (
            "pair string, trade_id bigint, load_seq bigint, price double, "
            "exchange_time string, extracted_at string"
        )
        super().__init__(spark, root, {"trades": trades_schema})

    def add(self, trades: DataFrame, batch_id: str) -> bool:
        return self.apply(batch_id, lambda txn: txn.append("trades", trades))


def follow_trades(
    quotes: DataFrame, progress: str, table: Trades, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append trades, since successive polls can report the same last trade."""
    trades = quotes.where(isnotnull("trade_id")).select(
        "pair", "trade_id", "load_seq", "price", "exchange_time", "extracted_at"
    )
    return start_deduplication(
        trades, ["pair", "trade_id"], "load_seq", table.add, progress, every
    )


class PriceAlerts(TableSet):
    """The ``alerts`` table and its state table ``newest``, which holds the latest two rows per pair."""

    def __init__(self, spark: SparkSession, root: str, threshold_pct: int = 5):
        table_schemas = {
            "alerts": (
                f"id bigint, pair string, current_price {PRICE_TYPE}, previous_price {PRICE_TYPE}, "
                "pct_change decimal(30,4)"
            ),
            "newest": f"id bigint, pair string, extracted_at timestamp, price {PRICE_TYPE}",
        }
        super().__init__(spark, root, table_schemas)
        self.threshold_pct = threshold_pct

    def check(self, history: DataFrame, batch_id: str) -> None:
        """Write the alerts for a batch. Its row ids must be greater than those of all earlier batches."""
        self.apply(batch_id, lambda txn: self._check(txn, history))

    def _check(self, txn: Transaction, history: DataFrame) -> None:
        state_df = txn.stored("newest")
        prices_df = state_df.unionByName(select_price_points(history))

        def write_alerts() -> None:
            alerts_df = compute_changes_per_load(prices_df).where(
                F.abs("pct_change") >= self.threshold_pct
            )
            txn.append("alerts", alerts_df.join(state_df, "id", "left_anti"))

        run_concurrently(
            self.spark,
            write_alerts,
            lambda: txn.replace("newest", get_latest_two_per_pair(prices_df)),
        )


def follow_price_alerts(
    history: DataFrame, progress: str, table: PriceAlerts, every: str | None = None
) -> StreamingQuery:
    """Alert on each load where a pair's latest price change reaches the threshold in either direction.

    State is kept in a table because a per-key stateful function would send all of a hot pair's
    rows in a batch to a single task.
    """
    return start_foreach_batch(history, table.check, progress, every)
