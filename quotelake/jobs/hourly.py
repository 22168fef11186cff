"""Incrementally maintained hourly price aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from quotelake.functions.clock import hour_start, utc_date
from quotelake.functions.numbers import exact_sum
from quotelake.schemas import PRICE_TYPE
from quotelake.sources.tables import TableSet, Transaction, list_day_partitions

_HOURLY_SCHEMA = (
    "pair string, hour_start timestamp, n_rows bigint, price_sum decimal(38,8), "
    f"min_price {PRICE_TYPE}, max_price {PRICE_TYPE}, "
    f"last struct<extracted_at timestamp, id bigint, price {PRICE_TYPE}>, "
    "created_in int, changed_in int"
)


class HourlyPrices(TableSet):
    """Stores sum, min and max rather than averages, so batches merge without rereading earlier quotes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"hours": _HOURLY_SCHEMA})

    def merge(self, history: DataFrame, batch: str) -> None:
        """Merge history rows, rewriting only the affected day partitions. Idempotent per batch name."""
        self.apply(batch, lambda txn: self._merge(txn, history))

    def _merge(self, txn: Transaction, history: DataFrame) -> None:
        hourly_stats = history.groupBy(
            hour_start("extracted_at").alias("hour_start"), "pair"
        ).agg(
            count("*").alias("n_rows"),
            exact_sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max(struct("extracted_at", "id", "price")).alias("last"),
            lit(txn.number).alias("created_in"),
            lit(txn.number).alias("changed_in"),
        )
        affected_days = (
            list_day_partitions(history, utc_date("extracted_at"))
            if txn.base.number > 0
            else []
        )
        merged = (
            hourly_stats.unionByName(txn.stored("hours", affected_days))
            .groupBy("hour_start", "pair")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_rows", "price_sum")),
                *(F.min(name).alias(name) for name in ("min_price", "created_in")),
                *(
                    F.max(name).alias(name)
                    for name in ("max_price", "last", "changed_in")
                ),
            )
        )
        txn.replace_days("hours", affected_days, merged, utc_date("hour_start"))

    def stats(self) -> DataFrame:
        """Return one row per pair and hour; ``merge_action`` shows how the latest batch affected it."""
        version = self.version()
        action = (
            when(col("created_in") == version.number, "inserted")
            .when(col("changed_in") == version.number, "updated")
            .otherwise("kept")
        )
        return self.read("hours", version).select(
            "pair",
            "hour_start",
            "n_rows",
            (col("price_sum").cast("double") / col("n_rows")).alias("avg_price"),
            "min_price",
            "max_price",
            col("last.price").alias("last_price"),
            action.alias("merge_action"),
        )
