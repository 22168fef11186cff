"""The Gold layer: current quotes, price history and latest price changes, committed atomically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from quotelake import schemas
from quotelake.functions.clock import utc_date
from quotelake.functions.numbers import exact_sum
from quotelake.schemas import PRICE_TYPE
from quotelake.sources.lake import SKIPPED_PAIRS_SCHEMA
from quotelake.sources.tables import TableSet, Version

# Counters stored with each Gold version.
LAST_ID = "last_id"
HISTORY_REWRITES = "history_rewrites"  # number of times stored rows were deleted
COMPACTED_THROUGH = (
    "compacted_through"  # history added after this version is not yet compacted
)

_CHANGE_SCHEMA = f"pair string, current_price {PRICE_TYPE}, previous_price {PRICE_TYPE}"

# The first three tables include internal metadata columns, which their reader methods drop.
GOLD_TABLES = {
    "history": f"{schemas.QUOTE_HISTORY}, load_seq bigint, run_id bigint, n_copies bigint",
    "current": f"{schemas.CURRENT_QUOTES}, load_seq bigint, feed string, merge_action string",
    "changes": (
        f"{_CHANGE_SCHEMA}, pct_change decimal(10,4), too_large boolean, computed_at timestamp, "
        f"newest array<struct<extracted_at timestamp, load_seq bigint, id bigint, price {PRICE_TYPE}>>, "
        "feed string, recomputed boolean"
    ),
    "quarantine": f"{schemas.SILVER_QUOTES}, reason string",
    "quarantined_changes": f"{_CHANGE_SCHEMA}, computed_at timestamp, reason string",
    "runs": (
        "run_id bigint, outcome string, n_rows bigint, n_bad bigint, first_bad_seq bigint, "
        "first_bad_pair string, first_error string"
    ),
    "skipped": SKIPPED_PAIRS_SCHEMA,
}


def history_partition_date() -> Column:
    """Return the UTC date expression used to partition the history table."""
    return utc_date("extracted_at")


class Gold(TableSet):
    """Versioned Gold tables. Pass the same ``version()`` to each reader for a consistent snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, GOLD_TABLES)

    def history(
        self, version: Version | None = None, since: date = date.min
    ) -> DataFrame:
        """Return rows polled on or after the UTC date ``since`` (all by default), pruning older partitions."""
        df = self.read("history", version, since=since).drop(
            "load_seq", "run_id", "n_copies"
        )
        return (
            df
            if since == date.min
            else df.where(history_partition_date() >= since.isoformat())
        )

    def history_added(self, from_version: Version, to_version: Version) -> DataFrame:
        """Return rows loaded between two versions, filtering out older rows that compacted files may contain."""
        df = self.read("history", to_version, to_version.batches[from_version.number :])
        last_id = from_version.counters.get(LAST_ID)
        return df if last_id is None else df.where(col("id") > last_id)

    def current(self, version: Version | None = None) -> DataFrame:
        return self.read("current", version).drop("load_seq", "feed", "merge_action")

    def changes(self, version: Version | None = None) -> DataFrame:
        """Return the latest price change for each pair with at least two history rows."""
        changes = self.read("changes", version).where(isnotnull("previous_price"))
        return changes.drop("newest", "feed", "recomputed")

    def overview(self) -> DataFrame:
        """Return each pair's current quote with its history row count and latest price change."""
        version = self.version()
        history_counts = (
            self.history(version).groupBy("pair").agg(count("*").alias("history_rows"))
        )
        changes = self.read("changes", version)
        return (
            self.current(version)
            .join(history_counts, "pair", "left")
            .join(
                changes.select("pair", "current_price", "previous_price", "pct_change"),
                "pair",
                "left",
            )
            .fillna(0, "history_rows")
        )

    def totals(self) -> DataFrame:
        """Return the current quote and history checksums for each pair in either table, to reconcile two stores."""
        version = self.version()
        checksums = (
            self.history(version)
            .groupBy("pair")
            .agg(
                count("*").alias("history_rows"),
                exact_sum("price").alias("price_sum"),
                F.max("id").alias("last_id"),
                F.max("extracted_at").alias("newest_at"),
            )
        )
        pair_totals = (
            self.current(version)
            .join(checksums, "pair", "full")
            .fillna(0, ["history_rows", "price_sum"])
        )
        return pair_totals.join(
            self.changes(version).select("pair", "pct_change"), "pair", "left"
        )
