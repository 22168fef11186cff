"""The six materialized datasets that back the dashboard."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from quotelake.operators import dashboard as views
from quotelake.operators.gold import compute_latest_changes
from quotelake.runtime import run_concurrently
from quotelake.schemas import PRICE_TYPE
from quotelake.sources.gold import HISTORY_REWRITES, Gold, history_partition_date
from quotelake.sources.tables import IDENTITY, TableSet, Transaction, Version

_PRICE_POINT_SCHEMA = (
    f"id bigint, pair string, extracted_at timestamp, price {PRICE_TYPE}"
)

DATASET_SCHEMAS = {
    "current_prices": (
        f"pair string, price {PRICE_TYPE}, bid {PRICE_TYPE}, ask {PRICE_TYPE}, exchange_time timestamp"
    ),
    "price_history": _PRICE_POINT_SCHEMA,
    "change_cards": "pair string, pct_change decimal(30,4)",
    "change_series": f"{_PRICE_POINT_SCHEMA}, previous_price {PRICE_TYPE}, pct_change decimal(30,4)",
    "volume_comparison": f"pair string, volume_24h {PRICE_TYPE}, volume_rank bigint",
    "freshness": "pair string, updated_at timestamp, minutes_since_update bigint",
}

# Daily closing price per pair, used to seed the next day's change series.
_CLOSES_SCHEMAS = {"closes": _PRICE_POINT_SCHEMA}

# Counters recording the Gold instance and version that the datasets were built from.
_GOLD_IDENTITY = "gold_identity"
_GOLD_VERSION = "gold_version"


class Dashboard(TableSet):
    """Six dashboard datasets updated in one atomic commit. The two time series are partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, DATASET_SCHEMAS | _CLOSES_SCHEMAS)

    def refresh_from(self, gold: Gold, clock: datetime) -> None:
        """Refresh incrementally from a single Gold snapshot, isolated from concurrent loads.

        Days before the earliest poll loaded since the last refresh are neither read nor
        written. The change cards come from Gold's change table.
        """
        txn = self.begin(clock.isoformat())
        snapshot = gold.version()
        since = _first_changed_day(gold, txn.counters, snapshot)
        txn.counters |= {
            _GOLD_IDENTITY: snapshot.counters.get(IDENTITY),
            _GOLD_VERSION: snapshot.number,
        }
        self._write(
            txn,
            gold.current(snapshot),
            gold.changes(snapshot),
            gold.history(snapshot, since),
            since,
            clock,
        )

    def refresh(self, current: DataFrame, history: DataFrame, clock: datetime) -> None:
        """Fully refresh all six datasets from two tables that have no change tracking."""
        txn = self.begin(clock.isoformat())
        txn.counters[_GOLD_VERSION] = 0
        self._write(
            txn, current, compute_latest_changes(history), history, date.min, clock
        )

    def _write(
        self,
        txn: Transaction,
        current: DataFrame,
        changes: DataFrame,
        history: DataFrame,
        since: date,
        clock: datetime,
    ) -> None:
        """Overwrite the four per-pair tables and rebuild the time series from ``history``, starting at ``since``."""
        stored_days = txn.base.parts.get("closes", {})
        days = [
            day for day in stored_days if since == date.min or day >= since.isoformat()
        ]
        points = views.select_price_points(history)
        with_prior_close = points.unionByName(
            views.get_latest_points(txn.stored("closes", stored_days.keys() - days))
        )
        pair_datasets = {
            "current_prices": views.current_prices(current),
            "change_cards": views.change_cards(changes),
            "volume_comparison": views.rank_by_volume(current),
            "freshness": views.freshness(current, clock),
        }
        daily_builders = {
            "price_history": lambda: points,
            "change_series": lambda: views.change_series(with_prior_close).where(
                history_partition_date() >= since.isoformat()
            ),
            "closes": lambda: views.get_latest_points(points, history_partition_date()),
        }

        def write_partitions(name: str) -> None:
            txn.replace_days(
                name, days, daily_builders[name](), history_partition_date()
            )

        writes = [partial(write_partitions, name) for name in daily_builders]
        run_concurrently(
            self.spark,
            *writes,
            *(partial(txn.replace, *dataset) for dataset in pair_datasets.items()),
        )
        txn.commit()

    def overview(self) -> DataFrame:
        """Summarize the stored datasets in one row per pair."""
        read = partial(self.read, version=self.version())
        quotes = read("current_prices").join(read("volume_comparison"), "pair")
        change_stats = (
            read("change_series")
            .groupBy("pair")
            .agg(
                count("*").alias("n_points"),
                F.max(F.abs("pct_change")).alias("peak_change"),
            )
            .join(read("change_cards"), "pair", "left")
        )
        return (
            quotes.join(read("freshness"), "pair")
            .join(change_stats, "pair", "full")
            .select(
                "pair",
                "price",
                "volume_24h",
                "minutes_since_update",
                coalesce("n_points", lit(0)).alias("n_points"),
                "pct_change",
                "peak_change",
            )
        )


def _first_changed_day(
    gold: Gold, dashboard_counters: dict[str, int], new_version: Version
) -> date:
    """Return the earliest day that may have changed since the last refresh. A repair can affect any day."""
    if not dashboard_counters.get(_GOLD_VERSION) or dashboard_counters[
        _GOLD_IDENTITY
    ] != new_version.counters.get(IDENTITY):
        return date.min
    old_version = gold.version(dashboard_counters[_GOLD_VERSION])
    if old_version.counters.get(HISTORY_REWRITES) != new_version.counters.get(
        HISTORY_REWRITES
    ):
        return date.min
    return (
        gold.history_added(old_version, new_version)
        .agg(F.min(history_partition_date()))
        .first()[0]
        or date.max
    )
