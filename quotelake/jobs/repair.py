"""Repair jobs for the Gold history. Readers see the previous version until a repair commits."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.functions.columns import TIME_ORDER
from quotelake.jobs.load import extend_history, rebuild_changes
from quotelake.operators import gold as rules
from quotelake.runtime import materialize
from quotelake.sources.gold import (
    COMPACTED_THROUGH,
    HISTORY_REWRITES,
    Gold,
    history_partition_date,
)
from quotelake.sources.tables import Transaction, partition_by_day

ROWS_PER_FILE = 4_000_000


def backfill(quotes: DataFrame, gold: Gold, batch: str, loaded_at: datetime) -> None:
    """Backfill history gaps from Silver quotes without modifying existing rows or current quotes.

    A quote is inserted if its pair has a later row but none with the same timestamp. This makes
    the backfill idempotent, even across different batch names.
    """

    def write(txn: Transaction) -> None:
        late_records = materialize(
            rules.find_late_records(
                rules.to_gold_records(quotes), txn.stored("changes")
            )
        )
        first_day = (
            late_records.agg(F.min(history_partition_date())).first()[0] or date.max
        )
        missing_records = materialize(
            rules.exclude_existing_records(
                late_records, gold.history(txn.base, first_day)
            )
        )
        extend_history(txn, missing_records, loaded_at)

    gold.apply(batch, write)


def deduplicate_history(gold: Gold, batch: str) -> None:
    """Rewrite the history with one row per observation and rebuild the change table.

    Duplicates make a pair's latest change appear to be zero. The first loaded row keeps its id
    and records the number of rows it represents in ``n_copies``.
    """

    def write(txn: Transaction) -> None:
        deduplicated = partition_by_day(
            rules.without_copies(txn.stored("history")), history_partition_date()
        )
        rebuild_changes(
            txn, txn.replace("history", deduplicated, day=history_partition_date())
        )
        txn.counters[HISTORY_REWRITES] = txn.counters.get(HISTORY_REWRITES, 0) + 1
        txn.counters[COMPACTED_THROUGH] = txn.number

    gold.apply(batch, write)


def compact_history(gold: Gold, batch: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact the parts loaded since the last compaction into one, sorted by day, pair and time.

    Every load adds a part, so run this roughly daily. The sort order lets a filter on pair skip
    nearly all files. Each file holds about ``rows_per_file`` rows, or fewer if its day is smaller.
    ``Gold.obsolete_folders`` lists the replaced parts once no reader needs them.
    """

    def write(txn: Transaction) -> None:
        uncompacted_batches = txn.base.batches[txn.counters.get(COMPACTED_THROUGH, 0) :]
        sort_columns = ("day", "pair", *TIME_ORDER)
        df = txn.stored("history", uncompacted_batches).withColumn(
            "day", history_partition_date()
        )
        df = df.repartitionByRange(
            max(math.ceil(df.count() / rows_per_file), 1), *sort_columns
        )
        txn.replace(
            "history",
            df.sortWithinPartitions(*sort_columns),
            uncompacted_batches,
            col("day"),
        )
        txn.counters[COMPACTED_THROUGH] = txn.number

    gold.apply(batch, write)
