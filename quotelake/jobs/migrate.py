"""Migrate a lake that stores one file per observation in ``{pair}/YYYY/MM/DD/`` directories.

A large tree can be migrated in several calls. Each resumes from the previous call's last sequence number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from quotelake.jobs.load import load_quotes
from quotelake.jobs.run import Lake
from quotelake.jobs.transform import NOT_FIRST_ROW, normalize
from quotelake.operators.gold import Feed
from quotelake.runtime import materialize
from quotelake.sources.object_tree import (
    QUOTE_COLUMNS,
    read_bronze_tree,
    read_silver_tree,
)
from quotelake.sources.tables import Transaction

# Per-layer counter holding the last sequence number assigned by a migration.
LAST_MIGRATED = "last_migrated"

_MIGRATION_FEED = Feed("migration")


def migrate_bronze(lake: Lake, tree: str, batch: str, loaded_at: datetime) -> None:
    """Copy a directory tree of JSON objects into Bronze, and derive Silver and Gold from them."""
    bronze, silver = lake.bronze, lake.silver

    def write(txn: Transaction) -> None:
        bronze.write(txn, _read_with_load_seq(read_bronze_tree, tree, lake, txn))

    bronze.apply(batch, write)
    silver.apply(batch, lambda txn: normalize(silver, txn, bronze.handover(batch).rows))
    load_quotes(
        silver.handover(batch).rows, lake.gold, batch, loaded_at, feed=_MIGRATION_FEED
    )


def migrate_silver(lake: Lake, tree: str, batch: str, loaded_at: datetime) -> None:
    """Copy a directory tree of single-quote Parquet files into Silver, and load them into Gold.

    Only the first row of each file is loaded. Any additional rows are quarantined as JSON.
    """
    silver = lake.silver
    is_first = col("row_index") == 0

    def write(txn: Transaction) -> None:
        df = _read_with_load_seq(read_silver_tree, tree, lake, txn)
        silver.write(txn, df.where(is_first).drop("row_index"))
        quarantine_columns = {
            "object_id": col("load_seq"),
            "payload": to_json(struct(*QUOTE_COLUMNS)),
            "reason": lit(NOT_FIRST_ROW),
            "bad_key": lit(None),
        }
        txn.append("quarantine", df.where(~is_first).withColumns(quarantine_columns))

    silver.apply(batch, write)
    load_quotes(
        silver.handover(batch).rows, lake.gold, batch, loaded_at, feed=_MIGRATION_FEED
    )


def _read_with_load_seq(
    read_tree, tree: str, lake: Lake, txn: Transaction
) -> DataFrame:
    last_seq = max(
        layer.version().counters.get(LAST_MIGRATED, 0)
        for layer in (lake.bronze, lake.silver)
    )
    df = materialize(
        read_tree(txn.tables.spark, tree, txn.tables.path_prefix, last_seq + 1)
    )
    txn.counters[LAST_MIGRATED] = last_seq + df.count()
    return df
