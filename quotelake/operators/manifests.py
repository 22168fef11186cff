"""Manifests: the lists of files that one stage passes to the next."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nvl2,
    pmod,
    sequence,
    when,
    zeroifnull,
)

ENTRY = ["run_id", "pair", "object_path"]
# Minimum number of hash buckets for joining runs to pairs, so no task holds the entire pair list.
PAIR_SHARES = 256
# Approximate maximum number of manifest entries and expected combinations per task.
ROWS_PER_TASK = 1_000_000


class EmptyManifestError(ValueError):
    """Raised when a stage receives an empty manifest."""


def require_entries(entries: DataFrame) -> None:
    if entries.isEmpty():
        raise EmptyManifestError("the stage before handed over nothing")


def filter_by_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return rows whose pair exactly matches one in ``pairs``. Duplicates in ``pairs`` have no effect."""
    return df.join(pairs, "pair", "left_semi").select(*df.columns)


def filter_entries_with_path(entries: DataFrame) -> DataFrame:
    return entries.where(col("object_path") != "")


def filter_by_manifest(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return rows that match a manifest entry on run, pair and path."""
    return df.join(filter_entries_with_path(entries), ENTRY, "left_semi").select(
        *df.columns
    )


def pairs_without_file(
    entries: DataFrame, expected: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return distinct rows of ``expected`` that have no file, with reason 'no_entry' or 'empty_path'.

    If ``n_partitions`` is set, rows are repartitioned before aggregation, so per-task memory depends
    neither on the input split size nor on the session's number of shuffle partitions.
    """
    key_cols = expected.columns
    listed = entries.select(*key_cols, (col("object_path") != "").alias("has_file"))
    combined = expected.withColumn("expected", lit(True)).unionByName(
        listed, allowMissingColumns=True
    )
    if n_partitions:
        combined = combined.repartition(n_partitions, *key_cols)
    return (
        combined.groupBy(*key_cols)
        .agg(F.max("expected").alias("expected"), F.max("has_file").alias("has_file"))
        .where(col("expected") & ~col("has_file").eqNullSafe(True))
        .select(
            *key_cols,
            nvl2("has_file", lit("empty_path"), lit("no_entry")).alias("reason"),
        )
    )


def missing_pairs(manifests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the tracked pairs that have no file in the manifest, per stage and run.

    Each expected combination either has an entry or appears in the output, so the cost is linear in
    the size of the manifests plus the output. Runs and pairs are both small, so Spark would cross join
    them in a single task. They are counted first to scale the partition count with their product.
    """
    runs = manifests.groupBy("stage", "run_id").count()
    n_runs, n_entries = runs.agg(count("*"), zeroifnull(F.sum("count"))).first()
    n_rows = n_runs * pairs.count() + n_entries
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    n_buckets = max(PAIR_SHARES, n_partitions)
    salted_runs = runs.select(
        "stage", "run_id", explode(sequence(lit(0), lit(n_buckets - 1))).alias("share")
    )
    salted_pairs = pairs.select(
        "pair", pmod(F.hash("pair"), lit(n_buckets)).alias("share")
    )
    # Repartition both sides, since Spark may broadcast either one.
    expected = salted_runs.repartition(n_partitions, "share").join(
        salted_pairs.repartition(n_partitions, "share"), "share"
    )
    return pairs_without_file(manifests, expected.drop("share"), n_partitions)


def build_stored_entries(**tables: DataFrame) -> DataFrame:
    """Return the stored rows of each named stage, projected to the manifest schema."""
    stage_entries = [
        df.select(lit(stage).alias("stage"), *ENTRY) for stage, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, stage_entries)


def build_manifest_report(manifests: DataFrame, **tables: DataFrame) -> DataFrame:
    """Count stored rows and manifest entries per stage and run; set ``must_stop`` if there are no entries."""
    key_cols = ["stage", "run_id"]
    stored_counts = (
        build_stored_entries(**tables)
        .groupBy(*key_cols)
        .agg(count("*").alias("n_stored"))
    )
    manifest_counts = (
        manifests.where(col("stage").isin(*tables))
        .groupBy(*key_cols, "pair")
        .agg(
            count_distinct("object_path").alias("n_paths"),
            F.max(col("object_path") != "").alias("has_file"),
        )
        .groupBy(*key_cols)
        .agg(F.sum("n_paths").alias("n_entries"), count_if("has_file").alias("n_pairs"))
    )
    report = stored_counts.join(manifest_counts, key_cols, "full").fillna(
        0, ["n_stored", "n_entries", "n_pairs"]
    )
    return report.withColumn("must_stop", col("n_entries") == 0)


def reconcile_manifests(manifests: DataFrame, **tables: DataFrame) -> DataFrame:
    """Find manifest entries with no stored file ('dangling') and stored files with no entry ('unlisted')."""
    listed = manifests.where(col("stage").isin(*tables)).withColumn("listed", lit(True))
    stored = build_stored_entries(**tables).withColumn("listed", lit(False))
    finding = when(col("n_listed") == 0, "unlisted").when(
        col("n_listed") == col("n_rows"), "dangling"
    )
    return (
        filter_entries_with_path(listed.unionByName(stored))
        .groupBy("stage", *ENTRY)
        .agg(count_if("listed").alias("n_listed"), count("*").alias("n_rows"))
        .select("stage", *ENTRY, finding.alias("finding"), "n_rows")
        .where(col("finding").isNotNull())
    )
