"""Pipeline monitoring queries: stage manifests, failures, polling gaps and latency."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.run import FailedPollError, Lake, Retries, run_stages
from quotelake.operators import manifests, monitoring
from quotelake.operators.manifests import EmptyManifestError
from quotelake.plans.defaults import ENDPOINT, LOAD_CLOCK
from quotelake.runtime import new_folder
from quotelake.sources.inputs import (
    is_lake_without_table,
    read_current,
    read_history,
    read_requests,
    read_table,
)
from quotelake.sources.ticker import ReplayTransport


def lake_health_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Report failed and missed runs, coverage and freshness per tracked pair, using only data in the lake.

    If ``tables`` is a lake, it is not modified. Otherwise its recorded responses are first replayed into a new lake.
    """
    if is_lake_without_table(spark, tables, "ticker_responses"):
        lake = Lake.at(spark, tables)
    else:
        lake = Lake.at(spark, output or new_folder(spark, "lake"))
        pairs = read_table(spark, tables, "tracked_pairs")
        transport = ReplayTransport(read_table(spark, tables, "ticker_responses"))
        with suppress(
            EmptyManifestError, FailedPollError
        ):  # Report empty or failed runs instead of raising.
            run_stages(
                lake, pairs, ENDPOINT, clock, transport, retries=Retries(times=0)
            )
    bronze = lake.bronze
    ingested = bronze.read("answered")
    return monitoring.compute_pair_health(
        bronze.read("tracked"), bronze.requests(), ingested, lake.gold.history(), clock
    )


def empty_handover_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count stored rows and manifest entries per stage and run, flagging empty manifests that block the next stage."""
    entries = read_table(spark, tables, "stage_manifests")
    return manifests.build_manifest_report(entries, **_read_stage_tables(spark, tables))


def missing_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find tracked pairs that a stage must skip because the run's manifest lists no file for them."""
    entries = read_table(spark, tables, "stage_manifests")
    return manifests.missing_pairs(entries, read_table(spark, tables, "tracked_pairs"))


def manifest_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Find dangling manifest entries and orphaned files that no manifest lists."""
    entries = read_table(spark, tables, "stage_manifests")
    return manifests.reconcile_manifests(entries, **_read_stage_tables(spark, tables))


def stale_pair_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Find tracked pairs whose Gold quote is stale or missing, with their upstream row counts."""
    return monitoring.find_stale_pairs(
        read_table(spark, tables, "tracked_pairs"),
        read_current(spark, tables),
        read_table(spark, tables, "silver_quotes"),
        read_table(spark, tables, "bronze_objects"),
        read_requests(spark, tables),
    )


def failed_run_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs in which a pair could not be fetched even after retries."""
    return monitoring.failed_runs(read_requests(spark, tables))


def polling_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find time ranges in which a pair's 15-minute polls are missing from the history."""
    return monitoring.polling_gaps(read_history(spark, tables))


def daily_slot_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of scheduled polls present in the history per tracked pair and day."""
    pairs = read_table(spark, tables, "tracked_pairs")
    return monitoring.compute_slot_coverage(read_history(spark, tables), pairs)


def load_latency_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact daily percentiles of the latency between polling a quote and loading it."""
    return monitoring.compute_load_latency(read_history(spark, tables))


def _read_stage_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {
        "bronze": read_table(spark, tables, "bronze_objects"),
        "silver": read_table(spark, tables, "silver_quotes"),
    }
