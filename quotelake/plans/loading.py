"""Gold load and table maintenance queries."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from quotelake.jobs import load as steps
from quotelake.jobs import repair
from quotelake.jobs.hourly import HourlyPrices
from quotelake.jobs.publish import publish
from quotelake.jobs.run import (
    FailedPollError,
    Lake,
    Retries,
    account_for_pairs,
    run_stages,
)
from quotelake.operators import gold as rules
from quotelake.operators.manifests import (
    EmptyManifestError,
    filter_by_manifest,
    require_entries,
)
from quotelake.plans.defaults import ENDPOINT, LOAD_CLOCK
from quotelake.runtime import materialize, new_folder
from quotelake.sources.database import Database, session_database
from quotelake.sources.gold import Gold
from quotelake.sources.inputs import read_table, read_stage_entries, table_path
from quotelake.sources.lake import StageOutput
from quotelake.sources.ticker import ReplayTransport
from quotelake.streaming.replay import consecutive_batches

BATCH = "backlog"


def ticker_to_gold(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Run all three stages on the recorded responses and summarize the results per tracked pair."""
    lake = Lake.at(spark, output or new_folder(spark, "lake"))
    pairs = read_table(spark, tables, "tracked_pairs")
    transport = ReplayTransport(read_table(spark, tables, "ticker_responses"))
    run_stages(
        lake, pairs, ENDPOINT, clock, transport, retries=Retries(pause_seconds=0)
    )
    return account_for_pairs(lake, pairs)


def ticker_to_database(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Run three batches end to end into the SQL database, injecting a failure into the first publish.

    Returns the published row for each pair. ``spark.quotelake.databaseUrl`` sets the target database.
    """
    lake = Lake.at(spark, output or new_folder(spark, "lake"))
    pairs = read_table(spark, tables, "tracked_pairs")
    batches = consecutive_batches(
        read_table(spark, tables, "ticker_responses"), "response_id"
    )
    with session_database(spark) as database:
        database.create_missing_tables()
        flaky_db = _FailOnceDatabase(
            spark, database.url, database.properties, database.connections
        )
        for index, batch in enumerate(batches):
            start, transport = clock + index * timedelta(minutes=15), ReplayTransport(
                batch
            )
            with suppress(
                EmptyManifestError, FailedPollError
            ):  # A run without quotes must not block later runs.
                run_stages(
                    lake,
                    pairs,
                    ENDPOINT,
                    start,
                    transport,
                    retries=Retries(pause_seconds=0),
                    database=flaky_db,
                )
        columns = (
            "pair",
            "price",
            "bid",
            "ask",
            "volume_24h",
            "history_rows",
            "pct_change",
        )
        return materialize(_read_published_quotes(database).select(*columns))


def silver_to_gold(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Load the Silver manifest's quotes for tracked pairs and summarize each pair across the three Gold tables."""
    entries = read_stage_entries(spark, tables, "silver")
    require_entries(entries)
    silver_output = StageOutput(
        entries, filter_by_manifest(_read_quotes(spark, tables), entries)
    )
    gold = _seed_gold(spark, tables, output, history=True, current=True)
    steps.load(
        silver_output, read_table(spark, tables, "tracked_pairs"), gold, BATCH, clock
    )
    return gold.overview()


def replay_safe_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Exercise idempotent recovery: load Silver in batches, interrupting one and replaying a completed one.

    The per-pair totals must match those of a single uninterrupted load.
    """
    gold = _seed_gold(spark, tables, output, history=True, current=True)
    first, second, third = consecutive_batches(
        _read_quotes(spark, tables), "load_seq", 3
    )
    steps.load_quotes(first, gold, "first", clock)
    # Simulate a job that crashes after writing its history rows.
    steps.append_history(gold.begin("second"), rules.to_gold_records(second), clock)
    for batch_id, batch in [("second", second), ("third", third), ("first", first)]:
        steps.load_quotes(batch, gold, batch_id, clock)
    return gold.totals().select(
        "pair", "history_rows", "price_sum", "newest_at", "price"
    )


def strict_run_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Load Silver in strict mode, where one invalid row fails its whole run, and report each run's outcome."""
    gold = _seed_gold(spark, tables, output)
    steps.load_quotes(_read_quotes(spark, tables), gold, BATCH, clock, strict=True)
    loaded_counts = (
        gold.read("history").groupBy("run_id").agg(count("*").alias("n_loaded"))
    )
    return (
        gold.read("runs")
        .drop("first_error")
        .join(loaded_counts, "run_id", "left")
        .fillna(0, "n_loaded")
    )


def gold_database_publish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Load Silver, publish Gold to a SQL database, and return the published row for each pair.

    ``spark.quotelake.databaseUrl`` sets the target database. If unset, a local session uses an
    embedded database. Publishing fails if another Gold layer has already published to the database.
    """
    with session_database(spark) as database:
        gold = _seed_gold(spark, tables, output, current=True)
        publish(gold, database)
        steps.load_quotes(_read_quotes(spark, tables), gold, BATCH, clock)
        publish(gold, database)
        has_change = isnotnull("computed_at").alias("has_change")
        columns = (
            "pair",
            "price",
            "volume_24h",
            "updated_at",
            "history_rows",
            has_change,
            "pct_change",
        )
        return materialize(_read_published_quotes(database).select(*columns))


def current_quote_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Upsert Silver into the current quotes table, keeping the last loaded row for each pair."""
    gold = _seed_gold(spark, tables, output, current=True)
    gold.apply(
        BATCH,
        lambda update: steps.upsert_current(
            update, _read_gold_records(spark, tables), clock
        ),
    )
    return gold.read("current").drop("load_seq", "feed")


def history_append(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Append Silver to the history table and return the new rows with their IDs."""
    gold = _seed_gold_and_append_history(spark, tables, output, clock)
    return gold.read("history", parts=[BATCH]).select(
        "load_seq", *gold.history().columns
    )


def price_change_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Seed the latest price changes from the history, then recompute them only for pairs present in Silver."""
    return _seed_gold_and_append_history(spark, tables, output, clock).changes()


def history_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Backfill gaps in the history table from Silver and return the inserted rows."""
    gold = _seed_gold(spark, tables, output, history=True)
    repair.backfill(_read_quotes(spark, tables), gold, BATCH, clock)
    backfilled = gold.read("history", parts=[BATCH])
    return backfilled.select("pair", "extracted_at", "load_seq", "price", "volume_24h")


def history_dedup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rewrite the history table to remove duplicates left by retried loads."""
    gold = _seed_gold(spark, tables, output, history=True)
    repair.deduplicate_history(gold, "without-copies")
    return gold.read("history").drop("load_seq", "run_id")


def hourly_price_stats(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the table of hourly average, minimum and maximum prices per pair."""
    return (
        _build_hourly_table(spark, tables, output)
        .stats()
        .drop("last_price", "merge_action")
    )


def hourly_table_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge Silver into the hourly history aggregates, updating hours affected by late-arriving quotes."""
    table = _build_hourly_table(spark, tables, output)
    last_id = read_table(spark, tables, "quote_history").agg(F.max("id")).first()[0]
    table.merge(
        rules.with_history_ids(_read_gold_records(spark, tables), last_id)[0], BATCH
    )
    return table.stats().drop("last_price")


def gold_record(
    spark: SparkSession, tables: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Cast valid Silver quotes to the Gold schema and add the load timestamp."""
    return _read_gold_records(spark, tables).withColumn("updated_at", lit(clock))


def last_quote_per_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's last valid Silver quote in load order, which would become its current quote."""
    return rules.get_last_loaded_per_pair(_read_gold_records(spark, tables))


def history_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the history ID that a load would assign to each valid Silver quote."""
    last_id = read_table(spark, tables, "quote_history").agg(F.max("id")).first()[0]
    return rules.with_history_ids(_read_gold_records(spark, tables), last_id)[0].select(
        "load_seq", "pair", "id"
    )


class _FailOnceDatabase(Database):
    """A database whose first publish is rolled back just before it would commit."""

    has_failed = False

    def apply(self, statements: Iterable[str]) -> None:
        invalid_statements = [] if self.has_failed else ["DELIBERATELY NOT SQL"]
        self.has_failed = True
        super().apply([*statements, *invalid_statements])


def _read_published_quotes(database: Database) -> DataFrame:
    """Read the current quotes from the database, joined with their history row counts and price changes."""
    history_counts = (
        database.read("quote_history")
        .groupBy("pair")
        .agg(count("*").alias("history_rows"))
    )
    quotes = (
        database.read("current_quotes")
        .join(history_counts, "pair", "left")
        .fillna(0, "history_rows")
    )
    return quotes.join(database.read("price_changes"), "pair", "left")


def _read_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_quotes")


def _read_gold_records(spark: SparkSession, tables: str) -> DataFrame:
    return rules.to_gold_records(_read_quotes(spark, tables))


def _seed_gold(
    spark: SparkSession,
    tables: str,
    output: str | None,
    history: bool = False,
    current: bool = False,
) -> Gold:
    """Create a Gold layer seeded from the selected source tables."""
    gold = Gold(spark, output or new_folder(spark, "gold"))
    if history or current:
        steps.adopt_tables(
            gold,
            table_path(tables, "quote_history") if history else None,
            table_path(tables, "current_quotes") if current else None,
        )
    return gold


def _seed_gold_and_append_history(
    spark: SparkSession, tables: str, output: str | None, clock: datetime
) -> Gold:
    gold = _seed_gold(spark, tables, output, history=True)
    gold.apply(
        BATCH,
        lambda update: steps.extend_history(
            update, _read_gold_records(spark, tables), clock
        ),
    )
    return gold


def _build_hourly_table(
    spark: SparkSession, tables: str, output: str | None
) -> HourlyPrices:
    table = HourlyPrices(spark, output or new_folder(spark, "hourly"))
    table.merge(read_table(spark, tables, "quote_history"), "history")
    return table
