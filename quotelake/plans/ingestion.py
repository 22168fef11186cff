"""Ingestion queries: ticker API to Bronze, and Bronze to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from quotelake.functions.clock import parse_iso
from quotelake.functions.naming import bronze_path, silver_path
from quotelake.functions.payload import count_keys, member, parse_object
from quotelake.jobs import archive
from quotelake.jobs.extract import extract
from quotelake.jobs.transform import normalize, replay_quarantine, transform
from quotelake.operators import manifests
from quotelake.operators import silver as normalization
from quotelake.operators.bronze import CALL, to_bronze
from quotelake.plans.defaults import ENDPOINT
from quotelake.runtime import materialize, new_folder
from quotelake.sources.inputs import read_objects, read_table, read_stage_entries
from quotelake.sources.lake import Bronze, StageOutput, Silver
from quotelake.sources.retries import PollRetries
from quotelake.sources.ticker import Endpoint, ReplayTransport, read_ticker


def ticker_source(
    spark: SparkSession, tables: str, endpoint: Endpoint = ENDPOINT
) -> DataFrame:
    """Return each recorded request for a tracked pair with its outcome and, on success, the response body."""
    body = when(col("outcome") == "ok", col("body")).alias("body")
    responses = _replay_ticker(spark, tables, endpoint)
    return responses.select(
        "response_id", "pair", "extracted_at", "url", "outcome", body
    )


def bronze_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Return successful responses as Bronze objects enriched with pair and poll time, without writing them."""
    return to_bronze(_replay_ticker(spark, tables, ENDPOINT))


def lake_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the Bronze and Silver lineage paths for each recorded request."""
    requests = read_table(spark, tables, "ticker_responses").select(
        "response_id", "pair", "extracted_at"
    )
    paths = requests.distinct().withColumn(
        "bronze_path", bronze_path("pair", "extracted_at")
    )
    return paths.withColumn("silver_path", silver_path("bronze_path"))


def extract_to_bronze(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the recorded responses for tracked pairs into Bronze and return the written objects."""
    objects = (
        _run_extract(spark, tables, output)
        .rows()
        .withColumn("members", parse_object("payload"))
    )
    return objects.select(
        col("object_id").alias("response_id"),
        "run_id",
        "pair",
        member("members", "extracted_at").alias("extracted_at"),
        "object_path",
        "payload",
        count_keys("members").alias("n_keys"),
    )


def extract_with_retries(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    retries: PollRetries = PollRetries(),
) -> DataFrame:
    """Retry failed polls (by default twice, five minutes apart) and report which response was written to Bronze."""
    bronze = _run_extract(spark, tables, output, retries=retries)
    extracted_at = parse_iso(member("members", "extracted_at")).alias("extracted_at")
    ingested = (
        bronze.rows()
        .withColumn("members", parse_object("payload"))
        .select("object_id", extracted_at)
    )
    polls = bronze.read("polls").join(
        ingested, col("response_id") == col("object_id"), "left"
    )
    return polls.withColumn("response_id", col("object_id")).drop(
        "last_error", "object_id"
    )


def strict_extract(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract in strict mode, where one failed request fails its whole call, and count output objects per call."""
    bronze = _run_extract(spark, tables, output, strict=True)
    extracted_at = parse_iso(member("members", "extracted_at")).alias("extracted_at")
    objects_by_call = (
        bronze.rows()
        .withColumn("members", parse_object("payload"))
        .groupBy("run_id", extracted_at)
    )
    output_counts = objects_by_call.agg(count("*").alias("n_handed_over"))
    return (
        bronze.read("calls")
        .join(output_counts, CALL, "left")
        .fillna(0, "n_handed_over")
    )


def bronze_json_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the Bronze objects to the lake as JSON files and read them back unchanged."""
    bronze = Bronze(spark, output or new_folder(spark, "bronze"))
    bronze.store(read_table(spark, tables, "bronze_objects"), "imported")
    return bronze.rows()


def silver_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize valid Bronze objects into Silver quotes without writing them."""
    validated = normalization.validate_payloads(read_objects(spark, tables))
    return normalization.get_valid_quotes(validated)


def bronze_to_silver(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Normalize the objects listed in the Bronze manifest for tracked pairs and return the Silver rows."""
    output = output or new_folder(spark, "lake")
    entries = read_stage_entries(spark, tables, "bronze")
    manifests.require_entries(entries)
    objects = manifests.filter_by_manifest(
        bronze_json_scan(spark, tables, f"{output}/bronze"), entries
    )
    silver = Silver(spark, f"{output}/silver")
    transform(
        StageOutput(entries, objects),
        read_table(spark, tables, "tracked_pairs"),
        silver,
        "backlog",
    )
    quotes = silver.rows()
    return quotes.select(
        col("load_seq").alias("object_id"),
        *quotes.drop("load_seq", "run_id", "object_path").columns,
        col("object_path").alias("silver_path"),
    )


def invalid_payloads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine Bronze objects that fail validation, with the rejection reason and raw payload."""
    validated = normalization.validate_payloads(read_objects(spark, tables))
    columns = ("object_id", "run_id", "pair", "reason", "bad_key", "payload")
    return materialize(
        normalization.get_rejected_objects(validated).select(*columns), output
    )


def quarantine_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Normalize Bronze, replay rejected objects without invalid bids, asks and volumes, and report each outcome."""
    silver = Silver(spark, output or new_folder(spark, "silver"))
    silver.apply(
        "backlog", lambda update: normalize(silver, update, read_objects(spark, tables))
    )
    replay_quarantine(silver, "replay")
    numeric_cols = normalization.NUMERIC_COLUMNS
    recovered = silver.handover("replay").rows.select(
        "load_seq", "pair", lit("recovered"), *numeric_cols
    )
    quarantined = silver.read("quarantine").select(
        "object_id", "pair", lit("quarantined").alias("outcome")
    )
    return recovered.toDF(*quarantined.columns, *numeric_cols).unionByName(
        quarantined, allowMissingColumns=True
    )


def silver_parquet_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the Silver quotes to the lake as Parquet files and read them back unchanged."""
    return _import_silver(spark, tables, output).rows()


def batch_manifest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the Silver quotes to the lake and return the manifest of files by pair and date."""
    return _import_silver(spark, tables, output).manifest()


def first_row_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first row of each Silver file and the number of rows a first-row-only loader would skip."""
    return normalization.get_first_row_per_file(
        read_table(spark, tables, "silver_quotes")
    )


def pair_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the Silver quotes to tracked pairs."""
    quotes = read_table(spark, tables, "silver_quotes")
    return manifests.filter_by_pairs(quotes, read_table(spark, tables, "tracked_pairs"))


def manifest_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the files listed for tracked pairs in the manifest of each stage and run."""
    entries = manifests.filter_entries_with_path(
        read_table(spark, tables, "stage_manifests")
    ).distinct()
    return manifests.filter_by_pairs(
        entries, read_table(spark, tables, "tracked_pairs")
    )


def bronze_compaction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compact Bronze into daily archives and summarize the objects by pair and date."""
    objects = read_table(spark, tables, "bronze_objects")
    archived = archive.archive_objects(objects, output or new_folder(spark, "archive"))
    return archive.summarize_archive(objects, archived)


def _replay_ticker(spark: SparkSession, tables: str, endpoint: Endpoint) -> DataFrame:
    transport = ReplayTransport(read_table(spark, tables, "ticker_responses"))
    return read_ticker(read_table(spark, tables, "tracked_pairs"), endpoint, transport)


def _run_extract(
    spark: SparkSession, tables: str, output: str | None, **mode
) -> Bronze:
    bronze = Bronze(spark, output or new_folder(spark, "bronze"))
    transport = ReplayTransport(read_table(spark, tables, "ticker_responses"))
    extract(
        read_table(spark, tables, "tracked_pairs"),
        ENDPOINT,
        transport,
        bronze,
        "recorded",
        **mode,
    )
    return bronze


def _import_silver(spark: SparkSession, tables: str, output: str | None) -> Silver:
    silver = Silver(spark, output or new_folder(spark, "silver"))
    silver.store(read_table(spark, tables, "silver_quotes"), "imported")
    return silver
