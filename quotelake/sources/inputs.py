"""Read the input tables for the built-in queries from a Parquet directory or from lake layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.operators.gold import compute_latest_changes
from quotelake.operators.manifests import build_stored_entries
from quotelake.runtime import ensure_min_partitions
from quotelake.sources.files import Folder
from quotelake.sources.gold import Gold
from quotelake.sources.lake import Bronze, Silver

INPUT_SCHEMAS = {
    "tracked_pairs": schemas.TRACKED_PAIRS,
    "ticker_responses": schemas.TICKER_RESPONSES,
    "bronze_objects": schemas.BRONZE_OBJECTS,
    "silver_quotes": schemas.SILVER_QUOTES,
    "stage_manifests": schemas.STAGE_MANIFESTS,
    "quote_history": schemas.QUOTE_HISTORY,
    "current_quotes": schemas.CURRENT_QUOTES,
}

# Maps each table name to a function that reads it from the Bronze, Silver and Gold layers.
_LAKE_READERS = {
    "tracked_pairs": lambda bronze, silver, gold: bronze.read("tracked"),
    "bronze_objects": lambda bronze, silver, gold: bronze.rows(),
    "silver_quotes": lambda bronze, silver, gold: silver.rows(),
    "stage_manifests": lambda bronze, silver, gold: build_stored_entries(
        bronze=bronze.rows(), silver=silver.rows()
    ),
    "quote_history": lambda bronze, silver, gold: gold.history(),
    "current_quotes": lambda bronze, silver, gold: gold.current(),
}
_LAYERS = {"bronze": Bronze, "silver": Silver, "gold": Gold}


def table_path(input_dir: str, table_name: str) -> str:
    return f"{input_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, falling back to the lake layers if it does not exist."""
    if table_name in _LAKE_READERS and is_lake_without_table(
        spark, input_dir, table_name
    ):
        return _LAKE_READERS[table_name](
            *(
                layer_cls(spark, f"{input_dir}/{subdir}")
                for subdir, layer_cls in _LAYERS.items()
            )
        )
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )


def read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the recorded responses without their bodies or, for a lake, the Bronze request log."""
    if is_lake_without_table(spark, input_dir, "ticker_responses"):
        return Bronze(spark, f"{input_dir}/bronze").requests()
    return read_table(spark, input_dir, "ticker_responses").drop("body")


def read_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest two prices per pair, precomputed in a lake or else derived from the history."""
    if is_lake_without_table(spark, input_dir, "quote_history"):
        changes = Gold(spark, f"{input_dir}/gold").changes()
    else:
        changes = compute_latest_changes(read_history(spark, input_dir))
    return changes.select("pair", "current_price", "previous_price")


def read_stage_entries(spark: SparkSession, input_dir: str, stage: str) -> DataFrame:
    """Read the manifest entries produced by the given stage."""
    manifests = read_table(spark, input_dir, "stage_manifests")
    return manifests.where(manifests["stage"] == stage)


def read_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "quote_history")


def read_current(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "current_quotes")


def read_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the Bronze objects with enough partitions to parse their JSON in parallel."""
    return ensure_min_partitions(read_table(spark, input_dir, "bronze_objects"))


def is_lake_without_table(spark: SparkSession, input_dir: str, table_name: str) -> bool:
    """Return whether the directory contains a lake layer but no ``<table_name>.parquet``."""
    folder = Folder(spark, input_dir)
    return not folder.has(f"{table_name}.parquet") and any(map(folder.has, _LAYERS))
