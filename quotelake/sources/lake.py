"""The Bronze and Silver layers: files partitioned by UTC date and pair bucket, indexed by a manifest.

Each batch is written to ``quote_date=.../pair_group=...`` partitions, sorted by pair. A pair always
hashes to the same bucket. Pairs are bucketed because partitioning by pair would leave nearly every
partition with one row per batch. The manifest lists the files for each pair and date, so readers
can skip the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    pmod,
    replace,
    url_decode,
    xxhash64,
)

from quotelake import schemas
from quotelake.functions.naming import PATH_PREFIX, extract_path_date
from quotelake.sources.tables import TableSet, Transaction, empty_table

PAIR_BUCKETS = 8
MANIFEST_SCHEMA = "pair string, quote_date date, object_path string, n_rows bigint"
SKIPPED_PAIRS_SCHEMA = "pair string, reason string"


@dataclass(frozen=True)
class StageOutput:
    """The output of a stage: manifest entries (pair, object_path) and the rows they reference."""

    entries: DataFrame
    rows: DataFrame


class Layer(TableSet):
    """Base class for a lake layer: data files plus ``manifest``, ``quarantine`` and ``skipped`` tables."""

    file_format: str
    row_schema: str
    quarantine_schema: str
    more_tables: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pair_groups: int = PAIR_BUCKETS,
        path_prefix: str = PATH_PREFIX,
    ):
        table_schemas = {
            "manifest": MANIFEST_SCHEMA,
            "quarantine": self.quarantine_schema,
            "skipped": SKIPPED_PAIRS_SCHEMA,
        }
        super().__init__(spark, root, table_schemas | self.more_tables)
        self.pair_groups = pair_groups
        self.path_prefix = path_prefix

    def write(self, txn: Transaction, df: DataFrame) -> None:
        """Write a batch's data files, then read them back to build its manifest.

        Rebalancing evens out file sizes: it splits a hot pair's skewed partition across tasks
        and coalesces small partitions.
        """
        output_dir = txn.new_folder("data")
        partition_cols = ("quote_date", "pair_group")
        (
            df.withColumn(
                "quote_date", extract_path_date("object_path", "pair", self.path_prefix)
            )
            .withColumn("pair_group", pmod(xxhash64("pair"), lit(self.pair_groups)))
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, "pair")
            .write.partitionBy(*partition_cols)
            .save(output_dir, self.file_format)
        )
        written_df = self.spark.read.load(
            output_dir,
            self.file_format,
            f"{self.row_schema}, quote_date date, pair_group int",
        )
        grouped = written_df.groupBy(
            "pair", "quote_date", col("_metadata.file_path").alias("uri")
        )
        manifest = grouped.agg(count("*").alias("n_rows"))
        txn.append(
            "manifest", manifest.withColumn("object_path", decode_uri(col("uri")))
        )

    def manifest(self, batch_id: str | None = None) -> DataFrame:
        """Return the manifest for one batch, or for all batches by default."""
        return self.read("manifest", parts=None if batch_id is None else [batch_id])

    def rows(self, manifest: DataFrame | None = None) -> DataFrame:
        """Read the files listed in ``manifest``, which defaults to the layer's full manifest.

        Only file paths are collected to the driver, which needs that list to plan any scan.
        """
        manifest = self.manifest() if manifest is None else manifest
        paths = [
            row.object_path
            for row in manifest.select("object_path").distinct().collect()
        ]
        if not paths:
            return empty_table(self.spark, self.row_schema)
        return self.spark.read.load(
            paths, self.file_format, self.row_schema, mode="FAILFAST"
        )

    def rows_since(self, start_date: date) -> DataFrame:
        """Read undated rows and rows on or after ``start_date`` (UTC), skipping all other files."""
        return self.rows(
            self.manifest().where(
                isnull("quote_date") | (col("quote_date") >= start_date.isoformat())
            )
        )

    def handover(self, batch_id: str) -> StageOutput:
        manifest = self.manifest(batch_id)
        return StageOutput(manifest, self.rows(manifest))

    def store(self, df: DataFrame, batch_id: str) -> None:
        """Write rows that match the layer's schema, unless the batch is already committed."""
        self.apply(batch_id, lambda txn: self.write(txn, df))


class Bronze(Layer):
    """Raw layer in JSON Lines. Each line holds one object as text, preserving even malformed payloads.

    For monitoring, ``answered`` logs successful requests and ``tracked`` the most recently requested pairs.
    Strict extracts also record ``calls``, and extracts with retries record ``polls``.
    """

    file_format = "json"
    row_schema = schemas.BRONZE_OBJECTS
    quarantine_schema = f"{schemas.TICKER_RESPONSES}, url string, reason string"
    more_tables = {
        "answered": schemas.TICKER_REQUESTS,
        "tracked": schemas.TRACKED_PAIRS,
        "calls": (
            "run_id bigint, extracted_at timestamp, outcome string, n_requests bigint, n_errors bigint, "
            "first_error string, first_error_pair string"
        ),
        "polls": (
            "run_id bigint, pair string, due_at timestamp, n_tries int, outcome string, "
            "response_id bigint, last_error string"
        ),
    }

    def requests(self) -> DataFrame:
        """Return all extract requests, successful or failed, without their response bodies."""
        version = self.version()
        successful_df = self.read("answered", version)
        return successful_df.union(
            self.read("quarantine", version).select(*successful_df.columns)
        )


class Silver(Layer):
    file_format = "parquet"
    row_schema = schemas.SILVER_QUOTES
    quarantine_schema = f"{schemas.BRONZE_OBJECTS}, reason string, bad_key string"


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI. Plus signs are preserved because they are literal in paths."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
