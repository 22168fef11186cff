"""Readers for a lake with one file per observation, in ``{pair}/YYYY/MM/DD/`` directories."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    posexplode,
    regexp_replace,
    replace,
    substring_index,
    timestamp_seconds,
)

from quotelake.functions.clock import SLOT, parse_iso, period_index
from quotelake.functions.naming import PATH_PREFIX
from quotelake.operators.series import with_position
from quotelake.operators.silver import NUMERIC_COLUMNS
from quotelake.runtime import materialize, register_pickle_by_value
from quotelake.sources.lake import decode_uri

register_pickle_by_value(__name__)

QUOTE_COLUMNS = {
    "pair": "string",
    "price": "double",
    "bid": "double",
    "ask": "double",
    "volume_24h": "double",
    "trade_id": "bigint",
    "exchange_time": "string",
    "extracted_at": "string",
}
_FILENAME_TIMESTAMP_PATTERN = r"(?s).*_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\.\w+\z"


def read_bronze_tree(
    spark: SparkSession, root: str, prefix: str = PATH_PREFIX, first_id: int = 1
) -> DataFrame:
    """Read the JSON files under ``root`` as Bronze objects, preserving their raw text.

    Spark lists all files before reading them, so split a very large tree across several calls
    by passing a glob such as ``root/*/2025/12`` as ``root``.
    """
    files_df = _recursive_reader(spark, "*.json").text(root, wholetext=True)
    payloads_df = files_df.select(_normalize_uri(), col("value").alias("payload"))
    # The scan skips zero-byte files, so recover them from the file listing.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    joined_df = listing_df.select(_normalize_uri("uri")).join(
        payloads_df, "location", "full"
    )
    objects = _with_lineage(joined_df.fillna("", "payload"), prefix)
    return _assign_file_ids(objects, "object_id", first_id).select(
        "object_id",
        "run_id",
        col("folder_pair").alias("pair"),
        "object_path",
        "payload",
    )


def read_silver_tree(
    spark: SparkSession, root: str, prefix: str = PATH_PREFIX, first_id: int = 1
) -> DataFrame:
    """Read the Parquet files under ``root`` as Silver quotes, with a per-file ``row_index``.

    Each file's schema was inferred from a single row, so a missing timestamp has the null type and
    a trade id may be a string. No single schema fits all files, so each is decoded separately on
    the executors. Unparseable numeric values become NaN, which the load stage quarantines.
    """
    exploded_rows = posexplode(
        pandas_udf(_decode_file_rows, "array<array<string>>")("content")
    )
    decoded_df = (
        _recursive_reader(spark, "*.parquet")
        .load(root, "binaryFile")
        .select(_normalize_uri(), exploded_rows.alias("row_index", "texts"))
    )
    typed_cols = {
        name: col("texts")[index].try_cast(data_type)
        for index, (name, data_type) in enumerate(QUOTE_COLUMNS.items())
    }
    quotes = (
        _with_lineage(decoded_df.withColumns(typed_cols).drop("texts"), prefix)
        .withColumn("pair", coalesce("pair", "folder_pair"))
        .withColumns({name: coalesce(name, lit(math.nan)) for name in NUMERIC_COLUMNS})
    )
    numbered_df = _assign_file_ids(quotes, "load_seq", first_id, "row_index")
    return numbered_df.select(
        "load_seq", "run_id", "object_path", *typed_cols, "row_index"
    )


def _decode_file_rows(contents: pd.Series) -> pd.Series:
    """Decode Parquet files into rows of strings. A file with no rows yields a null row so it is not lost."""

    def decode_parquet(content: bytes) -> list[list[str | None]]:
        rows = pq.ParquetFile(pa.BufferReader(content)).read().to_pylist() or [{}]
        return [
            [
                None if value is None else str(value)
                for value in map(row.get, QUOTE_COLUMNS)
            ]
            for row in rows
        ]

    return contents.map(decode_parquet)


def _recursive_reader(spark: SparkSession, glob_pattern: str):
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)


def _normalize_uri(uri_col: str = "_metadata.file_path") -> Column:
    """Normalize a file URI so that paths from a scan and from a file listing match."""
    return replace(decode_uri(col(uri_col)), lit(":///"), lit(":/")).alias("location")


def _with_lineage(df: DataFrame, prefix: str) -> DataFrame:
    """Derive the pair, object path, poll time and run id from each file's location.

    File names without a timestamp default to the Unix epoch, so they sort first.
    """
    relative_path = substring_index("location", "/", -5)
    filename_ts = parse_iso(
        regexp_replace(relative_path, _FILENAME_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6")
    )
    polled_at = coalesce(filename_ts, timestamp_seconds(lit(0)))
    return df.withColumns(
        {
            "folder_pair": substring_index(relative_path, "/", 1),
            "object_path": concat(lit(f"{prefix}/"), relative_path),
            "polled_at": polled_at,
            "run_id": period_index(polled_at, SLOT),
        }
    )


def _assign_file_ids(
    df: DataFrame, id_col: str, first_id: int, *tiebreak_cols: str
) -> DataFrame:
    """Assign sequential ids in poll order, materializing the input first so each file is read once."""
    numbered_df = with_position(
        materialize(df), ["polled_at", "location", *tiebreak_cols]
    )
    return numbered_df.withColumn(id_col, col("position") + (first_id - 1))
