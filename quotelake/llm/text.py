"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from quotelake.functions.columns import ColumnOrName, column, complex_literal

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(column(text), lit(""))


def words(text: ColumnOrName = "text") -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        null_to_empty().alias("text"),
        *extra_cols,
    )


def digest(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of a string or binary value for use as a join key."""
    return unhex(substring(sha2(column(value), 256), 1, 32))


def assign_fold(doc_id: ColumnOrName = "doc_id", n_folds: int = 5) -> Column:
    """Assign each document a deterministic fold for holdout splits. A null ID yields null."""
    return crc32(column(doc_id).cast("string")) % n_folds


def indices(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it does not start a Python worker."""
    field_names = StructType.fromDDL(schema).names
    records = complex_literal(
        [dict(zip(field_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))
