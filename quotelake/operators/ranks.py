"""Global row numbers and ranks, computed per range bucket and offset by the row count of preceding buckets."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    desc,
    floor,
    isnotnull,
    percentile_approx,
    row_number,
)

from quotelake.functions.columns import complex_literal, find_floor_index

# Capped because one row per bucket is collected to the driver or broadcast.
MAX_BUCKETS = 10_000

# Amounts below 10^12 fall into fewer than MAX_BUCKETS buckets, each about 1 % wide.
_BUCKETS_PER_LOG_UNIT = 100


def assign_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` ordered by a unique integer column; also return the row count.

    Bucket boundaries are approximate quantiles, which affect only the partitioning, not the result.
    """
    n_buckets = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )
    probabilities = complex_literal(
        [i / n_buckets for i in range(n_buckets)], "array<double>"
    )
    quantiles = df.agg(percentile_approx(key, probabilities, 10 * n_buckets)).first()[0]
    bucketed = df.withColumn("_bucket", find_floor_index(quantiles or [0], col(key)))
    sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = complex_literal(
        [0, *accumulate(sizes.get(i, 0) for i in range(n_buckets))], "array<long>"
    )
    local_rank = row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return bucketed.withColumn("position", offsets[col("_bucket")] + local_rank).drop(
        "_bucket"
    ), sum(sizes.values())


def with_rank(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add a global rank by descending amount, starting at 1. Ties share a rank; null amounts get a null rank."""
    bucket = floor(-asinh(col(amount_col).cast("double")) * _BUCKETS_PER_LOG_UNIT)
    counts = (
        df.where(isnotnull(amount_col))
        .groupBy(amount_col)
        .count()
        .withColumn("_bucket", bucket)
    )
    sizes = counts.groupBy("_bucket").agg(F.sum("count").alias("size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("size").over(Window.orderBy("_bucket")) - col("size")).alias("before"),
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("_bucket").orderBy(desc(amount_col))
    ) - col("count")
    ranks = counts.join(broadcast(offsets), "_bucket").select(
        amount_col, (col("before") + local_offset + 1).alias(rank_col)
    )
    return df.join(ranks, amount_col, "left").select(*df.columns, rank_col)
