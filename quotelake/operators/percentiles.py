"""Exact percentiles of large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    isnotnull,
    lit,
    shiftright,
    when,
)

from quotelake.runtime import materialize

# A histogram bin spans 2**20 values, or about one second for values in microseconds.
BIN_BITS = 20


def compute_exact_percentiles(
    df: DataFrame, key: str, value_col: str, **percentiles: int
) -> DataFrame:
    """Return the integer value at rank ``ceil(p * n / 100)`` for each key and named percentile.

    A coarse histogram locates the bin containing each rank, and only those bins are then
    sorted. Both windows run over aggregated counts, so their size depends on the value range
    rather than the row count. Null values are ignored.
    """
    binned = df.where(isnotnull(value_col)).select(
        key, value_col, shiftright(value_col, BIN_BITS).alias("bin")
    )
    key_window = Window.partitionBy(key)
    target_rank = call_function("div", col("percentile") * col("n_all") + 99, lit(100))
    target_bins = materialize(
        binned.groupBy(key, "bin")
        .agg(count("*").alias("n_bin"))
        .withColumn("n_all", F.sum("n_bin").over(key_window))
        .withColumn(
            "n_below", F.sum("n_bin").over(key_window.orderBy("bin")) - col("n_bin")
        )
        .withColumn("percentile", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("position_in_bin", target_rank - col("n_below"))
        .where(col("position_in_bin").between(1, col("n_bin")))
    )
    bin_window = Window.partitionBy(key, "percentile").orderBy(value_col)
    # Pre-aggregate to bound the size of a skewed bin before the join. If the target bins are small enough
    # to broadcast, Spark pushes the semi-join below the aggregation, so the other bins are not shuffled.
    candidates = (
        binned.groupBy(key, "bin", value_col)
        .agg(count("*").alias("n"))
        .join(target_bins, [key, "bin"], "left_semi")
        .join(target_bins, [key, "bin"])
        .withColumn("n_so_far", F.sum("n").over(bin_window))
        .where(col("n_so_far") >= col("position_in_bin"))
    )
    return candidates.groupBy(key).agg(
        *(
            F.min(when(col("percentile") == percentile, col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )
