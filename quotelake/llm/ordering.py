"""Table-wide running aggregates and lead values that avoid moving a whole group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.functions.columns import (
    ColumnOrName,
    complex_literal,
    find_floor_index,
    named_struct,
)
from quotelake.llm.workspace import Store

# Limit the number of ranges because each lower bound is embedded in the query plan.
MAX_RANGES = 200_000


def with_preceding_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value: ColumnOrName,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. Group keys must not be null.

    The table is range-partitioned. Each row's total is the running sum within its partition plus the
    group's sum from preceding partitions. Tied rows are accumulated in arbitrary order.
    """
    partials = _with_preceding_aggregates(df, group_col, order_by, F.sum, value, store)
    return partials.withColumn(
        output_col, zeroifnull("carried") + zeroifnull("within")
    ).drop("carried", "within")


def with_preceding_max(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value: ColumnOrName,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Like ``with_preceding_sum``, but add the maximum preceding ``value``, or null if there is none."""
    partials = _with_preceding_aggregates(df, group_col, order_by, F.max, value, store)
    return partials.withColumn(output_col, greatest("carried", "within")).drop(
        "carried", "within"
    )


def _with_preceding_aggregates(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    agg_func: Callable,
    value: ColumnOrName,
    store: Store,
) -> DataFrame:
    """Add aggregates over preceding rows in the same partition (``within``) and earlier partitions (``carried``)."""
    # Range boundaries are sampled, so materialize the result to give both sides of the join the same partition IDs.
    partitioned = store(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_aggs = partitioned.groupBy(group_col, "range").agg(
        agg_func(value).alias("part")
    )
    carry = agg_func("part").over(
        preceding_window.partitionBy(group_col).orderBy("range")
    )
    local_agg = agg_func(value).over(
        preceding_window.partitionBy(group_col, "range").orderBy(*order_by)
    )
    joined = partitioned.join(
        partition_aggs.select(group_col, "range", carry.alias("carried")),
        [group_col, "range"],
    )
    return joined.withColumn("within", local_agg).drop("range")


def with_circular_lead(
    df: DataFrame, key_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the next row's ``value``, ordered by an integer key and wrapping from the last row to the first.

    Null keys sort first, and ties are broken by ``value``. Sampled keys serve as range lower bounds, and
    boundary rows are replicated to the previous range so that wide rows are shuffled only once.
    """
    keyed = df.withColumn(
        "sort_key", coalesce(col(key_col).cast("long"), lit(-(2**63)))
    )
    n_ranges = min(
        32 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES
    )
    sampled_keys = (
        keyed.select("sort_key").orderBy(xxhash64("sort_key")).limit(n_ranges)
    )
    lower_bounds = sorted(
        {
            row[0] or 0
            for row in sampled_keys.union(keyed.agg(F.min("sort_key"))).collect()
        }
    )
    bounds = complex_literal(lower_bounds, "array<long>")
    primary = named_struct(range="own", is_lent=lit(False))
    replica = named_struct(
        range=pmod(col("own") - 1, lit(len(lower_bounds))), is_lent=lit(True)
    )
    ranges = when(
        col("sort_key") == bounds[col("own")], array(primary, replica)
    ).otherwise(array(primary))
    bucketed = keyed.withColumn("own", find_floor_index(lower_bounds, col("sort_key")))
    bucketed = bucketed.select("*", inline(ranges))
    next_value = lead(value).over(
        Window.partitionBy("range").orderBy("is_lent", "sort_key", value)
    )
    return (
        bucketed.withColumn(output_col, next_value)
        .where("NOT is_lent")
        .drop("sort_key", "own", "range", "is_lent")
    )
