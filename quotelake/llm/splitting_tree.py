"""Allocate exact block counts from several sources to equal-sized shards, as a global random shuffle would.

The root of the tree covers all blocks and all shards. Each node samples blocks without replacement for the
first half of its shards, using a multivariate hypergeometric draw computed one source at a time. The second
half gets the remaining blocks. Only counts are processed, and each tree level is a single Spark projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quotelake.functions.columns import floor_div, let, named_struct
from quotelake.llm.text import create_literal_df
from quotelake.llm.workspace import Store

# Materialize the nodes and repartition them across all cores after this many levels.
_LEVELS_PER_TABLE = 6


def split_quotas(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int, store: Store
) -> DataFrame:
    """Return rows (shard, source_number, first, count), each assigning ``count`` blocks starting at ``first``.

    Each source's ranges are disjoint and sum to its quota. Shard sizes differ by at most one block.
    """
    blocks_per_shard, remainder = divmod(sum(quotas), n_shards)

    def count_blocks_before(shard: Column) -> Column:
        return shard * blocks_per_shard + least(shard, lit(remainder))

    shard = col("shard")
    middle = col("middle")
    end = col("end")
    n_left = count_blocks_before(middle) - count_blocks_before(shard)
    left_counts = _sample_multivariate_hypergeometric(
        col("held.count"), n_left, shard, end, lit(seed)
    )
    left = zip_with(
        "held", "drawn", lambda span, n: named_struct(first=span["first"], count=n)
    )
    right = zip_with(
        "held",
        "drawn",
        lambda span, n: named_struct(first=span["first"] + n, count=span["count"] - n),
    )
    children = array(
        named_struct(shard=shard, end=middle, held=left),
        named_struct(shard=middle, end=end, held=right),
    )

    root = 0, n_shards, [{"first": 0, "count": quota} for quota in quotas]
    nodes = create_literal_df(
        spark,
        [root],
        "shard long, end long, held array<struct<first: long, count: long>>",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        split_nodes = nodes.withColumn("middle", floor_div(shard + end, 2)).withColumn(
            "drawn", left_counts
        )
        nodes = split_nodes.select(inline(children)).where(shard < end)
        if level % _LEVELS_PER_TABLE == 0:
            nodes = store(nodes).repartition(spark.sparkContext.defaultParallelism)
    leaves = nodes.select("shard", posexplode("held").alias("source_number", "own"))
    return leaves.select("shard", "source_number", "own.*").where(col("count") > 0)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample the number of successes in ``draws`` without replacement, via the inverse CDF at ``uniform`` in [0, 1).

    Probabilities are computed from the ratio of consecutive terms. They are summed over 8 standard deviations
    plus 12 values on either side of the mean; the remaining tail mass is below double precision.
    """
    p = zeroifnull(try_divide(successes, population))
    margin = (
        8
        * sqrt(
            draws * p * (1 - p) * zeroifnull(try_divide(population - draws, population))
        )
        + 12
    )
    lower_bound = greatest(
        floor(draws * p - margin), draws + successes - population, lit(0)
    )
    upper_bound = least(ceil(draws * p + margin), successes, draws)

    def scan_cdf(threshold: Column) -> Column:
        """Sum the unnormalized probabilities and count the partial sums that are at most ``threshold``."""

        def accumulate(acc: Column, k: Column) -> Column:
            ratio = (
                (successes - k)
                / (k + 1)
                * (draws - k)
                / (population - successes - draws + k + 1)
            )
            total = acc["total"] + acc["chance"]
            n_below = acc["n_below"] + (total <= threshold).cast("int")
            return named_struct(
                chance=acc["chance"] * ratio, total=total, n_below=n_below
            )

        initial = named_struct(chance=lit(1.0), total=lit(0.0), n_below=lit(0))
        return aggregate(sequence(lower_bound, upper_bound), initial, accumulate)

    n_below = let(
        uniform * scan_cdf(lit(0.0))["total"],
        lambda threshold: scan_cdf(threshold)["n_below"],
    )
    return least(lower_bound + n_below, upper_bound)


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, *seed_cols: Column
) -> Column:
    """Split ``draws`` across the categories in ``counts``, sampling each in turn against the remaining ones."""

    def sample_category(state: Column, count: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(*seed_cols, size(state["taken"])), 11) / 2.0**53
        )

        def update_state(n_sampled: Column) -> Column:
            sampled_counts = array_append(state["taken"], n_sampled)
            return named_struct(
                left=state["left"] - count,
                draws=state["draws"] - n_sampled,
                taken=sampled_counts,
            )

        return let(
            sample_hypergeometric(state["left"], count, state["draws"], uniform),
            update_state,
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    return aggregate(
        counts,
        named_struct(left=total, draws=draws, taken=array().cast("array<long>")),
        sample_category,
    )["taken"]
