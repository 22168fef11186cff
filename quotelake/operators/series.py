"""Skew-aware window functions that stay parallel when one key holds most of the rows.

``Window.partitionBy("pair")`` sends all rows of a pair to one task, and the most traded pair can
be a third of a table. :class:`Series` range-partitions such hot keys into segments of roughly equal
size. Windows run within each segment, and cross-segment state is passed as one partial aggregate
row or a few boundary rows. Split points are sampled but only affect how work is distributed:
any set of split points gives the same result as a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from quotelake.functions.columns import TIME_ORDER, ColumnOrName, column
from quotelake.runtime import materialize

# A key is hot if its row count exceeds this threshold or one core's share of the table.
HOT_ROWS_SETTING = "spark.quotelake.hotKeyRows"
DEFAULT_HOT_ROWS = 2_000_000
# Segments are smaller than the hot-key threshold by this factor, so several can share a task without causing skew.
MIN_CUTS_PER_KEY = 8
SAMPLES_PER_SEGMENT = 16
# Segment size increases to keep the split point count within this limit, which bounds all broadcasts below.
MAX_CUTS = 100_000

_SEGMENT = "_segment"
_N_CUTS = "_n_cuts"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over consecutive row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[
        [Column, Column], Column
    ]  # Merges two partial results, nearer range first
    order_matters: bool = False


def total(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(column(value), F.max, greatest)


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(column(value), F.min, least)


def nearest(value: ColumnOrName) -> MergeableAggregate:
    """Return an aggregate that selects the nearest non-null value."""
    return MergeableAggregate(
        column(value), lambda v: last(v, ignorenulls=True), coalesce, True
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. Use ``rows`` to get the resulting DataFrame."""

    segmented: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None  # Split points per hot key; None if there are no hot keys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("pair",),
        order: Sequence[str] = TIME_ORDER,
    ) -> Series:
        """Detect hot keys and split them into segments. Triggers a count and a scan of the given columns.

        Key and order columns must be non-null, and ``order`` must be unique within a key. If
        ``keys`` is empty, the whole table is treated as one series.
        """
        keys, order = tuple(keys), tuple(order)
        split_points, max_splits = _choose_split_points(df, keys, order)
        if split_points is None:
            return cls(
                df.withColumns({_SEGMENT: lit(0), _N_CUTS: lit(0)}), keys, order, None
            )
        if keys:
            df = _join_preserving_column_order(
                df, broadcast(split_points), keys, "left"
            )
        else:
            df = df.withColumn("_cuts", split_points.scalar())
        df = df.withColumns({_SEGMENT: lit(0), _N_CUTS: _count_split_points()})
        # Binary search for the number of split points at or before each row, using one projection per bit.
        for bit in reversed(range(max_splits.bit_length())):
            is_at_or_after_split = get(
                "_cuts", col(_SEGMENT) + (2**bit - 1)
            ) <= struct(*order)
            df = df.withColumn(
                _SEGMENT,
                col(_SEGMENT) + when(is_at_or_after_split, 2**bit).otherwise(0),
            )
        return cls(df.drop("_cuts"), keys, order, split_points)

    @property
    def rows(self) -> DataFrame:
        return self.segmented.drop(_SEGMENT, _N_CUTS)

    def where(self, condition: Column) -> Series:
        """Filter rows before the next aggregation. Do not call ``nearby`` on the result."""
        return replace(self, segmented=self.segmented.where(condition))

    def so_far(self, **aggregates: MergeableAggregate) -> Series:
        """Add running aggregates over the current row and all preceding rows."""
        return self._fold(aggregates, forwards=True, inclusive=True)

    def before(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates over all preceding rows; null for the first row of each key."""
        return self._fold(aggregates, forwards=True, inclusive=False)

    def after(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates over all following rows; null for the last row of each key."""
        return self._fold(aggregates, forwards=False, inclusive=False)

    def nearby(
        self, max_offset: int, **columns: Callable[[WindowSpec], Column]
    ) -> Series:
        """Add window columns that read at most ``max_offset`` preceding or following rows."""
        df = self.segmented.withColumn("_borrowed", lit(False))
        if self.cuts is not None:
            for forwards in (True, False):
                df = df.unionByName(self._edge_rows(max_offset, forwards))
        window = self._window(forwards=True)
        df = df.withColumns(
            {name: build_column(window) for name, build_column in columns.items()}
        )
        return replace(self, segmented=df.where(~col("_borrowed")).drop("_borrowed"))

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner-join to a lookup table with one row per key, salting the join key by segment.

        The lookup table is materialized first so Spark knows whether it is small enough to broadcast.
        """
        if self.cuts is None:
            return _join_preserving_column_order(
                self.rows, materialize(lookup_df), self.keys
            )
        segment = explode(sequence(lit(0), _count_split_points()))
        salted_df = lookup_df.join(
            broadcast(self.cuts), list(self.keys), "left"
        ).withColumn(_SEGMENT, segment)
        joined_df = _join_preserving_column_order(
            self.segmented, materialize(salted_df.drop("_cuts")), [*self.keys, _SEGMENT]
        )
        return joined_df.drop(_SEGMENT, _N_CUTS)

    def _cut_rows(self) -> DataFrame:
        return self.segmented.where(col(_N_CUTS) > 0)

    def _window(self, forwards: bool) -> WindowSpec:
        """Return the per-segment window. Partitioning by _N_CUTS lets Spark push down filters on it."""
        order = map(asc if forwards else desc, self.order)
        return Window.partitionBy(*self.keys, _SEGMENT, _N_CUTS).orderBy(*order)

    def _edge_rows(self, max_offset: int, forwards: bool) -> DataFrame:
        """Replicate each segment's first (or last) rows to the preceding (or following) segments."""
        distance = explode(sequence(lit(1), lit(max_offset)))
        target_segment = col(_SEGMENT) + col("_distance") * (-1 if forwards else 1)
        return (
            self._cut_rows()
            .withColumn("_rank", row_number().over(self._window(forwards)))
            .where(col("_rank") <= max_offset)
            .withColumn("_distance", distance)
            .withColumns({_SEGMENT: target_segment, "_borrowed": lit(True)})
            .drop("_rank", "_distance")
        )

    def _fold(
        self, aggregates: dict[str, MergeableAggregate], forwards: bool, inclusive: bool
    ) -> Series:
        frame = self._window(forwards).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        df = self.segmented.withColumns(
            {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if self.cuts is None:
            return replace(self, segmented=df)
        merged_columns = {
            name: agg.combine(col(name), col(f"_carry.{name}"))
            for name, agg in aggregates.items()
        }
        carry_df = broadcast(self._carries(aggregates, forwards))
        df = _join_preserving_column_order(
            df, carry_df, [*self.keys, _SEGMENT], "left"
        ).withColumns(merged_columns)
        return replace(self, segmented=df.drop("_carry"))

    def _carries(
        self, aggregates: dict[str, MergeableAggregate], forwards: bool
    ) -> DataFrame:
        """For each segment of a hot key, aggregate all segments that precede it in the scan direction."""

        def partial_aggregate(agg: MergeableAggregate) -> Column:
            if not agg.order_matters:
                return agg.aggregate(agg.value)
            sort_key = when(agg.value.isNotNull(), struct(*self.order))
            return (max_by if forwards else min_by)(agg.value, sort_key)

        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(asc(_SEGMENT) if forwards else desc(_SEGMENT))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = [
            agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self._cut_rows()
            .groupBy(*self.keys, _SEGMENT)
            .agg(
                *(
                    partial_aggregate(agg).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(*self.keys, _SEGMENT, struct(*carry_columns).alias("_carry"))
        )


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number as ``position``, avoiding a single-partition sort."""
    return Series.of(df, (), order).so_far(position=total(lit(1))).rows


def _count_split_points() -> Column:
    return coalesce(array_size("_cuts"), lit(0))


def _join_preserving_column_order(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames without moving the join keys to the front."""
    return left.join(right, list(on), how).select(
        *left.columns, *right.drop(*on).columns
    )


def _compute_segment_size(df: DataFrame) -> int:
    spark, n_rows = df.sparkSession, df.count()
    configured_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism
    hot_key_threshold = min(
        configured_threshold, max(rows_per_core, MIN_CUTS_PER_KEY * SAMPLES_PER_SEGMENT)
    )
    return max(hot_key_threshold // MIN_CUTS_PER_KEY, n_rows // MAX_CUTS + 1)


def _choose_split_points(
    df: DataFrame, keys: tuple, order: tuple
) -> tuple[DataFrame | None, int]:
    """Return the sorted split points of each hot key and the largest split point count of any key.

    The sample is sized to yield at most about MAX_CUTS split points. They are collected to the driver
    and reused as constants, so all plan branches and task retries see the same values. Sampling
    only affects how balanced the segments are, never the overall set of rows.
    """
    segment_size = _compute_segment_size(df)
    stride = min(SAMPLES_PER_SEGMENT, segment_size)
    split_points = (
        df.select(*keys, *order)
        .sample(stride / segment_size, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(col("_rank") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
        .where(size("_cuts") >= MIN_CUTS_PER_KEY)
    )
    arrow_table = split_points.toArrow()
    if arrow_table.num_rows == 0:
        return None, 0
    return df.sparkSession.createDataFrame(arrow_table, split_points.schema), max(
        map(len, arrow_table["_cuts"])
    )
