"""Quote validation and merge logic for the three Gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from quotelake.functions.clock import parse_iso
from quotelake.functions.columns import (
    TIME_ORDER,
    prevent_filter_pushdown,
    explode_named_values,
)
from quotelake.functions.numbers import (
    AMOUNT_LIMIT,
    CHANGE_LIMIT,
    is_finite,
    pct_change,
)
from quotelake.operators.ranks import assign_row_numbers
from quotelake.operators.silver import NUMERIC_COLUMNS
from quotelake.schemas import PRICE_TYPE

MAX_PAIR_LENGTH = 20
OBSERVATION_KEY = ["pair", "extracted_at"]


@dataclass(frozen=True)
class Feed:
    """The source of a batch. Each feed has its own ``load_seq`` numbering.

    Batches are ordered by commit. With ``any_order``, batches from the same feed may arrive out of
    order, and ``load_seq`` determines precedence among them.
    """

    name: str = "ticker"
    any_order: bool = False

    def shares_sequence(self, feed_col: str) -> Column:
        return lit(self.any_order) & col(feed_col).eqNullSafe(self.name)


def _violation_exprs() -> dict[str, Column]:
    """Map each Silver column to an expression giving the violated rule's name, or null if valid."""

    def check_amount(name: str) -> Column:
        return when(~is_finite(name), "not_finite").when(
            F.abs(name) >= AMOUNT_LIMIT, "out_of_range"
        )

    is_unparseable = col("exchange_time").isNotNull() & col("traded_at").isNull()
    return {
        "pair": when(length("pair") > MAX_PAIR_LENGTH, "too_long"),
        **{name: check_amount(name) for name in NUMERIC_COLUMNS},
        "exchange_time": when(is_unparseable, "bad_time"),
        "extracted_at": when(col("extracted_at").isNull(), "missing").when(
            col("polled_at").isNull(), "bad_time"
        ),
    }


def with_timestamps(quotes: DataFrame) -> DataFrame:
    """Parse Silver's two timestamp strings into the columns ``traded_at`` and ``polled_at``."""
    return quotes.withColumns(
        {
            "traded_at": parse_iso("exchange_time"),
            "polled_at": parse_iso("extracted_at"),
        }
    )


def find_constraint_violations(quotes: DataFrame) -> DataFrame:
    """Return one row per Silver value that violates a Gold length, range, type or not-null constraint."""
    return (
        with_timestamps(quotes)
        .select(
            "load_seq",
            "pair",
            explode_named_values(_violation_exprs()).alias("column_name", "violation"),
        )
        .where(col("violation").isNotNull())
        .select("load_seq", "column_name", "pair", "violation")
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``reason``: a quote's first violation as 'column: rule', or null if the quote is valid."""
    reasons = [
        concat(lit(f"{name}: "), rule) for name, rule in _violation_exprs().items()
    ]
    return with_timestamps(quotes).withColumn(
        "reason", prevent_filter_pushdown(coalesce(*reasons))
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return valid quotes cast to Gold types. Amounts round half away from zero to 8 decimal places."""
    return validated.where(col("reason").isNull()).select(
        "load_seq",
        "run_id",
        "pair",
        *(col(name).try_cast(PRICE_TYPE).alias(name) for name in NUMERIC_COLUMNS),
        col("traded_at").alias("exchange_time"),
        col("polled_at").alias("extracted_at"),
    )


def to_gold_records(quotes: DataFrame) -> DataFrame:
    return get_valid_records(validate_quotes(quotes))


def summarize_run_validation(validated: DataFrame) -> DataFrame:
    """Report each run's strict-mode outcome and its first invalid row, if any."""
    is_invalid = col("reason").isNotNull()
    runs = validated.groupBy("run_id").agg(
        count("*").alias("n_rows"),
        count_if(is_invalid).alias("n_bad"),
        F.min(when(is_invalid, struct("load_seq", "pair", "reason"))).alias(
            "first_bad"
        ),
    )
    return runs.select(
        "run_id",
        when(col("n_bad") > 0, "failed").otherwise("loaded").alias("outcome"),
        "n_rows",
        "n_bad",
        col("first_bad.load_seq").alias("first_bad_seq"),
        col("first_bad.pair").alias("first_bad_pair"),
        col("first_bad.reason").alias("first_error"),
    )


def with_history_ids(records: DataFrame, last_id: int | None) -> tuple[DataFrame, int]:
    """Assign consecutive ids after ``last_id`` in ``load_seq`` order; return the rows and the new maximum id."""
    last_id = max(last_id or 0, 0)
    numbered, n_rows = assign_row_numbers(records, "load_seq")
    return (
        numbered.withColumn("id", col("position") + last_id).drop("position"),
        last_id + n_rows,
    )


def get_last_loaded_per_pair(records: DataFrame) -> DataFrame:
    """Return each pair's last loaded record. Nulls are not filled from earlier records."""
    last_record = max_by(struct(*records.drop("pair").columns), "load_seq")
    return (
        records.groupBy("pair").agg(last_record.alias("last")).select("pair", "last.*")
    )


def get_latest_two_per_pair(
    history: DataFrame, order_cols: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return each pair's two latest rows, with ``recency`` 1 and 2.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles two rows per task.
    """
    recency_window = Window.partitionBy("pair").orderBy(*map(desc, order_cols))
    ranked = history.withColumn("recency", row_number().over(recency_window))
    return ranked.where(col("recency") <= 2)


def compute_latest_changes(history: DataFrame) -> DataFrame:
    """Compute the percent change between each pair's two latest rows, omitting pairs with only one."""

    def get_value_at(recency: int, name: str) -> Column:
        return F.max(when(col("recency") == recency, col(name)))

    return (
        get_latest_two_per_pair(history)
        .groupBy("pair")
        .agg(
            get_value_at(1, "price").alias("current_price"),
            get_value_at(2, "price").alias("previous_price"),
            get_value_at(1, "extracted_at").alias("current_at"),
            get_value_at(2, "extracted_at").alias("previous_at"),
        )
        .where(col("previous_price").isNotNull())
        .withColumn("pct_change", pct_change("current_price", "previous_price"))
    )


def merge_current(
    existing: DataFrame, records: DataFrame, feed: Feed = Feed()
) -> DataFrame:
    """Upsert a batch into the current table: a pair's last loaded record replaces its entire row.

    Quote timestamps are not compared. ``merge_action`` records the action taken for each row.
    """
    value_cols = existing.drop("pair", "merge_action").columns
    target = existing.select("pair", struct(*value_cols).alias("old"))
    updates = get_last_loaded_per_pair(
        records.withColumn("feed", lit(feed.name)).select("pair", *value_cols)
    )
    updates = updates.select("pair", struct(*value_cols).alias("new"))
    is_stale_update = feed.shares_sequence("old.feed") & (
        col("old.load_seq") > col("new.load_seq")
    )
    keep_existing = col("new").isNull() | is_stale_update
    action = (
        when(keep_existing, "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target.join(updates, "pair", "full")
        .withColumn("row", when(keep_existing, col("old")).otherwise(col("new")))
        .select("pair", "row.*", action.alias("merge_action"))
    )


def collect_latest_rows(history: DataFrame) -> DataFrame:
    """Collect each pair's two latest rows into the array ``newest``.

    The change table stores this array. It is the only state needed to compute later changes, so a
    load never has to scan the history.
    """
    order_cols = ("extracted_at", "load_seq", "id")
    rows = collect_list(struct(*order_cols, "price"))
    return (
        get_latest_two_per_pair(history, order_cols)
        .groupBy("pair")
        .agg(sort_array(rows, False).alias("newest"))
    )


def with_change(pairs: DataFrame) -> DataFrame:
    """Derive the change columns from ``newest``. A change that overflows is set to null and flagged."""
    return (
        pairs.withColumn("current_price", get("newest", 0)["price"])
        .withColumn("previous_price", get("newest", 1)["price"])
        .withColumn("change", pct_change("current_price", "previous_price"))
        .withColumn("pct_change", col("change").try_cast("decimal(10,4)"))
        .withColumn("too_large", coalesce(F.abs("change") >= CHANGE_LIMIT, lit(False)))
        .drop("change")
    )


def merge_changes(
    existing: DataFrame, appended: DataFrame, computed_at: datetime, feed: Feed = Feed()
) -> DataFrame:
    """Merge newly appended history rows into the change table. Other pairs keep their values."""
    # With a null load_seq, existing rows sort before batch rows that have the same timestamp.
    existing_rows = transform(
        coalesce("newest", array()),
        lambda row: row.withField(
            "load_seq", when(feed.shares_sequence("feed"), row["load_seq"])
        ),
    )
    has_updates = col("loaded").isNotNull()
    merged = F.slice(sort_array(concat(existing_rows, "loaded"), False), 1, 2)
    updates = collect_latest_rows(appended).withColumnRenamed("newest", "loaded")
    return with_change(
        existing.join(updates, "pair", "full").select(
            "pair",
            when(has_updates, merged).otherwise(col("newest")).alias("newest"),
            when(has_updates, computed_at)
            .otherwise(col("computed_at"))
            .alias("computed_at"),
            when(has_updates, feed.name).otherwise(col("feed")).alias("feed"),
            has_updates.alias("recomputed"),
        )
    )


def without_copies(history: DataFrame) -> DataFrame:
    """Deduplicate observations, keeping the first loaded row and summing the load counts in ``n_copies``."""
    dedup_cols = [*OBSERVATION_KEY, "price", "volume_24h"]
    first_values = [
        min_by(name, "id").alias(name)
        for name in history.drop(*dedup_cols, "n_copies").columns
    ]
    n_copies = F.sum(coalesce("n_copies", lit(1))).alias("n_copies")
    return (
        history.groupBy(*dedup_cols)
        .agg(*first_values, n_copies)
        .select(*history.columns)
    )


def find_late_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Find records older than their pair's latest stored row, keeping the last loaded per observation key."""
    row = struct(*records.drop(*OBSERVATION_KEY).columns)
    latest_timestamps = changes.select(
        "pair", get("newest", 0)["extracted_at"].alias("newest_at")
    )
    return (
        records.groupBy(*OBSERVATION_KEY)
        .agg(max_by(row, "load_seq").alias("winner"))
        .join(latest_timestamps, "pair")
        .where(col("extracted_at") < col("newest_at"))
        .select(*OBSERVATION_KEY, "winner.*")
    )


def exclude_existing_records(records: DataFrame, history: DataFrame) -> DataFrame:
    """Drop records whose pair and timestamp already exist in the history."""
    return records.join(
        history.select(*OBSERVATION_KEY).distinct(), OBSERVATION_KEY, "left_anti"
    )
