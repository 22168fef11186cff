"""Data quality checks for the Bronze, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.operators import quality as checks
from quotelake.operators.bronze import key_census
from quotelake.operators.gold import find_constraint_violations
from quotelake.runtime import materialize
from quotelake.sources.inputs import (
    read_current,
    read_history,
    read_objects,
    read_table,
)


def quality_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write per-pair counts of the Bronze objects that violate each downstream validation rule."""
    return materialize(
        checks.count_rule_violations(read_objects(spark, tables)), output
    )


def payload_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the keys and value types in the raw ticker JSON to detect schema drift."""
    return key_census(read_objects(spark, tables))


def gold_constraint_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find all Silver values that violate Gold's length, range, type or not-null constraints."""
    return find_constraint_violations(read_table(spark, tables, "silver_quotes"))


def exchange_clock_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the age of each pair's last trade at poll time to distinguish inactive markets from clock skew."""
    return checks.clock_lag(read_table(spark, tables, "silver_quotes"))


def hourly_spread_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly bid-ask spread and crossed-quote statistics for each pair."""
    return checks.compute_hourly_spreads(read_table(spark, tables, "silver_quotes"))


def gold_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the Gold tables against their primary key, not-null and length constraints."""
    current_audit = checks.audit_constraints(
        read_current(spark, tables), "pair", ["price", "updated_at"]
    )
    required_cols = ["pair", "price", "extracted_at", "inserted_at"]
    history_audit = checks.audit_constraints(
        read_history(spark, tables), "id", required_cols
    )
    return current_audit.select(
        lit("current_quotes").alias("table_name"), "*"
    ).unionByName(history_audit.withColumn("table_name", lit("quote_history")))


def gold_consistency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each pair's current quote is consistent with its history."""
    return checks.audit_consistency(
        read_current(spark, tables), read_history(spark, tables)
    )


def late_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Find out-of-order loads that overwrote a newer current quote."""
    return checks.late_loads(read_history(spark, tables))


def frozen_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods of an hour or more in which polls succeeded but the quote did not change."""
    return checks.find_frozen_periods(read_history(spark, tables))


def bad_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Find history prices that are non-positive or are outliers relative to neighbouring ticks."""
    return checks.bad_ticks(read_history(spark, tables))
