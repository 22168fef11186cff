"""Streaming monitoring tables: polling sessions and endpoint error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MINUTE, micros_between, period_index, utc_date
from quotelake.sources.tables import TableSet, Transaction
from quotelake.streaming.runner import start_foreach_batch
from quotelake.streaming.state import start_deduplication


class PollingSessions(TableSet):
    """The ``sessions`` table: periods in which a pair's consecutive polls are at most ``max_gap`` apart."""

    def __init__(self, spark: SparkSession, root: str, max_gap: int = 25 * MINUTE):
        sessions_schema = (
            "pair string, session_start timestamp, session_end timestamp, n_rows bigint"
        )
        super().__init__(spark, root, {"sessions": sessions_schema})
        self.max_gap = max_gap

    def merge(self, history: DataFrame, batch_id: str) -> None:
        """Merge polls, in any order, into sessions. Partitions too old to be affected are not read."""
        self.apply(batch_id, lambda txn: self._merge(txn, history))

    def _merge(self, txn: Transaction, history: DataFrame) -> None:
        lookback_start = timestamp_micros(
            unix_micros(F.min("extracted_at")) - self.max_gap
        )
        first_day = history.select(utc_date(lookback_start).cast("string")).first()[0]
        affected_days = [
            day
            for day in txn.base.parts.get("sessions", {})
            if first_day and day >= first_day
        ]
        # Polls in the same time bucket of length max_gap always share a session. Pre-aggregating
        # them bounds the rows per pair by the time range rather than the number of polls.
        partial_sessions = (
            history.groupBy(
                "pair", period_index("extracted_at", self.max_gap).alias("period")
            )
            .agg(
                F.min("extracted_at").alias("session_start"),
                F.max("extracted_at").alias("session_end"),
                count("*").alias("n_rows"),
            )
            .drop("period")
        )
        sessions = self._joined(
            partial_sessions.unionByName(txn.stored("sessions", affected_days))
        )
        txn.replace_days("sessions", affected_days, sessions, utc_date("session_end"))

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        pair_window = Window.partitionBy("pair").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "opens", micros_between(prev_max_end, "session_start") > self.max_gap
            )
            .withColumn("session", count_if("opens").over(pair_window))
            .groupBy("pair", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_rows").alias("n_rows"),
            )
        )


def follow_sessions(
    history: DataFrame, progress: str, table: PollingSessions, every: str | None = None
) -> StreamingQuery:
    """Sessionize a stream of history rows. A late row that closes a gap merges the adjacent sessions."""
    return start_foreach_batch(history, table.merge, progress, every)


class ErrorRates(TableSet):
    """Request and error counts over one-hour windows that slide every 15 minutes."""

    ERRORS = ("n_timeouts", "n_throttled", "n_other_errors")
    SUMS = ("n_requests", *ERRORS, "elapsed_ms")

    def __init__(self, spark: SparkSession, root: str):
        metrics_schema = ", ".join(f"{name} bigint" for name in self.SUMS)
        super().__init__(
            spark, root, {"windows": f"window_start timestamp, {metrics_schema}"}
        )

    def add(self, requests: DataFrame, batch_id: str) -> bool:
        return self.apply(batch_id, lambda txn: self._add(txn, requests))

    def _add(self, txn: Transaction, requests: DataFrame) -> None:
        status = col("http_status")
        metrics_df = requests.select(
            window("extracted_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).alias("n_requests"),
            when(status.isNull(), 1).otherwise(0).alias("n_timeouts"),
            when(status == 429, 1).otherwise(0).alias("n_throttled"),
            when((status >= 400) & (status != 429), 1)
            .otherwise(0)
            .alias("n_other_errors"),
            "elapsed_ms",
        )
        grouped = metrics_df.unionByName(txn.stored("windows")).groupBy("window_start")
        txn.replace(
            "windows", grouped.agg(*(F.sum(name).alias(name) for name in self.SUMS))
        )

    def rates(self) -> DataFrame:
        return self.read("windows").select(
            "window_start",
            "n_requests",
            *self.ERRORS,
            (sum(map(col, self.ERRORS)) / col("n_requests")).alias("error_rate"),
            (col("elapsed_ms") / col("n_requests")).alias("avg_elapsed_ms"),
        )


def follow_error_rates(
    responses: DataFrame, progress: str, table: ErrorRates, every: str | None = None
) -> StreamingQuery:
    """Update error rates from a stream of responses, deduplicating them across micro-batches."""
    requests = responses.select(
        "response_id", "extracted_at", "http_status", "elapsed_ms"
    )
    return start_deduplication(
        requests, ["response_id"], "extracted_at", table.add, progress, every
    )
