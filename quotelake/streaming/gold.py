"""Streaming jobs that incrementally update Silver and Gold as files arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.jobs.load import load_quotes
from quotelake.jobs.run import Lake
from quotelake.jobs.transform import normalize
from quotelake.operators.gold import Feed
from quotelake.operators.manifests import filter_by_pairs
from quotelake.sources.gold import Gold
from quotelake.streaming.runner import start_foreach_batch

Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    return datetime.now(UTC)


def follow_silver(
    quotes: DataFrame,
    progress: str,
    gold: Gold,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Stream Silver quotes into Gold. The result does not depend on micro-batch boundaries."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_quotes(
            batch_df, gold, batch_id, clock(), feed=Feed(progress, any_order=True)
        )

    return start_foreach_batch(quotes, process_batch, progress, every)


def follow_bronze(
    objects: DataFrame,
    progress: str,
    pairs: DataFrame,
    lake: Lake,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Stream Bronze objects for the given pairs through Silver into Gold."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _promote_batch(
            filter_by_pairs(batch_df, pairs),
            lake,
            batch_id,
            clock(),
            Feed(progress, any_order=True),
        )

    return start_foreach_batch(objects, process_batch, progress, every)


def stream_bronze_commits(
    progress: str,
    pairs: DataFrame,
    lake: Lake,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Promote each batch that the extract stage commits to Bronze through Silver into Gold.

    Streaming the commit log instead of the data directories excludes files from failed extracts.
    Batch ids are preserved, so a batch already loaded by the scheduled job is skipped.
    """

    def process_commits(commits: DataFrame, _: str) -> None:
        for _, batch_id in sorted(commits.collect()):
            _promote_batch(
                filter_by_pairs(lake.bronze.handover(batch_id).rows, pairs),
                lake,
                batch_id,
                clock(),
                Feed(any_order=True),
            )

    return start_foreach_batch(
        lake.bronze.batch_stream(), process_commits, progress, every
    )


def _promote_batch(
    objects: DataFrame, lake: Lake, batch_id: str, loaded_at: datetime, feed: Feed
) -> None:
    """Write a batch to Silver, then load it into Gold.

    Each layer commits separately, so a batch interrupted between the two resumes at Gold.
    """
    lake.silver.apply(batch_id, lambda txn: normalize(lake.silver, txn, objects))
    load_quotes(
        lake.silver.handover(batch_id).rows, lake.gold, batch_id, loaded_at, feed=feed
    )
