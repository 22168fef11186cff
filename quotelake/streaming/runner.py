"""Shared helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.files import MAX_FILE_AGE, Folder

POLL_INTERVAL = "15 minutes"


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files, used as a streaming source that reads each file once."""

    folder: str
    schema: str
    file_format: str = "parquet"

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": MAX_FILE_AGE,
            "mode": "FAILFAST",
        }
        path = Folder(spark, self.folder).create()
        return spark.readStream.load(path, self.file_format, self.schema, **options)

    def deliver(self, df: DataFrame) -> None:
        df.write.save(self.folder, self.file_format, "append")


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch, checkpointing to shared storage.

    With a ``trigger_interval``, such as POLL_INTERVAL, the query keeps running; otherwise it
    processes the available data and stops. After a crash, Spark replays the unfinished batch with
    the same id, which the target tables use to apply it exactly once.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{epoch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
