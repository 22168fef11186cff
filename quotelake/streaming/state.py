"""Exactly-once streaming deduplication by key, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from quotelake.streaming.runner import start_foreach_batch

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_deduplication(
    stream_df: DataFrame,
    key_cols: list[str],
    order_col: str,
    batch_handler: Callable[[DataFrame, str], bool],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit the first row for each key once, choosing the lowest ``order_col`` within a micro-batch.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate. Instead, a stateful
    aggregation that stores only keys and batch timestamps flags new keys, and their rows are selected
    from the batch. Both steps aggregate map-side before the shuffle. ``batch_handler`` returns whether
    it consumed the rows; it may skip a batch that it has already committed.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduplicated_df = batch_df.groupBy(*key_cols).agg(
            F.max("is_new").alias("is_new"),
            min_by("row", f"row.{order_col}").alias("row"),
        )
        if not batch_handler(
            deduplicated_df.where("is_new").select(*key_cols, "row.*"), batch_id
        ):
            # Force evaluation, since the state store is only updated when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    key_flags_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(is_new)
    )
    records_df = stream_df.select(
        *key_cols, struct(*stream_df.drop(*key_cols).columns).alias("row")
    )
    combined_df = key_flags_df.unionByName(records_df, allowMissingColumns=True)
    # Keys are never evicted, so default to off-heap RocksDB unless the session sets a provider.
    # The query copies the session config on start, so the override can be unset afterwards.
    conf = stream_df.sparkSession.conf
    has_provider = conf.get(_PROVIDER_SETTING, None) is not None
    if not has_provider:
        conf.set(_PROVIDER_SETTING, _ROCKSDB)
    try:
        return start_foreach_batch(
            combined_df,
            deduplicate_batch,
            checkpoint_dir,
            trigger_interval,
            output_mode="update",
        )
    finally:
        if not has_provider:
            conf.unset(_PROVIDER_SETTING)
