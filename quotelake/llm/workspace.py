"""Temporary storage for intermediate tables, cleaned up when an operator finishes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quotelake.runtime import materialize, new_folder
from quotelake.sources.files import Folder

Store = Callable[[DataFrame], DataFrame]

_SPARK_CONF = {
    # Materialized tables survive executor loss, so a step's shuffle files can be deleted as soon as it ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text rows are wide, so the default 10,000-row batch would be large in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame to shared storage and returns the written table.

    All tables go in one temporary folder that is created on entry and deleted on exit. Results must
    therefore be written elsewhere, with ``materialize``, before the block ends.
    """
    folder = new_folder(spark, purpose)
    table_ids = count()
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF}
    _configure(spark, _SPARK_CONF)
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        _configure(spark, original_conf)
        Folder(spark, folder).remove()


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
