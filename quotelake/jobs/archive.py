"""Compact a Bronze lake with one small file per observation into daily archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, octet_length

from quotelake import schemas
from quotelake.functions.naming import PATH_PREFIX, extract_path_date
from quotelake.operators.bronze import last_write_per_path
from quotelake.sources.object_tree import read_bronze_tree


def archive_objects(
    objects: DataFrame, target_path: str, prefix: str = PATH_PREFIX
) -> DataFrame:
    """Write the latest object per path to a new directory, payload unchanged, and return the archive."""
    (
        last_write_per_path(objects)
        .withColumn("lake_date", extract_path_date("object_path", "pair", prefix))
        .hint("rebalance", "lake_date")
        .sortWithinPartitions("lake_date", "object_path")
        .write.partitionBy("lake_date")
        .parquet(target_path, compression="zstd")
    )
    archive_schema = f"{schemas.BRONZE_OBJECTS}, lake_date date"
    return objects.sparkSession.read.schema(archive_schema).parquet(target_path)


def archive_tree(
    spark: SparkSession, root: str, target_path: str, prefix: str = PATH_PREFIX
) -> DataFrame:
    """Archive the single-object JSON files in nested pair/year/month/day directories."""
    return archive_objects(read_bronze_tree(spark, root, prefix), target_path, prefix)


def summarize_archive(
    objects: DataFrame, archive: DataFrame, prefix: str = PATH_PREFIX
) -> DataFrame:
    """Count archived objects, payload bytes and overwritten objects per pair and date."""
    writes = objects.select(
        "pair", extract_path_date("object_path", "pair", prefix).alias("lake_date")
    )
    archived = archive.select(
        "pair", "lake_date", octet_length("payload").alias("size")
    )
    return (
        writes.unionByName(archived, allowMissingColumns=True)
        .groupBy("pair", "lake_date")
        .agg(
            count("size").alias("n_objects"),
            coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
            (count_if(isnull("size")) - count("size")).alias("n_overwritten"),
        )
    )
