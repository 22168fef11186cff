"""Parse and validate Bronze objects into Silver quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnull,
    lit,
    map_contains_key,
    min_by,
    struct,
    when,
)

from quotelake.functions.columns import prevent_filter_pushdown, let, named_struct
from quotelake.functions.naming import silver_path
from quotelake.functions.numbers import parse_integer, parse_number
from quotelake.functions.payload import drop_members, member, parse_object

# Maps numeric payload keys to Silver columns, in validation order.
NUMERIC_FIELD_MAP = {
    "price": "price",
    "bid": "bid",
    "ask": "ask",
    "volume": "volume_24h",
}
NUMERIC_COLUMNS = tuple(NUMERIC_FIELD_MAP.values())
PAYLOAD_KEYS = (*NUMERIC_FIELD_MAP, "trade_id", "time", "extracted_at")


def parse_payloads(bronze_df: DataFrame) -> DataFrame:
    """Parse each payload into a ``members`` map and add the Silver columns.

    Missing numeric fields default to 0. Invalid values, including JSON null, become null.
    """
    numeric_columns = {
        name: when(~map_contains_key("members", key), 0.0).otherwise(
            parse_number(col(f"_{name}"))
        )
        for key, name in NUMERIC_FIELD_MAP.items()
    }
    raw_columns = {
        f"_{name}": member("members", key) for key, name in NUMERIC_FIELD_MAP.items()
    }
    return (
        bronze_df.withColumn("members", parse_object("payload"))
        .withColumns(raw_columns)
        .withColumns(
            {
                **numeric_columns,
                "trade_id": parse_integer(member("members", "trade_id")),
                "exchange_time": member("members", "time"),
                "extracted_at": member("members", "extracted_at"),
            }
        )
        .drop(*raw_columns)
    )


def validate_payloads(bronze_df: DataFrame) -> DataFrame:
    """Parse payloads and add the rejection ``reason`` and ``bad_key``; ``reason`` is null for valid rows."""
    rejection = when(
        col("members").isNull(), _rejection_struct(lit("not_json_object"), None)
    )
    for key, name in NUMERIC_FIELD_MAP.items():
        reason = when(member("members", key).isNull(), "null_number").otherwise(
            "bad_number"
        )
        rejection = rejection.when(col(name).isNull(), _rejection_struct(reason, key))
    validated_df = parse_payloads(bronze_df).withColumn(
        "refusal", prevent_filter_pushdown(rejection)
    )
    return validated_df.select("*", "refusal.*").drop("refusal", "members")


def get_valid_quotes(validated_df: DataFrame) -> DataFrame:
    """Return valid objects as Silver quotes. ``pair`` comes from the request, never from the payload."""
    return validated_df.where(col("reason").isNull()).select(
        col("object_id").alias("load_seq"),
        "run_id",
        silver_path("object_path").alias("object_path"),
        "pair",
        *NUMERIC_COLUMNS,
        "trade_id",
        "exchange_time",
        "extracted_at",
    )


def get_rejected_objects(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("reason").isNotNull())


def nullify_quarantine_columns(validated_df: DataFrame, *names: str) -> DataFrame:
    """Set quarantine-only columns to null in valid rows to reduce cache size."""
    return validated_df.withColumns(
        {name: when(col("reason").isNotNull(), col(name)) for name in names}
    )


def drop_invalid_numbers(
    payload: Column, keys: Sequence[str] = ("bid", "ask", "volume")
) -> Column:
    """Repair a payload by dropping any of ``keys`` with an invalid numeric value, so they default to 0."""

    def repair_payload(members: Column) -> Column:
        invalid_keys = array_compact(
            array(
                *(when(isnull(parse_number(member(members, key))), key) for key in keys)
            )
        )
        return drop_members(payload, members, invalid_keys)

    return let(parse_object(payload), repair_payload)


def get_first_row_per_file(quotes: DataFrame) -> DataFrame:
    """Return the first row of each file, valid or not, with a count of the remaining rows."""
    row = struct(*quotes.drop("object_path", "run_id").columns)
    return (
        quotes.groupBy("object_path")
        .agg(
            min_by(row, "load_seq").alias("first"), (count("*") - 1).alias("n_ignored")
        )
        .select("object_path", "first.*", "n_ignored")
    )


def _rejection_struct(reason: Column, key: str | None) -> Column:
    return named_struct(reason=reason, bad_key=lit(key).cast("string"))
