"""Builders for small input tables."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from quotelake import schemas

START = datetime(2025, 12, 27, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.PRICE_TYPE: pa.decimal128(20, 8),
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in re.findall(r"(\w+) (\S+?)(?:, |$)", schema)
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def table(spark, rows: list[tuple], schema: str):
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    collected = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in collected.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that is incremented on every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    return df.rdd.map(lambda row: read_count.add(1) or row).toDF(df.schema), read_count


def make_pairs_df(spark, *pairs: str):
    return table(spark, [(pair,) for pair in pairs], schemas.TRACKED_PAIRS)


def quote(
    load_seq: int, pair: str, price: float, minutes: float = 0, **changes
) -> tuple:
    """Build a Silver row that passes Gold validation by default; ``changes`` overrides its fields."""
    row = {
        "load_seq": load_seq,
        "run_id": 1,
        "object_path": f"ticker/{pair}/2025/12/27/{load_seq}.parquet",
        "pair": pair,
        "price": float(price),
        "bid": 1.0,
        "ask": 2.0,
        "volume_24h": 3.0,
        "trade_id": load_seq,
        "exchange_time": at(minutes).isoformat(),
        "extracted_at": at(minutes).isoformat(),
    }
    return tuple((row | changes).values())


def make_quotes_df(spark, *rows: tuple):
    return table(spark, list(rows), schemas.SILVER_QUOTES)


def point(row_id: int, pair: str, price, minutes: float) -> tuple:
    return row_id, pair, Decimal(str(price)), Decimal(1), at(minutes), at(minutes + 1)


def history(spark, *rows: tuple):
    return table(spark, list(rows), schemas.QUOTE_HISTORY)


def make_response(
    response_id: int, pair: str, body: str | None, status: int | None = 200, minutes=0
) -> tuple:
    return response_id, 1, pair, 1, at(minutes), status, 100, body


def responses(spark, *rows: tuple):
    return table(spark, list(rows), schemas.TICKER_RESPONSES)
