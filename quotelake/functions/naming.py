"""Expressions for currency-pair symbols and the lineage paths of lake objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from quotelake.functions.clock import format_utc_timestamp
from quotelake.functions.columns import ColumnOrName, column

PATH_PREFIX = "ticker"


def is_currency_pair(pair: ColumnOrName = "pair") -> Column:
    """Check that a pair matches BASE-QUOTE: exactly one hyphen with text on both sides."""
    return column(pair).rlike(r"\A[^-]++-[^-]++\z")


def base_currency(pair: ColumnOrName = "pair") -> Column:
    return substring_index(pair, "-", 1)


def quote_currency(pair: ColumnOrName = "pair") -> Column:
    return substring_index(pair, "-", -1)


def bronze_path(
    pair: ColumnOrName, polled_at: ColumnOrName, prefix: str = PATH_PREFIX
) -> Column:
    """Build the path ``{prefix}/{pair}/YYYY/MM/DD/{pair}_YYYYMMDDTHHMMSS.json`` from the UTC poll time."""
    timestamp = format_utc_timestamp(polled_at)
    date_path = translate(substring(timestamp, 1, 10), "-", "/")
    file_timestamp = translate(timestamp, "-:", "")
    filename = concat(pair, lit("_"), file_timestamp, lit(".json"))
    return concat_ws("/", lit(prefix), pair, date_path, filename)


def silver_path(path: ColumnOrName) -> Column:
    """Replace everything from the path's last dot with ``.parquet``, or append it if there is no dot."""
    return concat(regexp_replace(path, r"\.[^.]*+\z", ""), lit(".parquet"))


def extract_path_date(
    path: ColumnOrName, pair: ColumnOrName, prefix: str = PATH_PREFIX
) -> Column:
    """Extract the date from a path starting with ``{prefix}/{pair}/YYYY/MM/DD/``; return null otherwise."""
    pair_prefix = concat(lit(f"{prefix}/"), pair, lit("/"))
    date_path = substr(path, length(pair_prefix) + 1, lit(11))
    matches_layout = column(path).startswith(pair_prefix) & date_path.rlike(
        r"\A(?!0000)\d{4}/\d\d/\d\d/"
    )
    return when(
        matches_layout,
        translate(substring(date_path, 1, 10), "/", "-").try_cast("date"),
    )
