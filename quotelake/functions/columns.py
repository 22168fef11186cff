"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    create_map,
    explode,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str

# Sort key for a pair's history: poll time, with load order as the tiebreaker.
TIME_ORDER = ("extracted_at", "id")


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from named fields. Structs compare field by field, in the order given."""
    return struct(*(column(value).alias(name) for name, value in fields.items()))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    value = column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def first_by_order(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = TIME_ORDER
) -> Column:
    """Return the value from each group's first row, using partial aggregation before the shuffle."""
    return min_by(value, struct(*order_by))


def latest(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = TIME_ORDER
) -> Column:
    """Return the value from each group's last row, using partial aggregation before the shuffle."""
    return max_by(value, struct(*order_by))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a value in a generator so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    expensive parsing for each reference. It does not push filters below a generator.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def explode_named_values(values: dict[str, Column]) -> Column:
    """Unpivot named values into one (name, value) row each."""
    return explode(
        create_map(*(expr for name in values for expr in (lit(name), values[name])))
    )


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal, sent to Spark in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def find_floor_index(sorted_values: list[int], value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``, returning 0 if there is none."""
    sorted_array = complex_literal(sorted_values, "array<long>")
    steps = complex_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
