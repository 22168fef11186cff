"""Homomorphic fingerprints of a text's multiset of paragraphs.

Each paragraph is hashed to a vector of 256 lanes, and a fingerprint is the sum of these modulo 2^16.
Fingerprints are therefore order-independent, and a paragraph can be inserted or deleted without reading
the rest of the text. A paragraph is a non-blank line, compared exactly. Null or blank text has the zero
fingerprint.

A paragraph's lane values are small and centred on zero, so sums rarely wrap around and the angle between
two fingerprints estimates the angle between the multisets. Different multisets do not collide by accident
unless counts differ by multiples of 2^15; the hash is not designed to resist adversarial collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    col,
    conv,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quotelake.functions.columns import ColumnOrName, column, let
from quotelake.llm.text import digest, null_to_empty

N_LANES = 256
MODULUS = 1 << 16

_LANES_PER_HASH = 8


def paragraph_vector(paragraph: ColumnOrName) -> Column:
    """Return ``N_LANES`` odd integers from -255 to 255, derived from the paragraph's digest."""

    def hash_to_lanes(hash_value: Column) -> Column:
        hash_bytes = (
            shiftright(hash_value, 8 * byte_index).bitwiseAND(255)
            for byte_index in range(_LANES_PER_HASH)
        )
        return array(*(byte.cast("int") * 2 - 255 for byte in hash_bytes))

    counters = sequence(lit(1), lit(N_LANES // _LANES_PER_HASH))
    hashes = let(
        digest(paragraph),
        lambda seed: transform(counters, lambda counter: xxhash64(counter, seed)),
    )
    return flatten(transform(hashes, hash_to_lanes))


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Compute the fingerprint of a whole text as an array of ``N_LANES`` integers."""
    return insert_paragraphs(array_repeat(lit(0), N_LANES), text)


def insert_paragraphs(fingerprint_col: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added."""
    return _add_paragraphs(fingerprint_col, text, 1)


def delete(fingerprint_col: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed. Inverse of ``insert_paragraphs``."""
    return _add_paragraphs(fingerprint_col, text, -1)


def combine(
    df: DataFrame, group_col: str, fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Aggregate row fingerprints into one fingerprint per group, covering all of its paragraphs."""
    sums = (
        expr(f"int(coalesce(sum(lanes[{lane}]), 0) % {MODULUS})")
        for lane in range(N_LANES)
    )
    grouped = df.select(
        col(group_col).alias("group"), col(fingerprint_col).alias("lanes")
    ).groupBy("group")
    return grouped.agg(array(*sums)).toDF(group_col, fingerprint_col)


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return cosine similarity clamped to [0, 1], or 1 for equal fingerprints. Standard error is at most 1/16."""

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: _to_signed(x) * _to_signed(y))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    a, b = column(a), column(b)
    cosine = try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))
    return when(a == b, 1.0).otherwise(least(greatest(cosine, lit(0.0)), lit(1.0)))


def to_hex(fingerprint_col: ColumnOrName) -> Column:
    """Encode a fingerprint as a hex string with four digits per lane."""
    return lower(
        array_join(
            transform(fingerprint_col, lambda lane: lpad(F.hex(lane), 4, "0")), ""
        )
    )


def from_hex(hex_col: ColumnOrName) -> Column:
    hex_lanes = regexp_extract_all(hex_col, lit(".{4}"), 0)
    return transform(hex_lanes, lambda lane: conv(lane, 16, 10).cast("int"))


def _add_paragraphs(
    fingerprint_col: ColumnOrName, text: ColumnOrName, sign: int
) -> Column:
    def add(acc: Column, paragraph: Column) -> Column:
        return zip_with(
            acc,
            paragraph_vector(paragraph),
            lambda a, b: (a + b * sign).bitwiseAND(MODULUS - 1),
        )

    paragraphs = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S")
    )
    return aggregate(paragraphs, column(fingerprint_col), add)


def _to_signed(lane: Column) -> Column:
    return lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2
