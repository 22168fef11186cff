"""Detect licenses by matching digests of canonicalized text.

Canonicalization removes differences that the SPDX matching guidelines treat as insignificant: case,
punctuation, line breaks, list numbers, copyright lines and spelling variants. Digests are looked up for
the full text and for each paragraph and line, so notices embedded in longer texts are also detected.
Matching is exact: changing a single word prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from quotelake.functions.columns import (
    ColumnOrName,
    prevent_filter_pushdown,
    let,
    named_struct,
)
from quotelake.llm.license_texts import FULL_TEXT_DIGESTS, get_license_texts
from quotelake.llm.text import create_literal_df, select_id_and_text, null_to_empty

# Maps lowercase spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authorise": "authorize",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "sub licens": "sublicens",
    "whilst": "while",
}

# Require a year or copyright symbol to avoid matching wrapped lines such as "copyright notice, this".
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4})|©|\(c\) *\d{4})[^\n]*"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?=\s)"
# Indentation and comment markers may precede either pattern. A list number may also follow a sentence.
_LINE_PREFIX = r"[^\p{L}\p{N}\n]{0,80}?"
_IGNORED_TEXT = (
    rf"(\n){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})|[.:;] +\(?{_LIST_NUMBER}"
)


def canonicalize_text(text: ColumnOrName = "text") -> Column:
    """Return the text's significant words, lowercased and separated by single spaces."""
    return _normalize_spelling(_canonicalize_lines(text))


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of about 1,000 (license, text, digest) rows. Long licenses have only a digest."""
    texts = create_literal_df(spark, get_license_texts(), "license string, text string")
    digests = create_literal_df(
        spark, FULL_TEXT_DIGESTS, "license string, digest string"
    )
    return texts.unionByName(digests, allowMissingColumns=True)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return doc_id, canonical_sha256, whole_text_license and the sorted ``licenses`` detected in each row.

    ``catalogue`` (license, text) replaces the built-in catalogue. If licenses share a canonical text,
    the one whose name sorts first is used. Texts without significant words never match. A catalogue
    row may supply a ``canonical_sha256`` in an optional ``digest`` column instead of the text.
    """
    license_digests = _get_catalogue_digests(
        default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    texts = select_id_and_text(docs).select(
        "doc_id", prevent_filter_pushdown(_canonicalize_lines("text")).alias("lines")
    )
    segments = texts.select(
        "doc_id", prevent_filter_pushdown(xxhash64("lines")).alias("layout"), "lines"
    )
    segments = segments.select(
        "doc_id",
        "layout",
        posexplode(_hash_text_segments(col("lines"))).alias("unit", "digest"),
    )
    is_full_text = col("unit") == 0
    joined = segments.join(
        broadcast(license_digests) if catalogue is None else license_digests,
        "digest",
        "left",
    )
    doc_licenses = (
        joined.where(is_full_text | isnotnull("license"))
        .groupBy("doc_id", "layout")
        .agg(
            F.min(
                when(
                    is_full_text,
                    named_struct(
                        canonical_sha256="digest", whole_text_license="license"
                    ),
                )
            ).alias("whole"),
            sort_array(collect_set("license")).alias("licenses"),
            count_if(is_full_text).alias("n_rows"),
        )
    )
    with_duplicates = doc_licenses.withColumn(
        "copy", explode(sequence(lit(1), "n_rows"))
    )
    return with_duplicates.select("doc_id", "whole.*", "licenses")


def _get_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    texts = catalogue.select(
        "license", prevent_filter_pushdown(canonicalize_text()).alias("text")
    ).where(col("text") != "")
    digests = texts.select("license", sha2("text", 256).alias("digest"))
    if "digest" in catalogue.columns:
        digests = digests.union(catalogue.select("license", "digest").dropna())
    return digests.groupBy("digest").agg(F.min("license").alias("license"))


def _canonicalize_lines(text: ColumnOrName) -> Column:
    """Lowercase the text and strip copyright lines, list numbers and punctuation, preserving line breaks."""
    lowercased = concat(
        lit("\n"), replace(lower(null_to_empty(text)), lit("&"), lit(" and "))
    )
    return regexp_replace(
        regexp_replace(lowercased, _IGNORED_TEXT, "$1"), r"[^\p{L} \p{N}\n]+", " "
    )


def _hash_text_segments(lines: Column) -> Column:
    """Return the full-text digest, followed by the digests of the distinct paragraphs and lines."""
    paragraphs = let(
        split(lines, r"(?<=.)\n *\n"), lambda parts: when(size(parts) > 1, parts)
    )
    parts = array_distinct(concat(coalesce(paragraphs, array()), split(lines, "\n")))
    segments = array_prepend(F.filter(parts, lambda part: trim(part) != ""), lines)
    return transform(segments, lambda segment: sha2(_normalize_spelling(segment), 256))


def _normalize_spelling(lines: Column) -> Column:
    single_spaced = trim(
        regexp_replace(replace(lines, lit("\n"), lit(" ")), "  +", " ")
    )
    return reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        SPELLING_VARIANTS.items(),
        single_spaced,
    )
