"""Rule-based quality filtering with metrics that are computed once and reused across policies.

The rule results hold each document's metrics and a bitmask of its failed rules. A policy is a set of
rules, so applying it takes one bitwise test, and rule ablations are derived from the counts per
distinct bitmask. Neither operation rereads the text.

Words are delimited by ASCII whitespace. Lines are split on ``\\n`` and counted only if they contain a
word. Lengths are in code points. Null or empty text scores 0 on every metric and fails as too short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    when,
)

from quotelake.functions.columns import prevent_filter_pushdown, let, named_struct
from quotelake.llm.text import select_id_and_text, indices, words

WINDOW_WORDS = 5

# Failure condition per rule. A rule's index is its bit position, so append new rules to keep stored results valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "brief": "n_words < 50",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(map(bit_of, set(self.rules)))

    def rejects(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "odd_word_length",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "brief", "mostly_bullets", "trailing_off")
)


def bit_of(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return doc_id, quality metrics and ``failure_bits`` for each row, without a shuffle.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 5-grams that repeat within the text, including their first occurrence.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized = select_id_and_text(docs).select(
        "*", inline(array(named_struct(words=words(), lines=lines)))
    )
    metrics = {name: value.cast("long") for name, value in _quality_metrics().items()}
    doc_metrics = tokenized.select(
        "doc_id", prevent_filter_pushdown(named_struct(**metrics)).alias("all")
    ).select("doc_id", "all.*")
    failure_bits = sum(
        expr(condition).cast("long") * bit_of(rule) for rule, condition in RULES.items()
    )
    return doc_metrics.withColumn("failure_bits", failure_bits)


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return rule_results.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count the documents that fail each rule, and the documents and words that only that rule would reject.

    The latter would be restored by removing the rule from the policy, or filtered out by adding it.
    Empty input returns no rows.
    """
    mask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = array(
        *(named_struct(rule=lit(rule), bit=lit(bit_of(rule))) for rule in RULES)
    )
    bits, bit = col("failure_bits"), col("bit")
    is_failure = bits.bitwiseAND(bit) != 0
    is_sole_failure = bits.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    by_rule = mask_counts.select("*", inline(rules)).groupBy(
        "rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy")
    )
    return by_rule.agg(
        F.sum(is_failure.cast("long") * col("n_docs")).alias("n_failing"),
        F.sum(is_sole_failure.cast("long") * col("n_docs")).alias("n_hinging"),
        F.sum(is_sole_failure.cast("long") * col("n_words")).alias("words_hinging"),
    )


def _quality_metrics() -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def count_lines(predicate) -> Column:
        return size(F.filter("lines", predicate))

    word_chars = length(array_join("words", ""))
    return {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_letters": word_chars - count_matches(r"[^\p{L}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_lines(
            lambda line: left(ltrim(line), lit(2)).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Duplicates are found by sorting. Most texts have none, so a cheaper hash-based check runs first.
    """

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, n: acc + n)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, start: named_struct(window=ngram, start=start)
            )
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    return let(
        transform(indices(size(tokens) - (WINDOW_WORDS - 1)), get_ngram),
        count_from_ngrams,
    )
