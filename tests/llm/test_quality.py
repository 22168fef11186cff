import random
from collections import Counter

from quotelake.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    bit_of,
    evaluate_rules,
)
from quotelake.llm.queries import quality_ledger
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
    write_tables,
)


def expected_quality_metrics(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def distinct_words(n, first=0):
    return " ".join(f"word{i}" for i in range(first, first + n))


# Synthetic texts that each fail exactly one quality rule.
LOW_QUALITY_TEXTS = {
    "repeated_words": distinct_words(50) + " " + distinct_words(10),
    "repeated_lines": distinct_words(50) + "\nagain" * 3,
    "many_symbols": distinct_words(50) + "######",
    "mostly_capitals": distinct_words(50).upper(),
    "few_letters": distinct_words(50, first=10_000),
    "odd_word_length": distinct_words(50).replace("word", "word" * 6),
    "brief": distinct_words(49),
    "mostly_bullets": "- " + distinct_words(50),
    "trailing_off": distinct_words(50) + "...",
}


def test_quality_ledger_matches_brute_force_and_labels(spark, sample_tables, tmp_path):
    rng = random.Random(7)
    texts = [
        random_text(rng, rng.randrange(40), 2).replace("w1 w1 ", "w1\n")
        for _ in range(200)
    ]
    texts += [f"{distinct_words(n)} {distinct_words(5)}" for n in (4, 5, 44, 45)] + [
        "x " * 30_000,
        "a\r\na\n\n \n \na",
    ]
    rows = (
        read_sample_rows(sample_tables)
        + list(enumerate(texts, 10**6))
        + edge_case_rows()
    )
    result = quality_ledger(
        spark, write_tables(tmp_path, documents=table(spark, rows))
    ).collect()
    assert Counter(row[:7] for row in result) == Counter(
        expected_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)
    labels = dict(read_sample_rows(sample_tables, "labels", ("doc_id", "quality")))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in result
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_rules_set_failure_bits_and_policies_enforce_only_their_rules(spark):
    ledger_df = evaluate_rules(
        table(
            spark,
            list(
                enumerate([*LOW_QUALITY_TEXTS.values(), distinct_words(50) + "#####"])
            ),
        )
    )
    assert [row.failure_bits for row in sorted(ledger_df.collect())] == [
        *map(bit_of, LOW_QUALITY_TEXTS),
        0,
    ]
    for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY):
        actual = [
            (row.kept, row.policy_version)
            for row in sorted(apply_policy(ledger_df, policy).collect())
        ]
        assert actual == [
            (rule not in policy.rules, policy.version)
            for rule in (*LOW_QUALITY_TEXTS, None)
        ]


def test_ablations_match_toggling_each_policy_rule(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        LOW_QUALITY_TEXTS["many_symbols"],
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
        None,
    ]
    ledger_df = evaluate_rules(table(spark, list(enumerate(texts))))
    rows = ledger_df.collect()
    ablations = {
        row.rule: row[1:] for row in compute_rule_ablations(ledger_df).collect()
    }
    for rule in RULES:
        original_mask, toggled_mask = (
            STANDARD_POLICY.mask,
            STANDARD_POLICY.mask ^ bit_of(rule),
        )
        affected_word_counts = [
            row.n_words
            for row in rows
            if bool(row.failure_bits & original_mask)
            != bool(row.failure_bits & toggled_mask)
        ]
        n_failing = sum(bool(row.failure_bits & bit_of(rule)) for row in rows)
        assert ablations[rule] == (
            rule in STANDARD_POLICY.rules,
            n_failing,
            len(affected_word_counts),
            sum(affected_word_counts),
        )


def test_empty_input_returns_no_ablations(spark):
    assert compute_rule_ablations(evaluate_rules(table(spark, []))).collect() == []
