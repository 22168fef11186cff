import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from quotelake.llm.mixing import MixConfig, allocate_with_caps, mix_sources
from quotelake.llm.queries import source_mix
from quotelake.llm.splitting_tree import sample_hypergeometric, split_quotas
from quotelake.runtime import materialize
from tests.llm.corpora import (
    tokenize_lowercase,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)


def redistribute_with_caps(total, weights, caps):
    """Allocate ``total`` by weight, redistributing the excess until no allocation exceeds its cap."""
    capped = set()
    while True:
        uncapped_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        scale = Fraction(total - sum(caps[i] for i in capped)) / uncapped_weight
        allocations = [
            caps[i] if i in capped else scale * weight
            for i, weight in enumerate(weights)
        ]
        over_cap = {
            i for i, allocation in enumerate(allocations) if allocation > caps[i]
        }
        if not over_cap:
            return allocations
        capped |= over_cap


@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 100)), max_size=8),
)
def test_capped_allocation_matches_iterative_redistribution(total, sources):
    weights = [Fraction(weight) for weight, _ in sources]
    caps = [cap for _, cap in sources]
    assert allocate_with_caps(Fraction(total), weights, caps) == redistribute_with_caps(
        total, weights, caps
    )


def test_samples_match_exact_hypergeometric_quantiles(spark):
    def compute_quantile(population, successes, draws, probability):
        cumulative_counts = accumulate(
            math.comb(successes, n) * math.comb(population - successes, draws - n)
            for n in range(draws + 1)
        )
        return next(
            n
            for n, total in enumerate(cumulative_counts)
            if Fraction(total, math.comb(population, draws)) > probability
        )

    rng = random.Random(9)
    sizes = [rng.choice([0, 1, 5, 60, 1500]) for _ in range(200)]
    cases = [(n, rng.randint(0, n), rng.randint(0, n), rng.random()) for n in sizes]
    cases_df = spark.createDataFrame(
        [*cases, (10**10, 4 * 10**9, 5 * 10**9, 0.5)],
        "a long, b long, c long, d double",
    )
    actual = [
        row[0]
        for row in cases_df.select(sample_hypergeometric(*map(col, "abcd"))).collect()
    ]
    assert actual == [*(compute_quantile(*case) for case in cases), 2 * 10**9]


def test_split_quotas_preserves_totals_balances_shards_and_matches_shuffle_variance(
    spark,
):
    quotas = [20_000, 0, 7, 9_000, 1_000]
    n_shards = 300
    rows = split_quotas(spark, quotas, n_shards, 0, materialize).collect()
    counts = np.zeros((n_shards, len(quotas)))
    for shard, source, _, count in rows:
        counts[shard, source] = count
    assert counts.sum(axis=0).tolist() == quotas and set(counts.sum(axis=1)) == {
        100,
        101,
    }
    ranges = sorted(
        (row.first, row.first + row["count"]) for row in rows if row.source_number == 3
    )
    assert ranges[0][0] == 0 and all(
        previous[1] == current[0] for previous, current in pairwise(ranges)
    )
    proportions = np.array(quotas) / sum(quotas)
    assert counts.var(axis=0) == pytest.approx(
        100 * proportions * (1 - proportions), rel=0.3
    )


def test_mix_keeps_rows_intact_and_interleaves_sources_regardless_of_partitioning(
    spark,
):
    rng = random.Random(10)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(600)
    ] + edge_case_rows()[:-1]
    source = when(col("doc_id") >= 580, "unlisted").when(col("doc_id") >= 100, "large")
    docs = table(spark, rows).withColumn("source", source)
    config = MixConfig(
        {"large": 1, None: 3}, volume=1, max_epochs=3, block_words=40, shard_blocks=25
    )
    result = mix_sources(docs, config)
    assert result.columns == [*docs.columns, "shard", "position"]
    mixed_rows = result.collect()
    assert Counter(mixed_rows) == Counter(
        mix_sources(docs.repartition(11), config).collect()
    )
    null_source_rows = [
        row for row in rows if (row[0] or 0) < 100 and tokenize_lowercase(row[1])
    ]
    assert Counter(row[:2] for row in mixed_rows if row.source is None) == Counter(
        null_source_rows * 3
    )
    assert sum(len(tokenize_lowercase(row.text)) for row in mixed_rows) == sum(
        len(tokenize_lowercase(text)) for _, text in rows
    )
    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    assert len(shards) >= 9
    for shard_rows in shards.values():
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert {row.source for row in shard_rows} == {"large", None}


@pytest.mark.parametrize(
    "rows, n_drawn",
    [([], 0), ([(1, None), (2, " ")], 0), ([(1, "long " * 100_000)], 2)],
)
def test_handles_empty_blank_and_single_document_inputs(spark, rows, n_drawn):
    docs = table(spark, rows).withColumn("source", lit("only"))
    assert mix_sources(docs, MixConfig([1], volume=5)).count() == n_drawn


def test_query_meets_source_targets_within_tolerance(spark, sample_tables):
    sizes = Counter()
    for source, text in read_sample_rows(sample_tables, columns=("source", "text")):
        sizes[source] += len(tokenize_lowercase(text))
    sources = sorted(sizes)
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources))]
    caps = [2 * sizes[name] for name in sources]
    targets = dict(
        zip(
            sources,
            redistribute_with_caps(Fraction(3, 2) * sizes.total(), weights, caps),
        )
    )
    sampled_words = Counter()
    for row in source_mix(spark, sample_tables).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) < 0.01 * target
        for source, target in targets.items()
    )
