"""Test estimators and models against brute-force results, synthetic patterns and held-out data."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotelake.models import anomalies, neighbours
from quotelake.models.clusters import FEATURES, BehaviourClusters
from quotelake.models.forecast import VolatilityModel, build_forecast_features
from quotelake.models.neighbours import find_comoving_pairs
from quotelake.models.regimes import detect_regime_episodes
from quotelake.operators.returns import compute_ewma_volatility
from quotelake.plans import learning, risk
from quotelake.plans.common_sql import RETURNS
from quotelake.plans.defaults import TRAINING_CUTOFF
from tests.builders import (
    at,
    history,
    point,
    quote,
    make_quotes_df,
    collect_sorted_rows,
    table,
)
from tests.comparison import run_sql


@pytest.fixture(params=["sample_tables", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def expected_returns(tables) -> pd.DataFrame:
    return run_sql(f"FROM {RETURNS} ORDER BY pair, slot", tables).to_pandas()


def returns_table(spark, series: dict):
    rows = [
        (pair, slot, float(value))
        for pair in series
        for slot, value in enumerate(series[pair])
    ]
    non_nan_rows = [row for row in rows if not np.isnan(row[2])]
    return table(spark, non_nan_rows, "pair string, slot bigint, log_return double")


def test_ewma_matches_recurrence_across_blocks(spark):
    values = np.random.default_rng(0).normal(0, 0.01, 3000)
    expected = np.sqrt(pd.Series(values**2).ewm(alpha=0.5, adjust=False).mean())
    actual = collect_sorted_rows(
        compute_ewma_volatility(returns_table(spark, {"A": values}), decay=0.5)
    )
    np.testing.assert_allclose([row[3] for row in actual], expected, rtol=1e-10)


def test_change_quantiles_are_within_rank_error_bound(spark, tables):
    abs_changes = run_sql(
        """SELECT pair, abs(CAST(price - lag(price) OVER w AS DOUBLE) / lag(price) OVER w * 100) AS size
        FROM quote_history WHERE price > 0 WINDOW w AS (PARTITION BY pair ORDER BY extracted_at, id)
        QUALIFY size IS NOT NULL""",
        tables,
    ).to_pandas()
    groups = {
        None: abs_changes["size"],
        **dict(list(abs_changes.groupby("pair")["size"])),
    }
    estimates = collect_sorted_rows(risk.approx_change_quantiles(spark, tables))
    assert {row[:2] for row in estimates} == {
        (pair, p) for pair in groups for p in (50, 90, 99)
    }
    for pair, percentile, n, estimate in estimates:
        assert n == len(groups[pair])
        assert (groups[pair] < estimate * (1 - 1e-9)).sum() <= (
            percentile / 100 + 0.002
        ) * n + 1
        assert (groups[pair] <= estimate * (1 + 1e-9)).sum() >= (
            percentile / 100 - 0.002
        ) * n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    periods = {
        "day": "extracted_at",
        "week": "date_trunc('week', extracted_at)",
        "all": "NULL",
    }
    count_exprs = "count(*), count(DISTINCT pair), count(DISTINCT (pair, extracted_at))"
    queries = [
        f"SELECT '{name}', {start}::DATE, {count_exprs} FROM quote_history GROUP BY ALL"
        for name, start in periods.items()
    ]
    exact = run_sql(" UNION ALL ".join(queries) + " ORDER BY 1, 2", tables).to_pylist()
    for estimate, row in zip(
        collect_sorted_rows(risk.approx_distinct_observations(spark, tables)),
        exact,
        strict=True,
    ):
        expected = tuple(row.values())
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_autoregression_matches_closed_form_ridge_fit(spark, tables):
    expected = {}
    for pair, rows in expected_returns(tables).groupby("pair"):
        by_slot = rows.set_index("slot")["log_return"]
        lagged = pd.DataFrame(
            {k: by_slot.reindex(by_slot.index - k).to_numpy() for k in range(4)}
        ).dropna()
        if len(lagged) >= 48:
            y = lagged[0].to_numpy()
            x = lagged[[1, 2, 3]].to_numpy()
            coef = np.linalg.solve(x.T @ x + 1e-8 * np.eye(3), x.T @ y)
            expected[pair] = pytest.approx(
                (len(y), *coef, np.sqrt(np.mean((y - x @ coef) ** 2))), rel=1e-7
            )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(learning.pair_autoregression(spark, tables))
    } == expected


def test_forecast_is_no_worse_than_linear_baseline_on_holdout(spark, tables):
    samples = run_sql(
        f"""WITH hours AS (
            SELECT pair, date_trunc('hour', slot_start) AS hour_start, sqrt(sum(log_return ** 2)) AS actual
            FROM {RETURNS} GROUP BY ALL HAVING count(*) = 4)
        SELECT a.*, b.actual AS baseline FROM hours a JOIN hours b
            ON a.pair = b.pair AND a.hour_start = b.hour_start + INTERVAL 1 HOUR ORDER BY 1, 2""",
        tables,
    ).to_pandas()
    train = samples[samples.hour_start < TRAINING_CUTOFF]
    holdout = samples[samples.hour_start >= TRAINING_CUTOFF]
    result = to_pandas(
        learning.volatility_forecast(spark, tables).orderBy("pair", "hour_start")
    )
    pd.testing.assert_frame_equal(
        result[samples.columns], holdout.reset_index(drop=True)
    )
    linear_pred = np.polyval(
        np.polyfit(train.baseline, train.actual, 1), result.baseline
    )
    assert (result.predicted >= 0).all()
    assert np.linalg.norm(result.predicted - result.actual) <= 1.02 * np.linalg.norm(
        linear_pred - result.actual
    )


def test_forecast_has_no_lookahead_leakage(spark):
    rng = np.random.default_rng(0)
    series = {f"P{n}": rng.normal(0, 0.001 * (n + 1), 400) for n in range(12)}
    model = VolatilityModel.fit(build_forecast_features(returns_table(spark, series)))
    test_series = {
        "same": series["P0"],
        "shocked": np.concatenate([series["P0"][:200], series["P9"][200:]]),
    }
    forecasts = to_pandas(
        model.predict(build_forecast_features(returns_table(spark, test_series)))
    )
    by_hour = forecasts.pivot(index="hour_start", columns="pair", values="predicted")
    assert list(by_hour.same == by_hour.shocked) == [True] * 50 + [False] * 50
    assert (
        list(forecasts[forecasts.actual.isna()].hour_start) == [by_hour.index[-1]] * 2
    )


def test_clusters_converge_with_inertia_no_worse_than_quartiles(
    spark, tables, tmp_path
):
    clusters_df = learning.pair_behaviour_clusters(spark, tables, str(tmp_path))
    actual = to_pandas(clusters_df.orderBy("mean_abs_return", "pair")).set_index("pair")
    expected_features = (
        run_sql(
            f"""SELECT pair, avg(abs(log_return)), avg((log_return = 0)::INT), avg((abs(log_return) > 0.01)::INT)
        FROM {RETURNS} GROUP BY pair HAVING count(*) >= 24""",
            tables,
        )
        .to_pandas()
        .set_index("pair")
    )
    points = actual[list(FEATURES)]
    np.testing.assert_allclose(points.sort_index(), expected_features.sort_index())
    points = ((points - points.mean()) / points.std()).fillna(0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(actual.cluster_id).mean()
    nearest = centroids.index[
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    quartiles = np.repeat(
        range(4), [len(part) for part in np.array_split(range(len(points)), 4)]
    )
    assert (
        set(actual.cluster_id) <= {0, 1, 2, 3}
        and (nearest == actual.cluster_id).mean() >= 0.98
    )
    assert compute_inertia(actual.cluster_id) <= compute_inertia(quartiles) + 1e-9
    loaded_model = BehaviourClusters.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        loaded_model.assign(clusters_df.drop("cluster_id"))
    ) == collect_sorted_rows(clusters_df)


def test_clustering_handles_fewer_pairs_than_clusters(spark):
    schema = "pair string, mean_abs_return double, zero_share double, jump_share double"
    features_df = table(spark, [("A", 0.1, 0.5, 0.0), ("B", 0.2, 0.5, 0.0)], schema)
    assert (
        len(
            set(
                collect_sorted_rows(
                    BehaviourClusters.fit(features_df).assign(features_df), "cluster_id"
                )
            )
        )
        == 2
    )


def check_neighbours(actual, returns: pd.DataFrame):
    vectors = returns.pivot(index="pair", columns="slot", values="log_return")
    vectors = vectors[
        (vectors.count(axis=1) >= 24) & (vectors.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    top_matches = {
        pair: cosines[pair][cosines[pair] >= 0.7].nlargest(5) for pair in cosines
    }
    assert len({row[:2] for row in actual}) == len(actual)
    assert all(
        count <= 5 for count in pd.Series([row[0] for row in actual]).value_counts()
    )
    for pair, neighbour, similarity in actual:
        assert 0.7 <= similarity == pytest.approx(cosines[pair][neighbour])
    hits = sum(
        similarity >= top_matches[pair].min() - 1e-9 for pair, _, similarity in actual
    )
    assert hits >= 0.95 * sum(map(len, top_matches.values()))


def test_comoving_pairs_approximate_brute_force_search(spark, tables):
    check_neighbours(
        collect_sorted_rows(learning.approx_comoving_pairs(spark, tables)),
        expected_returns(tables),
    )


def test_comoving_pairs_with_small_buckets_dense_cluster_and_duplicates(spark):
    rng, series = np.random.default_rng(0), {}
    for group, (size, noise) in enumerate([(70, 0.05), (30, 0.0), *[(3, 0.6)] * 50]):
        trend = rng.normal(size=80)
        series |= {
            f"{group}-{n}": trend + noise * rng.normal(size=80) for n in range(size)
        }
    series["flat"], series["short"] = np.zeros(80), series["0-0"][:23]
    series["gappy"] = np.where(np.arange(80) % 4, series["0-0"], np.nan)
    returns_df = returns_table(spark, series)
    check_neighbours(
        collect_sorted_rows(find_comoving_pairs(returns_df, bucket_size=16)),
        to_pandas(returns_df),
    )


def make_correlated_tile(n_members: int, n_slots: int):
    """Return a tile of correlated series with gaps, and their exact neighbours as {(pair, neighbour): similarity}."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=n_slots) + 0.6 * rng.normal(size=(n_members, n_slots))
    vectors *= rng.random(vectors.shape) < 0.8
    series = {
        "slots": [np.flatnonzero(row) * 3 for row in vectors],
        "returns": [row[row != 0] for row in vectors],
    }
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {}
    for member, unit_vector in enumerate(unit_vectors):
        cosines = unit_vectors @ unit_vector
        top_matches = [
            neighbour
            for neighbour in np.argsort(-cosines)[1:6]
            if cosines[neighbour] >= 0.7
        ]
        expected |= {
            (str(member), str(neighbour)): cosines[neighbour]
            for neighbour in top_matches
        }
    tile = pa.table({"pair": list(map(str, range(n_members)))} | series)
    return (
        pa.Table.from_batches(tile.to_batches(max_chunksize=n_members // 3)),
        expected,
    )


def similarities_by_pair(matches: pa.Table) -> dict:
    return {
        (row["pair"], row["neighbour"]): row["similarity"]
        for row in matches.to_pylist()
    }


def test_full_tile_search_is_exact_with_bounded_memory():
    tile, expected = make_correlated_tile(4096, 100)
    tracemalloc.start()
    try:
        actual = neighbours._find_top_matches(tile, 5, 0.7)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    assert len(actual) == len(expected) and similarities_by_pair(
        actual
    ) == pytest.approx(expected)


@pytest.mark.parametrize("n_members, n_slots", [(1, 100), (3, 7), (16, 1), (49, 59)])
def test_neighbours_are_independent_of_matmul_block_size(
    monkeypatch, n_members, n_slots
):
    monkeypatch.setattr(neighbours, "MEMBERS_PER_PRODUCT", n_members)
    monkeypatch.setattr(neighbours, "SLOTS_PER_PRODUCT", n_slots)
    tile, expected = make_correlated_tile(50, 60)
    actual = neighbours._find_top_matches(tile, 5, 0.7)
    assert len(actual) == len(expected) > 0 and similarities_by_pair(
        actual
    ) == pytest.approx(expected)


def test_comoving_pairs_use_lsh_even_for_small_inputs(spark):
    """At this miss rate, LSH uses one hash table and misses matches that an all-pairs search would find."""
    rng = np.random.default_rng(0)
    trends = rng.normal(size=(30, 200))
    series = {
        f"{group}-{n}": trends[group] + 0.5 * rng.normal(size=200)
        for group in range(30)
        for n in (0, 1)
    }
    assert (
        0
        < find_comoving_pairs(returns_table(spark, series), miss_rate=0.9).count()
        < 45
    )


def test_regime_detection_recovers_synthetic_episodes(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.repeat([False, True, False, True, False], [200, 60, 300, 90, 150])
    steady = rng.normal(0, 0.001, 500)
    steady[250] = 0.05
    series = {"steady": steady, "flat": [0] * 50, "new": [0.1]}
    series["rarely traded"] = rng.normal(0, 0.01, 500) * (rng.random(500) < 0.2)
    series["switching"] = rng.normal(0, np.where(is_turbulent, 0.004, 0.001))
    episodes = to_pandas(
        detect_regime_episodes(returns_table(spark, series)).orderBy("pair", "episode")
    )
    assert episodes.groupby("pair").n_returns.sum().to_dict() == {
        pair: len(series[pair]) for pair in series
    }
    others = episodes[episodes.pair != "switching"]
    switching = episodes[episodes.pair == "switching"]
    assert list(others.regime) == ["calm"] * 4
    assert list(switching.regime) == ["calm", "turbulent", "calm", "turbulent", "calm"]
    assert list(switching.ended_at)[:-1] == list(switching.started_at)[1:]
    assert (
        np.repeat(switching.regime == "turbulent", switching.n_returns) == is_turbulent
    ).mean() > 0.97


def test_tighter_convergence_tolerance_does_not_change_episodes(spark, sample_tables):
    returns_df = spark.createDataFrame(
        expected_returns(sample_tables)[["pair", "slot", "log_return"]]
    )
    default_df = detect_regime_episodes(returns_df)
    strict_df = detect_regime_episodes(returns_df, tolerance=1e-11)
    assert collect_sorted_rows(
        default_df, "pair", "started_at", "regime"
    ) == collect_sorted_rows(strict_df, "pair", "started_at", "regime")


def test_episodes_cover_every_return(spark, tables):
    episodes = to_pandas(learning.volatility_regimes(spark, tables))
    counts = expected_returns(tables).groupby("pair").size()
    assert episodes.groupby("pair").n_returns.sum().to_dict() == counts.to_dict()
    assert episodes.confidence.between(0.5, 1 + 1e-9).all()


@pytest.fixture(scope="module")
def reasons_for(spark, tmp_path_factory):
    """Return a function that scores random-walk quotes 300-399, with injected faults, against a saved profile."""
    rng = np.random.default_rng(0)
    prices = (100 * np.exp(np.cumsum(rng.normal(0, 0.002, 400)))).round(4)

    def make_quote(n, inject_fault=lambda price: {}):
        defaults = {
            "price": prices[n],
            "bid": prices[n],
            "ask": prices[n] * (1 + rng.uniform(4e-4, 6e-4)),
            "volume_24h": 1.0,
            "exchange_time": at(15 * n - rng.uniform(0.01, 0.1)).isoformat(),
        }
        return quote(n, "A-B", minutes=15 * n, **defaults | inject_fault(prices[n]))

    history_df = history(
        spark, *(point(n, "A-B", prices[n], 15 * n) for n in range(300))
    )
    profiles_path = f"{tmp_path_factory.mktemp('model')}/profiles"
    anomalies.fit_profiles(
        history_df, make_quotes_df(spark, *map(make_quote, range(200, 300)))
    ).write.parquet(profiles_path)

    def score_with_faults(faults):
        batch_df = make_quotes_df(
            spark,
            *(
                make_quote(n, faults[n]) if n in faults else make_quote(n)
                for n in range(300, 400)
            ),
        )
        anomalies_df = anomalies.score_quotes(
            batch_df, history_df, spark.read.parquet(profiles_path)
        ).where("is_anomaly")
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                anomalies_df, "load_seq", "reason", "anomaly_score"
            )
        }

    return score_with_faults


def test_flags_exactly_the_injected_faults(reasons_for):
    faults = {
        310: ("price_move", lambda price: {"price": price * 100}),
        320: ("price_move", lambda price: {"price": price * 10_000}),
        330: ("volume_move", lambda price: {"volume_24h": 30.0}),
        340: ("off_mid", lambda price: {"bid": price * 2, "ask": price * 2.001}),
        350: ("spread", lambda price: {"ask": price * 1.2}),
        360: ("spread", lambda price: {"ask": price * 0.99}),
        370: ("clock_lag", lambda price: {"exchange_time": at(0).isoformat()}),
        380: ("unusable", lambda price: {"price": np.nan}),
        390: ("unusable", lambda price: {"extracted_at": "never"}),
    }
    flagged = reasons_for({n: inject_fault for n, (_, inject_fault) in faults.items()})
    assert {n: reason for n, (reason, _) in flagged.items()} == {
        n: reason for n, (reason, _) in faults.items()
    }
    assert (
        flagged[320][1] == pytest.approx(2 * flagged[310][1], rel=0.01)
        and flagged[310][1] > 1000
    )


def test_persistent_fault_is_flagged_until_recovery(reasons_for):
    faults = dict.fromkeys(range(300, 364), lambda price: {"price": price * 100})
    assert reasons_for(faults).keys() == faults.keys()


def test_market_level_shift_is_eventually_accepted(reasons_for):
    def apply_level_shift(price):
        return {"price": price * 1.05, "bid": price * 1.05, "ask": price * 1.0505}

    flagged = reasons_for(dict.fromkeys(range(310, 400), apply_level_shift))
    assert min(flagged) == 310 and max(flagged) < 330


def test_all_silver_quotes_are_scored_with_low_anomaly_rate(spark, sample_tables):
    scores = to_pandas(learning.quote_anomaly_scores(spark, sample_tables))
    expected_load_seqs = run_sql(
        "SELECT load_seq FROM silver_quotes ORDER BY 1", sample_tables
    )["load_seq"]
    assert sorted(scores.load_seq) == expected_load_seqs.to_pylist()
    assert (
        np.isfinite(scores.anomaly_score).all() and 0 < scores.is_anomaly.mean() < 0.05
    )
