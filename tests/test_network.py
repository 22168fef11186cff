import math
import random
from decimal import Decimal
from itertools import combinations, pairwise

import pytest

from quotelake import schemas
from quotelake.operators import graph, network
from quotelake.operators.arbitrage import find_arbitrage_cycles
from quotelake.operators.graph import connected_components
from quotelake.operators.network import find_conversion_routes
from quotelake.plans.currencies import arbitrage_cycles
from quotelake.runtime import materialize
from tests.builders import at, collect_sorted_rows, table
from tests.comparison import run_sql


def market(spark, prices: dict[str, float], half_spread: float = 0.0):
    def to_decimal(value):
        return Decimal(f"{value:.8f}")

    rows = [
        (
            pair,
            *(to_decimal(price * (1 + side * half_spread)) for side in (0, -1, 1)),
            None,
            None,
            at(0),
        )
        for pair, price in prices.items()
    ]
    return table(spark, rows, schemas.CURRENT_QUOTES)


def best_conversion_rates(quotes) -> dict[tuple[str, str], float]:
    """Return the best direct rate for each (source, target) currency edge, given (pair, bid, ask) quotes."""
    rates = {}
    for pair, bid, ask in quotes:
        currencies = tuple(pair.split("-"))
        if len(currencies) == 2 and all(currencies) and currencies[0] != currencies[1]:
            for edge, rate in [
                (currencies, bid),
                (currencies[::-1], 1 / ask if ask else None),
            ]:
                if rate and rate > 0:
                    rates[edge] = max(rates.get(edge, 0), float(rate))
    return rates


def has_arbitrage_cycle(rates) -> bool:
    log_gains = {currency: 0.0 for edge in rates for currency in edge}
    for _ in range(len(log_gains) + 1):
        updates = [(b, log_gains[a] + math.log(rate)) for (a, b), rate in rates.items()]
        updates = [
            (currency, value)
            for currency, value in updates
            if value > log_gains[currency] + 1e-7
        ]
        log_gains.update(updates)
    return bool(updates)


def check_arbitrage_cycles(routes_and_gains, rates):
    """Assert that the cycles are valid and unique, and include every profitable two- or three-leg cycle.

    Removing their edges must leave no arbitrage cycle.
    """
    seen = set()
    for route, gain in routes_and_gains:
        assert route[0] == route[-1] == min(route) and len(set(route)) == len(route) - 1
        assert gain > 0 and gain == pytest.approx(
            math.prod(map(rates.get, pairwise(route))) - 1
        )
        assert tuple(route) not in seen
        seen.add(tuple(route))
    short_cycles = [(a, b, a) for a, b in rates if a < b]
    short_cycles += [
        (a, b, c, a)
        for a, b in rates
        for start, c in rates
        if start == b and a < min(b, c)
    ]
    assert seen >= {
        route
        for route in short_cycles
        if math.prod(rates.get(edge, 0) for edge in pairwise(route)) > 1 + 1e-8
    }
    used_edges = {edge for route in seen for edge in pairwise(route)}
    assert bool(seen) == has_arbitrage_cycle(rates)
    assert not has_arbitrage_cycle(
        {edge: rate for edge, rate in rates.items() if edge not in used_edges}
    )


def collect_routes_and_gains(cycles_df):
    return [
        ([row.legs[0].source, *(leg.target for leg in row.legs)], row.gain)
        for row in cycles_df.collect()
    ]


def test_routes_prefer_fewest_hops_then_smallest_neighbour_then_direct_pair(spark):
    prices = {
        "A-T": 2,
        "T-A": 100,
        "T-B": 4,
        "C-A": 3,
        "C-B": 1000,
        "C-D": 2,
        "X-Y": 1,
        "Z-Z": 1,
        "D-T": 0,
    }
    assert collect_sorted_rows(find_conversion_routes(market(spark, prices), "T")) == [
        ("A", 1, "T", 2),
        ("B", 1, "T", 0.25),
        ("C", 2, "A", 6),
        ("D", 3, "C", 3),
        ("T", 0, None, 1),
        *((name, None, None, None) for name in "XYZ"),
    ]


def test_routes_on_long_chains_and_rings_match_bfs(spark):
    rng, prices = random.Random(0), {}
    chains = [
        ("T", "A", 300),
        ("T", "A", 300),
        ("T", "B", 9),
        ("T", "C", 1),
        ("C", "D", 1),
        ("D", "B", 7),
    ]
    chains += [
        ("C", "c", 1),
        ("D", "d", 1),
        ("B", "b", 5),
        ("B", "B", 6),
        ("T", "T", 8),
        ("X", "X", 5),
    ]
    for chain_id, (first, last, length) in enumerate(chains):
        for edge in pairwise(
            [first, *(f"{99 - chain_id}.{n}" for n in range(length - 1)), last]
        ):
            prices["-".join(rng.sample(edge, 2))] = round(rng.uniform(0.5, 2), 4)
    rates = best_conversion_rates(
        (pair, price, price) for pair, price in prices.items()
    )
    expected = dict.fromkeys(
        (currency for currency, _ in rates), (None, None, None)
    ) | {"T": (0, None, 1)}
    for hops in range(1, 301):
        for currency, via in sorted(rates):
            if expected[currency][0] is None and expected[via][0] == hops - 1:
                expected[currency] = (
                    hops,
                    via,
                    rates[currency, via] * expected[via][2],
                )
    actual = collect_sorted_rows(find_conversion_routes(market(spark, prices), "T"))
    assert {row[0]: pytest.approx(row[1:]) for row in actual} == expected


def test_long_chain_with_leaves_needs_few_materializations(spark, monkeypatch):
    materialize_calls = []
    for module in (graph, network):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialize_calls.append(1) or materialize(df),
        )
    prices = {f"C{n + 1}-C{n}": 1.001 for n in range(1000)} | {
        f"L{n}-C{n}": 2 for n in range(1001)
    }
    expected = {f"C{n}": (n, f"C{n - 1}" if n else None, 1.001**n) for n in range(1001)}
    expected |= {f"L{n}": (n + 1, f"C{n}", 2 * 1.001**n) for n in range(1001)}
    actual = collect_sorted_rows(find_conversion_routes(market(spark, prices), "C0"))
    assert {row[0]: pytest.approx(row[1:]) for row in actual} == expected
    assert len(materialize_calls) < 50


def test_connected_components_of_chains_stars_and_rings(spark):
    chain = list(pairwise(range(600)))
    ring = list(pairwise([*range(1000, 1050), 1000]))
    star = [(2000, leaf) for leaf in range(2001, 2300)]
    edges_df = table(spark, [*chain, *ring, *star, (3000, 3000)], "a int, b int")
    node_labels = collect_sorted_rows(connected_components(edges_df))
    assert len(node_labels) == 600 + 50 + 300 + 1
    assert len({label for _, label in node_labels}) == 4
    assert len({(node // 1000, label) for node, label in node_labels}) == 4


def test_detects_long_cycle_unless_fees_exceed_gain(spark):
    ring = {f"C{a}-C{b}": 1.0 for a, b in pairwise([*range(8), 0])} | {
        "C3-C4": 1.01,
        "LEAF-C0": 5,
    }
    ((route, gain),) = collect_routes_and_gains(
        find_arbitrage_cycles(market(spark, ring, 0.001))
    )
    assert route == [f"C{n}" for n in [*range(8), 0]]
    assert gain == pytest.approx(1.01 * 0.999**8 - 1)
    assert find_arbitrage_cycles(market(spark, ring, 0.001), fee=0.001).isEmpty()


def test_detects_cycles_in_long_chains_isolated_rings_and_inverse_pairs(spark):
    long_ring = {f"L{a}-L{b}": 1.0 for a, b in pairwise([*range(400), 0])} | {
        "L7-L8": 2,
        "LEAF-L0": 5,
    }
    isolated_ring = {"A-B": 1, "B-C": 1, "C-A": 0.5}
    inverse_pairs = {"X-Y": 2, "Y-X": 1, "Y-Z": 1}
    assert sorted(
        collect_routes_and_gains(
            find_arbitrage_cycles(
                market(spark, long_ring | isolated_ring | inverse_pairs)
            )
        )
    ) == [
        (["A", "C", "B", "A"], pytest.approx(1)),
        ([f"L{n}" for n in [*range(400), 0]], pytest.approx(1)),
        (["X", "Y", "X"], pytest.approx(1)),
    ]


def test_cycles_in_random_markets_are_valid_and_cover_all_arbitrage(spark):
    rng, prices = random.Random(0), {}
    for market_id in range(40):
        fair_values = {f"{market_id}{name}": rng.uniform(0.5, 2) for name in "ABCDEF"}
        for a, b in rng.sample(list(combinations(fair_values, 2)), 8 + market_id % 8):
            prices[f"{a}-{b}"] = fair_values[a] / fair_values[b] * rng.gauss(1, 0.001)
    quotes_df = market(spark, prices, 0.001)
    check_arbitrage_cycles(
        collect_routes_and_gains(find_arbitrage_cycles(quotes_df)),
        best_conversion_rates(collect_sorted_rows(quotes_df, "pair", "bid", "ask")),
    )


@pytest.mark.parametrize("source", ["sample_tables", "awkward"])
def test_arbitrage_report(spark, request, source):
    tables = request.getfixturevalue(source)
    quotes = run_sql("SELECT pair, bid, ask FROM current_quotes", tables).to_pylist()
    report = arbitrage_cycles(spark, tables).collect()
    assert all(row.n_legs == len(row.trades.split(", ")) for row in report)
    actual = [(row.route.split(" > "), row.gain_pct / 100) for row in report]
    check_arbitrage_cycles(
        actual, best_conversion_rates(row.values() for row in quotes)
    )
