"""Linked ids, stretches of form and dismissal estimates on rows made up for the tests."""

import itertools

import numpy as np
import pytest

from crease.operators import changepoints, estimates, linkage

REGISTRY = "player_id string, name string, unique_name string"


def test_links_weigh_name_team_and_dates(spark):
    balls = [
        ("1", "2020-01-01", "Reds", "AB Korandel", "a1"),
        ("1", "2020-01-01", "Blues", "AC Korandel", "a2"),
        ("2", "2010-01-01", "Reds", "B Tunomarsa", "b1"),
        ("2", "2020-06-01", "Reds", "B tunomarsa", "b2"),
        ("3", "2020-07-01", "Reds", "M Delkorsa", "m1"),
        ("4", "2020-01-05", "Reds", "D Wenkomitu", "d1"),
    ]
    registry = spark.createDataFrame([("a1", "AB Korandel", "AB Korandel"), ("r1", "R Onlyhere", "R Onlyhere (2)")], REGISTRY)
    unknown = [
        ("7", "2020-02-01", "Reds", "a korndel", "a1"),  # the team decides
        ("8", "2020-06-02", "Reds", "b tunmarsa", "b2"),  # the dates decide
        ("8", "2020-06-02", "Reds", "m delkorsa", "m1"),
        ("8", "2020-06-02", "Reds", "m delkrsa", None),  # the better name takes the id
        ("9", None, None, "R Onlyhere", "r1"),  # known from the registry alone
        ("9", None, None, "z nobodylike", None),
        ("9", None, None, "a korandel", None),  # nothing tells a1 from a2
        ("4", "2020-01-05", "Reds", "d wenkomit", None),  # d1 bats in this match under its own id
    ]
    known = spark.createDataFrame(balls, "match_id string, match_date string, team_batting string, batter string, batter_id string")
    rows = spark.createDataFrame(unknown, "match_id string, match_date string, team string, player string, expected string")
    found = linkage.link_players(rows, known, registry).collect()
    assert len(found) == len(unknown)
    assert {r["player"]: r["linked_id"] for r in found} == {u[3]: u[4] for u in unknown}
    assert {r["unique_name"] for r in found} == {"AB Korandel", "R Onlyhere (2)", None}


def search(runs, balls):
    """Cheapest cuts among all sets of cuts."""
    n = len(runs)

    def off(i, j):
        rate = runs[i:j].sum() / balls[i:j].sum()
        return (balls[i:j] * (runs[i:j] / balls[i:j] - rate) ** 2).sum()

    price = 3 * off(0, n) / (n - 1) * np.log(n)
    options = []
    for k in range(n // 5):
        for c in itertools.combinations(range(5, n - 4), k):
            edges = [0, *c, n]
            if min(np.diff(edges)) >= 5:
                options.append((round(sum(off(i, j) for i, j in zip(edges, edges[1:])) + k * price, 6), k, [0, *c]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    balls = rng.integers(1, 40, 22).astype(float)
    level = np.repeat(rng.choice([0.6, 1.2, 2.4], 4), 6)[:22]
    runs = np.round(balls * level * rng.choice([1.0, 0.9, 1.1], 22)) if seed else balls * 2
    assert changepoints.cuts(runs, balls) == search(runs, balls)


def test_beta_fit_finds_the_distribution_of_simulated_pairs():
    rng = np.random.default_rng(1)
    n = rng.integers(1, 60, 40_000)
    k = rng.binomial(n, rng.beta(3, 57, len(n)))

    def more_than(values):
        return np.array([(values > i).sum() for i in range(values.max())], dtype=float)

    a, b = estimates.fit_beta(more_than(k), more_than(n - k), more_than(n))
    assert a / (a + b) == pytest.approx(0.05, rel=0.02) and a + b == pytest.approx(60, rel=0.15)


def test_beta_quantiles_hold_their_share_of_draws():
    rng = np.random.default_rng(2)
    a, b = np.array([0.4, 3.0, 50.0, 700.0]), np.array([9.0, 57.0, 900.0, 9000.0])
    for share in (0.05, 0.95):
        for q, x, y in zip(estimates.beta_quantile(share, a, b), a, b):
            assert (rng.beta(x, y, 200_000) < q).mean() == pytest.approx(share, abs=0.003)


def test_estimates_are_null_without_dismissals(spark):
    balls = spark.createDataFrame([("a", "b", True, False)] * 3, "batter_id string, bowler_id string, is_legal boolean, is_bowler_wicket boolean")
    assert [tuple(r) for r in estimates.dismissal_estimates(balls).collect()] == [("a", "b", 3, 0, 0.0, None, None, None)]
    assert estimates.dismissal_estimates(balls.limit(0)).isEmpty()
