"""Winning chances on small games made up for the tests."""

from functools import cache

import numpy as np
import pytest

from crease.operators import winning

OUTCOMES = {(True, 0, False): 0.4, (True, 1, False): 0.2, (True, 4, False): 0.1, (True, 0, True): 0.15, (False, 1, False): 0.1, (False, 2, True): 0.05}


def test_tables_equal_a_direct_solution():
    most, balls, wickets = 60, 7, 3

    @cache
    def chase(left, standing, needed, extras=0):
        if needed <= 0:
            return 1.0
        if not left or not standing or extras > 40:
            return 0.5 * (needed == 1)
        return sum(p * chase(left - legal, standing - out, needed - runs, extras + (not legal)) for (legal, runs, out), p in OUTCOMES.items())

    @cache
    def first(left, standing, score, extras=0):
        if not left or not standing or extras > 12:
            return 1 - chase(balls, wickets, score + 1)
        return sum(p * first(left - legal, standing - out, score + runs, extras + (not legal)) for (legal, runs, out), p in OUTCOMES.items())

    setting, chasing = winning.chances(dict.fromkeys(winning.PHASES, OUTCOMES), most, balls, wickets)
    for left in range(balls + 1):
        for standing in range(wickets + 1):
            for runs in range(12):
                assert chasing[left, standing, runs] == pytest.approx(chase(left, standing, runs), abs=1e-9)
                assert setting[left, standing, runs] == pytest.approx(first(left, standing, runs), abs=1e-9)


def test_impact_adds_up_to_the_result(spark):
    """From the start to the end of an innings, changes sum to the last chance less the first."""
    rng = np.random.default_rng(3)
    rows = []
    for match in range(6):
        for innings in (0, 1):
            for i in range(120):
                runs = int(rng.choice([0, 1, 2, 4, 6]))
                rows.append((str(match), innings, i // 6, i % 6, f"b{innings}", None if i == 5 else "w", True, runs, bool(rng.random() < 0.03), "Powerplay" if i < 36 else "Middle" if i < 90 else "Death", match == 5))
    rows.append(("9", 1, 0, 0, "alone", "w", True, 1, False, "Powerplay", False))  # no first innings
    schema = "match_id string, innings_number int, over_number int, ball_index int, batter_id string, bowler_id string, is_legal boolean, runs_total int, is_wicket boolean, phase string, is_dl_match boolean"
    found = {(r["entity_type"], r["player_id"]): r for r in winning.win_impact(spark.createDataFrame(rows, schema)).collect()}
    assert {k: r["balls"] for k, r in found.items()} == {("batter", "b0"): 600, ("batter", "b1"): 600, ("bowler", "w"): 1190}
    totals = [[sum(r[7] for r in rows if r[0] == str(m) and r[1] == i) for i in (0, 1)] for m in range(5)]
    wins = sum(1.0 if b > a else 0.5 if b == a else 0.0 for a, b in totals)
    # The first side's last chance is the second side's first, with the sign turned.
    assert found["batter", "b0"]["impact"] == pytest.approx(sum(1 - s for s in _starts(rows, totals)) - 5 * _first(rows), abs=1e-6)
    assert wins - found["batter", "b1"]["impact"] == pytest.approx(sum(_starts(rows, totals)), abs=1e-6)


def _tables(rows):
    used = [r for r in rows if not r[10] and r[0] != "9"]
    phases = {}
    for r in used:
        found = phases.setdefault(r[9], {})
        found[r[6], r[7], r[8]] = found.get((r[6], r[7], r[8]), 0) + 1
    return winning.chances({p: {o: n / sum(f.values()) for o, n in f.items()} for p, f in phases.items()}, 1500)


def _starts(rows, totals):
    return [_tables(rows)[1][120, 10, a + 1] for a, _ in totals]


def _first(rows):
    return _tables(rows)[0][120, 10, 0]
