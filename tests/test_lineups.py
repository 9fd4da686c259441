"""Lineups against a search through all of them, on games made up for the test."""

import random

import pandas as pd
import pytest

from dugout.plans.lineups import PLACES, best_lineup, lineup_backtest
from tests.test_flatten import game, table

ORDER = [names for names, count in PLACES for _ in range(count)]


def plain_best(rows, cap, place=0, used=frozenset()):
    """The highest total of any lineup, by trying every player in every place."""
    if place == len(ORDER):
        return 0.0
    totals = [
        value + rest
        for player, salary, value, positions in rows
        if player not in used and salary <= cap and set(positions.split("/")) & set(ORDER[place])
        for rest in [plain_best(rows, cap - salary, place + 1, used | {player})]
        if rest is not None
    ]
    return max(totals, default=None)


def bits(positions):
    return sum(1 << i for i, (names, _) in enumerate(PLACES) if set(positions.split("/")) & set(names))


@pytest.mark.parametrize("seed", range(25))
def test_best_lineup_equals_a_full_search(seed):
    pick = random.Random(seed)
    listed = ["SP", "RP", "SP", "C", "C/1B", "1B", "2B", "2B/SS", "3B", "SS", "OF", "OF/1B", "OF", "OF"]
    rows = [(i, pick.randrange(30, 80) * 100, pick.uniform(-5, 20), p) for i, p in enumerate(listed)]
    rows.append((4, 3000, 9.0, "3B"))  # a second game of one player, listed elsewhere
    frame = pd.DataFrame([(g, s, v, bits(p)) for g, s, v, p in rows], columns=["guru_id", "salary", "value", "places"])
    want, found = plain_best(rows, 50_000), best_lineup(frame)
    if want is None:
        assert found is None
        return
    chosen = frame.loc[found[1]]
    assert found[0] == pytest.approx(want) == pytest.approx(chosen["value"].sum())
    assert chosen["guru_id"].nunique() == 10 and chosen["salary"].sum() <= 50_000


def test_many_alike_players_are_reduced_without_loss():
    pick = random.Random(1)
    rows = [(i, pick.choice([3000, 5000, 7000]), pick.uniform(0, 20), p) for i, p in enumerate(["SP", "C", "1B", "2B", "3B", "SS", "OF"] * 60)]
    frame = pd.DataFrame([(g, s, v, bits(p)) for g, s, v, p in rows], columns=["guru_id", "salary", "value", "places"])
    top = frame.sort_values("value", ascending=False).groupby(["salary", "places"]).head(3)
    assert best_lineup(frame)[0] == pytest.approx(best_lineup(top)[0])


def test_expectations_use_earlier_dates_only(spark):
    positions = ["SP", "RP", "C", "1B", "2B", "3B", "SS", "OF", "OF", "OF/1B"]

    def day(date, points, **more):
        return [game(guru_id=i, game_date=date, dk_pos=p, dk_salary=4000, dk_points=points, **more) for i, p in enumerate(positions)]

    games = [*day("20260901", 1.0), *day("20260902", 3.0), *day("20260902", 3.0), *day("20260903", 8.0)]
    games += [game(guru_id=50, game_date="20260902", dk_pos="C", dk_salary=2000, dk_points=30.0), game(guru_id=51, dk_pos=None)]
    found = {str(r.game_date): r for r in lineup_backtest(table(spark, "dfs", games)).collect()}
    summed = {d: (r.expected_points, r.picked_points, r.best_points) for d, r in found.items()}
    assert summed == {"2026-09-01": (None, None, 10.0), "2026-09-02": (10.0, 30.0, 57.0), "2026-09-03": (20.0, 80.0, 80.0)}
    assert sorted(found["2026-09-03"].players) == list(range(10)) and found["2026-09-01"].players is None
    assert lineup_backtest(table(spark, "dfs", [])).count() == 0
