"""Fantasy lineups picked from earlier results, beside the best ones possible.

A lineup is ten different players within a salary cap, each in one of the
positions he is listed for.  Spark reduces every date to the candidates that
can matter: of equal salary and positions, a lineup needs none but the ten
with the highest value, as one of those is always free to replace another.
What is left of a date no longer grows with its number of players, only with
the salaries in use, and is solved exactly by dynamic programming.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.text import parse_log_date
from dugout.plans.flatten import GAME_COLUMNS
from dugout.session import ship_package

SALARY_CAP = 50_000
# Places of a lineup: the positions that may fill each, and how many there are.
PLACES = [
    (("SP", "RP"), 2),
    (("C",), 1),
    (("1B",), 1),
    (("2B",), 1),
    (("3B",), 1),
    (("SS",), 1),
    (("OF",), 3),
]
COUNTS = tuple(n for _, n in PLACES)
PLAYERS = sum(COUNTS)

LINEUPS = "game_date date, expected_points double, picked_points double, best_points double, players array<bigint>"


def places(position_col: str) -> Column:
    """The places that a list such as '2B/SS' may fill, as bits in the order of ``PLACES``."""
    listed = F.split(position_col, "/")
    bits = [
        F.when(F.arrays_overlap(listed, F.array(*map(F.lit, names))), 1 << i).otherwise(0)
        for i, (names, _) in enumerate(PLACES)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def earlier_means(games: DataFrame) -> DataFrame:
    """Each player's mean points over the games before each date on which there is one.

    Points are summed by player and date first, so that a window holds a
    player's dates, not games.
    """
    days = games.groupBy("guru_id", "game_date").agg(F.sum("points").alias("total"), F.count("points").alias("played"))
    before = Window.partitionBy("guru_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(F.sum("total").over(before), F.sum("played").over(before))
    return days.select("guru_id", "game_date", mean.alias("expected"))


def useful_candidates(dfs: DataFrame) -> DataFrame:
    """Per date and aim ('expected' or 'best'), the candidates that the best lineup may need.

    ``value`` is what the aim maximises; ``points`` are those really scored.
    """
    games = dfs.dropDuplicates(GAME_COLUMNS).select(
        "guru_id",
        parse_log_date("game_date").alias("game_date"),
        F.when(~F.isnan("dk_points"), F.col("dk_points")).alias("points"),
        F.col("dk_salary").cast("long").alias("salary"),
        F.coalesce(places("dk_pos"), F.lit(0)).alias("places"),
    )
    means = earlier_means(games)
    aims = F.array(
        F.struct(F.lit("expected").alias("aim"), F.col("expected").alias("value")),
        F.struct(F.lit("best").alias("aim"), F.col("points").alias("value")),
    )
    rows = games.where(f"points IS NOT NULL AND salary BETWEEN 0 AND {SALARY_CAP} AND places > 0")
    rows = rows.join(means, ["guru_id", "game_date"]).select("*", F.inline(aims)).where("value IS NOT NULL")
    alike = ["game_date", "aim", "salary", "places"]
    rows = rows.groupBy(*alike, "guru_id").agg(F.max(F.struct("value", "points")).alias("top")).select(*alike, "guru_id", "top.*")
    order = Window.partitionBy(*alike).orderBy(F.desc("value"), "guru_id")
    return rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= PLAYERS).drop("nth")


def undominated(rows: pd.DataFrame) -> pd.DataFrame:
    """Leave out whoever ten others could replace at no higher salary and no lower value."""
    rows = rows.sort_values(["value", "salary", "guru_id"], ascending=[False, True, True])
    salary, fits, player = (rows[c].to_numpy() for c in ("salary", "places", "guru_id"))
    needed = np.ones(len(rows), bool)
    for i in range(len(rows)):
        better = player[:i][(salary[:i] <= salary[i]) & (fits[:i] & fits[i] == fits[i])]
        needed[i] = len(better) < PLAYERS or len(np.unique(better)) < PLAYERS
    return rows[needed]


def best_lineup(rows: pd.DataFrame, cap: int = SALARY_CAP) -> tuple[float, list[int]] | None:
    """The highest total value of a lineup, and its rows in ``rows``; None if there is no lineup.

    ``total`` holds the highest value for every number of places filled and
    every sum of salaries, in steps of the salaries' common divisor.
    """
    rows = undominated(rows)
    step = int(np.gcd.reduce([*rows["salary"], cap]))
    total = np.full((*(n + 1 for n in COUNTS), cap // step + 1), -np.inf)
    total[(0,) * len(COUNTS)] = 0
    taken = []  # each player's ways into the lineup, and where each was the better choice
    for _, own in rows.groupby("guru_id", sort=False):
        ways = [(row, s // step, v, p) for row, s, v, bits in zip(own.index, own["salary"], own["value"], own["places"], strict=True)
                for p in range(len(PLACES)) if bits >> p & 1]
        before = total.copy() if len(ways) > 1 else total
        for row, cost, value, place in ways:
            # From the last place down, so that nobody fills two.
            for filled in range(COUNTS[place], 0, -1):
                at = (slice(None),) * place
                old = before[(*at, filled - 1)][..., : total.shape[-1] - cost] + value
                new = total[(*at, filled)][..., cost:]
                better = old > new
                np.copyto(new, old, where=better)
                taken.append((own.index[0], row, place, filled, cost, better.shape, np.packbits(better)))
    if total[(*COUNTS, -1)] == -np.inf:
        return None
    state, budget, lineup, done = list(COUNTS), total.shape[-1] - 1, [], None
    for player, row, place, filled, cost, shape, better in reversed(taken):
        if player == done or state[place] != filled or budget < cost:
            continue
        bit = np.ravel_multi_index((*state[:place], *state[place + 1 :], budget - cost), shape)
        if better[bit >> 3] >> (7 - (bit & 7)) & 1:
            state[place] -= 1
            budget -= cost
            lineup.append(row)
            done = player
    return float(total[(*COUNTS, -1)]), lineup


def solve_date(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a date's two lineups; none if the date has no lineup."""
    best = best_lineup(rows[rows["aim"] == "best"])
    if best is None:
        return pd.DataFrame(columns=["game_date", "expected_points", "picked_points", "best_points", "players"])
    picked = best_lineup(rows[rows["aim"] == "expected"])
    row = {"game_date": rows["game_date"].iloc[0], "expected_points": None, "picked_points": None, "best_points": best[0], "players": None}
    if picked:
        chosen = rows.loc[picked[1]]
        row |= {"expected_points": picked[0], "picked_points": float(chosen["points"].sum()), "players": chosen["guru_id"].tolist()}
    return pd.DataFrame([row])


def lineup_backtest(dfs: DataFrame) -> DataFrame:
    """One row per date that has a lineup: the one expected to score most, what it scored, and the best score possible.

    A player's expectation is the mean over earlier dates, so later games
    change nothing.  ``expected_points``, ``picked_points`` and ``players``
    are null where too few players have earlier games.
    """
    spark = dfs.sparkSession
    ship_package(spark)
    # A stated number of partitions, as adaptive execution would put these few rows, which take long to solve, into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return useful_candidates(dfs).repartition(tasks, "game_date").groupBy("game_date").applyInPandas(solve_date, LINEUPS)
