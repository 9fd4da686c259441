"""A batter's form before each game: season to date and the last 15 days.

Only box scores dated before the game count, so the features tell nothing of
its own result.  Running sums are taken over distinct players and days, never
over games: the many games under the feed's placeholder player id shrink to
one row a day before they are gathered by player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.text import parse_iso_date
from dugout.plans.flatten import GAME_COLUMNS, hitter_games, with_game_date

COUNTS = ["ab", "h", "hr", "r", "rbi", "bb", "sb"]
RECENT_DAYS = 15


def first_text_ids(player_link: DataFrame) -> DataFrame:
    """The smallest text id of each numeric player id."""
    return player_link.groupBy("mlb_id").agg(F.min("fg_id").alias("fg_id"))


def form_by_day(days: DataFrame, fg_batters_daily: DataFrame) -> DataFrame:
    """Sums of the box scores before each ``(fg_id, day)`` as ``*_season`` and ``*_15d``."""
    scores = fg_batters_daily.distinct().withColumn("day", parse_iso_date("game_date")).where("day IS NOT NULL")
    sums = [F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in COUNTS]
    scores = scores.groupBy("fg_id", "day").agg(F.count(F.lit(1)).alias("games"), *sums, F.lit(False).alias("asked"))
    both = scores.unionByName(days.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    by_day = Window.partitionBy("fg_id").orderBy(F.unix_date("day"))
    frames = {
        "season": by_day.rangeBetween(Window.unboundedPreceding, -1),
        "15d": by_day.rangeBetween(-RECENT_DAYS, -1),
    }
    sums = [F.sum(c).over(w).alias(f"{c}_{name}") for name, w in frames.items() for c in ["games", *COUNTS]]
    return both.select("fg_id", "day", "asked", *sums).where("asked").drop("asked")


def batter_form(dfs: DataFrame, player_link: DataFrame, fg_batters_daily: DataFrame) -> DataFrame:
    """One row per hitter game with the batter's earlier games, counts and averages.

    Games of a batter without a text id or without earlier box scores have
    zeros and no average.
    """
    games = with_game_date(hitter_games(dfs).select(*GAME_COLUMNS, "mlb_id").dropDuplicates(GAME_COLUMNS))
    games = games.join(first_text_ids(player_link), "mlb_id", "left")
    days = games.select("fg_id", F.col("game_date").alias("day")).dropna()
    form = form_by_day(days, fg_batters_daily).withColumnsRenamed({"fg_id": "form_id"})
    games = games.join(form, (F.col("fg_id") == F.col("form_id")) & (F.col("game_date") == F.col("day")), "left")
    columns = []
    for span in ("season", "15d"):
        columns.append(F.coalesce(f"games_{span}", F.lit(0)).cast("long").alias(f"games_{span}"))
        columns += [F.coalesce(f"{c}_{span}", F.lit(0.0)).alias(f"{c}_{span}") for c in COUNTS]
        columns.append(F.try_divide(f"h_{span}", f"ab_{span}").alias(f"avg_{span}"))
    return games.select(*GAME_COLUMNS, "fg_id", *columns)
