"""Feature means kept up to date day by day.

Each day's games leave one row per feature: how many had a value, and their
sum.  Means over any stretch of days follow from these few rows, so a new day
costs only its own games, and the table to score can be filled without reading
the season again.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.operators.impute import fill_with_means
from dugout.plans.flatten import FlattenInputs, FlattenOptions, batters_valid, enrich_batter_games, log_date_text
from dugout.schemas import FEATURE_COLUMNS
from dugout.sources.sinks import write_dated

SUMS_SCHEMA = "feature string, games long, filled long, total double, game_date date"


def feature_sums(games: DataFrame) -> DataFrame:
    """``game_date, feature, games, filled, total`` of joined games whose gaps are not filled yet."""
    each = [F.struct(F.count(c).alias("filled"), F.sum(c).alias("total")).alias(c) for c in FEATURE_COLUMNS]
    days = games.where("game_date IS NOT NULL").groupBy("game_date").agg(F.count(F.lit(1)).alias("games"), *each)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c)["filled"].alias("filled"), F.col(c)["total"].alias("total")) for c in FEATURE_COLUMNS])
    return days.select("games", "game_date", F.explode(rows).alias("row")).select("row.feature", "games", "row.filled", "row.total", "game_date")


def store_sums(inputs: FlattenInputs, run_date, path: str, played: Column | None = None) -> None:
    """Add the days of the games that ``played`` picks to the stored sums, replacing those days only."""
    some = inputs if played is None else dataclasses.replace(inputs, dfs=inputs.dfs.where(played))
    write_dated(feature_sums(enrich_batter_games(some, run_date)), path, column="game_date", rebalance=True)


def read_sums(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMS_SCHEMA).parquet(path)


def means_to_date(sums: DataFrame) -> DataFrame:
    """Every feature's mean over each day and all days before it."""
    so_far = Window.partitionBy("feature").orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.try_divide(F.sum("total").over(so_far), F.sum("filled").over(so_far))
    return sums.select("game_date", "feature", "games", "filled", mean.alias("mean_to_date"))


def played_before(run_date) -> Column:
    """Log rows of days before a date, by their stored text; Parquet applies this while reading."""
    return F.col("game_date") < log_date_text(run_date)


def scoring_table_from_sums(inputs: FlattenInputs, run_date, path: str, options: FlattenOptions = FlattenOptions()) -> DataFrame:
    """The run date's table to score, its gaps filled from the stored sums.

    Reads only the run date's games; the sums must hold its day already.
    """
    mean = lambda c: F.try_divide(F.sum(F.when(F.col("feature") == c, F.col("total"))), F.sum(F.when(F.col("feature") == c, F.col("filled"))))
    means = read_sums(inputs.dfs.sparkSession, path).agg(F.struct(*[mean(c).alias(c) for c in FEATURE_COLUMNS]).alias("means"))
    today = dataclasses.replace(inputs, dfs=inputs.dfs.where(F.col("game_date") == log_date_text(run_date)))
    games = enrich_batter_games(today, run_date, options)
    return batters_valid(fill_with_means(games, FEATURE_COLUMNS, means=means.scalar()), run_date)
