"""The day's training and scoring tables, stored and loaded as a pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date
from dugout.operators.impute import fill_with_means
from dugout.plans.flatten import GAME_COLUMNS, FlattenInputs, attach_labels, filled_games
from dugout.plans.from_payloads import feature_lists
from dugout.schemas import LABEL_COLUMNS, TARGET_COLUMNS, WEATHER_FEATURES
from dugout.session import run_concurrently
from dugout.sources.sinks import stored_versions, write_dated

TRAIN, VALID = "batters_train", "batters_valid"
LOG_COLUMNS = [*GAME_COLUMNS, "name_first_last", "team", "dk_pos", "fd_pos", "dk_salary", "fd_salary"]


def distinct_box_scores(fg_batters_daily: DataFrame) -> DataFrame:
    """Box scores with equal rows counted once; a hash stands for the columns that no target needs."""
    needed = ["fg_id", "game_date", *LABEL_COLUMNS]
    others = [c for c in fg_batters_daily.columns if c not in needed]
    # Hashing skips nulls, so it is told where they are.
    others = F.xxhash64(F.lit(0), *others, *[F.isnull(c) for c in others]).alias("others")
    return fg_batters_daily.select(*needed, others).distinct().drop("others")


def store_pair(inputs: FlattenInputs, run_date, out_root: str) -> None:
    """Store both tables as the run date's versions.

    A training row is a game with one box score of its player and date: two
    games and two different box scores of a day give four.  Missing targets
    are filled with their mean over the training rows.
    """
    games = filled_games(inputs, run_date)
    labelled = attach_labels(games, distinct_box_scores(inputs.fg_batters_daily), run_date)
    columns = [*LOG_COLUMNS, *feature_lists(), *WEATHER_FEATURES]
    train = fill_with_means(labelled, TARGET_COLUMNS).select(*columns, *TARGET_COLUMNS)
    blank = [F.lit(None).cast("double").alias(c) for c in TARGET_COLUMNS]
    valid = games.where(on_run_date("game_date", run_date)).select(*columns, *blank)
    tables = {TRAIN: train, VALID: valid}
    run_concurrently([lambda n=n, df=df: write_dated(df, f"{out_root}/{n}", run_date) for n, df in tables.items()])


def load_pair(spark: SparkSession, run_date, out_root: str) -> tuple[DataFrame, DataFrame]:
    """The run date's training and scoring tables; an error if either has no version of that date."""
    for name in (TRAIN, VALID):
        if str(run_date) not in stored_versions(spark, f"{out_root}/{name}"):
            raise LookupError(f"{name} has no version of {run_date}")
    train, valid = (spark.read.parquet(f"{out_root}/{name}/run_date={run_date}") for name in (TRAIN, VALID))
    return train, valid
