"""From one day's landed payloads to a model table, without any stored statistics.

The parsed exports stand in for the stored tables: the home, away and hand
exports are stacked into the split tables that the joins read.  A page can be
fetched more than once a day, so of rows with one key the latest counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date
from dugout.functions.text import parse_iso_date
from dugout.plans.flatten import GAME_COLUMNS, FlattenInputs, enrich_batter_games, impute_features
from dugout.plans.ingest import parsed_rows, stage_payloads
from dugout.schemas import (
    BATTED_BALL_FEATURES,
    BATTER_SPLIT_FEATURES,
    LABEL_COLUMNS,
    PARK_FACTOR_COLUMNS,
    PITCHER_SPLIT_FEATURES,
    SEASON_FEATURES,
    TABLE_SCHEMAS,
    WEATHER_FEATURES,
)
from dugout.session import checkpoint_root, run_concurrently
from dugout.sources.sinks import write_dated

BATTER_SPLIT_TABLES = {
    "fg_batters_home": "home",
    "fg_batters_away": "away",
    "fg_batters_lhp": "vs_lhp",
    "fg_batters_rhp": "vs_rhp",
}
PITCHER_SPLIT_TABLES = {"fg_pitchers_lhb": "vs_lhb", "fg_pitchers_rhb": "vs_rhb"}

FEATURE_LISTS = {
    "season_b": SEASON_FEATURES,
    "hand_bh": BATTER_SPLIT_FEATURES,
    "venue_ha": BATTER_SPLIT_FEATURES,
    "tracking_sc": BATTED_BALL_FEATURES,
    "park_pf": PARK_FACTOR_COLUMNS,
    "pitcher_ph": PITCHER_SPLIT_FEATURES,
}


def feature_lists() -> list[Column]:
    """The features of each source as one array, in the order of its columns."""
    return [F.array(*[f"{c}_{name.split('_')[1]}" for c in columns]).alias(name) for name, columns in FEATURE_LISTS.items()]


def latest_rows(staged: DataFrame, landed: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """A table's parsed rows, one for each key: that landed last, then of the greatest payload id, then the last in it.

    ``landed`` holds when each payload landed.
    """
    names = [f.name for f in TABLE_SCHEMAS[table].fields]
    rows = parsed_rows(staged, table).join(landed, "payload_id")
    newest = F.max_by(F.struct(*names), F.struct("landed_at", "payload_id", "row_num")).alias("newest")
    return rows.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(newest).select("newest.*")


def stacked_rows(staged: DataFrame, landed: DataFrame, splits: dict[str, str]) -> DataFrame:
    """Several split exports as one table with their ``split``."""
    parts = [latest_rows(staged, landed, table, ["fg_id"]).withColumn("split", F.lit(split)) for table, split in splits.items()]
    return reduce(DataFrame.unionByName, parts)


def model_table_from_payloads(
    payloads: DataFrame, player_link: DataFrame, team_link: DataFrame, park_factor: DataFrame, run_date, out_root: str
) -> DataFrame:
    """Build the run date's model table from that date's payloads, store it as its version and read it back.

    One row per hitter game at a park with factors.  Targets are null where
    the payloads have none, and always on the run date.
    """
    spark = payloads.sparkSession
    checkpoint_root(spark)
    day = payloads.where(F.col("run_date") == F.lit(run_date).cast("date"))
    staged, landed = stage_payloads(day, f"{out_root}/_stage"), day.select("payload_id", "landed_at")
    tables = {
        "dfs": latest_rows(staged, landed, "dfs", GAME_COLUMNS),
        "fg_batters": latest_rows(staged, landed, "fg_batters", ["fg_id"]),
        "fg_batter_splits": stacked_rows(staged, landed, BATTER_SPLIT_TABLES),
        "statcast_batters": latest_rows(staged, landed, "statcast_batters", ["mlb_id"]),
        "fg_pitcher_splits": stacked_rows(staged, landed, PITCHER_SPLIT_TABLES),
        "weather_today": latest_rows(staged, landed, "weather_today", ["team", "game_time"]),
        "fg_batters_daily": latest_rows(staged, landed, "fg_batters_daily", ["fg_id", "game_date"]),
    }
    # Parsed once: the joins read the split tables several times.
    parsed = dict(zip(tables, run_concurrently([df.checkpoint for df in tables.values()]), strict=True))
    inputs = FlattenInputs(player_link=player_link, team_link=team_link, park_factor=park_factor, **parsed)
    games = impute_features(enrich_batter_games(inputs, run_date).checkpoint())
    counts = [F.col(c).alias(f"{c}_bd") for c in LABEL_COLUMNS]
    scores = parsed["fg_batters_daily"].select("fg_id", parse_iso_date("game_date").alias("game_date"), *counts)
    games = games.join(scores, ["fg_id", "game_date"], "left")
    targets = [f"{c}_bd" for c in LABEL_COLUMNS] + ["dk_points", "fd_points"]
    table = games.select(
        *GAME_COLUMNS, "name_first_last", "team", "dk_pos", "fd_pos", "dk_salary", "fd_salary", *feature_lists(), *WEATHER_FEATURES,
        *[F.when(~on_run_date("game_date", run_date), F.col(c)).alias(c) for c in targets],
    )
    write_dated(table, f"{out_root}/model_table", run_date)
    return spark.read.schema(table.schema).parquet(f"{out_root}/model_table/run_date={run_date}")
