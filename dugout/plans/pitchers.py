"""The pitcher model table: one row per pitcher game with features and targets.

Every source joins on a key that is unique after its copies are dropped, so
the joins never multiply games.  The joined games are checkpointed once; the
feature means, past games and the run date's games all read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date
from dugout.functions.text import clean_number_sql, parse_iso_date, quote
from dugout.operators.columns import namespace_columns
from dugout.operators.impute import fill_with_means
from dugout.operators.splits import stack_splits
from dugout.plans.betting import with_club_rows
from dugout.plans.flatten import (
    GAME_COLUMNS,
    HOME_AWAY_SPLITS,
    clean_statistics,
    one_link_per_player,
    weather_features_sql,
    with_forecast,
    with_game_date,
    with_venue,
)
from dugout.schemas import (
    BATTER_SPLIT_FEATURES,
    FG_PITCHERS_COLUMNS,
    PARK_FACTOR_COLUMNS,
    PITCHER_SPLIT_FEATURES,
    WEATHER_FEATURES,
)
from dugout.session import allow_wide_codegen, checkpoint_root

ARM_SPLITS = {"vs_lhp": "L", "vs_rhp": "R"}
SEASON_STATISTICS = [c for c in FG_PITCHERS_COLUMNS if c not in ("name", "team", "fg_id")]

# Each list of features, its statistics and the suffix they carry while they are joined.
FEATURE_LISTS = {
    "season_p": (SEASON_STATISTICS, "_p"),
    "venue_ha": (PITCHER_SPLIT_FEATURES, "_ha"),
    "lhb_vl": (PITCHER_SPLIT_FEATURES, "_vl"),
    "rhb_vr": (PITCHER_SPLIT_FEATURES, "_vr"),
    "club_tb": (BATTER_SPLIT_FEATURES, "_tb"),
    "park_pfl": (PARK_FACTOR_COLUMNS, "_pfl"),
    "park_pfr": (PARK_FACTOR_COLUMNS, "_pfr"),
}
BOX_SCORE = ["ip", "h", "er", "hr", "bb", "hbp", "so"]
TARGETS = [f"{c}_pd" for c in BOX_SCORE] + ["dk_points", "fd_points"]
LOG_COLUMNS = [*GAME_COLUMNS, "name_first_last", "team", "dk_pos", "fd_pos", "dk_salary", "fd_salary"]


def _attach(games: DataFrame, table: DataFrame, statistics: list[str], suffix: str, keys: dict[str, str]) -> DataFrame:
    """Left-join cleaned statistics; ``keys`` maps the games' columns to the table's."""
    wanted = clean_statistics(table, statistics, keep_sign=True).select(*keys.values(), *statistics)
    right = namespace_columns(wanted.dropDuplicates(list(keys.values())), suffix)
    same = F.lit(True)
    for game_key, table_key in keys.items():
        same = same & (F.col(game_key) == F.col(table_key + suffix))
    return games.join(right, same, "left").drop(*[k + suffix for k in keys.values()])


def join_pitcher_games(tables: dict[str, DataFrame], run_date) -> DataFrame:
    """Every pitcher game with its cleaned features, gaps left as they are."""
    g = tables["dfs"].where("p_h = 'P'").dropDuplicates(GAME_COLUMNS)
    g = g.join(one_link_per_player(tables["player_link"]).drop("dk_name"), "mlb_id", "left")
    g = with_venue(g, tables["team_link"]).withColumn("h_a", F.upper("h_a"))
    g = _attach(g, tables["fg_pitchers"], SEASON_STATISTICS, "_p", {"fg_id": "fg_id"})
    by_venue = stack_splits(tables["fg_pitcher_venue_splits"], HOME_AWAY_SPLITS, "venue")
    g = _attach(g, by_venue, PITCHER_SPLIT_FEATURES, "_ha", {"fg_id": "fg_id", "h_a": "venue"})
    for split, suffix in (("vs_lhb", "_vl"), ("vs_rhb", "_vr")):
        against = tables["fg_pitcher_splits"].where(F.col("split") == split)
        g = _attach(g, against, PITCHER_SPLIT_FEATURES, suffix, {"fg_id": "fg_id"})
    for side, suffix in (("L", "_pfl"), ("R", "_pfr")):
        factors = tables["park_factor"].where(F.substring("side", 1, 1) == side)
        g = _attach(g, factors, PARK_FACTOR_COLUMNS, suffix, {"team_park": "team"})
    clubs = stack_splits(tables["fg_team_batter_splits"], ARM_SPLITS, "arm")
    clubs = clean_statistics(clubs, BATTER_SPLIT_FEATURES, keep_sign=True)
    clubs = clubs.withColumnsRenamed({c: f"{c}_tb" for c in BATTER_SPLIT_FEATURES})
    g = with_club_rows(g, "oppt", clubs, [f"{c}_tb" for c in BATTER_SPLIT_FEATURES], tables["team_link"], {"hand": "arm"})
    g = with_forecast(with_game_date(g), tables["weather_today"], by_date=True)
    features = [quote(c + suffix) for columns, suffix in FEATURE_LISTS.values() for c in columns]
    weather = [f"{sql} AS {name}" for name, sql in weather_features_sql(run_date, keep_sign=True).items()]
    points = [f"{clean_number_sql(c, keep_sign=True)} AS {c}" for c in ("dk_points", "fd_points")]
    return g.selectExpr(*LOG_COLUMNS, "fg_id", *features, *weather, *points)


def pitcher_game_features(tables: dict[str, DataFrame], run_date) -> DataFrame:
    """Labelled past games and the run date's games, whose targets are null.

    A missing feature becomes its mean over all games, a missing target its
    mean over the labelled ones.  Past games without a box score are left out.
    """
    spark = tables["dfs"].sparkSession
    allow_wide_codegen(spark)
    checkpoint_root(spark)
    games = join_pitcher_games(tables, run_date).checkpoint()
    features = [c + suffix for columns, suffix in FEATURE_LISTS.values() for c in columns]
    filled = fill_with_means(games, features + WEATHER_FEATURES)
    lists = [F.array(*[c + suffix for c in columns]).alias(name) for name, (columns, suffix) in FEATURE_LISTS.items()]
    filled = filled.select(*LOG_COLUMNS, "fg_id", *lists, *WEATHER_FEATURES, "dk_points", "fd_points")

    daily = tables["fg_pitchers_daily"].dropDuplicates(["fg_id", "game_date"])
    numbers = [F.nanvl(c, F.lit(None).cast("double")).alias(f"{c}_pd") for c in BOX_SCORE]
    daily = daily.select("fg_id", parse_iso_date("game_date").alias("game_date"), *numbers)
    past = filled.where(~on_run_date("game_date", run_date)).join(daily, ["fg_id", "game_date"])
    today = filled.where(on_run_date("game_date", run_date))
    today = today.withColumns({c: F.lit(None).cast("double") for c in TARGETS})
    columns = [*LOG_COLUMNS, "fg_id", *FEATURE_LISTS, *WEATHER_FEATURES, *TARGETS]
    return fill_with_means(past, TARGETS).select(columns).unionByName(today.select(columns))
