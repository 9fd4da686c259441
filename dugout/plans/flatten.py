"""The daily flatten: one row per hitter game with 122 model features.

The game log (``dfs``) is the fact table; everything else is a dimension
attached by a left equi-join.  Each step below adds one source under its own
column suffix, so the steps compose in any subset and the full build is
their composition in a fixed order:

    hitters -> batter ids -> pitcher ids -> venue -> season stats
    -> batter/arm split -> home/away split -> batted ball -> batting side
    -> park factors (inner) -> pitcher/side split -> date -> forecast

The order carries meaning: the venue is resolved before the home/away flag
is upper-cased, switch hitters get their side before park factors and
pitcher splits are matched, and feature means are taken over every joined
row before the rows are split into training and scoring sets.

Join strategy.  What a batter or pitcher brings to a game depends on the player
and the side met, so it is joined for each such pair once and then attached to
the games.  Games therefore move while their rows are short, not once for each
source.  The dimensions are far smaller than the game log, so Catalyst plans them as broadcast hash joins when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
the size at run time).  A dimension that outgrows the threshold falls back
to a sort-merge join, where adaptive skew handling splits hot keys such as
the feed's placeholder player id.  The only join of two growing tables is the
label join, a shuffle on ``(fg_id, game_date)``.
"""

from __future__ import annotations

import dataclasses
import datetime
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.forecast import WIND_IN, WIND_OUT
from dugout.functions.games import on_run_date, resolve_batting_side, resolve_venue
from dugout.functions.text import (
    clean_feature_sql,
    clean_number_sql,
    clean_numeric_sql,
    parse_iso_date,
    parse_log_date,
    quote,
)
from dugout.operators.columns import namespace_columns
from dugout.operators.impute import column_means, fill_with_means
from dugout.operators.partitions import deal_out
from dugout.operators.splits import stack_splits
from dugout.schemas import (
    BATTED_BALL_FEATURES,
    BATTER_SPLIT_FEATURES,
    FEATURE_COLUMNS,
    ID_COLUMNS,
    LABEL_COLUMNS,
    PARK_FACTOR_COLUMNS,
    PITCHER_SPLIT_FEATURES,
    SEASON_FEATURES,
    TARGET_COLUMNS,
)
from dugout.session import allow_wide_codegen, checkpoint_root

# Split names of the stacked split tables and the tag each one gets.
BATTER_ARM_SPLITS = {"vs_lhp": "L", "vs_rhp": "R"}
HOME_AWAY_SPLITS = {"home": "H", "away": "A"}
PITCHER_SIDE_SPLITS = {"vs_lhb": "L", "vs_rhb": "R"}

# Columns the enriched table carries besides the features.
ENRICHED_KEYS = [
    "guru_id",
    "mlb_id",
    "fg_id",
    "dk_name",
    "fg_id_pl",
    "game_num",
    "game_id",
    "h_a",
    "hand",
    "bat_hand",
    "team_guru",
    "team_park",
    "team_weather",
    "dk_points",
    "fd_points",
]


@dataclass(frozen=True)
class FlattenOptions:
    """How the model tables are built.

    keep_sign: keep minus signs when cleaning numbers, so that wind blowing in
        reads -1; else they are dropped, and a loss reads as a gain.
    forecast_by_date: match the forecast on venue *and* game date, taking the
        earliest game of a doubleheader; else past games get today's forecast
        and a venue with two forecasts doubles its rows.
    one_row_per_game: drop stored copies before the joins and label each game
        of a doubleheader with the mean of the day's box scores; else copies
        multiply, and two games with two box scores give four rows.
    null_safe: let missing join keys match each other, as an in-memory
        merge does; else a NULL key never matches.  The park side and
        label date comparisons stay strict either way.
    """

    keep_sign: bool = True
    forecast_by_date: bool = True
    one_row_per_game: bool = True
    null_safe: bool = False


# How the tables were built before signs, dates and copies were heeded.
HISTORICAL = FlattenOptions(keep_sign=False, forecast_by_date=False, one_row_per_game=False)


@dataclass(frozen=True)
class FlattenInputs:
    """The stored tables the flatten reads."""

    dfs: DataFrame
    player_link: DataFrame
    team_link: DataFrame
    fg_batters: DataFrame
    fg_batter_splits: DataFrame
    statcast_batters: DataFrame
    park_factor: DataFrame
    fg_pitcher_splits: DataFrame
    weather_today: DataFrame
    fg_batters_daily: DataFrame | None = None

    @classmethod
    def from_catalog(cls, catalog, labels: bool = True) -> "FlattenInputs":
        names = [
            "dfs",
            "player_link",
            "team_link",
            "fg_batters",
            "fg_batter_splits",
            "statcast_batters",
            "park_factor",
            "fg_pitcher_splits",
            "weather_today",
        ]
        tables = {n: catalog.table(n) for n in names}
        if labels:
            tables["fg_batters_daily"] = catalog.table("fg_batters_daily")
        return cls(**tables)


# What tells one game of a player from another.
GAME_COLUMNS = ["guru_id", "game_date", "game_num"]

# Steps. Each takes hitter games and returns them with one more source attached.


def hitter_games(dfs: DataFrame) -> DataFrame:
    """Game-log rows of hitters: ``p_h`` exactly 'H', repeated rows kept."""
    return dfs.where(F.col("p_h") == "H")


def crosswalk(player_link: DataFrame) -> DataFrame:
    return player_link.select("mlb_id", "fg_id", "dk_name")


def one_link_per_player(player_link: DataFrame) -> DataFrame:
    """One crosswalk entry per numeric id: one with a fantasy-site name if there is any, then the largest text id."""
    entry = F.max(F.struct(F.col("dk_name").isNotNull(), "fg_id", "dk_name")).alias("entry")
    return player_link.groupBy("mlb_id").agg(entry).select("mlb_id", "entry.fg_id", "entry.dk_name")


def key_equal(left: str, right: str, null_safe: bool = False):
    """Join-key equality; with ``null_safe`` two NULL keys are equal."""
    return F.col(left).eqNullSafe(F.col(right)) if null_safe else F.col(left) == F.col(right)


def with_batter_ids(games: DataFrame, player_link: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the batter's text id and fantasy-site name by numeric player id."""
    link = crosswalk(player_link).withColumnRenamed("mlb_id", "mlb_id_link")
    return games.join(link, key_equal("mlb_id", "mlb_id_link", null_safe), "left").drop("mlb_id_link")


def with_pitcher_ids(games: DataFrame, player_link: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the opposing pitcher's crosswalk entry as ``*_pl``."""
    link = namespace_columns(crosswalk(player_link), "_pl")
    return games.join(link, key_equal("oppt_pitch_mlb_id", "mlb_id_pl", null_safe), "left")


def with_venue(games: DataFrame, team_link: DataFrame, null_safe: bool = False) -> DataFrame:
    """Resolve the hosting club's code and add its park and forecast names."""
    games = games.withColumn("team_guru", resolve_venue("h_a", "team", "oppt"))
    venues = team_link.select(F.col("team_guru").alias("team_guru_link"), "team_park", "team_weather")
    return games.join(venues, key_equal("team_guru", "team_guru_link", null_safe), "left").drop("team_guru_link")


def with_season_stats(games: DataFrame, fg_batters: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the 33 season statistics as ``*_b`` through the text player id."""
    season = namespace_columns(fg_batters.select(*SEASON_FEATURES, "fg_id"), "_b")
    return games.join(season, key_equal("fg_id", "fg_id_b", null_safe), "left")


def with_batter_arm_split(games: DataFrame, batter_splits: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the batter's split against the opposing starter's arm as ``*_bh``."""
    stacked = stack_splits(batter_splits, BATTER_ARM_SPLITS, "oppt_pitch_hand")
    split = namespace_columns(
        stacked.select(*BATTER_SPLIT_FEATURES, "fg_id", "oppt_pitch_hand"), "_bh"
    )
    cond = key_equal("fg_id", "fg_id_bh", null_safe) & key_equal("oppt_pitch_hand", "oppt_pitch_hand_bh", null_safe)
    return games.join(split, cond, "left")


def with_home_away_split(games: DataFrame, batter_splits: DataFrame, null_safe: bool = False) -> DataFrame:
    """Upper-case ``h_a`` and add the matching home or away split as ``*_ha``."""
    games = games.withColumn("h_a", F.upper("h_a"))
    stacked = stack_splits(batter_splits, HOME_AWAY_SPLITS, "h_a")
    split = namespace_columns(stacked.select(*BATTER_SPLIT_FEATURES, "fg_id", "h_a"), "_ha")
    cond = key_equal("fg_id", "fg_id_ha", null_safe) & key_equal("h_a", "h_a_ha", null_safe)
    return games.join(split, cond, "left")


def with_batted_ball(games: DataFrame, statcast: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add 12 batted-ball tracking statistics as ``*_sc`` by numeric id."""
    tracking = namespace_columns(statcast.select(*BATTED_BALL_FEATURES, "mlb_id"), "_sc")
    return games.join(tracking, key_equal("mlb_id", "mlb_id_sc", null_safe), "left")


def with_batting_side(games: DataFrame) -> DataFrame:
    """Add ``bat_hand``: the side a switch hitter bats from against this pitcher."""
    return games.withColumn("bat_hand", resolve_batting_side("hand", "oppt_pitch_hand"))


def with_park_factors(games: DataFrame, park_factor: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the park's nine factors for the batting side as ``*_pf``.

    An inner join: games at an unknown park, at a park without factors, or by
    a hitter whose side is unknown (or still 'B') are dropped.
    """
    factors = namespace_columns(
        park_factor.select("team", "side", *PARK_FACTOR_COLUMNS), "_pf"
    ).withColumn("side_letter_pf", F.substring("side_pf", 1, 1))
    cond = key_equal("team_park", "team_pf", null_safe) & (F.col("bat_hand") == F.col("side_letter_pf"))
    return games.join(factors, cond, "inner")


def with_pitcher_side_split(games: DataFrame, pitcher_splits: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add the opposing pitcher's split against hitters of this side as ``*_ph``."""
    stacked = stack_splits(pitcher_splits, PITCHER_SIDE_SPLITS, "oppt_bat_hand")
    split = namespace_columns(
        stacked.select(*PITCHER_SPLIT_FEATURES, "fg_id", "oppt_bat_hand"), "_ph"
    )
    cond = key_equal("fg_id_pl", "fg_id_ph", null_safe) & key_equal("bat_hand", "oppt_bat_hand_ph", null_safe)
    return games.join(split, cond, "left")


def with_game_date(games: DataFrame) -> DataFrame:
    """Parse the log's yyyyMMdd ``game_date`` into a date (NULL when malformed)."""
    return games.withColumn("game_date", parse_log_date("game_date"))


def forecasts(weather_today: DataFrame, by_date: bool = False) -> DataFrame:
    """Forecast rows suffixed ``*_wt``; with ``by_date``, one row per venue and day (earliest game)."""
    cols = ["team", "today", "game_time", "temp", "w_speed", "w_dir"]
    weather = weather_today.select(*cols)
    if by_date:
        weather = weather.groupBy("team", "today").agg(
            *[F.min_by(c, "game_time").alias(c) for c in ["game_time", "temp", "w_speed", "w_dir"]]
        )
    return namespace_columns(weather, "_wt")


def with_forecast(
    games: DataFrame, weather_today: DataFrame, by_date: bool = False, null_safe: bool = False
) -> DataFrame:
    """Add the venue's forecast as ``*_wt``; by default matched on the venue alone."""
    cond = key_equal("team_weather", "team_wt", null_safe)
    if by_date:
        cond = cond & (F.col("game_date") == F.col("today_wt"))
    return games.join(forecasts(weather_today, by_date), cond, "left")


def clean_statistics(df: DataFrame, columns, keep_sign: bool = False) -> DataFrame:
    """Clean the named feature columns of a statistics table to doubles, other columns unchanged.

    Cleaning is a pure function of each value, so cleaning a dimension before
    the join gives the same features as cleaning every joined row, at a cost
    that follows the dimension's size rather than the game log's.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(columns)
    return df.selectExpr(
        *[
            f"{clean_feature_sql(quote(c), types[c], keep_sign)} AS {quote(c)}" if c in wanted else quote(c)
            for c in df.columns
        ]
    )


def with_matching(games: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``rows``, which has every combination of ``keys`` that a game has, missing ones included."""
    rows = rows.withColumnsRenamed({k: f"__{k}" for k in keys})
    cond = reduce(and_, [key_equal(k, f"__{k}", null_safe=True) for k in keys])
    return games.join(rows, cond, "left").drop(*[f"__{k}" for k in keys])


def join_all_sources(
    inputs: FlattenInputs, options: FlattenOptions = FlattenOptions(), clean: bool = False
) -> DataFrame:
    """Every hitter game with all sources attached.

    With ``clean`` the statistics tables' features are cleaned to doubles
    before they are joined.
    """
    allow_wide_codegen(inputs.dfs.sparkSession)
    batters, splits, tracking = inputs.fg_batters, inputs.fg_batter_splits, inputs.statcast_batters
    factors, pitchers = inputs.park_factor, inputs.fg_pitcher_splits
    if clean:
        keep = options.keep_sign
        batters = clean_statistics(batters, SEASON_FEATURES, keep)
        splits = clean_statistics(splits, BATTER_SPLIT_FEATURES, keep)
        tracking = clean_statistics(tracking, BATTED_BALL_FEATURES, keep)
        factors = clean_statistics(factors, PARK_FACTOR_COLUMNS, keep)
        pitchers = clean_statistics(pitchers, PITCHER_SPLIT_FEATURES, keep)
    ns = options.null_safe
    hitters, link = hitter_games(inputs.dfs), inputs.player_link
    g = deal_out(hitters)
    if options.one_row_per_game:
        g, link = g.dropDuplicates(GAME_COLUMNS), one_link_per_player(link)
        batters, tracking = batters.dropDuplicates(["fg_id"]), tracking.dropDuplicates(["mlb_id"])
        splits, pitchers = (t.dropDuplicates(["fg_id", "split"]) for t in (splits, pitchers))
        factors = factors.dropDuplicates(["team", "side"])
    # What a batter and a pitcher bring to a game, once for each side they meet, not for each game.
    met = with_batter_ids(hitters.select("mlb_id", "oppt_pitch_hand", F.upper("h_a").alias("h_a")).distinct(), link, ns)
    met = with_batted_ball(met, tracking, ns)
    met = with_batter_arm_split(met, splits, ns)
    met = with_home_away_split(met, splits, ns)
    met = with_season_stats(met, batters, ns)
    faced = with_pitcher_ids(with_batting_side(hitters).select("oppt_pitch_mlb_id", "bat_hand").distinct(), link, ns)
    faced = with_pitcher_side_split(faced, pitchers, ns)
    g = with_venue(g, inputs.team_link, ns).withColumn("h_a", F.upper("h_a"))
    g = with_park_factors(with_batting_side(g), factors, ns)
    g = with_forecast(with_game_date(g), inputs.weather_today, options.forecast_by_date, ns)
    g = with_matching(g, faced, ["oppt_pitch_mlb_id", "bat_hand"])
    return with_matching(g, met, ["mlb_id", "oppt_pitch_hand", "h_a"])


def joined_games(inputs: FlattenInputs) -> DataFrame:
    """The rows of :func:`enrich_batter_games`, one per game, with little but their keys.

    The statistics and forecasts have one row per key, so joining them adds
    and drops no game; only the venue's park and its factors do.
    """
    columns = [*GAME_COLUMNS, "mlb_id", "h_a", "team", "oppt", "hand", "oppt_pitch_hand", "dk_points", "fd_points"]
    g = hitter_games(inputs.dfs).select(*columns).dropDuplicates(GAME_COLUMNS)
    g = with_venue(with_batter_ids(g, one_link_per_player(inputs.player_link)), inputs.team_link)
    return with_game_date(with_park_factors(with_batting_side(g), inputs.park_factor.dropDuplicates(["team", "side"])))


def weather_features_sql(run_date, keep_sign: bool = False) -> dict:
    """SQL for temperature, wind speed, wind effect and prior ADI.

    On the run date the forecast wins even when missing (the value is then
    imputed later); on other dates the logged text is cleaned.  The wind
    effect is encoded (-1, 0, 1) and then cleaned like every feature, so
    without ``keep_sign`` wind blowing in reads the same as blowing out.
    """
    today = f"coalesce(game_date = DATE'{run_date}', false)"
    out = ", ".join("'" + w + "'" for w in WIND_OUT)
    into = ", ".join("'" + w + "'" for w in WIND_IN)
    temp = f"CASE WHEN {today} THEN CAST(temp_wt AS DOUBLE) ELSE {clean_numeric_sql('temp', keep_sign)} END"
    speed = f"CASE WHEN {today} THEN CAST(w_speed_wt AS DOUBLE) ELSE {clean_numeric_sql('w_speed', keep_sign)} END"
    direction = f"CASE WHEN {today} THEN w_dir_wt ELSE w_dir END"
    effect = f"CASE WHEN {direction} IN ({out}) THEN 1.0D WHEN {direction} IN ({into}) THEN -1.0D ELSE 0.0D END"
    return {
        "temp": clean_number_sql(temp, keep_sign),
        "w_speed": clean_number_sql(speed, keep_sign),
        "w_dir": clean_number_sql(effect, keep_sign),
        "prior_adi": clean_number_sql("prior_adi", keep_sign),
    }


def enrich_batter_games(
    inputs: FlattenInputs, run_date, options: FlattenOptions = FlattenOptions()
) -> DataFrame:
    """Joined hitter games with the 122 features cleaned to doubles, not imputed."""
    joined = join_all_sources(inputs, options, clean=True)
    weather = weather_features_sql(run_date, options.keep_sign)
    features = [f"{weather[c]} AS {quote(c)}" if c in weather else quote(c) for c in FEATURE_COLUMNS]
    return joined.selectExpr(*[quote(c) for c in ID_COLUMNS + ENRICHED_KEYS], *features)


def impute_features(enriched: DataFrame) -> DataFrame:
    """Fill each feature gap with that feature's mean over every enriched row, run date included."""
    return fill_with_means(enriched, FEATURE_COLUMNS)


def box_score_labels(fg_batters_daily: DataFrame) -> DataFrame:
    """Daily box-score targets suffixed ``*_bd`` with the ISO date parsed."""
    daily = fg_batters_daily.select("fg_id", "game_date", *LABEL_COLUMNS)
    return namespace_columns(daily, "_bd").withColumn("label_date_bd", parse_iso_date("game_date_bd"))


def attach_labels(games: DataFrame, fg_batters_daily: DataFrame, run_date, null_safe: bool = False) -> DataFrame:
    """Past games (not on the run date) with their box-score line, matched on player and date.

    An inner join: unlabelled games are dropped.  The game number is not in
    the key, so two games and two daily rows on one date give four rows.
    ``games`` must carry ``fg_id`` and a parsed ``game_date``.
    """
    past = games.where(~on_run_date("game_date", run_date))
    labels = box_score_labels(fg_batters_daily)
    cond = key_equal("fg_id", "fg_id_bd", null_safe) & (F.col("game_date") == F.col("label_date_bd"))
    return past.join(labels, cond, "inner")


def clean_targets(labelled: DataFrame, keep_sign: bool = False) -> DataFrame:
    types = {f.name: f.dataType for f in labelled.schema.fields}
    return labelled.selectExpr(
        *[
            f"{clean_feature_sql(quote(c), types[c], keep_sign)} AS {quote(c)}" if c in TARGET_COLUMNS else quote(c)
            for c in labelled.columns
        ]
    )


def impute_targets(labelled: DataFrame, keep_sign: bool = False) -> DataFrame:
    """Clean the 11 targets and fill gaps with each target's mean over the labelled rows."""
    return fill_with_means(clean_targets(labelled, keep_sign), TARGET_COLUMNS)


def project_model_table(df: DataFrame, blank_targets: bool = False) -> DataFrame:
    """The 140 model columns in their fixed order; optionally with every target blank."""
    targets = [
        f"CAST({'NULL' if blank_targets else quote(c)} AS DOUBLE) AS {quote(c)}" for c in TARGET_COLUMNS
    ]
    return df.selectExpr(*[quote(c) for c in ID_COLUMNS + FEATURE_COLUMNS], *targets)


def one_label_per_day(fg_batters_daily: DataFrame) -> DataFrame:
    """One box score per player and date: the mean of the day's, copies counted once."""
    daily = fg_batters_daily.select("fg_id", "game_date", *LABEL_COLUMNS).distinct()
    return daily.groupBy("fg_id", "game_date").agg(*[F.avg(c).alias(c) for c in LABEL_COLUMNS])


def label_games(games: DataFrame, fg_batters_daily: DataFrame, run_date, options: FlattenOptions) -> DataFrame:
    """Past games with their targets, as the training table needs them."""
    daily = one_label_per_day(fg_batters_daily) if options.one_row_per_game else fg_batters_daily
    return attach_labels(games, daily, run_date, options.null_safe)


def batters_train(
    imputed: DataFrame, fg_batters_daily: DataFrame, run_date, options: FlattenOptions = FlattenOptions()
) -> DataFrame:
    """Labelled model table: past games, imputed features, cleaned and imputed targets."""
    labelled = label_games(imputed, fg_batters_daily, run_date, options)
    return project_model_table(impute_targets(labelled, options.keep_sign))


def batters_valid(imputed: DataFrame, run_date) -> DataFrame:
    """Model table of the run date's games, every target blank."""
    return project_model_table(imputed.where(on_run_date("game_date", run_date)), blank_targets=True)


def log_date_text(run_date) -> str:
    """The game log's yyyyMMdd text of a date: the only text that parses to it."""
    return datetime.date.fromisoformat(str(run_date)).strftime("%Y%m%d")


def scoring_table(inputs: FlattenInputs, run_date, options: FlattenOptions = FlattenOptions()) -> DataFrame:
    """The run date's model table, reading only the run date's games for its own rows.

    Feature means still come from every joined game, but the rows to score
    are built from a game-log scan filtered on the stored date text, a
    filter Parquet applies while reading, so the main pass does not touch
    the rest of the history.
    """
    every_game = enrich_batter_games(inputs, run_date, options)
    today_only = dataclasses.replace(inputs, dfs=inputs.dfs.where(F.col("game_date") == log_date_text(run_date)))
    todays_games = enrich_batter_games(today_only, run_date, options)
    imputed = fill_with_means(todays_games, FEATURE_COLUMNS, over=every_game)
    return batters_valid(imputed, run_date)


def filled_games(inputs: FlattenInputs, run_date, options: FlattenOptions = FlattenOptions()) -> DataFrame:
    """Joined hitter games with imputed features and what the model tables need besides.

    The joins and the means are computed once, into checkpoints, for all tables made of them.
    """
    checkpoint_root(inputs.dfs.sparkSession)
    columns = ["guru_id", "game_num", *ID_COLUMNS, "fg_id", "dk_points", "fd_points", *FEATURE_COLUMNS]
    games = enrich_batter_games(inputs, run_date, options).select(*columns).checkpoint()
    return fill_with_means(games, FEATURE_COLUMNS, means=column_means(games, FEATURE_COLUMNS, once=True))


def build_model_tables(
    inputs: FlattenInputs, run_date, options: FlattenOptions = FlattenOptions()
) -> tuple[DataFrame, DataFrame]:
    """Training and scoring tables; the joins run once, into a checkpoint that both tables read."""
    imputed = filled_games(inputs, run_date, options)
    return (
        batters_train(imputed, inputs.fg_batters_daily, run_date, options),
        batters_valid(imputed, run_date),
    )

