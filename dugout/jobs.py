"""Runnable jobs over a folder of stored tables.

Each job takes a session and the root folder holding the stored tables
(``{root}/{name}.parquet``) and returns a lazy DataFrame; nothing is
collected.  Jobs that write take their output folder as an argument or
create a fresh one under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.catalog import Catalog, CsvCatalog
from dugout.functions import forecast as fc
from dugout.functions.forecast import encode_wind_effect
from dugout.functions.games import override_current_weather, resolve_batting_side, resolve_venue
from dugout.functions.text import clean_numeric, invert_name, normalize_key, parse_iso_date, parse_log_date
from dugout.functions.text import repair_delimiters as repair
from dugout.operators.columns import bind_columns, namespace_columns
from dugout.operators.impute import fill_with_means
from dugout.operators.order import with_position
from dugout.operators.partitions import deal_out
from dugout.operators.splits import stack_splits, tag_by_run_date
from dugout.plans import audit as au
from dugout.plans import betting as bet
from dugout.plans import backtest, daily
from dugout.plans import flatten as fl
from dugout.plans import feature_means, form, from_payloads
from dugout.plans import ingest as ing
from dugout.plans import lineups, links, lost_games, model_pair, pitchers
from dugout.plans import score as sc
from dugout.plans import season_versions as sv
from dugout.plans import site_players, stored_labels
from dugout.schemas import (
    BATTED_BALL_FEATURES,
    BATTER_SPLIT_FEATURES,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    PARK_FACTOR_COLUMNS,
    PITCHER_SPLIT_FEATURES,
    SEASON_FEATURES,
    TABLE_SCHEMAS,
)
from dugout.session import checkpoint_root, run_concurrently, work_dir
from dugout.sources import betting_lines as bl
from dugout.sources import game_log as gl
from dugout.sources import payloads as pay
from dugout.sources import salary_table as sal
from dugout.sources import script_json as sj
from dugout.sources import stat_export as se
from dugout.sources import weather_page as wp
from dugout.sources.catalog_scan import profile_columns, scan_table
from dugout.sources.sinks import require_rows, write_dated, write_snapshot
from dugout.streaming import current_salaries as cs
from dugout.streaming import payload_stream as ps

# The run date the stored tables were built for.
DEFAULT_RUN_DATE = "2026-09-27"

GAME_KEYS = ["guru_id", "game_date", "game_num"]


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _hitters(spark, root) -> DataFrame:
    return fl.hitter_games(_catalog(spark, root).table("dfs"))


# The flatten and its parts.


def todays_hitters_season_stats(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Today's hitters with their season statistics, gaps filled by the mean.

    The smallest complete slice of the flatten: hitter games, crosswalk, season
    statistics (cleaned on the dimension side), mean imputation over all
    dates, then today's rows, which are built from a game-log scan filtered
    on the run date's stored text.
    """
    cat = _catalog(spark, root)
    season = fl.clean_statistics(cat.table("fg_batters"), SEASON_FEATURES)
    feats = [c + "_b" for c in SEASON_FEATURES]

    def games(dfs: DataFrame) -> DataFrame:
        g = fl.with_batter_ids(deal_out(fl.hitter_games(dfs)), cat.table("player_link"))
        g = fl.with_season_stats(g, season)
        return g.select("name_first_last", "team", parse_log_date("game_date").alias("game_date"), "fg_id", *feats)

    dfs = cat.table("dfs")
    today = games(dfs.where(F.col("game_date") == fl.log_date_text(run_date)))
    return fill_with_means(today, feats, over=games(dfs)).where(fl.on_run_date("game_date", run_date))


def enrich_batter_games(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every hitter game joined to all sources, with the 122 features cleaned but not imputed."""
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root), labels=False)
    return fl.enrich_batter_games(inputs, run_date)


def impute_features(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The enriched hitter games with each feature gap filled by its mean over all rows."""
    return fl.impute_features(enrich_batter_games(spark, root, run_date))


def batters_train(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The labelled 140-column model table of past hitter games."""
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root))
    return fl.build_model_tables(inputs, run_date)[0]


def batters_valid(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run date's 140-column model table to score, targets blank."""
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root), labels=False)
    return fl.scoring_table(inputs, run_date)


def project_model_table(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """All enriched, imputed hitter games cut to the 140 model columns with targets blank."""
    return fl.project_model_table(impute_features(spark, root, run_date), blank_targets=True)


def flatten_counts(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sizes of the flatten: joined games, feature count, training rows and scoring rows.

    Only the steps that add or drop games are taken, none of the statistics.
    """
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root))
    games = fl.joined_games(inputs)
    sizes = games.agg(
        F.struct(
            F.count(F.lit(1)).alias("joined"),
            F.count_if(fl.on_run_date("game_date", run_date)).alias("valid"),
        )
    ).scalar()
    labelled = fl.label_games(games, inputs.fg_batters_daily, run_date, fl.FlattenOptions())
    return spark.range(1).select(
        sizes["joined"].cast("bigint").alias("joined_rows"),
        F.lit(len(FEATURE_COLUMNS)).cast("bigint").alias("features"),
        labelled.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("train_rows"),
        sizes["valid"].cast("bigint").alias("valid_rows"),
    )


def link_batter_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each hitter game's crosswalk entry, matched by numeric player id."""
    g = fl.with_batter_ids(_hitters(spark, root), _catalog(spark, root).table("player_link"))
    return g.select(*GAME_KEYS, "mlb_id", "fg_id", "dk_name")


def link_pitcher_ids(spark: SparkSession, root: str) -> DataFrame:
    """The opposing pitcher's crosswalk entry for each hitter game."""
    g = fl.with_pitcher_ids(_hitters(spark, root), _catalog(spark, root).table("player_link"))
    return g.select(*GAME_KEYS, "oppt_pitch_mlb_id", "fg_id_pl", "dk_name_pl")


def link_venue(spark: SparkSession, root: str) -> DataFrame:
    """The hosting club's park name and forecast name for each hitter game."""
    g = fl.with_venue(_hitters(spark, root), _catalog(spark, root).table("team_link"))
    return g.select(*GAME_KEYS, "team_guru", "team_park", "team_weather")


def join_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """The hitter's 33 season statistics, as stored, on every game."""
    cat = _catalog(spark, root)
    g = fl.with_season_stats(fl.with_batter_ids(_hitters(spark, root), cat.table("player_link")), cat.table("fg_batters"))
    return g.select(*GAME_KEYS, "fg_id", *[c + "_b" for c in SEASON_FEATURES])


def join_home_away_split(spark: SparkSession, root: str) -> DataFrame:
    """The hitter's home or away split statistics, by where the game is played."""
    cat = _catalog(spark, root)
    g = fl.with_batter_ids(_hitters(spark, root), cat.table("player_link"))
    g = fl.with_home_away_split(g, cat.table("fg_batter_splits"))
    return g.select(*GAME_KEYS, "fg_id", "h_a", *[c + "_ha" for c in BATTER_SPLIT_FEATURES])


def join_batter_hand_split(spark: SparkSession, root: str) -> DataFrame:
    """The hitter's split statistics against the opposing starter's arm."""
    cat = _catalog(spark, root)
    g = fl.with_batter_ids(_hitters(spark, root), cat.table("player_link"))
    g = fl.with_batter_arm_split(g, cat.table("fg_batter_splits"))
    return g.select(*GAME_KEYS, "fg_id", "oppt_pitch_hand", *[c + "_bh" for c in BATTER_SPLIT_FEATURES])


def join_batted_ball_stats(spark: SparkSession, root: str) -> DataFrame:
    """The hitter's batted-ball tracking statistics by numeric player id."""
    g = fl.with_batted_ball(_hitters(spark, root), _catalog(spark, root).table("statcast_batters"))
    return g.select(*GAME_KEYS, "mlb_id", *[c + "_sc" for c in BATTED_BALL_FEATURES])


def join_park_factors(spark: SparkSession, root: str) -> DataFrame:
    """The park's factors for the hitter's batting side; games without factors drop out."""
    cat = _catalog(spark, root)
    g = fl.with_batting_side(fl.with_venue(_hitters(spark, root), cat.table("team_link")))
    g = fl.with_park_factors(g, cat.table("park_factor"))
    return g.select(*GAME_KEYS, "team_park", "bat_hand", *[c + "_pf" for c in PARK_FACTOR_COLUMNS])


def join_pitcher_hand_split(spark: SparkSession, root: str) -> DataFrame:
    """The opposing pitcher's split statistics against hitters of this hitter's side."""
    cat = _catalog(spark, root)
    g = fl.with_batting_side(fl.with_pitcher_ids(_hitters(spark, root), cat.table("player_link")))
    g = fl.with_pitcher_side_split(g, cat.table("fg_pitcher_splits"))
    return g.select(*GAME_KEYS, "fg_id_pl", "bat_hand", *[c + "_ph" for c in PITCHER_SPLIT_FEATURES])


def join_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The venue's current forecast on every hitter game there, matched on the venue alone."""
    cat = _catalog(spark, root)
    g = fl.with_forecast(fl.with_venue(_hitters(spark, root), cat.table("team_link")), cat.table("weather_today"))
    return g.select(
        *GAME_KEYS, "team_weather", "today_wt", "game_time_wt", "temp_wt", "w_speed_wt", "w_dir_wt"
    )


def override_current_weather_job(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Wind and temperature per hitter game: the forecast on the run date, the cleaned log otherwise."""
    cat = _catalog(spark, root)
    g = fl.with_forecast(fl.with_venue(_hitters(spark, root), cat.table("team_link")), cat.table("weather_today"))
    played = parse_log_date("game_date")
    return g.select(
        *GAME_KEYS,
        override_current_weather(played, run_date, clean_numeric("temp"), F.col("temp_wt").cast("double")).alias("temp"),
        override_current_weather(played, run_date, clean_numeric("w_speed"), F.col("w_speed_wt").cast("double")).alias("w_speed"),
        override_current_weather(played, run_date, "w_dir", "w_dir_wt").alias("w_dir"),
    )


def attach_labels(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Past hitter games with the box-score line of the same player and date."""
    cat = _catalog(spark, root)
    g = fl.with_game_date(fl.with_batter_ids(_hitters(spark, root), cat.table("player_link")))
    g = fl.attach_labels(g, cat.table("fg_batters_daily"), run_date)
    return g.select(*GAME_KEYS, "fg_id", *[c + "_bd" for c in LABEL_COLUMNS])


def attach_stored_labels(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The rows of ``attach_labels`` from games and box scores stored in buckets, joined without a shuffle."""
    cat = _catalog(spark, root)
    games = fl.with_game_date(fl.with_batter_ids(_hitters(spark, root), cat.table("player_link")))
    folder = work_dir(spark, "labels")
    name = folder.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored_labels.store_games(games.select(*GAME_KEYS, "fg_id"), f"games_{name}", f"{folder}/games", buckets)
    stored_labels.store_labels(cat.table("fg_batters_daily"), f"labels_{name}", f"{folder}/labels", buckets)
    found = stored_labels.labelled_games(spark, f"games_{name}", f"labels_{name}", run_date)
    return found.select(*GAME_KEYS, "fg_id", *[c + "_bd" for c in LABEL_COLUMNS])


def impute_targets(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The labelled games' 11 targets cleaned and gaps filled by each target's mean."""
    cat = _catalog(spark, root)
    g = fl.with_game_date(fl.with_batter_ids(_hitters(spark, root), cat.table("player_link")))
    g = fl.attach_labels(g, cat.table("fg_batters_daily"), run_date)
    g = g.select(*GAME_KEYS, "fg_id", *[c + "_bd" for c in LABEL_COLUMNS], "dk_points", "fd_points")
    return fl.impute_targets(g)


# Game-log expressions.


def filter_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Hitter rows of the game log, all columns unchanged."""
    return _hitters(spark, root)


def resolve_venue_job(spark: SparkSession, root: str) -> DataFrame:
    """The hosting club's code for every game-log row."""
    dfs = _catalog(spark, root).table("dfs")
    return dfs.select(*GAME_KEYS, "team", "oppt", "h_a", resolve_venue("h_a", "team", "oppt").alias("team_guru"))


def resolve_batting_side_job(spark: SparkSession, root: str) -> DataFrame:
    """The side every game-log batter bats from against the opposing arm."""
    dfs = _catalog(spark, root).table("dfs")
    return dfs.select(
        *GAME_KEYS, "hand", "oppt_pitch_hand", resolve_batting_side("hand", "oppt_pitch_hand").alias("bat_hand")
    )


def clean_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """The game log's decorated temperature and wind speed read as numbers."""
    dfs = _catalog(spark, root).table("dfs")
    return dfs.select(*GAME_KEYS, clean_numeric("temp").alias("temp"), clean_numeric("w_speed").alias("w_speed"))


def encode_wind_effect_job(spark: SparkSession, root: str) -> DataFrame:
    """Wind direction of every game-log row encoded as out (1), in (-1) or neither (0)."""
    dfs = _catalog(spark, root).table("dfs")
    return dfs.select(*GAME_KEYS, "w_dir", encode_wind_effect("w_dir").alias("wind_effect"))


def split_by_run_date(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each game-log row tagged 'valid' on the run date and 'train' otherwise."""
    dfs = _catalog(spark, root).table("dfs")
    played = parse_log_date("game_date")
    return tag_by_run_date(
        dfs.select("guru_id", played.alias("game_date"), "game_num"), F.col("game_date"), run_date
    )


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Game-log and box-score dates parsed into one date type."""
    cat = _catalog(spark, root)
    log = cat.table("dfs").select(
        F.lit("dfs").alias("source"), F.col("game_date").alias("raw"), parse_log_date("game_date").alias("game_date")
    )
    daily = cat.table("fg_batters_daily").select(
        F.lit("fg_batters_daily").alias("source"),
        F.col("game_date").alias("raw"),
        parse_iso_date("game_date").alias("game_date"),
    )
    return log.unionByName(daily)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct game-log row once; NULLs compare equal."""
    return _catalog(spark, root).table("dfs").distinct()


def stack_splits_job(spark: SparkSession, root: str) -> DataFrame:
    """A hitter's two arm splits stacked and tagged with the pitcher arm they apply to."""
    splits = _catalog(spark, root).table("fg_batter_splits")
    return stack_splits(splits, fl.BATTER_ARM_SPLITS, "oppt_pitch_hand")


def namespace_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The tracking table with every column suffixed '_sc'."""
    return namespace_columns(_catalog(spark, root).table("statcast_batters"), "_sc")


def bind_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The pitcher season table with its columns bound by position to c01 .. c36."""
    pitchers = _catalog(spark, root).table("fg_pitchers")
    return bind_columns(pitchers, [f"c{i:02d}" for i in range(1, len(pitchers.columns) + 1)])


def normalize_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk rows with their text player id in comparable form."""
    link = _catalog(spark, root).table("player_link")
    return link.select("mlb_id", "fg_id", normalize_key("fg_id").alias("fg_key"))


def invert_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracking-table names turned from 'Last, First' into 'First Last'."""
    sc = _catalog(spark, root).table("statcast_batters")
    return sc.select("mlb_id", "name", invert_name("name").alias("name_first_last"))


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk rows ordered by name (missing last) with their 1-based position."""
    link = _catalog(spark, root).table("player_link").select("dk_name", "mlb_id", "fg_id")
    order = [F.col("dk_name").asc_nulls_last(), F.col("mlb_id").asc_nulls_last(), F.col("fg_id").asc_nulls_last()]
    return with_position(link, order).select("pos", "dk_name", "mlb_id", "fg_id")


def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """The game log with its declared types and missing-value tokens turned into NULLs."""
    return scan_table(_catalog(spark, root).table("dfs"), TABLE_SCHEMAS["dfs"])


# The crosswalk audit.


def _found(spark: SparkSession, root: str) -> DataFrame:
    return au.find_unlinked(**au.audit_tables(_catalog(spark, root)))


def find_unlinked(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the four player sources whose crosswalk match is missing or unnamed."""
    return _found(spark, root)


def reconcile_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The unlinked players of the four sources lined up by exact name."""
    return au.reconcile_by_name(_found(spark, root))


def coalesce_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled audit rows with their ids merged."""
    return au.coalesce_ids(reconcile_by_name(spark, root))


def missing_links(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk audit report ``(dk_name, mlb_id, fg_id)``, ordered by name."""
    return au.missing_links(reconcile_by_name(spark, root))


# Landed payloads and their parsers.


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).table("payloads")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return pay.classify_payloads(_payloads(spark, root))


def payload_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every payload's body read as ISO-8859-1 text."""
    return pay.decode_payloads(_payloads(spark, root))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that cannot be parsed, with the reason."""
    return pay.payload_rejects(_payloads(spark, root))


def ingest_stat_export(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every parseable statistics export, bound by position to the configured names."""
    return se.export_cells(_classified(spark, root))


def ingest_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every parseable game-log payload."""
    return gl.game_log_rows(_classified(spark, root))


def ingest_salary_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every parseable salary page."""
    return sal.salary_rows(_classified(spark, root)).drop("source_table")


def ingest_script_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every parseable tracking leaderboard."""
    return sj.leaderboard_rows(_classified(spark, root))


def ingest_betting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed betting lines of every parseable betting page."""
    return bl.betting_lines(_classified(spark, root)).drop("run_date")


def ingest_weather_page(spark: SparkSession, root: str) -> DataFrame:
    """One forecast row per complete block of every parseable forecast page."""
    return wp.weather_rows(_classified(spark, root)).select(*wp.WEATHER_OUTPUT)


def _salary_pages(spark: SparkSession, root: str) -> DataFrame:
    decoded = pay.decode_payloads(_payloads(spark, root))
    return decoded.where(F.col("source_table").isin(*pay.SALARY_TABLES))


def extract_between(spark: SparkSession, root: str) -> DataFrame:
    """The semicolon section of every salary page."""
    return _salary_pages(spark, root).select("payload_id", sal.salary_section("text").alias("section"))


def repair_delimiters(spark: SparkSession, root: str) -> DataFrame:
    """Every salary section with its five-semicolon runs repaired."""
    return _salary_pages(spark, root).select("payload_id", repair(sal.salary_section("text")).alias("repaired"))


def classify_position(spark: SparkSession, root: str) -> DataFrame:
    """Position code and hitter/pitcher class of every parsed salary row."""
    return sal.position_codes(_classified(spark, root))


def strip_opponent_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Raw and stripped opponent of every parsed betting record."""
    return bl.opponents(_classified(spark, root))


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return wp.page_blocks(pay.decode_payloads(_payloads(spark, root)))


def _block_facts(spark: SparkSession, root: str) -> DataFrame:
    return wp.block_facts(_blocks(spark, root))


def html_row_to_array(spark: SparkSession, root: str) -> DataFrame:
    """The nine hourly cells of each labelled forecast row of every block."""
    blocks = _blocks(spark, root)
    cells = F.array(
        *[
            F.struct(F.lit(label).alias("label"), fc.row_cells("block", label).alias("cells"))
            for label in fc.FORECAST_ROWS
        ]
    )
    rows = blocks.select("payload_id", "block_no", F.explode(cells).alias("r"))
    return rows.select("payload_id", "block_no", "r.label", "r.cells").where(F.col("cells").isNotNull())


def detect_roof(spark: SparkSession, root: str) -> DataFrame:
    """Roof and dome flags of every forecast block."""
    return _block_facts(spark, root).select("payload_id", "block_no", "team", "has_roof", "is_dome")


def eastern_game_time(spark: SparkSession, root: str) -> DataFrame:
    """Local start time and eastern H.MM start of every forecast block."""
    return _block_facts(spark, root).select("payload_id", "block_no", "local_time", "game_time")


def parse_wind_speed(spark: SparkSession, root: str) -> DataFrame:
    """Wind speed of every forecast block that has a wind summary."""
    blocks = _blocks(spark, root).where(F.col("block").contains("Wind: <br>"))
    return blocks.select("payload_id", "block_no", fc.parse_wind_speed(fc.wind_summary("block")).alias("w_speed"))


def compass_to_field(spark: SparkSession, root: str) -> DataFrame:
    """Wind-icon code and field direction of every forecast block that has a wind icon."""
    blocks = _blocks(spark, root).where(F.col("block").contains("/weather/wind/"))
    code = fc.compass_code("block")
    return blocks.select("payload_id", "block_no", code.alias("code"), fc.compass_to_field(code).alias("w_dir"))


def match_forecast_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hourly slot matching the start hour of every outdoor block with a Time row."""
    facts = _block_facts(spark, root).where(~F.col("is_dome") & F.col("cells_Time").isNotNull())
    return facts.select("payload_id", "block_no", "start_hour", "slot")


def _forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    return wp.weather_rows(_classified(spark, root))


_WEATHER_VALUES = ["temp", "humidity", "feels_like", "w_condition", "precip_perc", "w_speed", "w_dir"]


def dome_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows of fixed domes, carrying the standard indoor weather."""
    rows = _forecast_rows(spark, root).where(F.col("is_dome"))
    return rows.select("payload_id", "block_no", "team", *_WEATHER_VALUES)


def roof_override(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows of roofed parks, with rain and wind neutralised."""
    roofed = F.col("has_roof") | F.col("team").isin(fc.ALWAYS_ROOFED)
    rows = _forecast_rows(spark, root).where(roofed)
    return rows.select("payload_id", "block_no", "team", *_WEATHER_VALUES)


# Stored outputs, the daily job and the stream.


def dated_read(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run date's payloads; a run date with no payload is an error."""
    return require_rows(
        _payloads(spark, root).where(F.col("run_date") == F.lit(run_date).cast("date")),
        f"no payloads for run date {run_date}",
    )


def ingest_all(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Parse and store every landed payload; per-table, per-run-date counts of payloads, rejects and rows."""
    out_root = out_root or work_dir(spark, "ingest")
    return ing.ingest_all(_payloads(spark, root), out_root, f"{out_root}/_stage")


def flatten_batters(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None
) -> DataFrame:
    """Build and store the training and scoring tables as the run date's version; their row counts."""
    out_root = out_root or work_dir(spark, "flatten")
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root))
    return daily.flatten_batters(inputs, out_root, run_date)


def daily_run(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None) -> DataFrame:
    """One day end to end: ingest, model tables and crosswalk audit; one summary row."""
    out_root = out_root or work_dir(spark, "daily")
    cat = _catalog(spark, root)
    return daily.daily_run(
        _payloads(spark, root), fl.FlattenInputs.from_catalog(cat), au.audit_tables(cat), out_root, run_date
    )


def payload_stream_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the landed payloads through the ingest until caught up; per-table, per-run-date totals."""
    out_root = out_root or work_dir(spark, "stream")
    # A pattern that only the table's own name matches; so the source may be one file or a folder of part files.
    query = ps.start_payload_stream(spark, f"{root}/payloads.parque[t]", f"{out_root}/tables", f"{out_root}/checkpoint")
    query.awaitTermination()
    return ps.stream_summary(spark, f"{out_root}/tables")


def score_today_batters(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Predicted fantasy points of today's hitters from a linear model fit on the training table."""
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root))
    train, valid = fl.build_model_tables(inputs, run_date)
    return sc.score_batters(train, valid)


def hitter_betting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every hitter game with its club's betting line for that day, parsed from the landed payloads."""
    lines = bl.betting_lines(_classified(spark, root))
    latest = bet.latest_lines(lines, _payloads(spark, root))
    games = fl.with_game_date(_hitters(spark, root)).select("guru_id", "game_date", "game_num", "team")
    return bet.with_betting_lines(games, latest, _catalog(spark, root).table("team_link"))


def vegas_lines_features(spark: SparkSession, root: str) -> DataFrame:
    """Every hitter game with its own run line, total and projected runs from the stored betting lines."""
    cat = _catalog(spark, root)
    games = fl.with_game_date(_hitters(spark, root)).select("guru_id", "game_date", "game_num", "team")
    return bet.with_stored_lines(games, cat.table("vegas_lines"), cat.table("team_link"))


def batter_form(spark: SparkSession, root: str) -> DataFrame:
    """Each hitter game with the batter's season-to-date and last-15-days batting before it."""
    cat = _catalog(spark, root)
    return form.batter_form(cat.table("dfs"), cat.table("player_link"), cat.table("fg_batters_daily"))


def lineup_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For every date, the fantasy lineup picked from earlier results, its points and the best points possible."""
    return lineups.lineup_backtest(_catalog(spark, root).table("dfs"))


def propose_links(spark: SparkSession, root: str) -> DataFrame:
    """New crosswalk entries to check: unlinked ids of both kinds whose names agree apart from spelling."""
    found = links.propose_links(**au.audit_tables(_catalog(spark, root)))
    return found.select("mlb_id", "fg_id", "name", "fg_choices", "mlb_choices")


# The tables that the model jobs read.
SNAPSHOT_TABLES = (
    "dfs fg_batters fg_batters_daily fg_batter_splits fg_pitchers fg_pitcher_splits "
    "statcast_batters player_link team_link park_factor weather_today"
).split()


def csv_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the model jobs' tables as CSV snapshots, open them as a catalog and report what each column holds."""
    out_root = out_root or work_dir(spark, "csv-snapshots")
    stored = _catalog(spark, root)
    run_concurrently([lambda t=t: write_snapshot(stored.table(t), f"{out_root}/{t}", "csv") for t in SNAPSHOT_TABLES])
    snapshots = CsvCatalog(spark, out_root)
    return profile_columns({name: snapshots.table(name) for name in snapshots.names()})


def pitcher_game_features(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The pitcher model table: features and targets of past games, features of today's."""
    names = (
        "dfs player_link team_link fg_pitchers fg_pitcher_venue_splits fg_pitcher_splits "
        "fg_team_batter_splits park_factor weather_today fg_pitchers_daily"
    ).split()
    cat = _catalog(spark, root)
    return pitchers.pitcher_game_features({n: cat.table(n) for n in names}, run_date)


def backtest_points_model(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The points model's error in each month, fitted on the games before it."""
    return backtest.backtest_points_model(fl.FlattenInputs.from_catalog(_catalog(spark, root)), run_date)


def model_table_from_payloads(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None
) -> DataFrame:
    """The run date's model table, built from that date's landed payloads and the crosswalks alone."""
    cat = _catalog(spark, root)
    crosswalks = [cat.table(n) for n in ("player_link", "team_link", "park_factor")]
    out_root = out_root or work_dir(spark, "payload-model")
    return from_payloads.model_table_from_payloads(_payloads(spark, root), *crosswalks, run_date, out_root)


# Season exports by run date.


def season_stats_before_game(spark: SparkSession, root: str) -> DataFrame:
    """Each hitter game with the batter's season statistics as they stood before it."""
    cat = _catalog(spark, root)
    checkpoint_root(spark)
    return sv.season_stats_before_game(cat.table("dfs"), cat.table("player_link"), cat.table("payloads"))


def season_stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Every batter's season statistics as periods without change."""
    return sv.season_stats_history(_payloads(spark, root))


def season_stats_drift(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store a profile of each season export and tell which statistics moved away from all earlier exports."""
    path = f"{out_root or work_dir(spark, 'profiles')}/fg_batters"
    profiles = sv.profile_versions(_payloads(spark, root))
    write_dated(profiles, path)
    return sv.compare_profiles(spark.read.schema(profiles.schema).parquet(path))


def link_site_players(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk entries for the players on the salary pages, by nearly equal names."""
    cat = _catalog(spark, root)
    checkpoint_root(spark)
    return site_players.link_site_players(sal.salary_rows(_classified(spark, root)), cat.table("fg_batters"), cat.table("fg_pitchers"))


def feature_means_by_day(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None) -> DataFrame:
    """Store each day's feature sums, add the run date's to them, and give every feature's mean up to each day."""
    path = f"{out_root or work_dir(spark, 'feature-sums')}/feature_sums"
    inputs = fl.FlattenInputs.from_catalog(_catalog(spark, root), labels=False)
    earlier = feature_means.played_before(run_date)
    for played in (earlier, ~earlier):
        feature_means.store_sums(inputs, run_date, path, played)
    return feature_means.means_to_date(feature_means.read_sums(spark, path))


def current_salaries(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Follow the landed salary pages until caught up; each player's current salary on both sites."""
    out_root = out_root or work_dir(spark, "current-salaries")
    # A pattern that only the table's own name matches; so the source may be one file or a folder of part files.
    cs.start_current_salaries(spark, f"{root}/payloads.parque[t]", f"{out_root}/current", f"{out_root}/checkpoint").awaitTermination()
    return cs.read_current_salaries(spark, f"{out_root}/current")


def lost_games_report(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Past hitter games by month, club and the step that keeps them from the training table."""
    names = ("dfs", "player_link", "team_link", "park_factor", "fg_batters_daily")
    cat = _catalog(spark, root)
    return lost_games.lost_games_report(*[cat.table(n) for n in names], run_date)


def model_table_pair(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_root: str | None = None) -> DataFrame:
    """Store the run date's training and scoring tables, load them back together and tell them apart by ``part``."""
    out_root = out_root or work_dir(spark, "model-pair")
    model_pair.store_pair(fl.FlattenInputs.from_catalog(_catalog(spark, root)), run_date, out_root)
    train, valid = model_pair.load_pair(spark, run_date, out_root)
    part = lambda df, name: df.select(F.lit(name).alias("part"), "*")
    return part(train, "train").unionByName(part(valid, "valid"))
