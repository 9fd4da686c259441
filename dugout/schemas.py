"""Declared schemas, column lists and model-table layout.

Every stored table has a fixed, positional column list: a parsed export's own
header is replaced by these names, so the lists must match the sources column
for column.  Types follow one rule (see :func:`column_type`) and are declared,
never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column lists of the 20 ingested tables, in the order the sources deliver them.

DFS_COLUMNS = (
    "guru_id mlb_id name_last_first name_first_last p_h hand game_date team oppt h_a game_num "
    "game_id game_time team_score oppt_score home_ump temp w_condition w_speed w_dir adi "
    "prior_adi gs gp pos bat_order oppt_pitch_hand oppt_pitch_guru_id oppt_pitch_mlb_id "
    "oppt_pitch_name pa woba_num ip w_l_s qs fd_points dk_points dd_points yh_points "
    "fd_salary dk_salary dd_salary yh_salary fd_pos dk_pos dd_pos yh_pos"
).split()

FG_BATTERS_COLUMNS = (
    "name team age g ab pa h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb cs avg "
    "ifh bu buh bb_perc k_perc bb_k obp slg ops iso babip gb_fb ld_perc gb_perc fb_perc "
    "iffb_perc hr_fb ifh_perc buh_perc woba wraa wrc spd wrc_plus wpa o_swing_perc "
    "z_swing_perc swing_perc o_contact_perc z_contact_perc contact_perc zone_perc "
    "f_strike_perc swstr_perc bsr pull_perc cent_perc oppo_perc soft_perc med_perc "
    "hard_perc fg_id"
).split()

FG_BATTERS_DAILY_COLUMNS = (
    "game_date name fg_id team g pa ab h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp "
    "sb cs avg bb_perc k_perc bb_k avg1 obp slg ops iso babip w_rc w_raa w_oba wrc_plus gb_fb "
    "ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc buh_perc pull_perc cent_perc oppo_perc "
    "soft_perc med_perc hard_perc"
).split()

FG_BATTER_SPLIT_COLUMNS = (
    "season name fg_id team g pa ab h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb "
    "cs avg bb_perc k_perc bb_k avg1 obp slg ops iso babip w_rc w_raa w_oba wrc_plus gb_fb "
    "ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc buh_perc pull_perc cent_perc oppo_perc "
    "soft_perc med_perc hard_perc"
).split()

FG_PITCHERS_COLUMNS = (
    "name team ld_perc gb_perc fb_perc iffb_perc wfb wsl wct wcb wch wsf wkn wfb_c wsl_c "
    "wct_c wcb_c wch_c wsf_c wkn_c o_swing_perc z_swing_perc swing_perc o_contact_perc "
    "z_contact_perc contact_perc zone_perc f_strike_perc swstr_perc pull_perc cent_perc "
    "oppo_perc soft_perc med_perc hard_perc fg_id"
).split()

FG_PITCHERS_DAILY_COLUMNS = (
    "game_date name fg_id team ip tbf h two_b three_b r er hr bb ibb hbp so avg obp slg era "
    "w_oba k_9 bb_9 k_bb hr_9 k_perc bb_perc k_bb_perc avg1 whip babip lob_perc x_fip fip "
    "gb_fb ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc buh_perc pull_perc cent_perc "
    "oppo_perc soft_perc med_perc hard_perc"
).split()

FG_PITCHER_SPLIT_COLUMNS = (
    "season name fg_id team ip tbf h two_b three_b r er hr bb ibb hbp so avg obp slg era "
    "w_oba k_9 bb_9 k_bb hr_9 k_perc bb_perc k_bb_perc avg1 whip babip lob_perc x_fip fip "
    "gb_fb ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc buh_perc pull_perc cent_perc "
    "oppo_perc soft_perc med_perc hard_perc"
).split()

FG_TEAM_BATTER_SPLIT_COLUMNS = (
    "season team g pa ab h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb cs avg "
    "bb_perc k_perc bb_k avg1 obp slg ops iso babip w_rc w_raa w_oba wrc_plus gb_fb ld_perc "
    "gb_perc fb_perc iffb_perc hr_fb ifh_perc buh_perc pull_perc cent_perc oppo_perc "
    "soft_perc med_perc hard_perc"
).split()

SALARY_COLUMNS = (
    "guru_id p_h name team salary salary_change points gs gp active pts_game pts_g_sal "
    "pts_g_alt last days_ago mlb_id espn_id yahoo_id bats throws h_a oppt oppt_hand game_title"
).split()

STATCAST_COLUMNS = (
    "name attempts max_hit_speed min_hit_speed avg_hit_speed fbld gb max_distance "
    "avg_distance avg_hr_distance mlb_id player_type season resp_batter_id barrels "
    "brl_percent brl_pa ev95plus ev95percent rowId"
).split()

# The 14 comma-separated statistics exports and their column lists.
STAT_EXPORT_TABLES = {
    "fg_batters": FG_BATTERS_COLUMNS,
    "fg_batters_daily": FG_BATTERS_DAILY_COLUMNS,
    "fg_batters_home": FG_BATTER_SPLIT_COLUMNS,
    "fg_batters_away": FG_BATTER_SPLIT_COLUMNS,
    "fg_batters_lhp": FG_BATTER_SPLIT_COLUMNS,
    "fg_batters_rhp": FG_BATTER_SPLIT_COLUMNS,
    "fg_pitchers": FG_PITCHERS_COLUMNS,
    "fg_pitchers_daily": FG_PITCHERS_DAILY_COLUMNS,
    "fg_pitchers_home": FG_PITCHER_SPLIT_COLUMNS,
    "fg_pitchers_away": FG_PITCHER_SPLIT_COLUMNS,
    "fg_pitchers_lhb": FG_PITCHER_SPLIT_COLUMNS,
    "fg_pitchers_rhb": FG_PITCHER_SPLIT_COLUMNS,
    "fg_team_batters_hand_lhp": FG_TEAM_BATTER_SPLIT_COLUMNS,
    "fg_team_batters_hand_rhp": FG_TEAM_BATTER_SPLIT_COLUMNS,
}

# Text columns of the configured tables; everything not listed is numeric.
TEXT_COLUMNS = frozenset(
    "name name_last_first name_first_last oppt_pitch_name team oppt fg_id p_h hand bats throws "
    "oppt_hand oppt_pitch_hand h_a game_id game_time game_title home_ump w_condition w_dir "
    "w_l_s player_type active last rowId pos game_date temp w_speed".split()
)

# Integer columns that are not ids.
INTEGER_COLUMNS = frozenset("season game_num bat_order salary".split())


def column_type(name: str) -> T.DataType:
    """Declared type of a configured column.

    Text: names, codes and decorated numbers (``*_perc``, ``hr_fb``, ``*_pos``,
    ``temp``, ``w_speed``), which keep their units until cleaned.  Integer:
    ids other than ``fg_id``, seasons, game numbers, batting order and
    salaries.  Everything else is a double.
    """
    if name in TEXT_COLUMNS or name.endswith("_perc") or name == "hr_fb" or name.endswith("_pos"):
        return T.StringType()
    if name in INTEGER_COLUMNS or name.endswith("_salary") or name.endswith("_id"):
        return T.LongType()
    return T.DoubleType()


def struct_for(columns) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c), True) for c in columns])


WEATHER_TODAY_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("today", T.DateType()),
        T.StructField("game_time", T.DecimalType(4, 2)),
        T.StructField("adi", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("w_condition", T.StringType()),
        T.StructField("precip_perc", T.DoubleType()),
        T.StructField("w_speed", T.IntegerType()),
        T.StructField("w_dir", T.StringType()),
    ]
)

VEGAS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("oppo", T.StringType()),
        T.StructField("line", T.DoubleType()),
        T.StructField("moneyline", T.IntegerType()),
        T.StructField("over_under", T.DoubleType()),
        T.StructField("projected_runs", T.DoubleType()),
        T.StructField("projected_runs_change", T.DoubleType()),
        T.StructField("today", T.DateType()),
        T.StructField("game_num", T.LongType()),
    ]
)

PLAYER_LINK_SCHEMA = T.StructType(
    [
        T.StructField("mlb_id", T.LongType()),
        T.StructField("fg_id", T.StringType()),
        T.StructField("dk_name", T.StringType()),
    ]
)

TEAM_LINK_SCHEMA = T.StructType(
    [
        T.StructField("team_guru", T.StringType()),
        T.StructField("team_park", T.StringType()),
        T.StructField("team_weather", T.StringType()),
    ]
)

PARK_FACTOR_COLUMNS = (
    "fb_factor gb_factor ld_factor pu_factor factor_1b factor_2b factor_3b hr_factor runs_factor"
).split()

PARK_FACTOR_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType()), T.StructField("side", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PARK_FACTOR_COLUMNS]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# Declared schemas of the stored tables, by name.
TABLE_SCHEMAS = {
    "dfs": struct_for(DFS_COLUMNS),
    "draftkings": struct_for(SALARY_COLUMNS),
    "fanduels": struct_for(SALARY_COLUMNS),
    "statcast_batters": struct_for(STATCAST_COLUMNS),
    "weather_today": WEATHER_TODAY_SCHEMA,
    "vegas_lines": VEGAS_LINES_SCHEMA,
    "player_link": PLAYER_LINK_SCHEMA,
    "team_link": TEAM_LINK_SCHEMA,
    "park_factor": PARK_FACTOR_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "fg_batter_splits": T.StructType(
        [T.StructField("split", T.StringType())] + struct_for(FG_BATTER_SPLIT_COLUMNS).fields
    ),
    "fg_pitcher_splits": T.StructType(
        [T.StructField("split", T.StringType())] + struct_for(FG_PITCHER_SPLIT_COLUMNS).fields
    ),
    "fg_pitcher_venue_splits": T.StructType(
        [T.StructField("split", T.StringType())] + struct_for(FG_PITCHER_SPLIT_COLUMNS).fields
    ),
    "fg_team_batter_splits": T.StructType(
        [T.StructField("split", T.StringType())] + struct_for(FG_TEAM_BATTER_SPLIT_COLUMNS).fields
    ),
    **{name: struct_for(cols) for name, cols in STAT_EXPORT_TABLES.items()},
}

# The 20 tables the ingest job produces.
INGESTED_TABLES = (
    list(STAT_EXPORT_TABLES)
    + ["dfs", "draftkings", "fanduels", "statcast_batters", "vegas_lines", "weather_today"]
)

# Layout of the 140-column model table: 7 ids, 122 features, 11 targets.

ID_COLUMNS = ["name_first_last", "team", "game_date", "dk_pos", "fd_pos", "dk_salary", "fd_salary"]

SEASON_FEATURES = (
    "age bb_perc k_perc bb_k obp ld_perc gb_perc fb_perc iffb_perc ifh_perc buh_perc woba wraa "
    "wrc spd wrc_plus wpa o_swing_perc z_swing_perc swing_perc o_contact_perc z_contact_perc "
    "contact_perc zone_perc f_strike_perc swstr_perc bsr pull_perc cent_perc oppo_perc "
    "soft_perc med_perc hard_perc"
).split()

BATTER_SPLIT_FEATURES = (
    "bb_perc k_perc bb_k obp w_rc w_raa w_oba wrc_plus ld_perc gb_perc fb_perc iffb_perc "
    "ifh_perc buh_perc pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc"
).split()

BATTED_BALL_FEATURES = (
    "max_hit_speed avg_hit_speed fbld gb max_distance avg_distance avg_hr_distance barrels "
    "brl_percent brl_pa ev95plus ev95percent"
).split()

PITCHER_SPLIT_FEATURES = (
    "obp w_oba k_9 bb_9 k_bb hr_9 k_perc bb_perc k_bb_perc whip x_fip fip ld_perc gb_perc "
    "fb_perc iffb_perc ifh_perc buh_perc pull_perc cent_perc oppo_perc soft_perc med_perc "
    "hard_perc"
).split()

WEATHER_FEATURES = ["temp", "w_speed", "w_dir", "prior_adi"]

FEATURE_COLUMNS = (
    [c + "_b" for c in SEASON_FEATURES]
    + [c + "_bh" for c in BATTER_SPLIT_FEATURES]
    + [c + "_ha" for c in BATTER_SPLIT_FEATURES]
    + [c + "_sc" for c in BATTED_BALL_FEATURES]
    + [c + "_pf" for c in PARK_FACTOR_COLUMNS]
    + [c + "_ph" for c in PITCHER_SPLIT_FEATURES]
    + WEATHER_FEATURES
)

LABEL_COLUMNS = "one_b two_b three_b hr rbi r bb hbp sb".split()
TARGET_COLUMNS = [c + "_bd" for c in LABEL_COLUMNS] + ["dk_points", "fd_points"]

MODEL_COLUMNS = ID_COLUMNS + FEATURE_COLUMNS + TARGET_COLUMNS

# Tokens that stored text treats as missing.
NA_TOKENS = ["", "N/A", "NA", "null", "NULL", "nan", "NaN"]
