"""Reference SQL for the jobs whose result can be stated as a query.

Each constant is a DuckDB query over the stored tables registered as views
under their own names; the tests run it next to the Spark job and compare
the two as multisets.  Column lists come from :mod:`dugout.schemas`.
"""

from __future__ import annotations

from dugout.functions.forecast import WIND_IN, WIND_OUT
from dugout.plans.lost_games import LOST_GAMES_SQL
from dugout.schemas import (
    BATTED_BALL_FEATURES,
    BATTER_SPLIT_FEATURES,
    LABEL_COLUMNS,
    NA_TOKENS,
    PARK_FACTOR_COLUMNS,
    PITCHER_SPLIT_FEATURES,
    SEASON_FEATURES,
    STATCAST_COLUMNS,
    TABLE_SCHEMAS,
)

RUN_DATE = "2026-09-27"

_KEYS = "h.guru_id, h.game_date, h.game_num"
_HITTERS = "(SELECT * FROM dfs WHERE p_h = 'H') h"
_VENUE = "CASE WHEN h.h_a = 'h' THEN h.team ELSE h.oppt END"
_BAT_HAND = (
    "CASE WHEN h.hand = 'B' AND h.oppt_pitch_hand = 'L' THEN 'R' "
    "WHEN h.hand = 'B' AND h.oppt_pitch_hand = 'R' THEN 'L' ELSE h.hand END"
)
_LOG_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END"
_ISO_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END"


def _clean(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace(CAST({x} AS VARCHAR), '[^0-9.]', '', 'g'), '') AS DOUBLE)"


def _cols(alias: str, names, suffix: str) -> str:
    return ", ".join(f'{alias}."{c}" AS "{c}{suffix}"' for c in names)


FILTER_HITTERS = "SELECT * FROM dfs WHERE p_h = 'H'"

LINK_BATTER_IDS = f"""
SELECT {_KEYS}, h.mlb_id, l.fg_id, l.dk_name
FROM {_HITTERS} LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
"""

LINK_PITCHER_IDS = f"""
SELECT {_KEYS}, h.oppt_pitch_mlb_id, l.fg_id AS fg_id_pl, l.dk_name AS dk_name_pl
FROM {_HITTERS} LEFT JOIN player_link l ON h.oppt_pitch_mlb_id = l.mlb_id
"""

LINK_VENUE = f"""
SELECT {_KEYS}, {_VENUE} AS team_guru, t.team_park, t.team_weather
FROM {_HITTERS} LEFT JOIN team_link t ON t.team_guru = {_VENUE}
"""

JOIN_SEASON_STATS = f"""
SELECT {_KEYS}, l.fg_id, {_cols('b', SEASON_FEATURES, '_b')}
FROM {_HITTERS}
LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
LEFT JOIN fg_batters b ON l.fg_id = b.fg_id
"""

JOIN_HOME_AWAY_SPLIT = f"""
SELECT {_KEYS}, l.fg_id, upper(h.h_a) AS h_a, {_cols('s', BATTER_SPLIT_FEATURES, '_ha')}
FROM {_HITTERS}
LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
LEFT JOIN (
    SELECT *, CASE split WHEN 'home' THEN 'H' ELSE 'A' END AS tag
    FROM fg_batter_splits WHERE split IN ('home', 'away')
) s ON l.fg_id = s.fg_id AND upper(h.h_a) = s.tag
"""

JOIN_BATTER_HAND_SPLIT = f"""
SELECT {_KEYS}, l.fg_id, h.oppt_pitch_hand, {_cols('s', BATTER_SPLIT_FEATURES, '_bh')}
FROM {_HITTERS}
LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
LEFT JOIN (
    SELECT *, CASE split WHEN 'vs_lhp' THEN 'L' ELSE 'R' END AS tag
    FROM fg_batter_splits WHERE split IN ('vs_lhp', 'vs_rhp')
) s ON l.fg_id = s.fg_id AND h.oppt_pitch_hand = s.tag
"""

JOIN_BATTED_BALL_STATS = f"""
SELECT {_KEYS}, h.mlb_id, {_cols('s', BATTED_BALL_FEATURES, '_sc')}
FROM {_HITTERS} LEFT JOIN statcast_batters s ON h.mlb_id = s.mlb_id
"""

JOIN_PARK_FACTORS = f"""
SELECT {_KEYS}, t.team_park, {_BAT_HAND} AS bat_hand, {_cols('p', PARK_FACTOR_COLUMNS, '_pf')}
FROM {_HITTERS}
LEFT JOIN team_link t ON t.team_guru = {_VENUE}
JOIN park_factor p ON p.team = t.team_park AND substring(p.side, 1, 1) = {_BAT_HAND}
"""

JOIN_PITCHER_HAND_SPLIT = f"""
SELECT {_KEYS}, l.fg_id AS fg_id_pl, {_BAT_HAND} AS bat_hand, {_cols('s', PITCHER_SPLIT_FEATURES, '_ph')}
FROM {_HITTERS}
LEFT JOIN player_link l ON h.oppt_pitch_mlb_id = l.mlb_id
LEFT JOIN (
    SELECT *, CASE split WHEN 'vs_lhb' THEN 'L' ELSE 'R' END AS tag
    FROM fg_pitcher_splits WHERE split IN ('vs_lhb', 'vs_rhb')
) s ON l.fg_id = s.fg_id AND {_BAT_HAND} = s.tag
"""

JOIN_FORECAST = f"""
SELECT {_KEYS}, t.team_weather, w.today AS today_wt, w.game_time AS game_time_wt,
       w.temp AS temp_wt, w.w_speed AS w_speed_wt, w.w_dir AS w_dir_wt
FROM {_HITTERS}
LEFT JOIN team_link t ON t.team_guru = {_VENUE}
LEFT JOIN weather_today w ON w.team = t.team_weather
"""

_TODAY = f"coalesce({_LOG_DATE.format(x='h.game_date')} = DATE '{RUN_DATE}', false)"

OVERRIDE_CURRENT_WEATHER = f"""
SELECT {_KEYS},
       CASE WHEN {_TODAY} THEN CAST(w.temp AS DOUBLE) ELSE {_clean('h.temp')} END AS temp,
       CASE WHEN {_TODAY} THEN CAST(w.w_speed AS DOUBLE) ELSE {_clean('h.w_speed')} END AS w_speed,
       CASE WHEN {_TODAY} THEN w.w_dir ELSE h.w_dir END AS w_dir
FROM {_HITTERS}
LEFT JOIN team_link t ON t.team_guru = {_VENUE}
LEFT JOIN weather_today w ON w.team = t.team_weather
"""

_LABELLED = f"""
SELECT h.guru_id, {_LOG_DATE.format(x='h.game_date')} AS game_date, h.game_num, l.fg_id,
       {_cols('d', LABEL_COLUMNS, '_bd')}, h.dk_points, h.fd_points
FROM {_HITTERS}
LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
JOIN fg_batters_daily d
  ON l.fg_id = d.fg_id AND {_LOG_DATE.format(x='h.game_date')} = {_ISO_DATE.format(x='d.game_date')}
WHERE NOT {_TODAY}
"""

ATTACH_LABELS = f"""
SELECT guru_id, game_date, game_num, fg_id, {', '.join(c + '_bd' for c in LABEL_COLUMNS)}
FROM ({_LABELLED})
"""

_TARGETS = [c + "_bd" for c in LABEL_COLUMNS] + ["dk_points", "fd_points"]

IMPUTE_TARGETS = f"""
WITH cleaned AS (
    SELECT guru_id, game_date, game_num, fg_id, {', '.join(f'abs({c}) AS {c}' for c in _TARGETS)}
    FROM ({_LABELLED})
)
SELECT guru_id, game_date, game_num, fg_id,
       {', '.join(f'coalesce({c}, avg({c}) OVER ()) AS {c}' for c in _TARGETS)}
FROM cleaned
"""


def _season_clean(c: str) -> str:
    kind = dict((f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS["fg_batters"].fields)[c]
    return _clean(f'b."{c}"') if kind == "string" else f'abs(b."{c}")'


TODAYS_HITTERS_SEASON_STATS = f"""
WITH joined AS (
    SELECT h.name_first_last, h.team, {_LOG_DATE.format(x='h.game_date')} AS game_date, l.fg_id,
           {', '.join(f'{_season_clean(c)} AS "{c}_b"' for c in SEASON_FEATURES)}
    FROM {_HITTERS}
    LEFT JOIN player_link l ON h.mlb_id = l.mlb_id
    LEFT JOIN fg_batters b ON l.fg_id = b.fg_id
), filled AS (
    SELECT name_first_last, team, game_date, fg_id,
           {', '.join(f'coalesce("{c}_b", avg("{c}_b") OVER ()) AS "{c}_b"' for c in SEASON_FEATURES)}
    FROM joined
)
SELECT * FROM filled WHERE game_date = DATE '{RUN_DATE}'
"""

RESOLVE_VENUE = f"""
SELECT {_KEYS}, h.team, h.oppt, h.h_a, {_VENUE} AS team_guru FROM dfs h
"""

RESOLVE_BATTING_SIDE = f"""
SELECT {_KEYS}, h.hand, h.oppt_pitch_hand, {_BAT_HAND} AS bat_hand FROM dfs h
"""

CLEAN_NUMERIC = f"""
SELECT {_KEYS}, {_clean('h.temp')} AS temp, {_clean('h.w_speed')} AS w_speed FROM dfs h
"""

_OUT = ", ".join("'" + w + "'" for w in WIND_OUT)
_IN = ", ".join("'" + w + "'" for w in WIND_IN)

ENCODE_WIND_EFFECT = f"""
SELECT {_KEYS}, h.w_dir,
       CASE WHEN h.w_dir IN ({_OUT}) THEN 1.0 WHEN h.w_dir IN ({_IN}) THEN -1.0 ELSE 0.0 END AS wind_effect
FROM dfs h
"""

SPLIT_BY_RUN_DATE = f"""
SELECT h.guru_id, {_LOG_DATE.format(x='h.game_date')} AS game_date, h.game_num,
       CASE WHEN {_TODAY} THEN 'valid' ELSE 'train' END AS split
FROM dfs h
"""

NORMALIZE_DATES = f"""
SELECT 'dfs' AS source, game_date AS raw, {_LOG_DATE.format(x='game_date')} AS game_date FROM dfs
UNION ALL
SELECT 'fg_batters_daily', game_date, {_ISO_DATE.format(x='game_date')} FROM fg_batters_daily
"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM dfs"

STACK_SPLITS = """
SELECT *, CASE split WHEN 'vs_lhp' THEN 'L' ELSE 'R' END AS oppt_pitch_hand
FROM fg_batter_splits WHERE split IN ('vs_lhp', 'vs_rhp')
"""

NAMESPACE_COLUMNS = "SELECT " + ", ".join(f'"{c}" AS "{c}_sc"' for c in STATCAST_COLUMNS) + " FROM statcast_batters"

BIND_COLUMNS = (
    "SELECT "
    + ", ".join(f'"{f.name}" AS c{i + 1:02d}' for i, f in enumerate(TABLE_SCHEMAS["fg_pitchers"].fields))
    + " FROM fg_pitchers"
)

NORMALIZE_KEY = "SELECT mlb_id, fg_id, regexp_replace(fg_id, '\\.0$', '') AS fg_key FROM player_link"

_INVERT = (
    "CASE WHEN instr({x}, ',') > 0 "
    "THEN substring({x}, instr({x}, ',') + 2) || ' ' || substring({x}, 1, instr({x}, ',') - 1) "
    "ELSE substring({x}, 2) || ' ' || substring({x}, 1, length({x}) - 1) END"
)

INVERT_NAME = f"SELECT mlb_id, name, {_INVERT.format(x='name')} AS name_first_last FROM statcast_batters"

SORT_REPORT = """
SELECT row_number() OVER (ORDER BY dk_name ASC NULLS LAST, mlb_id ASC NULLS LAST, fg_id ASC NULLS LAST) AS pos,
       dk_name, mlb_id, fg_id
FROM player_link
"""

FIND_UNLINKED = f"""
SELECT 'dfs' AS source, d.name_first_last AS name, d.mlb_id, CAST(NULL AS VARCHAR) AS fg_id
FROM dfs d LEFT JOIN player_link l ON d.mlb_id = l.mlb_id WHERE l.dk_name IS NULL
UNION ALL
SELECT 'fg_batters', b.name, CAST(NULL AS BIGINT), b.fg_id
FROM fg_batters b LEFT JOIN player_link l ON b.fg_id = l.fg_id WHERE l.dk_name IS NULL
UNION ALL
SELECT 'fg_pitchers', p.name, CAST(NULL AS BIGINT), p.fg_id
FROM fg_pitchers p LEFT JOIN player_link l ON p.fg_id = l.fg_id WHERE l.dk_name IS NULL
UNION ALL
SELECT 'statcast_batters', {_INVERT.format(x='s.name')}, s.mlb_id, CAST(NULL AS VARCHAR)
FROM statcast_batters s LEFT JOIN player_link l ON s.mlb_id = l.mlb_id WHERE l.dk_name IS NULL
"""

RECONCILE_BY_NAME = f"""
WITH f AS ({FIND_UNLINKED}),
a AS (SELECT DISTINCT name, mlb_id AS mlb_id_dfs FROM f WHERE source = 'dfs'),
b AS (SELECT DISTINCT name, fg_id AS fg_id_batters FROM f WHERE source = 'fg_batters'),
c AS (SELECT DISTINCT name, fg_id AS fg_id_pitchers FROM f WHERE source = 'fg_pitchers'),
d AS (SELECT DISTINCT name, mlb_id AS mlb_id_statcast FROM f WHERE source = 'statcast_batters'),
ab AS (SELECT coalesce(a.name, b.name) AS name, mlb_id_dfs, fg_id_batters FROM a FULL JOIN b ON a.name = b.name),
abc AS (SELECT coalesce(ab.name, c.name) AS name, mlb_id_dfs, fg_id_batters, fg_id_pitchers
        FROM ab FULL JOIN c ON ab.name = c.name)
SELECT coalesce(abc.name, d.name) AS name, mlb_id_dfs, fg_id_batters, fg_id_pitchers, mlb_id_statcast
FROM abc FULL JOIN d ON abc.name = d.name
"""

COALESCE_IDS = f"""
SELECT name AS dk_name, coalesce(mlb_id_dfs, mlb_id_statcast) AS mlb_id, coalesce(fg_id_batters, fg_id_pitchers) AS fg_id
FROM ({RECONCILE_BY_NAME})
"""

MISSING_LINKS = f"""
SELECT name AS dk_name, coalesce(mlb_id_dfs, mlb_id_statcast) AS mlb_id, coalesce(fg_id_batters, fg_id_pitchers) AS fg_id
FROM (SELECT DISTINCT * FROM ({RECONCILE_BY_NAME}))
"""

_TOKENS = ", ".join("'" + t + "'" for t in NA_TOKENS)

CATALOG_SCAN = "SELECT " + ", ".join(
    f'CASE WHEN "{f.name}" IN ({_TOKENS}) THEN NULL ELSE "{f.name}" END AS "{f.name}"'
    if f.dataType.simpleString() == "string"
    else f'"{f.name}"'
    for f in TABLE_SCHEMAS["dfs"].fields
) + " FROM dfs"

DATED_READ = f"SELECT * FROM payloads WHERE run_date = DATE '{RUN_DATE}'"

# One row per player and game; the park's factors are the only join that drops games.
_ENRICHED_ROWS = f"""
SELECT DISTINCT h.guru_id, h.game_date AS log_date, h.game_num, {_LOG_DATE.format(x='h.game_date')} AS game_date, h.mlb_id
FROM {_HITTERS}
JOIN team_link t ON t.team_guru = {_VENUE}
JOIN park_factor pf ON pf.team = t.team_park AND substring(pf.side, 1, 1) = {_BAT_HAND}
"""

# Of several crosswalk entries with one numeric id, a named one counts, then the largest text id.
FLATTEN_COUNTS = f"""
WITH e AS ({_ENRICHED_ROWS}),
l AS (SELECT mlb_id, fg_id FROM player_link
      QUALIFY row_number() OVER (PARTITION BY mlb_id ORDER BY dk_name IS NOT NULL DESC, fg_id DESC NULLS LAST) = 1),
d AS (SELECT DISTINCT fg_id, {_ISO_DATE.format(x='game_date')} AS day FROM fg_batters_daily)
SELECT
  (SELECT count(*) FROM e) AS joined_rows,
  CAST(122 AS BIGINT) AS features,
  (SELECT count(*) FROM e JOIN l ON e.mlb_id = l.mlb_id JOIN d ON l.fg_id = d.fg_id AND e.game_date = d.day
   WHERE NOT coalesce(e.game_date = DATE '{RUN_DATE}', false)) AS train_rows,
  (SELECT count(*) FROM e WHERE e.game_date = DATE '{RUN_DATE}') AS valid_rows
"""

# A line under the player's own club code goes before one under another code of the same club.
VEGAS_LINES_FEATURES = f"""
WITH v AS (SELECT DISTINCT upper(team) AS code, today, game_num, line, over_under, projected_runs FROM vegas_lines),
t AS (SELECT DISTINCT upper(team_guru) AS code, team_weather AS club FROM team_link),
o AS (SELECT t.club, v.* FROM v JOIN t USING (code)
      QUALIFY row_number() OVER (PARTITION BY t.club, today, game_num ORDER BY code) = 1)
SELECT h.guru_id, {_LOG_DATE.format(x='h.game_date')} AS game_date, h.game_num, h.team,
  CASE WHEN v.code IS NULL THEN o.line ELSE v.line END AS line_vl,
  CASE WHEN v.code IS NULL THEN o.over_under ELSE v.over_under END AS over_under_vl,
  CASE WHEN v.code IS NULL THEN o.projected_runs ELSE v.projected_runs END AS projected_runs_vl
FROM {_HITTERS}
LEFT JOIN v ON v.code = upper(h.team) AND v.today = {_LOG_DATE.format(x='h.game_date')} AND v.game_num = h.game_num
LEFT JOIN t ON t.code = upper(h.team)
LEFT JOIN o ON o.club = t.club AND o.today = {_LOG_DATE.format(x='h.game_date')} AND o.game_num = h.game_num
"""

_FORM_COUNTS = ["ab", "h", "hr", "r", "rbi", "bb", "sb"]


def _form_sums(span: str, condition: str) -> str:
    sums = [f"coalesce(sum(s.{c}) FILTER (WHERE {condition}), 0) AS {c}_{span}" for c in _FORM_COUNTS]
    average = f"coalesce(sum(s.h) FILTER (WHERE {condition}), 0) / nullif(sum(s.ab) FILTER (WHERE {condition}), 0) AS avg_{span}"
    return ", ".join([f"count(s.fg_id) FILTER (WHERE {condition}) AS games_{span}", *sums, average])


BATTER_FORM = f"""
WITH g AS (SELECT DISTINCT h.guru_id, {_LOG_DATE.format(x='h.game_date')} AS game_date, h.game_num, h.mlb_id FROM {_HITTERS}),
l AS (SELECT mlb_id, min(fg_id) AS fg_id FROM player_link GROUP BY mlb_id),
s AS (SELECT *, {_ISO_DATE.format(x='game_date')} AS day FROM (SELECT DISTINCT * FROM fg_batters_daily))
SELECT g.guru_id, g.game_date, g.game_num, l.fg_id,
  {_form_sums('season', 'TRUE')}, {_form_sums('15d', 's.day >= g.game_date - 15')}
FROM g LEFT JOIN l ON g.mlb_id = l.mlb_id LEFT JOIN s ON s.fg_id = l.fg_id AND s.day < g.game_date
GROUP BY ALL
"""

_TURNED = "CASE WHEN instr(name, ',') > 0 THEN substring(name, instr(name, ',') + 1) || ' ' || substring(name, 1, instr(name, ',') - 1) ELSE name END"
_SPACED = f"trim(regexp_replace(replace(strip_accents(lower({_TURNED})), '.', ''), '\\s+', ' ', 'g'))"
_PLAIN = f"regexp_replace({_SPACED}, ' (jr|sr|ii|iii|iv)$', '')"

PROPOSE_LINKS = f"""
WITH m AS (SELECT mlb_id, name_first_last AS name FROM dfs UNION SELECT mlb_id, name FROM statcast_batters),
f AS (SELECT fg_id, name FROM fg_batters UNION SELECT fg_id, name FROM fg_pitchers),
mn AS (SELECT DISTINCT mlb_id, {_PLAIN} AS plain FROM m
       WHERE mlb_id <> 999999 AND NOT EXISTS (SELECT 1 FROM player_link l WHERE l.mlb_id = m.mlb_id)),
fn AS (SELECT DISTINCT fg_id, {_PLAIN} AS plain FROM f
       WHERE fg_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_link l WHERE l.fg_id = f.fg_id)),
p AS (SELECT mlb_id, fg_id, min(plain) AS name FROM mn JOIN fn USING (plain) GROUP BY mlb_id, fg_id)
SELECT *, count(*) OVER (PARTITION BY mlb_id) AS fg_choices, count(*) OVER (PARTITION BY fg_id) AS mlb_choices FROM p
"""

_SNAPSHOTS = (
    "dfs fg_batters fg_batters_daily fg_batter_splits fg_pitchers fg_pitcher_splits "
    "statcast_batters player_link team_link park_factor weather_today"
).split()


def _profile(table: str, column: str, kind: str) -> str:
    cell = f'CASE WHEN CAST("{column}" AS VARCHAR) IN ({_TOKENS}) THEN NULL ELSE "{column}" END'
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS column_type, count(*) AS row_count, "
        f"count({cell}) AS filled, count(DISTINCT {cell}) AS distinct_values FROM {table}"
    )


CSV_CATALOG = " UNION ALL ".join(
    _profile(t, f.name, f.dataType.simpleString()) for t in _SNAPSHOTS for f in TABLE_SCHEMAS[t].fields
)

ORACLE_QUERIES = {
    "lost_games_report": LOST_GAMES_SQL,
    "vegas_lines_features": VEGAS_LINES_FEATURES,
    "batter_form": BATTER_FORM,
    "propose_links": PROPOSE_LINKS,
    "csv_catalog": CSV_CATALOG,
    "filter_hitters": FILTER_HITTERS,
    "link_batter_ids": LINK_BATTER_IDS,
    "link_pitcher_ids": LINK_PITCHER_IDS,
    "link_venue": LINK_VENUE,
    "join_season_stats": JOIN_SEASON_STATS,
    "join_home_away_split": JOIN_HOME_AWAY_SPLIT,
    "join_batter_hand_split": JOIN_BATTER_HAND_SPLIT,
    "join_batted_ball_stats": JOIN_BATTED_BALL_STATS,
    "join_park_factors": JOIN_PARK_FACTORS,
    "join_pitcher_hand_split": JOIN_PITCHER_HAND_SPLIT,
    "join_forecast": JOIN_FORECAST,
    "override_current_weather": OVERRIDE_CURRENT_WEATHER,
    "attach_labels": ATTACH_LABELS,
    "attach_stored_labels": ATTACH_LABELS,
    "impute_targets": IMPUTE_TARGETS,
    "todays_hitters_season_stats": TODAYS_HITTERS_SEASON_STATS,
    "resolve_venue": RESOLVE_VENUE,
    "resolve_batting_side": RESOLVE_BATTING_SIDE,
    "clean_numeric": CLEAN_NUMERIC,
    "encode_wind_effect": ENCODE_WIND_EFFECT,
    "split_by_run_date": SPLIT_BY_RUN_DATE,
    "normalize_dates": NORMALIZE_DATES,
    "distinct_rows": DISTINCT_ROWS,
    "stack_splits": STACK_SPLITS,
    "namespace_columns": NAMESPACE_COLUMNS,
    "bind_columns": BIND_COLUMNS,
    "normalize_key": NORMALIZE_KEY,
    "invert_name": INVERT_NAME,
    "sort_report": SORT_REPORT,
    "find_unlinked": FIND_UNLINKED,
    "reconcile_by_name": RECONCILE_BY_NAME,
    "coalesce_ids": COALESCE_IDS,
    "missing_links": MISSING_LINKS,
    "catalog_scan": CATALOG_SCAN,
    "dated_read": DATED_READ,
    "flatten_counts": FLATTEN_COUNTS,
}


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return dict(ORACLE_QUERIES)

