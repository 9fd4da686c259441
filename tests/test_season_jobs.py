"""Pitcher features, batter form, betting lines, backtests, link proposals and payload models on small tables.

Every row here is made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from dugout.catalog import CsvCatalog
from dugout.plans.betting import with_stored_lines
from dugout.plans.flatten import with_game_date
from dugout.plans.form import batter_form
from dugout.plans.from_payloads import model_table_from_payloads
from dugout.plans.links import propose_links
from dugout.plans.pitchers import SEASON_STATISTICS, pitcher_game_features
from dugout.schemas import DFS_COLUMNS, PAYLOADS_SCHEMA, STAT_EXPORT_TABLES
from dugout.sources.sinks import write_dated, write_snapshot
from tests.test_flatten import RUN, game, inputs, table


def test_each_game_of_a_doubleheader_has_its_own_line(spark):
    games = [game(game_num=1), game(game_num=2), game(game_num=1, team="old")]
    links = [dict(team_guru="aaa", team_weather="Alpha"), dict(team_guru="old", team_weather="Alpha")]
    day = datetime.date(2026, 9, 26)
    lines = [dict(team="AAA", today=day, game_num=n, line=n + 0.5) for n in (1, 2, 2)]
    found = with_stored_lines(with_game_date(table(spark, "dfs", games)), table(spark, "vegas_lines", lines), table(spark, "team_link", links))
    assert sorted((r.team, r.game_num, r.line_vl) for r in found.collect()) == [("aaa", 1, 1.5), ("aaa", 2, 2.5), ("old", 1, 1.5)]


def test_form_counts_earlier_days_only(spark):
    days = ["2026-09-01", "2026-09-11", "2026-09-25", "2026-09-26", "2026-09-27"]
    daily = [dict(fg_id="f1", game_date=d, ab=4.0, h=float(i)) for i, d in enumerate(days)]
    found = batter_form(
        table(spark, "dfs", [game(), game(), game(mlb_id=7, guru_id=2)]),
        table(spark, "player_link", [dict(mlb_id=101, fg_id="f1"), dict(mlb_id=101, fg_id="f2")]),
        table(spark, "fg_batters_daily", [*daily, daily[1]]),
    )
    rows = {r.guru_id: (r.games_season, r.h_season, r.avg_season, r.games_15d, r.h_15d) for r in found.collect()}
    assert rows == {1: (3, 3.0, 0.25, 2, 3.0), 2: (0, 0.0, None, 0, 0.0)}


def test_names_agree_apart_from_spelling(spark):
    found = propose_links(
        table(spark, "dfs", [game(mlb_id=1, name_first_last="José  Núñez Jr."), game(mlb_id=999999, name_first_last="Al Bo")]),
        table(spark, "statcast_batters", [dict(mlb_id=2, name="NUNEZ, Jose"), dict(mlb_id=3, name="Bo, Al")]),
        table(spark, "fg_batters", [dict(fg_id="a", name="Jose Nunez"), dict(fg_id="b", name="Al Bo")]),
        table(spark, "fg_pitchers", [dict(fg_id="c", name="Jose Nunez III")]),
        table(spark, "player_link", [dict(mlb_id=3, fg_id="x")]),
    )
    pairs = {(r.mlb_id, r.fg_id, r.name, r.fg_choices, r.mlb_choices) for r in found.collect()}
    assert pairs == {(m, f, "jose nunez", 2, 2) for m in (1, 2) for f in ("a", "c")}


def test_csv_snapshots_keep_every_cell(spark, scratch):
    names = [' "q", \\ ', "a\r\nb\n", "é", "NA", "", None, "\\", '"', " x "]
    write_snapshot(table(spark, "player_link", [dict(mlb_id=i, dk_name=n) for i, n in enumerate(names)]), f"{scratch}/player_link", "csv")
    write_dated(spark.range(1), f"{scratch}/output/report", RUN)
    catalog = CsvCatalog(spark, scratch)
    assert catalog.names() == ["player_link"]
    got = {r.mlb_id: r.dk_name for r in catalog.table("player_link").collect()}
    assert got == {i: None if n in ("NA", "") else n for i, n in enumerate(names)}


def test_pitcher_games_take_both_sides_and_the_opposing_club(spark):
    games = [
        game(guru_id=i, p_h="P", mlb_id=201, hand="R", game_date=d)
        for i, d in enumerate(["20260927", "20260926", "20260925"])
    ]
    split = lambda name, **kw: dict(split=name, season=2026, name="Pat", fg_id="p1", team="AAA", **kw)
    base = inputs(spark, games)
    tables = {
        "dfs": base.dfs, "player_link": base.player_link, "team_link": base.team_link,
        "park_factor": base.park_factor, "weather_today": base.weather_today,
        "fg_pitchers": table(spark, "fg_pitchers", [dict(fg_id="p1", name="Pat", team="AAA", wfb=-2.5)]),
        "fg_pitcher_venue_splits": table(spark, "fg_pitcher_venue_splits", [split("home", obp=0.1), split("away", obp=0.9)]),
        "fg_pitcher_splits": table(spark, "fg_pitcher_splits", [split("vs_lhb", obp=0.2), split("vs_rhb", obp=0.3)]),
        "fg_team_batter_splits": table(
            spark, "fg_team_batter_splits", [dict(split="vs_rhp", team="BBB", bb_k=0.4), dict(split="vs_lhp", team="BBB", bb_k=0.5)]
        ),
        "fg_pitchers_daily": table(spark, "fg_pitchers_daily", [dict(fg_id="p1", game_date="2026-09-26", so=7.0)]),
    }
    rows = {r.guru_id: r for r in pitcher_game_features(tables, RUN).collect()}
    assert set(rows) == {0, 1}, "a past game without a box score is left out"
    past = rows[1]
    assert past.season_p[SEASON_STATISTICS.index("wfb")] == -2.5
    assert (past.venue_ha[0], past.lhb_vl[0], past.rhb_vr[0], past.club_tb[2]) == (0.1, 0.2, 0.3, 0.4)
    assert (past.park_pfl[7], past.park_pfr[7], past.so_pd, past.dk_points) == (110.0, 90.0, 7.0, -2.0)
    assert (rows[0].so_pd, rows[0].dk_points, rows[0].temp) == (None, None, 80.0)


def test_payloads_give_a_model_table(spark, scratch):
    def page(name, columns, sep, *rows):
        lines = [columns, *([str(r.get(c, "")) for c in columns] for r in rows)]
        return name, "\n".join(sep.join(line) for line in lines).encode("latin-1")

    log = [game(game_time="", temp="70", w_speed="5"), game(game_date="20260927", game_time="")]
    split = lambda obp: page("fg_batters_rhp", STAT_EXPORT_TABLES["fg_batters_rhp"], ",", dict(fg_id="f1", obp=obp))
    score = dict(fg_id="f1", game_date="2026-09-26", hr=2.0)
    pages = [
        page("dfs", DFS_COLUMNS, ":", *log),
        split(0.9),
        split(0.3),
        page("fg_batters_daily", STAT_EXPORT_TABLES["fg_batters_daily"], ",", score),
    ]
    landed = datetime.datetime(2026, 9, 27, 8)
    rows = [(f"p{i}", name, datetime.date(2026, 9, 27), landed + datetime.timedelta(hours=i), body) for i, (name, body) in enumerate(pages)]
    base = inputs(spark, log)
    found = model_table_from_payloads(
        spark.createDataFrame(rows, PAYLOADS_SCHEMA), base.player_link, base.team_link, base.park_factor, RUN, scratch
    )
    past, today = found.orderBy("game_date").collect()
    assert past.hand_bh[3] == today.hand_bh[3] == 0.3, "the export that landed last counts"
    assert (past.hr_bd, past.dk_points, past.temp, past.season_b[0]) == (2.0, -2.0, 70.0, None)
    assert (today.hr_bd, today.dk_points) == (None, None)
    assert spark.read.parquet(f"{scratch}/model_table").where(F.col("run_date") == RUN).count() == 2
