"""The points model against a brute-force least-squares fit, and the audit on hand-built rows.

All rows are made up for the tests.
"""

import numpy as np

from dugout.plans import audit as au
from dugout.schemas import TABLE_SCHEMAS


def rows(spark, name, data):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)


def test_audit_reports_unnamed_links_and_lines_up_namesakes(spark):
    link = rows(spark, "player_link", [dict(mlb_id=1, fg_id="f1", dk_name="Ann Able"), dict(mlb_id=2, fg_id="f2", dk_name=None)])
    dfs = rows(
        spark,
        "dfs",
        [
            dict(mlb_id=1, name_first_last="Ann Able"),
            dict(mlb_id=2, name_first_last="Bo Baker"),
            dict(mlb_id=2, name_first_last="Bo Baker"),
            dict(mlb_id=3, name_first_last="Cy Cole"),
            dict(mlb_id=4, name_first_last="Cy Cole"),
            dict(mlb_id=None, name_first_last="Di Dunn"),
        ],
    )
    batters = rows(spark, "fg_batters", [dict(name="Cy Cole", fg_id="f9"), dict(name="Ann Able", fg_id="f1")])
    pitchers = rows(spark, "fg_pitchers", [dict(name="Cy Cole", fg_id="f8")])
    tracking = rows(spark, "statcast_batters", [dict(name="Baker, Bo", mlb_id=2), dict(name="Solo", mlb_id=7)])
    found = au.find_unlinked(dfs, batters, pitchers, tracking, link)
    assert found.where("source = 'dfs'").count() == 5
    reconciled = sorted(tuple(r) for r in au.reconcile_by_name(found).collect())
    assert reconciled == [
        ("Bo Baker", 2, None, None, 2),
        ("Cy Cole", 3, "f9", "f8", None),
        ("Cy Cole", 4, "f9", "f8", None),
        ("Di Dunn", None, None, None, None),
        ("olo Sol", None, None, None, 7),
    ]
    report = [tuple(r) for r in au.missing_links(au.reconcile_by_name(found)).collect()]
    assert report == [("Bo Baker", 2, None), ("Cy Cole", 3, "f9"), ("Cy Cole", 4, "f9"), ("Di Dunn", None, None), ("olo Sol", 7, None)]


def test_betting_lines_take_the_latest_fetch_and_never_multiply_games(spark):
    import datetime

    from dugout.plans.betting import latest_lines, with_betting_lines

    day = datetime.date(2026, 9, 26)
    lines = spark.createDataFrame(
        [
            ("old", 1, "AAA", day, -1.5, -140, 8.5, 4.6, None),
            ("new", 1, "AAA", day, 1.5, 120, 9.0, 5.0, 0.2),
            ("new", 2, "BBB", day, -1.5, -110, 9.0, 4.0, None),
        ],
        "payload_id string, record_no int, team string, today date, line double, moneyline int, "
        "over_under double, projected_runs double, projected_runs_change double",
    )
    payloads = spark.createDataFrame(
        [("old", datetime.datetime(2026, 9, 26, 8)), ("new", datetime.datetime(2026, 9, 26, 9))],
        "payload_id string, landed_at timestamp_ntz",
    )
    games = spark.createDataFrame(
        [(1, "aaa", day, 1), (2, "aaa", day, 1), (3, "ccc", day, 1), (4, "aaa", datetime.date(2026, 9, 25), 1), (5, "old", day, 1)],
        "guru_id long, team string, game_date date, game_num long",
    )
    clubs = rows(spark, "team_link", [dict(team_guru=c, team_weather="Alpha") for c in ("aaa", "old")])
    found = with_betting_lines(games, latest_lines(lines, payloads), clubs)
    got = sorted(tuple(r) for r in found.select("guru_id", "line", "moneyline").collect())
    assert got == [(1, 1.5, 120), (2, 1.5, 120), (3, None, None), (4, None, None), (5, 1.5, 120)]
