"""Pages that a site may send once in a while must not stop a job.  All of them are made up."""

import pytest
from pyspark.sql import functions as F

from dugout.functions.forecast import eastern_game_time
from dugout.plans.betting import latest_lines, with_betting_lines
from dugout.sources.betting_lines import record_texts

LONG = "x" * 100_000


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "text string").select(column(F.col("text"))).first()[0]


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("{" + LONG, []),
        ('{"team":"A","note":"' + LONG + '"}', ['{"team":"A","note":"' + LONG + '"}']),
        ('{"lines":[{"team":"A"},{"team":"B"}]}', ['{"team":"A"}', '{"team":"B"}']),
        ('{"team":"A", oops }', []),
        ('{"x":{"team":"A"}}', ['{"team":"A"}']),
        ('{"team":"A","projectedchange":{"value":1}}', ['{"team":"A","projectedchange":{"value":1}}']),
    ],
)
def test_betting_records(spark, page, want):
    assert one(spark, page, record_texts) == want


@pytest.mark.parametrize("text", ["1234:05 EDT", "7:99999999 EDT", "99999999999:1", "x", None])
def test_unreadable_start_times_are_null(spark, text):
    assert one(spark, text, eastern_game_time) is None


def test_each_game_of_a_doubleheader_has_its_own_line(spark):
    columns = "line double, moneyline int, over_under double, projected_runs double, projected_runs_change double"
    lines = [("old", 1, "AAA", "2026-05-01", 9.0), ("new", 1, "AAA", "2026-05-01", 1.0), ("new", 4, "AAA", "2026-05-01", 2.0)]
    parsed = spark.createDataFrame([(*x, 1, 1.0, 1.0, 1.0) for x in lines], f"payload_id string, record_no int, team string, today string, {columns}")
    landed = spark.createDataFrame([("old", 1), ("new", 2)], "payload_id string, landed_at int")
    games = spark.createDataFrame([(1, "aaa", "2026-05-01"), (2, "aaa", "2026-05-01"), (1, "bbb", "2026-05-01")], "game_num long, team string, game_date string")
    clubs = spark.createDataFrame([("aaa", "Alpha"), ("bbb", "Beta")], "team_guru string, team_weather string")
    got = with_betting_lines(games, latest_lines(parsed, landed), clubs).collect()
    assert sorted((r.team, r.game_num, r.line) for r in got) == [("aaa", 1, 1.0), ("aaa", 2, 2.0), ("bbb", 1, None)]
