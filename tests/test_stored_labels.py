"""Labels joined from buckets against the plain label join; rows are made up for the test."""

import uuid

from dugout.plans.flatten import attach_labels, with_game_date
from dugout.plans.stored_labels import labelled_games, store_games, store_labels
from tests.test_flatten import RUN, game, table


def test_buckets_give_the_same_rows_without_an_exchange(spark, scratch):
    days = ["2026-09-24", "2026-09-25", "2026-09-26", "2026-09-27"]
    games = [game(guru_id=i, game_date=d.replace("-", ""), mlb_id=i) for i in range(40) for d in days]
    games += [games[0], game(guru_id=99, mlb_id=None), game(guru_id=98, game_date=None, mlb_id=1)]
    scores = [dict(fg_id=str(i % 30), game_date=d, hr=float(i)) for i in range(35) for d in days[:3]]
    scores += [dict(fg_id=None, game_date=days[0]), dict(fg_id="1", game_date=None)]
    played = with_game_date(table(spark, "dfs", games)).selectExpr("guru_id", "game_date", "game_num", "CAST(mlb_id AS string) AS fg_id")
    daily = table(spark, "fg_batters_daily", scores)

    names = [f"{kind}_{uuid.uuid4().hex}" for kind in ("games", "labels")]
    for part in ("game_date < '2026-09-25'", "game_date >= '2026-09-25' OR game_date IS NULL"):
        store_games(played.where(part), names[0], f"{scratch}/games", 4)
        store_labels(daily.where(part), names[1], f"{scratch}/labels", 4)
    found = labelled_games(spark, *names, RUN)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    want = attach_labels(played, daily, RUN)
    assert want.count() > 100
    assert sorted(map(repr, found.select(want.columns).collect())) == sorted(map(repr, want.collect()))
