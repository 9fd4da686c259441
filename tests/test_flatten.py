"""The flatten on small hand-built tables, one behaviour per test, plus plan checks.

Every row here is made up for the test.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dugout.catalog import Catalog
from dugout.plans import flatten as fl
from dugout.schemas import MODEL_COLUMNS, TABLE_SCHEMAS
from tests.conftest import data_dir

RUN = "2026-09-27"


def table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def game(**kw):
    base = dict(
        guru_id=1, mlb_id=101, name_first_last="Ann Able", name_last_first="Able, Ann", p_h="H", hand="L",
        game_date="20260926", team="aaa", oppt="bbb", h_a="h", game_num=1, game_id="g1",
        oppt_pitch_hand="R", oppt_pitch_mlb_id=201, temp="70 F", w_speed="5 mph", w_dir="Out to RF",
        prior_adi=50.0, dk_points=-2.0, fd_points=3.0,
    )
    base.update(kw)
    return base


def inputs(spark, games, weather=None, daily=None, batters=None, link=None):
    link = link or [dict(mlb_id=101, fg_id="f1", dk_name="Ann Able"), dict(mlb_id=201, fg_id="p1", dk_name="Pat")]
    batters = batters or [dict(name="Ann Able", team="AAA", fg_id="f1", age=30.0, wraa=-4.5, bb_perc="12.5 %")]
    weather = weather if weather is not None else [
        dict(team="Alpha", today=datetime.date(2026, 9, 27), game_time=Decimal("19.05"), temp=80.0, w_speed=9, w_dir="In from CF")
    ]
    daily = daily or [dict(game_date="2026-09-26", name="Ann Able", fg_id="f1", team="AAA", one_b=1.0, hr=-1.0)]
    return fl.FlattenInputs(
        dfs=table(spark, "dfs", games),
        player_link=table(spark, "player_link", link),
        team_link=table(spark, "team_link", [dict(team_guru="aaa", team_park="Alpha Park", team_weather="Alpha")]),
        fg_batters=table(spark, "fg_batters", batters),
        fg_batter_splits=table(spark, "fg_batter_splits", [dict(split="vs_rhp", season=2026, name="Ann", fg_id="f1", team="AAA", obp=0.3)]),
        statcast_batters=table(spark, "statcast_batters", [dict(name="Able, Ann", mlb_id=101, season=2026, barrels=7.0)]),
        park_factor=table(
            spark, "park_factor", [dict(team="Alpha Park", side="LHB", hr_factor=110.0), dict(team="Alpha Park", side="RHB", hr_factor=90.0)]
        ),
        fg_pitcher_splits=table(spark, "fg_pitcher_splits", [dict(split="vs_lhb", season=2026, name="Pat", fg_id="p1", team="BBB", whip=1.2)]),
        weather_today=table(spark, "weather_today", weather),
        fg_batters_daily=table(spark, "fg_batters_daily", daily),
    )


def test_games_move_once_for_a_batter_and_once_for_a_pitcher(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fl.enrich_batter_games(inputs(spark, [game()]), RUN).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    steps = capsys.readouterr().out.split("\n\n")
    moved = [s for s in steps if ") Exchange" in s and "prior_adi#" in s]
    # Copies, park name, park factors, forecast, pitcher, batter.
    assert 0 < len(moved) <= 6


def test_features_attach_through_every_source(spark):
    row = fl.enrich_batter_games(inputs(spark, [game()]), RUN).collect()[0]
    assert (row.age_b, row.bb_perc_b, row.obp_bh, row.barrels_sc, row.hr_factor_pf, row.whip_ph) == (30.0, 12.5, 0.3, 7.0, 110.0, 1.2)
    assert (row.temp, row.w_speed, row.w_dir, row.prior_adi) == (70.0, 5.0, 1.0, 50.0)


def test_signs_are_dropped_unless_kept(spark):
    g = [game(w_dir="In from CF")]
    default = fl.enrich_batter_games(inputs(spark, g), RUN, fl.HISTORICAL).collect()[0]
    kept = fl.enrich_batter_games(inputs(spark, g), RUN).collect()[0]
    assert (default.wraa_b, default.w_dir) == (4.5, 1.0)
    assert (kept.wraa_b, kept.w_dir) == (-4.5, -1.0)


def test_switch_hitter_facing_unknown_arm_is_dropped(spark):
    g = [game(hand="B", oppt_pitch_hand=None), game(guru_id=2, hand="B", oppt_pitch_hand="R")]
    rows = fl.enrich_batter_games(inputs(spark, g), RUN).collect()
    assert [(r.guru_id, r.bat_hand, r.hr_factor_pf) for r in rows] == [(2, "L", 110.0)]


def test_forecast_on_venue_alone_doubles_rows_and_by_date_does_not(spark):
    two = [
        dict(team="Alpha", today=datetime.date(2026, 9, 27), game_time=Decimal("13.05"), temp=80.0, w_speed=9, w_dir="N/A"),
        dict(team="Alpha", today=datetime.date(2026, 9, 27), game_time=Decimal("19.05"), temp=70.0, w_speed=3, w_dir="N/A"),
    ]
    g = [game(), game(guru_id=2, game_date="20260927")]
    assert fl.enrich_batter_games(inputs(spark, g, weather=two), RUN, fl.HISTORICAL).count() == 4
    by_date = fl.enrich_batter_games(inputs(spark, g, weather=two), RUN)
    rows = sorted((r.guru_id, r.temp) for r in by_date.collect())
    assert rows == [(1, 70.0), (2, 80.0)]


def test_run_date_game_takes_the_forecast_even_when_missing(spark):
    g = [game(temp="60 F"), game(guru_id=2, game_date="20260927", temp="99 F")]
    rows = {r.guru_id: r for r in fl.impute_features(fl.enrich_batter_games(inputs(spark, g, weather=[]), RUN)).collect()}
    assert rows[1].temp == 60.0 and rows[2].temp == 60.0  # no forecast: imputed with the mean of the logged 60


def test_two_games_and_two_daily_rows_give_four_training_rows(spark):
    g = [game(), game(game_num=2, game_id="g2")]
    daily = [
        dict(game_date="2026-09-26", name="Ann", fg_id="f1", team="AAA", one_b=1.0),
        dict(game_date="2026-09-26", name="Ann", fg_id="f1", team="AAA", one_b=None),
    ]
    train, valid = fl.build_model_tables(inputs(spark, g, daily=daily), RUN, fl.HISTORICAL)
    rows = train.collect()
    assert len(rows) == 4 and sorted(r.one_b_bd for r in rows) == [1.0, 1.0, 1.0, 1.0]
    assert sorted(r.dk_points for r in rows) == [2.0] * 4
    assert valid.count() == 0


def test_each_game_appears_once_with_the_days_mean_label(spark):
    g = [game(), game(), game(game_num=2, game_id="g2", w_dir="In from CF")]
    daily = [dict(game_date="2026-09-26", name="Ann", fg_id="f1", team="AAA", one_b=x) for x in (1.0, 1.0, 2.0)]
    link = [dict(mlb_id=101, fg_id=f, dk_name=n) for f, n in (("f1", "Ann"), ("f2", None), ("f1", "Ann"))]
    batters = [dict(name="Ann", team="AAA", fg_id="f1", age=30.0)] * 2
    got = inputs(spark, g, daily=daily, link=link, batters=batters)
    assert sorted(r.w_dir for r in fl.enrich_batter_games(got, RUN).collect()) == [-1.0, 1.0]
    train, _ = fl.build_model_tables(got, RUN)
    assert [(r.one_b_bd, r.dk_points) for r in train.collect()] == [(1.5, -2.0)] * 2


def test_null_ids_never_match(spark):
    link = [dict(mlb_id=None, fg_id="x", dk_name="Nobody"), dict(mlb_id=201, fg_id="p1", dk_name="Pat")]
    rows = fl.enrich_batter_games(inputs(spark, [game(mlb_id=None)], link=link), RUN).collect()
    assert len(rows) == 1 and rows[0].fg_id is None and rows[0].age_b is None


def test_model_tables_share_the_140_columns(spark):
    train, valid = fl.build_model_tables(inputs(spark, [game(), game(guru_id=2, game_date="20260927")]), RUN)
    assert train.columns == MODEL_COLUMNS and valid.columns == MODEL_COLUMNS
    v = valid.collect()[0]
    assert all(v[c] is None for c in MODEL_COLUMNS[-11:])
    assert v.game_date == datetime.date(2026, 9, 27)


@pytest.fixture(scope="module")
def real_inputs(spark):
    return fl.FlattenInputs.from_catalog(Catalog(spark, f"{data_dir()}/sf0.01"))


def test_split_loses_no_row(spark, real_inputs):
    imputed = fl.impute_features(fl.enrich_batter_games(real_inputs, RUN))
    valid = fl.batters_valid(imputed, RUN).count()
    past = imputed.where(~fl.on_run_date("game_date", RUN)).count()
    assert valid + past == imputed.count()


def test_imputation_keeps_each_mean(spark, real_inputs):
    enriched = fl.enrich_batter_games(real_inputs, RUN)
    imputed = fl.impute_features(enriched)
    cols = ["age_b", "temp", "obp_ph", "hr_factor_pf"]
    before = enriched.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    after = imputed.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    assert all(abs(before[c] - after[c]) <= 1e-9 * max(1.0, abs(before[c])) for c in cols)
    assert imputed.where(F.col("age_b").isNull()).count() == 0


def test_plan_has_no_python_evaluation_or_cartesian_product(spark, real_inputs):
    train, valid = fl.build_model_tables(real_inputs, RUN)
    for df in (train, valid):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_safe_option_lets_missing_ids_match(spark):
    link = [dict(mlb_id=None, fg_id="x", dk_name="Nobody"), dict(mlb_id=201, fg_id="p1", dk_name="Pat")]
    g = [game(mlb_id=None)]
    strict = fl.enrich_batter_games(inputs(spark, g, link=link), RUN).collect()
    loose = fl.enrich_batter_games(inputs(spark, g, link=link), RUN, fl.FlattenOptions(null_safe=True)).collect()
    assert [r.fg_id for r in strict] == [None] and [r.fg_id for r in loose] == ["x"]


def test_scoring_table_reads_only_the_run_date_and_matches_the_full_build(spark, real_inputs):
    full = fl.batters_valid(fl.impute_features(fl.enrich_batter_games(real_inputs, RUN)), RUN)
    narrow = fl.scoring_table(real_inputs, RUN)
    values = lambda df: sorted(repr([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())
    assert values(full) == values(narrow)
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(game_date,20260927)" in plan
