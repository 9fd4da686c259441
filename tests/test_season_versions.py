"""Season exports by run date, site players, salaries, runs and raw files against plain replays.

Every row, name and page here is made up for the test.
"""

import datetime
import os
import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.catalog import Catalog
from dugout.plans import feature_means, lost_games, model_pair, season_versions, site_players
from dugout.plans.flatten import FlattenInputs, enrich_batter_games
from dugout.schemas import FEATURE_COLUMNS, PAYLOADS_SCHEMA, SEASON_FEATURES, STAT_EXPORT_TABLES
from dugout.sources import raw_files, runs
from dugout.streaming import current_salaries as salaries
from tests.conftest import data_dir
from tests.test_flatten import RUN, game, inputs, table
from tests.test_ingest import land_in_order

DAYS = [datetime.date(2026, 4, d) for d in (2, 3, 7, 8, 20)]
STATISTICS = season_versions.statistic_names()


@pytest.fixture(scope="module")
def exports(spark):
    """Payloads of five run dates, two exports each, and the lines that count: ``{(run_date, fg_id): row}``."""
    draw = random.Random(4)
    columns, pages, lines = STAT_EXPORT_TABLES["fg_batters"], [], {}
    for day in DAYS:
        for hour in (1, 2):
            rows = []
            for player in draw.sample(range(12), 9) + [3, 3]:
                row = dict(name=f"P{player}", team="AAA", fg_id=str(player) if player else "")
                row |= {c: draw.choice(["1", "2.5", "-2", ""]) for c in STATISTICS if not c.endswith("_perc")}
                row |= {c: draw.choice(["12.5 %", "3 %", ""]) for c in STATISTICS if c.endswith("_perc")}
                rows.append(row)
                lines[day, row["fg_id"]] = row
            body = "\n".join(",".join(r[c] for c in columns) for r in [dict(zip(columns, columns)), *rows])
            # The first run's pages land last of all.
            landed = datetime.datetime(2026, 5, 1 if day == DAYS[0] else day.day % 7 + 2, hour)
            pages.append((f"{9 - hour}-{day}", "fg_batters", day, landed, body.encode()))
    draw.shuffle(pages)
    return spark.createDataFrame(pages, PAYLOADS_SCHEMA), {k: v for k, v in lines.items() if k[1]}


def number(text):
    return float(text.replace("%", "")) if text else None


def test_each_game_has_the_latest_export_before_it(spark, exports):
    payloads, lines = exports
    dates = ["20260401", "20260402", "20260403", "20260405", "20260408", "20260930"]
    games = [game(guru_id=p, mlb_id=100 + p, game_date=d) for p in range(14) for d in dates]
    links = [dict(mlb_id=100 + p, fg_id=str(p)) for p in range(13)]
    tables = table(spark, "dfs", games + games[:5]), table(spark, "player_link", links)
    found = season_versions.season_stats_before_game(*tables, payloads).collect()
    assert len(found) == len(games)
    for row in found:
        earlier = [d for d, p in lines if p == row.fg_id and d < row.game_date]
        assert row.version_date == max(earlier, default=None)
        line = lines.get((row.version_date, row.fg_id), {})
        assert (row.age_b, row.bb_perc_b) == (number(line.get("age", "")), line.get("bb_perc") or None)
    assert found[0].__fields__[5:] == [f"{c}_b" for c in SEASON_FEATURES]


def test_history_replays_every_line(exports):
    payloads, lines = exports
    periods = defaultdict(list)
    for row in season_versions.season_stats_history(payloads).collect():
        periods[row.fg_id, row.statistic].append(row)
    assert len(periods) == len({p for _, p in lines}) * len(STATISTICS)
    for (player, statistic), rows in periods.items():
        rows.sort(key=lambda r: r.valid_from)
        days = sorted(d for d, p in lines if p == player)
        assert [r.valid_to for r in rows] == [*(r.valid_from for r in rows[1:]), None] and rows[0].valid_from == days[0]
        assert sum(r.versions for r in rows) == len(days)
        assert all(a.value != b.value for a, b in zip(rows, rows[1:], strict=False))
        for day in days:
            [holds] = [r for r in rows if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
            value = number(lines[day, player][statistic])
            assert holds.value == (abs(value) if value is not None and statistic == "hr_fb" else value)


def test_profiles_compare_with_all_earlier_versions(exports):
    payloads, lines = exports
    found = season_versions.compare_profiles(season_versions.profile_versions(payloads)).collect()
    assert len(found) == len(DAYS) * len(STATISTICS)
    for row in found:
        values = lambda days: sorted(v for (d, _), r in lines.items() if d in days and (v := number(r[row.statistic])) is not None)
        now, before = values([row.run_date]), values([d for d in DAYS if d < row.run_date])
        if row.statistic == "hr_fb":
            now, before = sorted(map(abs, now)), sorted(map(abs, before))
        assert (row.filled, row.distinct_values) == (len(now), len(set(now)))
        assert row.mean == pytest.approx(mean(now)) if now else row.mean is None
        for value, among, rank in ((row.median, now, 0.5), (row.low_before, before, 0.05), (row.high_before, before, 0.95)):
            at = rank * len(among)
            assert value in among[max(0, int(at) - 1) : int(at) + 2] if among else value is None
        assert row.shifted == (None if not now or not before else row.median < row.low_before or row.median > row.high_before)


def edits(a, b):
    """Fewest insertions, deletions and replacements between two names."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pieces_of_names_are_never_held_as_a_whole(spark, capsys):
    left, right = (spark.createDataFrame([(n,)], "name string") for n in ("juan soto", "juan sotto"))
    near = site_players.nearly_equal_names(left, right)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in near.collect()] == [("juan soto", "juan sotto", 1)]


def test_site_players_meet_every_nearly_equal_name(spark):
    draw = random.Random(2)
    name = lambda: "".join(draw.choice("ab c") for _ in range(draw.randrange(1, 10))).strip() or "a"
    site = [(i // 2, name().upper()) for i in range(120)] + [(999999, "abab"), (500, None), (501, " "), (None, "abab")]
    stats = [(f"f{i // 2}", name()) for i in range(120)] + [("f900", None)]
    plain = lambda rows: {(k, " ".join(n.lower().split())) for k, n in rows if k is not None and k != 999999 and n and n.strip()}
    players, known = plain(site), plain(stats)
    costs = defaultdict(lambda: 99)
    for m, a in players:
        for f, b in known:
            costs[m, f] = min(costs[m, f], edits(a, b))
    want = set()
    for m in {m for m, _ in players}:
        fewest = min(c for (p, _), c in costs.items() if p == m)
        best = [f for (p, f), c in costs.items() if p == m and c == fewest <= 2]
        want |= {(m, min(n for p, n in players if p == m), f, fewest, len(best)) for f in best}
    found = site_players.link_site_players(
        spark.createDataFrame(site + site[:9], "mlb_id long, name string"),
        table(spark, "fg_batters", [dict(fg_id=f, name=n) for f, n in stats[:60]]),
        table(spark, "fg_pitchers", [dict(fg_id=f, name=n) for f, n in stats[60:]]),
    )
    assert set(map(tuple, found.collect())) == want and len(want) > 50


def test_salaries_survive_stops_and_late_pages(spark, tmp_path):
    root = f"{data_dir()}/sf0.1"
    landed = {r.payload_id: r for r in Catalog(spark, root).table("payloads").drop("body").collect()}
    want, order = {}, lambda r: (landed[r.payload_id].run_date, landed[r.payload_id].landed_at, r.payload_id, r.row_num)
    for row in sorted(jobs.ingest_salary_table(spark, root).where("guru_id IS NOT NULL").collect(), key=order):
        key = (landed[row.payload_id].source_table, row.guru_id)
        paid = [*want.get(key, [[]])[-1], *([] if row.salary is None else [row.salary])]
        lines = want[key][5] + 1 if key in want else 1
        want[key] = [row.name, row.team, row.salary, row.run_date, None, lines, paid]
    want = {k: (*v[:4], v[5], min(v[6], default=None), max(v[6], default=None)) for k, v in want.items()}

    staging, source = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir(), source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    files = land_in_order(f"{root}/payloads.parquet", str(staging), 4)[::-1]
    for path in files[:2]:
        os.link(path, source / os.path.basename(path))
    salaries.start_current_salaries(spark, str(source), out, checkpoint, files_per_batch=1).awaitTermination()
    # As if the last batch had died before its end was recorded.
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    for path in files[2:]:
        os.link(path, source / os.path.basename(path))
    salaries.start_current_salaries(spark, str(source), out, checkpoint).awaitTermination()
    found = {(r.site, r.guru_id): tuple(r)[2:] for r in salaries.read_current_salaries(spark, out).collect()}
    assert found == want


def test_readers_see_only_finished_runs(spark, scratch):
    with pytest.raises(LookupError):
        runs.last_run(spark, scratch)
    for day, size, finished in (("2026-09-26", 3, True), ("2026-09-27", 5, False), ("2026-09-27", 7, True), ("2026-09-25", 2, True)):
        run = runs.new_run(day)
        runs.store_table(spark.range(size), scratch, run, "a")
        if finished:
            runs.store_table(spark.range(size), scratch, run, "b")
            runs.publish(spark, scratch, run)
        date, seen = runs.read_run(spark, scratch, ["a", "b"])
        want = ("2026-09-26", 3) if size == 5 else (day, size)
        assert [(date, t.count()) for t in seen.values()] == [want] * 2


def test_raw_files_are_picked_up_once(spark, scratch):
    ids = ["a", "A", "a/b", "../x", "100 %", "é ü", "", "x" * 300, ".", "中文"]
    rows = [(i, "fg_batters", RUN, None, i.encode() * 3) for i in ids]
    paths = spark.createDataFrame([r[:3] for r in rows], "payload_id string, source_table string, run_date string")
    paths = [r[0] for r in paths.select(raw_files.raw_file_path("payload_id", "source_table", "run_date")).collect()]
    for part in (slice(0, 7), slice(7, None)):
        for path, row in list(zip(paths, rows, strict=True))[part]:
            os.makedirs(os.path.dirname(f"{scratch}/files/{path}"), exist_ok=True)
            with open(f"{scratch}/files/{path}", "wb") as file:
                file.write(row[4])
        raw_files.pick_up_files(spark, f"{scratch}/files", f"{scratch}/rows", f"{scratch}/checkpoint")
    found = raw_files.read_picked_up(spark, f"{scratch}/rows").collect()
    assert sorted((r.payload_id, r.source_table, str(r.run_date), r.bytes, bytes(r.body)) for r in found) == sorted(
        (i, t, d, len(b), b) for i, t, d, _, b in rows
    )


def test_landed_files_are_listed_with_empty_ones_and_by_their_own_names(spark, scratch):
    names = {"a+b %2B é.raw": b"", "run_date=x/c d.raw": b"1", "other.txt": b"2"}
    for name, body in names.items():
        os.makedirs(os.path.dirname(f"{scratch}/files/{name}"), exist_ok=True)
        with open(f"{scratch}/files/{name}", "wb") as file:
            file.write(body)
    found = [r.path.partition("/files/")[2] for r in raw_files.landed_paths(spark, f"{scratch}/files").collect()]
    assert sorted(found) == ["a+b %2B é.raw", "run_date=x/c d.raw"]


def test_stored_sums_fill_the_scoring_table_as_the_whole_season_does(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    sums = jobs.feature_means_by_day(spark, root, out_root=scratch).toPandas()
    tables = FlattenInputs.from_catalog(Catalog(spark, root), labels=False)
    games = enrich_batter_games(tables, RUN).select("game_date", *FEATURE_COLUMNS).toPandas().dropna(subset=["game_date"])
    for day in sorted(games["game_date"].unique())[::40]:
        so_far, today = games[games["game_date"] <= day], games[games["game_date"] == day]
        rows = sums[sums["game_date"] == day].set_index("feature")
        assert len(rows) == len(FEATURE_COLUMNS) and (rows["games"] == len(today)).all()
        assert rows["filled"].to_dict() == today[FEATURE_COLUMNS].count().to_dict()
        assert rows["mean_to_date"].to_dict() == pytest.approx(so_far[FEATURE_COLUMNS].mean().to_dict(), nan_ok=True)
    filled = feature_means.scoring_table_from_sums(tables, RUN, f"{scratch}/feature_sums")
    in_order = lambda df: df.orderBy("name_first_last", "team", "dk_salary", "prior_adi").collect()
    for row, whole in zip(in_order(filled), in_order(jobs.batters_valid(spark, root)), strict=True):
        assert row[:7] == whole[:7] and row[7:] == pytest.approx(whole[7:])


def test_a_pair_is_loaded_whole_or_not_at_all(spark, scratch):
    games = [game(game_num=1), game(game_num=2, dk_points=None), game(game_num=2, dk_points=None), game(game_date="20260927")]
    score = dict(fg_id="f1", game_date="2026-09-26")
    daily = [dict(score, hr=1.0), dict(score, hr=None), dict(score, hr=1.0)]
    model_pair.store_pair(inputs(spark, games, daily=daily), RUN, scratch)
    train, valid = model_pair.load_pair(spark, RUN, scratch)
    assert sorted((r.game_num, r.hr_bd, r.dk_points) for r in train.collect()) == [(n, 1.0, -2.0) for n in (1, 1, 2, 2)]
    assert [(r.hr_bd, r.dk_points) for r in valid.collect()] == [(None, None)]
    with pytest.raises(LookupError):
        model_pair.load_pair(spark, "2026-09-26", scratch)


def test_box_scores_count_once_only_if_every_column_is_equal(spark):
    score = dict(fg_id="f1", game_date="2026-09-26", name="Ann Able", team="AAA", hr=1.0)
    rows = [score, score, dict(score, ab=4.0), dict(score, pa=4.0), dict(score, team="BBB")]
    assert model_pair.distinct_box_scores(table(spark, "fg_batters_daily", rows)).count() == 4


def test_lost_games_name_the_first_step_that_loses_them(spark):
    games = [game(), game(), game(guru_id=2, h_a="a", oppt="zzz"), game(guru_id=3, hand=None), game(guru_id=4, mlb_id=7), game(guru_id=5, game_date="20260925")]
    base = inputs(spark, games + [game(game_date="20260927")], daily=[dict(fg_id="f1", game_date="2026-09-26")])
    names = ("dfs", "player_link", "team_link", "park_factor", "fg_batters_daily")
    found = lost_games.lost_games_report(*[getattr(base, n) for n in names], RUN).collect()
    outcomes = ["kept", "no park", "no factors", "no player id", "no box score"]
    assert {(r.outcome, r.games, r.share) for r in found} == {(o, 1, 0.2) for o in outcomes}
