"""Operators: naming, imputation, ordering, sinks, and plan shape."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from dugout.operators.columns import bind_columns, namespace_columns
from dugout.operators.order import with_position
from dugout.sources.sinks import read_dated, read_snapshot, write_dated, write_snapshot


def test_bind_columns_renames_by_position_and_rejects_a_bad_count(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    assert bind_columns(df, ["p", "q"]).columns == ["p", "q"]
    with pytest.raises(ValueError):
        bind_columns(df, ["p"])


def test_namespace_columns_keeps_order_and_types(spark):
    df = spark.createDataFrame([(1, "a")], "x long, `odd name` string")
    out = namespace_columns(df, "_sc")
    assert out.columns == ["x_sc", "odd name_sc"] and out.dtypes[0] == ("x_sc", "bigint")


def test_with_position_matches_a_brute_force_sort(spark):
    rng = random.Random(7)
    names = [None, "Zed", "abe", "Ábel", "Abe", "abe"]
    rows = [(rng.choice(names), rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "dk_name string, mlb_id long, fg_id string").repartition(5)
    order = [F.col(c).asc_nulls_last() for c in ["dk_name", "mlb_id", "fg_id"]]
    got = [(r.pos, r.dk_name, r.mlb_id, r.fg_id) for r in with_position(df, order, partitions=4).collect()]

    def key(r):
        return tuple((v is None, (v.encode() if isinstance(v, str) else v) if v is not None else 0) for v in r)

    want = [(i + 1, *r) for i, r in enumerate(sorted(rows, key=key))]
    assert got == want


def test_dated_versions_replace_only_their_date(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    path = f"{scratch}/t"
    write_dated(df, path, "2026-09-26")
    write_dated(df, path, "2026-09-27")
    write_dated(df.where("k = 1"), path, "2026-09-26")
    rows = sorted((r.k, r.run_date) for r in read_dated(spark, path).collect())
    d26, d27 = datetime.date(2026, 9, 26), datetime.date(2026, 9, 27)
    assert rows == [(1, d26), (1, d27), (2, d27)]
    assert read_dated(spark, path, "2026-09-27").count() == 2
    with pytest.raises(LookupError):
        read_dated(spark, path, "2026-09-25")


def test_dated_read_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1,)], "k long")
    write_dated(df, f"{scratch}/t", "2026-09-26")
    plan = read_dated(spark, f"{scratch}/t", "2026-09-26")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_snapshot_replaces_everything(spark, scratch):
    path = f"{scratch}/s"
    write_snapshot(spark.createDataFrame([("old",)], "v string"), path)
    # Made-up rows for the test: an empty string, a null and accented text must survive as they are.
    rows = [("",), (None,), ("Ødegård",)]
    write_snapshot(spark.createDataFrame(rows, "v string"), path)
    assert sorted((r.v is None, r.v or "") for r in read_snapshot(spark, path).collect()) == [
        (False, ""), (False, "Ødegård"), (True, "")
    ]


def test_snapshot_csv_round_trip(spark, scratch):
    from pyspark.sql import types as T

    from dugout.sources.catalog_scan import read_snapshot_csv

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    rows = [('Say "hi", Ann', 1), ("N/A", None), ("Åse", 3)]
    path = f"{scratch}/c"
    write_snapshot(spark.createDataFrame(rows, schema), path, fmt="csv")
    got = sorted((r.name or "", r.n or 0) for r in read_snapshot_csv(spark, path, schema).collect())
    assert got == [("", 0), ("Say \"hi\", Ann", 1), ("Åse", 3)]


def test_rows_are_dealt_out_only_when_asked(spark):
    from dugout.operators.partitions import SCAN_PARTITIONS, deal_out

    rows = spark.range(10).coalesce(1)
    assert deal_out(rows) is rows
    spark.conf.set(SCAN_PARTITIONS, "4")
    try:
        assert deal_out(rows).rdd.getNumPartitions() == 4
    finally:
        spark.conf.unset(SCAN_PARTITIONS)


def test_positions_have_no_gap_on_a_wide_table(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 50_000).alias("key"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    got = with_position(rows, [F.col("key")]).agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    assert tuple(got) == (1, 1_000_000, 1_000_000)


def test_an_empty_rewrite_leaves_no_rows_of_its_date(spark, scratch):
    for date in ("2026-01-01", "2026-01-02"):
        write_dated(spark.range(3), scratch, date)
    write_dated(spark.range(0), scratch, "2026-01-01")
    assert {str(r.run_date): r["count"] for r in read_dated(spark, scratch).groupBy("run_date").count().collect()} == {"2026-01-02": 3}


def test_snapshot_csv_reads_latin1_when_asked(spark, scratch):
    from pyspark.sql import types as T

    from dugout.sources.catalog_scan import read_snapshot_csv

    path = f"{scratch}/latin1"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "wb") as out:
        out.write("name,n\nGálvez,1\nNA,2\n".encode("latin-1"))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    got = sorted((r.n, r.name) for r in read_snapshot_csv(spark, path, schema, encoding="ISO-8859-1").collect())
    assert got == [(1, "Gálvez"), (2, None)]
