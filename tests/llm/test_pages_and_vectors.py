"""Web archives as a round trip, and exact search against every product."""

import math
import random

import pyarrow.fs as pafs
import pytest
import zstandard
from pyspark.sql import functions as F

from dugout.llm import vector_search, warc
from dugout.llm.vector_search import top_k
from dugout.llm.warc import arrow_folder, base32_sha1, read_archive, read_seek_table, write_archive


def test_archive_round_trip(spark, scratch):
    pages = [(i, f"http://a/{i}", f"<p>{i % 7}é</p>" * (i % 5)) for i in range(3, 60)]
    pages += [(1, None, None), (2, "http://b/ c\r\nX: y", "line\r\n\r\nWARC/1.1\r\n"), (70, "u", "z" * 3_000_000)]
    table = spark.createDataFrame([(*p, "d") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    index = write_archive(table, scratch)
    got = {r.page_id: tuple(r)[1:] for r in read_archive(index, scratch).collect()}
    first = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        payload = (html or "").encode()
        keeper = first.setdefault(payload, page)
        want = (len(payload), base32_sha1(payload), "response", None) if keeper == page else (len(payload), base32_sha1(payload), "revisit", keeper)
        assert got.pop(page) == want
    assert not got


def test_any_frame_can_be_read_alone(spark, scratch):
    table = spark.createDataFrame([(i, "u", f"{i} " * 90_000) for i in range(12)], "page_id long, url string, html string")
    index = write_archive(table.coalesce(1), scratch).collect()
    store, root = pafs.FileSystem.from_uri(scratch)
    for r in index:
        with store.open_input_file(f"{root}/{r.bundle}") as file:
            frames = read_seek_table(file)
            start, size = frames[r.frame]
            file.seek(start)
            data = zstandard.ZstdDecompressor().decompress(file.read(size))
        assert len(frames) > 1 and data[r.offset : r.offset + r.length].startswith(b"WARC/1.1\r\n")
        assert r.record.encode() in data[r.offset : r.offset + r.length]


def test_reading_tasks_follow_the_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1 << 20)
    table = spark.createDataFrame([(i, "u", f"{i} " * 300_000) for i in range(12)], "page_id long, url string, html string")
    found = read_archive(write_archive(table, scratch), scratch)
    assert found.rdd.getNumPartitions() >= 8 and found.count() == 12


def test_folders_lie_in_the_store_that_spark_uses(spark):
    assert arrow_folder(spark, "/a/b c") == arrow_folder(spark, "file:/a/b c") == "/a/b c"
    assert arrow_folder(spark, "s3a://bucket/a") == "s3://bucket/a"
    with pytest.raises(ValueError, match="no store for ftp"):
        arrow_folder(spark, "ftp://host/a")


def test_empty_archive(spark, scratch):
    index = write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archive(index, scratch).count() == 0


def test_search_equals_every_product(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_TILE", 10)
    monkeypatch.setattr(vector_search, "VECTOR_TILE", 20)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    pick = random.Random(1)
    vectors = {i: [float(pick.randrange(-3, 4)) for _ in range(4)] for i in range(300)}
    vectors |= {i: [1.0, 1.0, 1.0, 1.0] for i in range(300, 360)}
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [math.nan] * 4), (403, [math.inf] * 4), (None, [9.0] * 4), (0, vectors[0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, vector array<double>, score int")
    got = {}
    for r in top_k(table, F.col("vec_id") % 6 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    product = lambda a, b: int(sum(x * y for x, y in zip(a, b, strict=True)))
    want = {q: sorted((-product(vectors[q], v), i) for i, v in vectors.items() if i != q)[:7] for q in vectors if q % 6 == 0}
    assert got == want


def test_search_with_few_rows_and_large_numbers(spark):
    table = spark.createDataFrame([(0, [2.0**30, 1.0]), (1, [2.0**30, 1.0]), (2, [2.0**30, 2.0])], "vec_id long, vector array<double>")
    got = top_k(table, F.col("vec_id") == 0, k=20).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 2, 2**60 + 2), (2, 1, 2**60 + 1)]
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
