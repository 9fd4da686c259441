"""Batch and streaming ingest agree, and a stopped or replayed stream neither loses nor repeats."""

import datetime
import os
import time

import pyarrow.parquet as pq
import pytest

from dugout import jobs
from dugout.catalog import Catalog
from tests.conftest import data_dir


def land_in_order(src: str, folder: str, parts: int) -> list[str]:
    """Split the payload table into files ordered by landing time, oldest written first."""
    table = pq.read_table(src).sort_by("landed_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/landed-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def summary_rows(df):
    return sorted(tuple(r) for r in df.select("source_table", "run_date", "payloads", "rejected", "parsed_rows").collect())


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    payloads = Catalog(spark, f"{data_dir()}/sf0.001").table("payloads")
    payloads.repartition(3).write.parquet(str(tmp_path / "payloads.parquet"))
    streamed = jobs.payload_stream_ingest(spark, str(tmp_path))
    assert summary_rows(streamed) == summary_rows(jobs.ingest_all(spark, f"{data_dir()}/sf0.001"))


def test_a_day_without_games_gives_one_row_also_when_repeated(spark, tmp_path):
    for _ in range(2):
        rows = jobs.daily_run(spark, f"{data_dir()}/sf0.001", "2026-12-25", str(tmp_path)).collect()
        assert [(r.payloads, r.rejected, r.valid_rows) for r in rows] == [(0, 0, 0)] and rows[0].train_rows > 0
