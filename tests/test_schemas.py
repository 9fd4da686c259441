"""Declared schemas agree with the stored tables, and the model layout is fixed."""

import pyarrow.parquet as pq
import pytest

from dugout.schemas import FEATURE_COLUMNS, MODEL_COLUMNS, TABLE_SCHEMAS, TARGET_COLUMNS
from tests.conftest import data_dir

STORED = [
    "dfs", "fg_batters_daily", "fg_batters", "fg_batter_splits", "fg_pitchers", "fg_pitcher_splits",
    "statcast_batters", "player_link", "team_link", "park_factor", "weather_today", "payloads",
]


@pytest.mark.parametrize("name", STORED)
def test_declared_schema_matches_the_stored_table(spark, name):
    path = f"{data_dir()}/sf0.001/{name}.parquet"
    inferred = spark.read.parquet(path).schema
    declared = TABLE_SCHEMAS[name]
    assert [(f.name, f.dataType) for f in inferred.fields] == [(f.name, f.dataType) for f in declared.fields]
    assert pq.ParquetFile(path).schema_arrow.names == declared.names


def test_model_layout():
    assert len(FEATURE_COLUMNS) == 122 and len(TARGET_COLUMNS) == 11 and len(MODEL_COLUMNS) == 140
    assert len(set(MODEL_COLUMNS)) == 140
