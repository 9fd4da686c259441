"""Stacking tagged splits and tagging rows by run date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date


def stack_splits(splits: DataFrame, tags: Mapping[str, str], tag_column: str, split_column: str = "split") -> DataFrame:
    """Keep the rows whose ``split`` is a key of ``tags`` and add ``tag_column``.

    For example ``{'vs_lhp': 'L', 'vs_rhp': 'R'}`` stacks a batter's two arm
    splits tagged with the pitcher arm each row applies to.  Repeated rows
    are kept; other splits are excluded.
    """
    mapping = F.create_map(*[F.lit(x) for kv in tags.items() for x in kv])
    return splits.where(F.col(split_column).isin(list(tags))).withColumn(
        tag_column, F.element_at(mapping, F.col(split_column))
    )


def tag_by_run_date(df: DataFrame, game_date: Column, run_date, column: str = "split") -> DataFrame:
    """'valid' for rows played on the run date, 'train' for all others, future and unparseable dates included."""
    return df.withColumn(
        column, F.when(on_run_date(game_date, run_date), F.lit("valid")).otherwise(F.lit("train"))
    )
