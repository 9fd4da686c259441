"""The label join without a shuffle: games and box scores stored in the same buckets.

Labelling is the one join of two tables that both keep growing.  Stored once
by player and date in buckets, they meet bucket by bucket in every later job.
The date is part of the key because one placeholder id holds a large share of
the games: by player alone, they would all lie in one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date
from dugout.plans.flatten import box_score_labels

GAME_KEY = ("fg_id", "game_date")
LABEL_KEY = ("fg_id_bd", "label_date_bd")


def add_to_buckets(df: DataFrame, table: str, folder: str, key: tuple[str, ...], buckets: int) -> None:
    """Add rows to a bucketed table, which is made in ``folder`` if there is none.

    Rows without a whole key match nothing and are left out.  A later day is
    added in the same way, without touching the rows stored before; its number
    of buckets must be the table's.
    """
    rows = df.dropna(subset=list(key)).repartition(buckets, *key)
    rows.write.bucketBy(buckets, *key).sortBy(*key).mode("append").option("path", folder).saveAsTable(table)


def store_games(games: DataFrame, table: str, folder: str, buckets: int) -> None:
    """Store games that carry ``fg_id`` and a parsed ``game_date``."""
    add_to_buckets(games, table, folder, GAME_KEY, buckets)


def store_labels(fg_batters_daily: DataFrame, table: str, folder: str, buckets: int) -> None:
    """Store the box scores' targets."""
    add_to_buckets(box_score_labels(fg_batters_daily), table, folder, LABEL_KEY, buckets)


def labelled_games(spark: SparkSession, games_table: str, labels_table: str, run_date) -> DataFrame:
    """Past games with their box-score lines, joined bucket by bucket.

    The rows are those of :func:`dugout.plans.flatten.attach_labels`.
    """
    past = spark.table(games_table).where(~on_run_date("game_date", run_date))
    same = [F.col(a) == F.col(b) for a, b in zip(GAME_KEY, LABEL_KEY, strict=True)]
    # Sorted buckets are merged; a broadcast would copy a table that grows.
    return past.hint("merge").join(spark.table(labels_table), same)
