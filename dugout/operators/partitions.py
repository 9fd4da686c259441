"""More tasks for tables that are stored in few row groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Session setting: how many partitions the game log and the payloads are dealt into.
SCAN_PARTITIONS = "spark.dugout.scanPartitions"


def deal_out(df: DataFrame) -> DataFrame:
    """Deal rows out round-robin if the session sets ``spark.dugout.scanPartitions``.

    A Parquet scan splits by row group, so a table in a few large groups is
    read by a few tasks, and every narrow operator after it inherits that.
    Only the caller knows whether that is worth a shuffle; by default there
    is none, whatever the table's size.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
