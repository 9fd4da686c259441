"""Global ordering with a row position, without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index inside its partition below it.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[Column], position: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` by ``order`` and add the 1-based position of each row.

    A window over the whole table would move every row into one task.
    Instead the rows are range-partitioned on the sort keys (equal keys land
    in the same partition and partitions follow key order) and sorted inside
    each partition, so a row's position is its index inside its partition
    plus the row counts of the partitions before it.  Only the per-partition
    counts, one row per partition, meet in a single task; the output keeps
    the global order.
    """
    order = list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.col("__part").cast("bigint"), _ROW_BITS))
    )
    # Numbers and counts must come from one and the same partitioning, whose bounds Spark samples anew in each plan.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(position, (F.col("__offset") + F.col("__local") + 1).cast("bigint"))
        .drop("__part", "__local", "__offset")
    )
