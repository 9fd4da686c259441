"""As-of lookup: which version of a key was the latest one before a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, versions: DataFrame, key: str, day: str, version_day: str) -> DataFrame:
    """The last ``version_day`` before each asked day, as distinct ``(key, day, version_day)``.

    Both tables shrink to distinct keys and days before they are gathered by
    key, so a key with very many rows is no large group.  A version of the
    asked day itself doesn't count.  Days without an earlier version are left
    out, and so are nulls.
    """
    days = asked.select(key, F.col(day).alias("__day")).dropna().distinct()
    known = versions.select(key, F.col(version_day).alias("__day")).dropna().distinct()
    both = days.withColumn("__version", F.lit(None).cast("date")).unionByName(known.withColumn("__version", F.col("__day")))
    earlier = Window.partitionBy(key).orderBy(F.unix_date("__day")).rangeBetween(Window.unboundedPreceding, -1)
    found = both.select(key, F.col("__day").alias(day), F.max("__version").over(earlier).alias(version_day), F.col("__version").isNull().alias("__asked"))
    return found.where(F.col("__asked") & F.col(version_day).isNotNull()).drop("__asked")
