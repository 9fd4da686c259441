"""All tables of a run published at once.

A run writes its tables into a folder of its own, which no reader looks at.
Publishing it creates one empty marker file named for that folder, a single
step that happens or doesn't.  Readers follow the last marker, so they see all
tables of the last finished run and nothing of one that stopped midway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dugout.sources.sinks import folder_names, write_snapshot

MARKERS = "published"


def new_run(run_date) -> str:
    """A name for a run of a date; a repeated run gets another one."""
    return f"{run_date}.{uuid.uuid4().hex}"


def store_table(df: DataFrame, root: str, run: str, name: str) -> None:
    """Store one table of a run that isn't published yet."""
    write_snapshot(df, f"{root}/runs/{run}/{name}")


def _markers(spark: SparkSession, root: str) -> list[str]:
    return sorted(n for n in folder_names(spark, f"{root}/{MARKERS}") if n[0] not in "._")


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make a run whose tables are all stored the one that readers see."""
    last = _markers(spark, root)[-1:]
    number = int(last[0].split(".")[0]) + 1 if last else 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{MARKERS}/{number:010}.{run}")
    store = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.createNewFile(marker):
        raise FileExistsError(f"run {run} is published already")


def last_run(spark: SparkSession, root: str) -> str:
    """The run that was published last."""
    markers = _markers(spark, root)
    if not markers:
        raise LookupError(f"{root} has no finished run")
    return markers[-1].split(".", 1)[1]


def read_run(spark: SparkSession, root: str, names: list[str]) -> tuple[str, dict[str, DataFrame]]:
    """The last finished run's date and tables, all from that one run."""
    run = last_run(spark, root)
    return run.split(".")[0], {n: spark.read.parquet(f"{root}/runs/{run}/{n}") for n in names}
