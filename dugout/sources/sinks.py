"""Stored tables: whole-table snapshots and dated versions.

A snapshot table is replaced as a whole on every write.  A dated table keeps
one version per run date as a ``run_date=...`` partition; writing uses a
dynamic partition overwrite, so rewriting a date replaces that date only and
leaves every other version untouched, and a rerun of the same date is
idempotent.  Reads of one version prune to its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the snapshot table at ``path`` with ``df``.

    ``fmt='csv'`` writes a headed, UTF-8 CSV with every cell in quotes, so that
    :func:`dugout.sources.catalog_scan.read_snapshot_csv` reads back the same
    text, outer spaces and line breaks included.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        whole = {"quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        writer.options(header=True, encoding="UTF-8", **whole).csv(path)
    else:
        writer.format(fmt).save(path)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_dated(df: DataFrame, path: str, run_date=None, column: str = "run_date", rebalance: bool = False) -> None:
    """Store ``df`` as the run-date versions it holds (or as ``run_date`` when given).

    With ``run_date`` that date's version is replaced even if ``df`` has no
    rows; else only the run dates present in the rows are.  With
    ``rebalance`` the rows are first clustered by run date through Spark's
    rebalance hint (adaptive execution splits a date that is too large), so
    a write spanning many dates makes a few files per date rather than one
    per task and date.
    """
    if run_date is not None:
        df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={run_date}")
        return
    if rebalance:
        df = df.hint("rebalance", column)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder in any store holds; none if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []


def stored_versions(spark: SparkSession, path: str, column: str = "run_date") -> set[str]:
    """The run dates that a dated table stores a version of, be it an empty one."""
    return {n.removeprefix(f"{column}=") for n in folder_names(spark, path) if n.startswith(f"{column}=")}


def read_dated(spark: SparkSession, path: str, run_date=None, column: str = "run_date") -> DataFrame:
    """Read one run date's version (or every version); a date with no version is an error."""
    table = spark.read.parquet(path)
    if run_date is None:
        return table
    return require_rows(table.where(F.col(column) == F.lit(run_date).cast("date")), f"{path} has no version for {run_date}")


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, failing now if it has no row."""
    if df.isEmpty():
        raise LookupError(message)
    return df
