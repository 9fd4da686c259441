"""Each player's current salary, kept up to date while salary pages keep landing.

The stream keeps one state per site and player: the line of the latest run date,
and counts over all lines.  A state's parts don't depend on the order in which
pages arrive, so a page that lands days late changes only what it should.

Each micro-batch writes the players that changed under its own ``batch_id``; a
batch that is repeated after a stop replaces its own folder.  A player's current
row is that of the last batch that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.schemas import PAYLOADS_SCHEMA
from dugout.sources.payloads import classify_payloads, in_landing_order
from dugout.sources.salary_table import salary_rows
from dugout.sources.sinks import folder_names

CURRENT_SCHEMA = (
    "site string, guru_id long, name string, team string, salary long, run_date date, lines long, lowest long, highest long"
)


def current_salaries(payloads: DataFrame) -> DataFrame:
    """One row per site and player of a table or stream of payloads.

    Of a player's lines the latest run date counts, then the page landed last,
    the greatest payload id and the last line.
    """
    lines = salary_rows(classify_payloads(in_landing_order(payloads))).where("guru_id IS NOT NULL")
    newest = F.max_by(F.struct("name", "team", "salary", "run_date"), F.struct("run_date", "payload_id", "row_num"))
    players = lines.groupBy(F.col("source_table").alias("site"), "guru_id").agg(
        newest.alias("newest"), F.count(F.lit(1)).alias("lines"), F.min("salary").alias("lowest"), F.max("salary").alias("highest")
    )
    return players.select("site", "guru_id", "newest.*", "lines", "lowest", "highest")


def start_current_salaries(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow the payload files under ``source``, a folder or a pattern, and keep the current salaries under ``out_root``."""
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    writer = current_salaries(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_current_salaries(spark: SparkSession, out_root: str) -> DataFrame:
    """The current rows: each player's last written one."""
    if not folder_names(spark, out_root):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    rows = spark.read.schema(f"{CURRENT_SCHEMA}, batch_id long").parquet(out_root)
    others = [c for c in rows.columns if c not in ("site", "guru_id", "batch_id")]
    last = rows.groupBy("site", "guru_id").agg(F.max_by(F.struct(*others), "batch_id").alias("last"))
    return last.select("site", "guru_id", "last.*")
