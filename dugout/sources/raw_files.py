"""Downloaded raw files picked up from a landing folder as payload rows, each file once.

A file's path tells what it is:

    {landing}/run_date=2026-09-27/source_table=fg_batters/x{payload id in hex}.raw

Ids may hold any character, so they are spelled as the hexadecimal digits of
their UTF-8 bytes; long ones go on in folders of further digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.sinks import folder_names

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
PAYLOAD_FILE_SCHEMA = "payload_id string, source_table string, run_date date, bytes long, body binary"
DIGITS_PER_NAME = 200


def raw_file_path(payload_id: str, source_table: str, run_date: str) -> Column:
    """Where a payload's file belongs below the landing folder, from the columns of these names."""
    digits = F.lower(F.hex(F.col(payload_id).cast("binary")))
    name = F.concat(F.lit("x"), F.regexp_replace(digits, f"(.{{{DIGITS_PER_NAME}}})(?=.)", "$1/x"), F.lit(".raw"))
    return F.concat(F.lit("run_date="), F.col(run_date).cast("string"), F.lit("/source_table="), F.col(source_table), F.lit("/"), name)


def payloads_of_files(files: DataFrame, *keep: str) -> DataFrame:
    """Payload rows of raw files (``path``, ``length``, ``content``), all but the body told by the path; and the ``keep`` columns."""
    part = lambda pattern: F.regexp_extract("path", pattern, 1)
    digits = F.regexp_replace(part(r"/source_table=[^/]*/x(.*)\.raw$"), "/x", "")
    return files.select(
        F.decode(F.unhex(digits), "UTF-8").alias("payload_id"),
        part("/source_table=([^/]*)/x").alias("source_table"),
        part("/run_date=([^/]*)/source_table=").cast("date").alias("run_date"),
        F.col("length").alias("bytes"),
        F.col("content").alias("body"),
        *keep,
    )


def pick_up_files(spark: SparkSession, landing: str, out_root: str, checkpoint: str) -> None:
    """Store the payload rows of all files that have landed since the last pick-up.

    The checkpoint remembers which files were taken.  Each batch has a folder of
    its own, which it replaces when it is repeated after a stop.  Files whose rows
    are stored are no longer needed; removing them is left to whoever owns the
    landing folder.
    """
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    files = files.option("pathGlobFilter", "*.raw").load(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    writer = payloads_of_files(files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    _pick_up_empty_files(spark, landing, out_root)


def landed_paths(spark: SparkSession, landing: str) -> DataFrame:
    """The ``path`` of every raw file below the landing folder, empty ones included."""
    files = spark.read.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    files = files.option("pathGlobFilter", "*.raw").load(landing)
    urls = spark.createDataFrame([(url,) for url in files.inputFiles()], "url string")
    return urls.select(F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B"))).alias("path"))


def _pick_up_empty_files(spark: SparkSession, landing: str, out_root: str) -> None:
    """Add the empty files, which Spark's readers leave out, unless they were taken before."""
    nothing = (F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content"))
    keys = ["payload_id", "source_table", "run_date"]
    paths = landed_paths(spark, landing)
    rows = payloads_of_files(paths.select("path", *nothing), "path")
    left = rows.join(read_picked_up(spark, out_root).select(keys), keys, "left_anti").select("path").collect()
    # Files that landed since the pick-up aren't stored yet either.
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    store = path_of(landing).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    empty = [(r.path, None, 0, bytearray()) for r in left if not store.getFileStatus(path_of(r.path)).getLen()]
    if empty:
        payloads_of_files(spark.createDataFrame(empty, FILE_SCHEMA)).write.mode("append").parquet(f"{out_root}/batch_id=empty")


def read_picked_up(spark: SparkSession, out_root: str) -> DataFrame:
    """All payload rows that were picked up."""
    if not folder_names(spark, out_root):
        return spark.createDataFrame([], PAYLOAD_FILE_SCHEMA)
    return spark.read.schema(PAYLOAD_FILE_SCHEMA).parquet(f"{out_root}/batch_id=*")
