"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is under the threshold, and
# splitting skewed partitions of shuffled joins), timestamps are UTC, and
# a dynamic partition overwrite replaces only the run dates being written.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "dugout", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Pass ``master=None`` on a cluster to keep the master that the submit names.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.master(master) if master else builder
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A cluster sets ``spark.checkpoint.dir`` to storage every executor can
    reach.  Only when it is unset (a local session, as in tests) is a fresh
    local folder chosen and recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dugout-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# The flatten carries about 300 columns through its joins and emits 140;
# Spark's default limit of 100 fields per whole-stage-codegen stage would
# make every stage of it fall back to slower per-operator evaluation.
WIDE_CODEGEN_FIELDS = 1000


def allow_wide_codegen(spark: SparkSession, fields: int = WIDE_CODEGEN_FIELDS) -> None:
    """Raise ``spark.sql.codegen.maxFields`` to at least ``fields`` for wide jobs."""
    current = int(spark.conf.get("spark.sql.codegen.maxFields", "100"))
    if current < fields:
        spark.conf.set("spark.sql.codegen.maxFields", str(fields))


def run_concurrently(actions: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a few threads so their jobs share the cluster.

    Each of the ingest's table writes is a small job; submitted one after
    another, most executors idle while one table finishes.  Errors are
    raised after every action has stopped.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let this session's Python workers import the package, installed there or not."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="dugout-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as bundle:
        for file in sorted(package.rglob("*.py")):
            bundle.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
