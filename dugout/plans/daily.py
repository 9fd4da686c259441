"""The daily job: ingest the run date's payloads, build the model tables, audit the crosswalk.

Every output is written as the run date's version with a dynamic partition
overwrite, so each step is idempotent: a run stopped at any point and
started again leaves the same stored results as one clean run, without
duplicate or lost versions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dugout.plans import audit as au
from dugout.plans import flatten as fl
from dugout.plans.ingest import ingest_all
from dugout.session import run_concurrently
from dugout.sources.sinks import write_dated


def flatten_batters(
    inputs: fl.FlattenInputs,
    out_root: str,
    run_date,
    options: fl.FlattenOptions = fl.FlattenOptions(),
) -> DataFrame:
    """Build both model tables in one job and store them as the run date's version.

    The enriched hitter games feed the feature means, the training table and
    the scoring table, so they are computed once and checkpointed in the
    shared folder, which Spark clears when they are no longer used.  Row
    counts are observed
    while the tables are written, so no output is read again to count it.
    Returns one row per table: joined games, training rows, scoring rows.
    """
    spark = inputs.dfs.sparkSession
    train_seen, valid_seen = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    imputed = fl.filled_games(inputs, run_date, options)
    train = fl.batters_train(imputed, inputs.fg_batters_daily, run_date, options)
    valid = fl.batters_valid(imputed, run_date)
    run_concurrently(
        [
            lambda: write_dated(train.observe(train_seen, rows), f"{out_root}/batters_train", run_date),
            lambda: write_dated(valid.observe(valid_seen, rows), f"{out_root}/batters_valid", run_date),
        ]
    )
    counts = {"joined_games": imputed.count(), "batters_train": train_seen.get["rows"], "batters_valid": valid_seen.get["rows"]}
    return spark.createDataFrame(
        [(name, datetime.date.fromisoformat(str(run_date)), n) for name, n in counts.items()],
        "table string, run_date date, rows bigint",
    )


def daily_run(
    payloads: DataFrame,
    inputs: fl.FlattenInputs,
    audit_tables: dict,
    out_root: str,
    run_date,
) -> DataFrame:
    """Run one day end to end and return its summary row.

    Columns: run_date, payloads, rejected, train_rows, valid_rows, report_rows.
    Training, scoring and the audit read the stored tables in ``inputs`` and
    ``audit_tables``, not the payloads ingested in the same run.
    """
    spark = payloads.sparkSession
    day = payloads.where(F.col("run_date") == F.lit(run_date).cast("date"))
    ingested = ingest_all(day, f"{out_root}/tables", f"{out_root}/_stage", [run_date])
    model = {r.table: r.rows for r in flatten_batters(inputs, out_root, run_date).collect()}
    seen = Observation()
    report = au.missing_links(au.reconcile_by_name(au.find_unlinked(**audit_tables)))
    write_dated(report.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out_root}/missing_links", run_date)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    return ingested.agg(total("payloads"), total("rejected")).select(
        F.lit(run_date).cast("date").alias("run_date"),
        "payloads",
        "rejected",
        F.lit(model["batters_train"]).cast("bigint").alias("train_rows"),
        F.lit(model["batters_valid"]).cast("bigint").alias("valid_rows"),
        F.lit(seen.get["rows"]).cast("bigint").alias("report_rows"),
    )
