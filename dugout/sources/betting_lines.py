"""Betting lines: a list of JSON records, one per team and game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.text import strip_opponent_prefix
from dugout.sources.payloads import accepted

# A brace-balanced object with at most one level of nested objects.  Possessive
# repeats keep a long run from nesting calls in the pattern matcher.
_OBJECT = r"\{[^{}]*+(?:\{[^{}]*+\}[^{}]*+)*+\}"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("line:", T.StringType()),
        T.StructField("moneyline", T.StringType()),
        T.StructField("overunder", T.StringType()),
        T.StructField("projected", T.StringType()),
        T.StructField("projectedchange", T.StructType([T.StructField("value", T.StringType())])),
    ]
)


def record_candidates(text) -> Column:
    """Every brace-balanced object in the text, in order; of one that names no team, the objects inside."""
    text = F.col(text) if isinstance(text, str) else text
    outer = F.regexp_extract_all(text, F.lit(_OBJECT), 0)
    inner = lambda obj: F.regexp_extract_all(F.substring(obj, 2, 1 << 30), F.lit(_OBJECT), 0)
    return F.flatten(F.transform(outer, lambda obj: F.when(is_team_record(obj), F.array(obj)).otherwise(inner(obj))))


def is_team_record(obj: Column) -> Column:
    """A complete JSON object with a "team" key of its own."""
    return F.coalesce(F.array_contains(F.json_object_keys(obj), "team"), F.lit(False))


def record_texts(text) -> Column:
    """Every complete JSON object in the text that has a "team" key, in order."""
    return F.filter(record_candidates(text), is_team_record)


def betting_records(classified: DataFrame) -> DataFrame:
    """One row per record: the raw fields with record_no, its 1-based position."""
    pages = accepted(classified, "vegas_lines")
    return pages.select(
        "payload_id", "run_date", F.posexplode(record_texts("text")).alias("pos", "record")
    ).select(
        "payload_id",
        "run_date",
        (F.col("pos") + 1).cast(T.IntegerType()).alias("record_no"),
        F.from_json("record", RECORD_SCHEMA).alias("r"),
    )


def betting_lines(classified: DataFrame) -> DataFrame:
    """Typed betting lines: team, opponent, run line, moneyline, total, projected runs and change."""
    r = F.col("r")
    return betting_records(classified).select(
        "payload_id",
        "record_no",
        r["team"].alias("team"),
        strip_opponent_prefix(r["opponent"]).alias("oppo"),
        F.coalesce(r.getField("line"), r.getField("line:")).try_cast(T.DoubleType()).alias("line"),
        r["moneyline"].try_cast(T.IntegerType()).alias("moneyline"),
        r["overunder"].try_cast(T.DoubleType()).alias("over_under"),
        r["projected"].try_cast(T.DoubleType()).alias("projected_runs"),
        r["projectedchange"]["value"].try_cast(T.DoubleType()).alias("projected_runs_change"),
        F.col("run_date").alias("today"),
        "run_date",
    )


def opponents(classified: DataFrame) -> DataFrame:
    """Raw and stripped opponent of every record."""
    r = F.col("r")
    return betting_records(classified).select(
        "payload_id", "record_no", r["opponent"].alias("opponent"), strip_opponent_prefix(r["opponent"]).alias("oppo")
    )


def number_games(lines: DataFrame) -> DataFrame:
    """Add ``game_num``: a club's records on one page are those of its games that day, in order."""
    return lines.withColumn("game_num", F.row_number().over(Window.partitionBy("payload_id", "team").orderBy("record_no")).cast("long"))
