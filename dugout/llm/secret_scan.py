"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by the hash of its content.  The ledger
remembers which blobs were scanned with which version of which rule and what
was found; a run scans only pairs that it lacks, so copies are read once, an
unchanged text is never read again, and a new rule reads only for itself.
Findings are joined back to every document that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.annotate import annotate


class Rule(NamedTuple):
    """A kind of secret; a change to its pattern takes a new version.

    The matches of ``pattern`` are leftmost and don't overlap; those whose
    group ``value`` has fewer than ``shortest`` characters are dropped.
    """

    kind: str
    version: int
    pattern: str
    value: int
    shortest: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", 1, ASSIGNMENT, 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

FINDING = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("rule", T.StringType()),
    ]
)
LEDGER = T.StructType(
    [
        T.StructField("blob", T.StringType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
        T.StructField("findings", T.ArrayType(FINDING)),
    ]
)


def blob_id(text_col: str = "text") -> Column:
    """The address of a text's content; a null text is an empty one."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_text(text: str, rules: Sequence[Rule]) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and rule of each secret in a text."""
    return [
        (m.start(), m.end(), rule.key)
        for rule in rules
        for m in re.finditer(rule.pattern, text)
        if m.end(rule.value) - m.start(rule.value) >= rule.shortest
    ]


def scan_unseen(docs: DataFrame, ledger: DataFrame | None, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows for every pair of blob and rule version that ``ledger`` lacks."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = docs.select(blob_id(text_col).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        unseen = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").select("blob", "text", unseen.alias("rules")).where(F.size("rules") > 0)

    def make():
        by_key = {rule.key: rule for rule in rules}
        return lambda rows: {"findings": [scan_text(r["text"], [by_key[k] for k in r["rules"]]) for r in rows]}

    both = blobs.select("blob", "rules", F.struct("text", "rules").alias("todo"))
    found = annotate(both, "todo", ["blob", "rules"], [LEDGER["findings"]], make)
    return found.select(*LEDGER.names)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)


def scan_secrets(
    docs: DataFrame, ledger_path: str, new_ledger: bool, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` with ``findings``, the secrets in each row's whole text.

    Findings are structs of ``start`` and ``end`` (characters, end exclusive),
    ``kind`` and ``nth``, the rule's place in the list, ordered by start, then
    rule.  The ledger at ``ledger_path`` is extended by what it lacked;
    ``new_ledger`` says that there is none yet.  Two runs that extend it at
    the same time may both scan a blob; its findings still count once.  A null or empty text and an
    empty table have no findings.  Repeated rows each get the same findings.
    An existing column ``findings`` is replaced.
    """
    spark = docs.sparkSession
    known = None if new_ledger else read_ledger(spark, ledger_path)
    scan_unseen(docs, known, rules, text_col).write.mode("append").parquet(ledger_path)
    places = F.create_map(*[F.lit(x) for nth, r in enumerate(rules) for x in (r.key, nth)])
    current = F.transform(
        F.filter("findings", lambda f: places[f["rule"]].isNotNull()),
        lambda f: F.struct(f["start"], places[f["rule"]].alias("nth"), f["end"], F.split_part(f["rule"], F.lit("@"), F.lit(1)).alias("kind")),
    )
    found = read_ledger(spark, ledger_path).select("blob", current.alias("findings")).where(F.size("findings") > 0)
    found = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    # Dealt anew, so that adaptive execution may split the join at a blob that very many documents hold.
    found = found.hint("rebalance")
    rows = docs.drop("findings").withColumn("__blob", blob_id(text_col))
    joined = rows.join(found.withColumnRenamed("blob", "__blob"), "__blob", "left").drop("__blob")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)))
