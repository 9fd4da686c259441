"""From raw documents to training sequences, in five stages.

Each stage takes a session, the documents that the stage before has kept and
the folder of stored tables.  All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.jobs import END_OF_DOCUMENT, WORD_VOCABULARY, vocabulary
from dugout.llm.language_id import UNDETERMINED, identify_language, labelled_sample
from dugout.llm.line_dedup import drop_repeated_lines
from dugout.llm.packing import pack_sequences
from dugout.llm.secret_scan import scan_secrets
from dugout.llm.simhash import near_duplicates
from dugout.llm.spans import replace_spans
from dugout.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; if none has a label, those without a letter."""
    samples = labelled_sample(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, samples, keep=tuple(docs.columns))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of equal rows with one id one stays; rows with one id that differ are kept
    or dropped together.  Rows without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs).checkpoint()
    firsts = found.where("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("first")).distinct()
    kept = docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["first"]), "left_semi").select(docs.columns)
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; drop documents of which no word is left."""
    cut = drop_repeated_lines(docs).where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a marker."""
    found = scan_secrets(docs, work_dir(spark, "secret-ledger"), new_ledger=True)
    masked = replace_spans("text", "findings", "[secret]")
    return found.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_sequences(docs, vocabulary(WORD_VOCABULARY, None), END_OF_DOCUMENT)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_lines", remove_repeated_lines),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
