"""Jobs over a folder of stored tables, one per operator.

Each takes a session and the folder that holds ``{table}.parquet`` and returns
one row per document, page, piece or query vector.  Vocabulary files are
looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.alignment import align_texts, with_link_counts
from dugout.llm.coding import encode_texts
from dugout.llm.hard_negatives import mine_hard_negatives
from dugout.llm.language_id import identify_language, labelled_sample
from dugout.llm.line_dedup import drop_repeated_lines
from dugout.llm.packing import pack_sequences
from dugout.llm.quality import judge_quality
from dugout.llm.secret_scan import scan_secrets
from dugout.llm.shingle_sets import group_by_shingles
from dugout.llm.simhash import near_duplicates
from dugout.llm.token_counts import count_tokens
from dugout.llm.vector_search import top_k
from dugout.llm.warc import read_archive, write_archive
from dugout.session import work_dir
from dugout.sources.sinks import folder_names

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of 4096-token training sequences, with a checksum of each piece's ids."""
    pieces = pack_sequences(_table(spark, root, "documents"), vocabulary(WORD_VOCABULARY, tokenizers), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that it is a near copy of."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents")
    found = identify_language(docs, labelled_sample(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, on components rounded down to 1/64."""
    stored = _table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = stored.where(finite).select("vec_id", scaled.alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = encode_texts(_table(spark, root, "documents"), vocabulary(WORD_VOCABULARY, tokenizers))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """The secrets in each document, counted by kind and listed as ``kind:start:end``.

    With a ``ledger`` folder, kept from run to run, only texts and rules that
    it lacks are scanned; it is made if it doesn't exist.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    new_ledger = ledger is None or not folder_names(spark, ledger)
    found = scan_secrets(docs, ledger or work_dir(spark, "secret-ledger"), new_ledger)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )


def count_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is over 1024 tokens."""
    counted = count_tokens(_table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY, tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as a web archive, read it back and list its records."""
    folder = work_dir(spark, "web-archive")
    return read_archive(write_archive(_table(spark, root, "pages"), folder), folder)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return judge_quality(_table(spark, root, "documents"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that an earlier one has, and where those were."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumn("n_removed", F.size("removed"))


def group_by_shared_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share 80 % of their four-word shingles, of which the first is kept."""
    groups = group_by_shingles(_table(spark, root, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mine_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector, on components rounded down to 1/256.

    Every seventh vector gets the next label first, so that some rows that lie
    close together differ in their label.
    """
    stored = _table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    return mine_hard_negatives(stored.where(finite).select("vec_id", label, scaled), F.col("vec_id") % 100 == 0)


def align_vocabularies(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual its linked pairs are in all documents."""
    files = (vocabulary(name, tokenizers) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    counted = with_link_counts(align_texts(_table(spark, root, "documents"), *files))
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
