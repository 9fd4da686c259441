"""Alignment of two tokenizers: which tokens of one end where tokens of the other end.

Both token sequences spell the same bytes.  The offsets where tokens end are
kept in one dictionary for each tokenizer, from offset to token; the offsets in both
dictionaries cut the two sequences into groups that spell the same bytes.  The
tokens that end a group are linked.

How often a pair of tokens is linked in the whole corpus shows which token of one
vocabulary stands for which of the other.  These counts are brought back to the
documents by blocks of neighbouring documents: a block asks once for each pair
that it holds, however often the pair occurs in it, so that very common pairs
are no hot keys, and no task needs the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dugout.llm.annotate import resident
from dugout.llm.bpe import Remembered, byte_symbols
from dugout.session import ship_package

# A single space inside a text starts a new token for both tokenizers, so what lies between two is encoded for itself.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Longer stretches hardly recur.
REMEMBERED_CHARS = 40

# A block of documents is full with so many rows or links.
BLOCK_ROWS = 4096
BLOCK_LINKS = 2_000_000


class Aligned(NamedTuple):
    """The tokens, groups and links of a text or of a stretch of it."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: bytes


NOTHING = Aligned(0, 0, 0, b"", b"")


class TokenAligner:
    """Encodes texts with a byte-level vocabulary file (A) and a piece model (B) and aligns the tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True
        self.bytewise.no_truncation()
        self.bytewise.no_padding()
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        symbols = byte_symbols()
        self.bytes_a = [b""] * self.bytewise.get_vocab_size()
        for token, number in self.bytewise.get_vocab().items():
            self.bytes_a[number] = bytes(symbols[s] for s in token)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.names_a, self.names_b = (list(map(str, range(len(b)))) for b in (self.bytes_a, self.bytes_b))
        # A link is one number, the token of B in the upper half and that of A in the lower.
        small = max(len(self.bytes_a), len(self.bytes_b)) <= 1 << 16
        self.half, self.link_type = (16, "I") if small else (32, "Q")
        self.marks = {m: found for m in ".,;:!?" if (found := self._mark(m))}
        self.remembered = Remembered(self._stretch)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        if self.pieces.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        if "▁" in piece.lstrip("▁"):
            raise ValueError(f"piece {number} goes on after a space, so texts can't be cut there")
        return piece.replace("▁", " ").encode()

    def _mark(self, mark: str) -> Aligned | None:
        """A punctuation mark after a letter, if both tokenizers always make it a token of its own at a stretch's end."""
        pieces = map(self.pieces.id_to_piece, range(len(self.bytes_b)))
        a, b = self.bytewise.token_to_id(mark), self.pieces.piece_to_id(mark)
        if a is None or b == self.pieces.unk_id() or any(x.isalpha() and y == mark for p in pieces for x, y in pairwise(p)):
            return None
        return Aligned(1, 1, 1, f"{a}|{b}".encode(), array(self.link_type, [b << self.half | a]).tobytes())

    def _stretch(self, stretch: str) -> Aligned | None:
        """Align a stretch, its last mark apart from the word before, which is likely to be known."""
        mark = self.marks.get(stretch[-1:])
        if not mark or not stretch[:-1].isalpha():
            return self._align(stretch)
        word = self.remembered[stretch[:-1]]
        return word and Aligned(
            word.n_a + 1, word.n_b + 1, word.n_groups + 1, word.groups + b";" + mark.groups, word.links + mark.links
        )

    def _align(self, stretch: str) -> Aligned | None:
        """Align one stretch with a space before it; None if a tokenizer doesn't spell exactly that."""
        a = self.bytewise.encode(" " + stretch, add_special_tokens=False).ids
        b = self.pieces.encode(stretch)
        spelt_a, spelt_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == (" " + stretch).encode():
            return None
        # From each offset where a token ends to the number of tokens up to there.
        ends_a = dict(zip(accumulate(map(len, spelt_a)), range(1, len(a) + 1), strict=True))
        ends_b = dict(zip(accumulate(map(len, spelt_b)), range(1, len(b) + 1), strict=True))
        names_a, names_b = [self.names_a[i] for i in a], [self.names_b[i] for i in b]
        groups, links, start_a, start_b = [], array(self.link_type), 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            end_a, end_b = ends_a[end], ends_b[end]
            groups.append(",".join(names_a[start_a:end_a]) + "|" + ",".join(names_b[start_b:end_b]))
            links.append(b[end_b - 1] << self.half | a[end_a - 1])
            start_a, start_b = end_a, end_b
        return Aligned(len(a), len(b), len(groups), ";".join(groups).encode(), links.tobytes())

    def align(self, text: str | None) -> Aligned:
        """Align a whole text with a space before it."""
        if not text:
            return NOTHING
        found = [self.remembered[s] if len(s) <= REMEMBERED_CHARS else self._align(s) for s in SAFE_SPACE.split(text)]
        if None in found:
            return NOTHING
        n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
        return Aligned(sum(n_a), sum(n_b), sum(n_groups), b";".join(groups), b"".join(links))


FIELDS = [
    *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")),
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("links", T.BinaryType()),
    T.StructField("block", T.LongType()),
]

def _align(batches: Iterator[pa.RecordBatch], files: tuple[str, str], kept: int) -> Iterator[pa.RecordBatch]:
    aligner = resident(TokenAligner, *files)
    block, rows, held = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            made: list[list] = [[] for _ in FIELDS]
            for text in part.column(kept).to_pylist():
                found = aligner.align(text)
                digest = hashlib.sha256(found.groups).hexdigest() if found.n_groups else ""
                if rows == BLOCK_ROWS or held > BLOCK_LINKS:
                    block, rows, held = block + 1, 0, 0
                rows, held = rows + 1, held + found.n_groups
                for column, value in zip(made, (*found[:3], digest, found.links, block), strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64())
            columns = [part.column(i) for i in range(kept)] + [pa.array(v, type=k) for v, k in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:kept], *(f.name for f in FIELDS)])


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with both tokenizers' token counts, groups and links of each whole text.

    ``byte_file`` is a byte-level vocabulary file and ``piece_file`` a piece model,
    both readable by every worker.  Both encode the text with a space before it, and
    without special tokens.  ``links`` holds one little-endian number for each
    pair of tokens that end together, with B's token in its upper half and A's
    in the lower; numbers have 32 bits, or 64 for vocabularies of over 65,536 tokens.
    ``groups_sha256`` is a digest of the groups' token ids, and ``block`` numbers
    runs of documents.  A text that is null or empty, or that one of the
    tokenizers changes, has no tokens, groups or links and an empty digest.
    """
    ship_package(docs.sparkSession)
    new = {f.name for f in FIELDS}
    kept = [c for c in keep if c not in new]
    source = docs.select(*kept, docs[text_col].alias("__text"))
    schema = T.StructType([*docs.select(*kept).schema.fields, *FIELDS])
    return source.mapInArrow(partial(_align, files=(byte_file, piece_file), kept=len(kept)), schema)


def pairs_of(links: bytes, count: int) -> np.ndarray:
    """``count`` packed links as B's token times 2**32 plus A's."""
    if len(links) == 8 * count:
        return np.frombuffer(links, dtype="<i8")
    packed = np.frombuffer(links, dtype="<u4").astype(np.int64)
    return packed >> 16 << 32 | packed & 0xFFFF


def _pairs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct links with their number; a block in two batches gives two rows for a link."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            own = batch.filter(pa.array(blocks == block))
            joined = b"".join(own.column("links").to_pylist())
            links, times = np.unique(pairs_of(joined, pc.sum(own.column("n_groups")).as_py()), return_counts=True)
            columns = [pa.array(np.full(len(links), block)), pa.array(links), pa.array(times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "pair", "times"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts: ``a_id, b_id, pair, links, best``.

    ``best`` tells whether no other token of A is linked with that token of B more often.
    """
    pairs = aligned.select("block", "n_groups", "links").mapInArrow(_pairs_of_blocks, "block long, pair long, times long")
    return _ranked(pairs)


def _ranked(pairs: DataFrame) -> DataFrame:
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("links"))
    counts = counts.select(F.expr("pair % 4294967296").alias("a_id"), F.shiftright("pair", 32).alias("b_id"), "pair", "links").checkpoint()
    most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    return counts.join(most, "b_id").select("a_id", "b_id", "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def _look_up(docs: pd.DataFrame, counts: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    counts = counts.drop_duplicates("pair").sort_values("pair")
    pairs, links, best = (counts[c].to_numpy() for c in ("pair", "links", "best"))
    found = [np.searchsorted(pairs, pairs_of(*x)) for x in zip(docs["links"], docs["n_groups"], strict=True)]
    docs["n_best"] = [int(best[f].sum()) for f in found]
    docs["count_sum"] = [int(links[f].sum()) for f in found]
    return docs[columns]


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts, in place of their links.

    A link's count is how often its pair is linked in all texts.  ``count_sum``
    adds up the counts of a text's links, and ``n_best`` is the number of links whose
    count is the highest that their token of B has, ties included.
    """
    aligned = aligned.checkpoint()
    pairs = aligned.select("block", "n_groups", "links").mapInArrow(_pairs_of_blocks, "block long, pair long, times long").checkpoint()
    ranked = _ranked(pairs).select("pair", "links", "best").checkpoint()
    asked = pairs.join(ranked, "pair").select("block", "pair", "links", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "block")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    look_up = lambda docs, counts: _look_up(docs, counts, schema.names)
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(look_up, schema)
