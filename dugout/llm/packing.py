"""Harmonic packing of documents into training sequences of one capacity.

What is left of a document after its full sequences falls into the class of
lengths between capacity/(k+1) and capacity/k, and a sequence of class k is
closed as soon as it holds k documents, which always fit.  The classes need
no search and no exchange, so every worker packs its own documents.  The room
left in closed sequences is filled by cutting a later document; at the end of
a worker's rows, open sequences are joined end to end and what is then left is
cut at powers of two, the lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dugout.llm.annotate import ROWS_AT_ONCE, resident
from dugout.llm.bpe import LibraryTextEncoder
from dugout.session import ship_package

ID_BYTES = 4
# Documents this many times shorter than a sequence, or more, share the last class.
CLASSES = 64


class Piece(NamedTuple):
    doc: Any
    doc_tokens: int
    start: int
    ids: memoryview  # so that a cut copies nothing

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


class HarmonicPacker:
    """Packs a stream of documents; holds at most one open sequence per class and a few with room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = {}
        self.roomy: list[tuple[list[Piece], int]] = []
        self.room = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take one document in; gives the sequences that are full with it."""
        while piece.length >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not piece.length:
            return
        if piece.length <= self.room:
            yield from self._fill(piece)
            return
        size = min(self.capacity // piece.length, CLASSES)
        members = self.open.setdefault(size, [])
        members.append(piece)
        if len(members) == size:
            del self.open[size]
            free = self.capacity - sum(p.length for p in members)
            if free:
                self.roomy.append((members, free))
                self.room += free
            else:
                yield members

    def _fill(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length:
            members, free = self.roomy.pop()
            part, piece = piece.cut(min(free, piece.length))
            members.append(part)
            self.room -= part.length
            if part.length == free:
                yield members
            else:
                self.roomy.append((members, free - part.length))

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining sequences, joined end to end; the last ones have lengths that are powers of two."""
        rest = [p for members in [*(m for m, _ in self.roomy), *self.open.values()] for p in members]
        left = sum(p.length for p in rest)
        members: list[Piece] = []
        free = 0
        for piece in rest:
            while piece.length:
                free = free or min(self.capacity, 1 << (left.bit_length() - 1))
                part, piece = piece.cut(min(free, piece.length))
                members.append(part)
                free -= part.length
                left -= part.length
                if not free:
                    yield members
                    members = []


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece of a document.

    A document is its text's token ids followed by ``end_id``; a null or empty
    text is that one id.  Columns: the id column, ``start`` and ``length`` of
    the piece within the document, its ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence.  Sequences are full, except that the last ones of a worker have
    a power of two as length.  ``capacity`` must be a power of two.  Repeated
    rows are packed each for itself; null ids are kept.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ship_package(docs.sparkSession)
    long = T.LongType()
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            *(T.StructField(n, long) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    end = end_id.to_bytes(ID_BYTES, "little")

    def rows(sequences: Iterator[list[Piece]], number: Iterator[int]) -> Iterator[tuple]:
        for members in sequences:
            sequence, offset = next(number), 0
            for p in members:
                yield p.doc, p.start, p.length, p.doc_tokens, sequence, offset, bytes(p.ids)
                offset += p.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = resident(LibraryTextEncoder, tokenizer)
        packer = HarmonicPacker(capacity)
        first = TaskContext.get().partitionId() << 32
        number = iter(range(first, first + (1 << 32)))

        def batch_of(made: list[tuple]) -> pa.RecordBatch:
            columns = zip(*made, strict=True) if made else [[]] * len(arrow_schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema
            )

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made: list[tuple] = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    made += rows(packer.add(Piece(doc, len(ids) // ID_BYTES, 0, memoryview(ids))), number)
                yield batch_of(made)
        yield batch_of(list(rows(packer.finish(), number)))

    return docs.select(id_col, text_col).mapInArrow(run, schema)
