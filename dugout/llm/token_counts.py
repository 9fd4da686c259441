"""Exact token counts of texts of any length by a finite-state transducer.

The automaton of the vocabulary's merges reads a word byte by byte, and each
transition carries the number of tokens that it adds, so a count is a sum and
no token is ever listed.

White space after another character always starts a new word, so such points
are safe: whatever comes before, the transducer starts anew there.  Its state
within a text is therefore the stretch since the last safe point.  A text
longer than a chunk is cut into chunks of equal length, each summed up as a
map from the state before it to the state after it and the tokens counted
between.  Composing two maps is associative, so they are composed pairwise,
level by level.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dugout.llm.annotate import annotate, resident
from dugout.llm.bpe import SPACE, SPACED_WORDS, MergeAutomaton, Remembered

CHUNK_CHARS = 1 << 16

# White space and the characters up to the next white space; cuts a text at its safe points.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class ChunkMap(NamedTuple):
    """What a chunk does to the open stretch that it is entered with.

    ``head`` completes that stretch, ``count`` tokens follow, and ``tail`` is
    the open stretch that the chunk is left with.  A chunk without a safe
    point only extends the stretch: it is all head and has no count.
    """

    head: str
    count: int | None = None
    tail: str = ""


class CountTransducer:
    """Counts the tokens of whole texts for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.automaton = MergeAutomaton(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.emitted = Remembered(self._emitted)

    def _emitted(self, stretch: str) -> int:
        """The number of tokens between two safe points; a special token in the text is one token."""
        parts = self.special.split(stretch)
        words = (word for part in parts for word in SPACED_WORDS.findall(part))
        return len(parts) - 1 + sum(self.automaton.count(word.encode()) for word in words)

    def _sum(self, stretches: list[str]) -> int:
        return sum(map(self.emitted.__getitem__, stretches))

    def chunk_map(self, chunk: str) -> ChunkMap:
        stretches = STRETCH.findall(chunk)
        if len(stretches) < 2:
            return ChunkMap(chunk)
        return ChunkMap(stretches[0], self._sum(stretches[1:-1]), stretches[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks, read one after the other."""
        if left.count is None or right.count is None:
            middle = self.chunk_map((left.tail if left.count is not None else left.head) + right.head)
            if left.count is None and right.count is None:
                return middle
            if left.count is None:
                # The joined edge may hold a safe point of its own.
                inner = 0 if middle.count is None else middle.count + self._sum([middle.tail])
                return ChunkMap(middle.head, inner + right.count, right.tail)
            inner = 0 if middle.count is None else self._sum([middle.head]) + middle.count
            return ChunkMap(left.head, left.count + inner, middle.head if middle.count is None else middle.tail)
        return ChunkMap(left.head, left.count + self._sum(STRETCH.findall(left.tail + right.head)) + right.count, right.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """The number of tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            composed = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2], strict=False)]
            maps = composed + maps[2 * len(composed) :]
        head, count, tail = maps[0]
        return self._sum([head]) if count is None else self._sum([head, tail]) + count


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer`` is the path of a byte-level vocabulary file that every worker
    can read.  A null or empty text has no bytes and no tokens; repeated rows
    are counted each for itself, and an empty table gives an empty result.
    """

    def make():
        transducer = resident(CountTransducer, tokenizer)
        return lambda texts: {
            "n_bytes": [len((t or "").encode()) for t in texts],
            "n_tokens": [transducer.count(t) for t in texts],
        }

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return annotate(docs, text_col, keep, fields, make)
