"""Text quality rules: word and symbol counts, and bands of compressibility.

Repetitive text compresses far better than prose and noise far worse.  The
ratio of a text's size to its compressed size is compared with limits for its
length, as short texts can't compress well; then the same is asked of every
fixed-size chunk and of what is left at the end.  One odd chunk is enough to
fail, so that no document can hide junk of two chunks' length anywhere.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dugout.llm.annotate import annotate

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# From this many bytes on: the least and the greatest ratio of plain text.  Each
# least ratio lies between that of random letters and digits just below the next
# step (1.16, 1.21, 1.26, 1.28, 1.32, 1.34 and 1.35 at most) and that of any
# stretch of prose at the step itself (1.20, 1.31, 1.38, 1.53, 1.66, 1.88 and
# 2.05 at least).  In fewer bytes the two compress alike.
BANDS = (
    (256, 1.18, 6.0),
    (384, 1.26, 6.0),
    (512, 1.32, 6.0),
    (768, 1.4, 6.0),
    (1024, 1.5, 6.0),
    (2048, 1.6, 6.0),
    (4096, 1.7, 7.0),
    (65536, 1.7, 9.0),
)
# The same for text with many characters of several bytes: Chinese compresses hardly better than noise.
WIDE_BANDS = ((256, 1.0, 6.0), (1024, 1.2, 6.0), (2048, 1.3, 6.0), (4096, 1.4, 7.0), (65536, 1.4, 9.0))
CHUNK_BYTES = 1024
# In less than this, Chinese and random characters compress alike.
WIDE_CHUNK_BYTES = 4096

FIELDS = (
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("odd_chunks", T.DoubleType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
)


def words_in_repeats(words: list, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the text has twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Number the windows exactly, one more word at a time.
    ranks, distinct = codes, len(numbers)
    for more in range(1, window):
        joined = ranks[:-1] * len(numbers) + codes[more:]
        if more + 1 < window and distinct * len(numbers) ** 2 < 2**62:
            ranks, distinct = joined, distinct * len(numbers)
        else:
            values, ranks, times = np.unique(joined, return_inverse=True, return_counts=True)
            distinct = len(values)
    if distinct == len(ranks):
        return 0
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[ranks] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def is_wide(data: bytes) -> bool:
    """Whether many of the characters take several bytes."""
    return len(data) > 1.2 * len(data.decode(errors="ignore"))


def band_of(data: bytes) -> tuple[float, float]:
    """The least and greatest ratio of plain text of this length; anything goes for a very short one."""
    bands = WIDE_BANDS if is_wide(data) else BANDS
    return next(((low, high) for start, low, high in reversed(bands) if len(data) >= start), (0.0, float("inf")))


class Judge:
    """Measures one text after another with one compressor."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor(level=3).compress

    def _ratio(self, data: bytes) -> float:
        return len(data) / len(self.compress(data)) if data else 1.0

    def _odd(self, data: bytes) -> bool:
        low, high = band_of(data)
        return not low <= self._ratio(data) <= high

    def __call__(self, text: str | None) -> tuple:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        repeated = words_in_repeats(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        ratio = self._ratio(data)
        low, high = band_of(data)
        size = WIDE_CHUNK_BYTES if is_wide(data) else CHUNK_BYTES
        chunks = [data[i : i + size] for i in range(0, len(data), size)]
        odd = sum(map(self._odd, chunks)) / max(1, len(chunks))
        return (
            len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated,
            ratio,
            odd,
            failed,
            not failed and low <= ratio <= high and not odd,
        )


def judge_quality(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with each whole text's measures and the verdict ``kept``.

    ``word_chars`` are the characters in words (runs without ASCII white
    space), ``n_symbols`` those of markup and tables, ``n_dup_lines`` lines
    equal to an earlier one, ``n_repeat_words`` the words in five-word
    stretches that recur.  ``base_failed`` texts are too short or too
    repetitive by these counts; ``kept`` ones also lie within the bands of
    compressibility, as a whole and in every chunk (``odd_chunks`` is the share
    of those that don't).  A null or empty text has no words and fails.
    """

    def make():
        judge = Judge()
        return lambda texts: {f.name: list(c) for f, c in zip(FIELDS, zip(*map(judge, texts), strict=True), strict=True)}

    return annotate(docs, text_col, keep, FIELDS, make)
