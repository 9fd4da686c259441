"""Remove lines and passages that an earlier document, or an earlier place, already has.

Lines, and stretches of sentences inside and across them, are normalised and
hashed, the hashes are grouped over all documents, and only the first
occurrence of each stays, in order of document id and place.  A passage copied
into the middle of another text is found by the sentences and clauses inside
it.  What is removed is reported with its offsets in the original text.
"""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.annotate import annotate
from dugout.llm.spans import replace_spans

# Shorter stretches of sentences recur by chance and say little about copying; whole lines count at any length.
MIN_WORDS = 10

# The end of a sentence, a clause or a line, with the white space after it.
BREAK = re.compile(r"(?<=[.!?,;:।॥؟،؛۔։።፣፤])\s+|\n\s*")

# Scripts without spaces between words: Chinese and Japanese, where about two
# characters make a word, and Thai, Lao, Burmese and Khmer, where about five do.
DENSE = r"\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
JOINED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
MARKS = "。！？，、；：．｡､"
UNSPACED = re.compile(f"[{DENSE}{JOINED}]")
UNSPACED_WORD = re.compile(rf"[{DENSE}]{{1,2}}|[{JOINED}]{{1,5}}|[^\s{DENSE}{JOINED}{MARKS}]+")
# Full-width marks have no space after them, and a space after Thai ends a phrase.
UNSPACED_BREAK = re.compile(rf"(?<=[{MARKS}])(?![{MARKS}])\s*|(?<=[{JOINED}])\s+|{BREAK.pattern}")

# A line from its first character that is no white space, with the white space after it.
LINE = re.compile(r"\S[^\n]*(?:\n\s*)?")

UNITS = T.ArrayType(
    T.StructType(
        [
            T.StructField("digest", T.LongType()),
            T.StructField("more", T.IntegerType()),
            T.StructField("again", T.BooleanType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)


def _digest(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words))[:12]


def _parts(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def hashed_units(text: str | None, min_words: int) -> list[tuple[int, int, bool, int, int]]:
    """A 96-bit hash, in two parts, whether the text had it before, and the place of each unit, in order.

    From every place where a sentence, clause or line starts, a unit runs to
    the next such place that gives it enough words.  Another one covers the
    rest of each line, so that the units inside a line make up all of it if it
    has enough words, which are estimated where a script has no spaces between
    them.  Letter case and the amount of white space make no difference; a
    unit's place includes the white space after it.
    """
    text = text or ""
    unspaced = UNSPACED.search(text)
    breaks = [(m.end(), "\n" in m.group()) for m in (UNSPACED_BREAK if unspaced else BREAK).finditer(text)]
    places = [0, *(end for end, _ in breaks)]
    if places[-1] < len(text):
        places.append(len(text))
    last = len(places) - 1
    line_ends = iter([*(i for i, (_, line) in enumerate(breaks, 1) if line and i < last), last])
    words, before = [], [0]
    for start, end in pairwise(places):
        words += text[start:end].lower().split()
        before.append(len(words))
    size = before
    if unspaced:
        size = [0, *accumulate(len(UNSPACED_WORD.findall(text, start, end)) for start, end in pairwise(places))]

    found, seen, end, line_end = [], set(), 0, 0
    for start in range(last):
        while line_end <= start:
            line_end = next(line_ends)
        while end < last and size[end] < size[start] + min_words:
            end += 1
        if size[end] < size[start] + min_words:
            break
        if before[start] == before[start + 1]:
            continue
        rest_of_line = line_end > end and size[line_end] < size[start + 1] + min_words
        for stop in (end, line_end) if rest_of_line else (end,):
            digest = _digest(words[before[start] : before[stop]])
            found.append((*_parts(digest), digest in seen, places[start], places[stop]))
            seen.add(digest)
    return found


def hashed_short_lines(text: str | None, min_words: int) -> list[tuple[int, int, bool, int, int]]:
    """The same as ``hashed_units`` for each whole line of fewer than ``min_words`` words.

    Longer lines are made up of their units and need no hash of their own.
    """
    text = text or ""
    unspaced = UNSPACED.search(text)
    found, seen = [], set()
    for line in LINE.finditer(text):
        words = line.group().lower().split(None, min_words)
        if len(words) < min_words and not (unspaced and len(UNSPACED_WORD.findall(line.group())) >= min_words):
            digest = _digest(words)
            found.append((*_parts(digest), digest in seen, *line.span()))
            seen.add(digest)
    return found


def _joined(starts: Column, ends: Column) -> Column:
    """Overlapping spans as one, from all their starts and all their ends, each in order.

    A span may lie inside another.  Nothing is open before the n-th start
    exactly if that isn't before the end ahead of the n-th.
    """
    opens = F.filter(starts, lambda start, i: F.coalesce(start >= F.get(ends, i - 1), F.lit(True)))
    closes = F.filter(ends, lambda end, i: F.coalesce(end <= F.get(starts, i + 1), F.lit(True)))
    return F.zip_with(opens, closes, lambda start, end: F.struct(start.alias("start"), end.alias("end")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, repeated lines and passages taken out of the text, and ``removed``.

    Of lines and units (see ``hashed_units``) that are equal but for case and
    white space, the one in the smallest id stays (within a document the
    first).  Whole lines are compared at any length, passages inside and
    across them from ``min_words`` words on.  ``removed`` lists ``start`` and
    ``end`` of each removed stretch in the original text (characters, end
    exclusive), in order.  A null text stays null.  Rows with one id take
    nothing from each other; rows with a null id stay as they are.  An
    existing column ``removed`` is replaced.
    """
    make = lambda: lambda texts: {"units": [hashed_units(t, min_words) + hashed_short_lines(t, min_words) for t in texts]}
    keyed = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where(F.col("doc").isNotNull())
    units = annotate(keyed, "text", ["doc"], [T.StructField("units", UNITS)], make)
    units = units.select("doc", F.inline("units"))
    first = units.groupBy("digest", "more").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("times"))
    # Dealt anew, so that adaptive execution may split the join at a unit that very many documents have.
    first = first.where("times > 1").hint("rebalance")
    repeated = units.join(first, ["digest", "more"]).where("doc > first OR again")
    removed = repeated.groupBy("doc").agg(*(F.sort_array(F.collect_list(at)).alias(f"{at}s") for at in ("start", "end")))
    removed = removed.select(F.col("doc").alias("__doc"), _joined(F.col("starts"), F.col("ends")).alias("removed"))
    rows = docs.drop("removed").join(removed, F.col(id_col) == F.col("__doc"), "left").drop("__doc")
    rows = rows.withColumn("removed", F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)))
    return rows.withColumn(text_col, replace_spans(text_col, "removed"))
