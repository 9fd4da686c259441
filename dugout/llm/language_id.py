"""Language identification by cross-parsing against labelled text.

A sample of labelled text per language is compiled into a suffix automaton.
Reading a document through it cuts the document into the longest phrases that
occur in the sample; the fewer phrases a language needs, the closer the text
is to it.  Phrase counts are normalised by the text's length and the
sample's, as in estimates of relative entropy by cross-parsing.

All automata are tables that hold only the arcs there are, so their size
follows the samples, not the alphabet.  A batch of documents is read in
lockstep: texts are laid out in lanes of equal length that all take a step at
once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.annotate import annotate, resident

UNDETERMINED = "und"
# Bounds of the labelled sample per language: rows, and characters in all.
SAMPLE_ROWS = 64
SAMPLE_CHARS = 40_000

LANE = 512
CHARS_AT_ONCE = 1 << 19
SEPARATOR, UNKNOWN, PADDING = 0, 1, 2


def labelled_sample(docs: DataFrame, where: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Labelled text per language, at most ``SAMPLE_ROWS`` rows and ``SAMPLE_CHARS`` characters each.

    Rows are chosen by a hash of their id.  Each gives its first characters
    up to an equal share of the language's characters.  Rows that ``where``
    rejects and rows without text or language are never read as labels.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled if where is None else labelled.where(where)
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("at"), F.col(text_col).alias("text"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    scale = 1 << 30
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(scale, 2 * SAMPLE_ROWS * scale // n + 1))])
    near = labelled.where(F.pmod("at", F.lit(scale)) <= share[F.col("lang")])
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("at", F.lit(scale)), "at"))
    chosen = near.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_ROWS)
    size = F.greatest(F.lit(SAMPLE_CHARS // SAMPLE_ROWS), (F.lit(SAMPLE_CHARS) / F.max("nth").over(Window.partitionBy("lang"))).cast("int"))
    rows = chosen.select("lang", "nth", F.col("text").substr(F.lit(1), size).alias("text")).orderBy("lang", "nth").collect()
    return {lang: "\n".join(r.text for r in rows if r.lang == lang) for lang in sorted(counts)}


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The arcs of the smallest automaton that reads exactly the substrings of ``codes``."""
    arcs: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in codes:
        new, at = len(arcs), last
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and code not in arcs[at]:
            arcs[at][code] = new
            at = link[at]
        if at >= 0:
            target = arcs[at][code]
            if length[at] + 1 < length[target]:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and arcs[at].get(code) == target:
                    arcs[at][code] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        last = new
    return arcs


class ArcTable:
    """An automaton's arcs in one array: that of a state for a code lies at ``base[state] + code``.

    The states' rows are laid into each other's gaps, and ``owner`` tells
    whose arc a place holds.
    """

    def __init__(self, arcs: list[dict[int, int]], width: int):
        places = sum(map(len, arcs)) * 2 + 2 * width
        owner, target, base = [-1] * places, [0] * places, [0] * len(arcs)
        free = last = width
        for state in sorted(range(len(arcs)), key=lambda s: -len(arcs[s])):
            if not arcs[state]:
                continue
            first, *others = arcs[state]
            while owner[free] >= 0:
                free += 1
            # A row is tried near the last one; what gaps that leaves, states with a single arc fill.
            at = max(free, last + 1) if others else free
            while owner[at] >= 0 or any(owner[at - first + code] >= 0 for code in others):
                at += 1
                if at + width >= len(owner):
                    owner += [-1] * places
                    target += [0] * places
            last = max(last, at)
            base[state] = at - first
            for code, reached in arcs[state].items():
                owner[at - first + code], target[at - first + code] = state, reached
        end = max(base) + width
        self.base, self.owner, self.target = (np.array(x, np.int32) for x in (base, owner[:end], target[:end]))
        # Where a state has no arc, a phrase ends and the next one starts.
        self.fresh = np.array([arcs[0].get(code, 0) for code in range(width)], np.int32)

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states reached, and whether the phrase went on."""
        at = self.base[states] + codes
        found = self.owner[at] == states
        return np.where(found, self.target[at], self.fresh[codes]), found


class CrossParser:
    """Counts, for many texts at once, the phrases that each language needs."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        samples = dict(samples)
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        every = np.fromiter((chr(i).lower()[0] for i in range(0x110000)), "U1", 0x110000)
        self.code = np.full(0x110000, SEPARATOR, np.int32)
        self.code[np.char.isalpha(every)] = UNKNOWN
        if letters:
            nearest = np.minimum(np.searchsorted(letters, every), len(letters) - 1)
            known = np.array(letters)[nearest] == every
            self.code[known] = 3 + nearest[known]
        self.tables = [
            ArcTable(_suffix_automaton(self._codes([samples[x]])[0].tolist()), 3 + len(letters)) for x in self.languages
        ]
        self.weight = np.array([np.log2(2 + len(samples[x])) for x in self.languages])

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts in a row, runs of separators as one, and each text's number of codes."""
        codes = self.code[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != SEPARATOR) | (codes[:-1] != SEPARATOR) | (owner[1:] != owner[:-1])
        return codes[keep], np.bincount(owner[keep], minlength=len(texts))

    def _phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lanes = -(-lengths // LANE)
        first = np.cumsum(lanes) - lanes
        laid = np.full(int(lanes.sum()) * LANE, PADDING, np.int32)
        laid[np.arange(len(codes)) + np.repeat(first * LANE - (np.cumsum(lengths) - lengths), lengths)] = codes
        steps = np.ascontiguousarray(laid.reshape(-1, LANE).T)
        owner = np.repeat(np.arange(len(lengths)), lanes)
        phrases = np.empty((len(lengths), len(self.languages)))
        inside = steps != PADDING
        for i, table in enumerate(self.tables):
            state = np.zeros(steps.shape[1], np.int32)
            ended = inside.sum(axis=0)
            for codes_now, inside_now in zip(steps, inside, strict=True):
                state, found = table.step(state, codes_now)
                ended -= found & inside_now
            phrases[:, i] = np.bincount(owner, ended, minlength=len(lengths)) + 1
        return phrases

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's language and a score from 0 (no preference) to 1."""
        names, scores = [], []
        start = 0
        while start < len(texts):
            size, end = 0, start
            while end < len(texts) and (end == start or size < CHARS_AT_ONCE):
                size += len(texts[end] or "")
                end += 1
            part = [t or "" for t in texts[start:end]]
            start = end
            codes, lengths = self._codes(part)
            owner = np.repeat(np.arange(len(part)), lengths)
            letters = np.bincount(owner[codes != SEPARATOR], minlength=len(part))
            need = self._phrases(codes, lengths) * self.weight / np.maximum(lengths, 1)[:, None]
            order = np.argsort(need, axis=1, kind="stable")
            best = need[np.arange(len(part)), order[:, 0]]
            second = need[np.arange(len(part)), order[:, 1]] if need.shape[1] > 1 else np.full(len(part), np.inf)
            names += [self.languages[i] if n else UNDETERMINED for i, n in zip(order[:, 0], letters, strict=True)]
            scores += np.where(letters > 0, 1 - best / second, 0.0).tolist()
        return names, scores


def identify_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` of each whole text.

    ``samples`` is labelled text per language.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if there are no samples.
    Languages that need equally few phrases are told apart by name.
    """
    key = tuple(sorted(samples.items()))

    def make():
        parser = resident(CrossParser, key) if key else None

        def predict(texts: list) -> dict[str, list]:
            if parser is None:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
            names, scores = parser.predict(texts)
            return {"lang_pred": names, "score": scores}

        return predict

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, text_col, keep, fields, make)
