"""Cut stretches out of a text column."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_out(text: str, starts: list[int], ends: list[int], marker: str) -> str:
    """The text with each stretch replaced by ``marker``; overlapping ones become one marker."""
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        if start >= at:
            kept += text[at:start], marker
        at = max(at, end)
    return "".join([*kept, text[at:]])


def replace_spans(text: str, spans: str, marker: str = "") -> Column:
    """The text with each stretch of the ``spans`` column replaced by ``marker``.

    Spans are structs with ``start`` and ``end`` (characters, end exclusive),
    ordered by start; overlapping ones become one marker.  Without spans the
    text stays as it is, null included.  Only texts with spans are handed to
    Python, where a cut doesn't count characters from the text's start again.
    """

    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends, strict=True)
        return pd.Series([None if t is None else cut_out(t, s.tolist(), e.tolist(), marker) for t, s, e in rows], dtype=object)

    # Said to be nondeterministic so that a filter on the new text doesn't make Spark cut every text a second time.
    once = F.pandas_udf(cut, "string").asNondeterministic()
    some = F.size(spans) > 0
    given = (F.when(some, F.col(c)) for c in (text, f"{spans}.start", f"{spans}.end"))
    return F.when(some, once(*given)).otherwise(F.col(text))
