"""Hard negatives: for each anchor and positive, the best-scoring rows of other labels just below it.

Anchors and rows are dealt into tiles of bounded size, and each pair of tiles
is one matrix product.  A first pass finds every anchor's positives.  With their
scores known, a second pass keeps what may be among the first negatives of a
positive's window, a few rows of each tile.  These pairs are dealt out by
anchor and sorted by descending score and id inside the partitions, in Spark's
own sort, which spills.  One pass over the sorted pairs then opens a window at
each positive and reports negatives until the window is full or has ended, so
that no task ever holds an anchor's pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import ship_package

ANCHOR_TILE = 4096
ROW_TILE = 8192
ANCHORS_AT_ONCE = 128


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if most < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (anchors, rows)]
    return whole[0] @ whole[1].T


def first_by_score(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, ties to the smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        own = scores[places]
        bar = np.sort(own)[-count] if own.dtype == object else np.partition(own, -count)[-count]
        places = places[own >= bar]
    order = sorted(places.tolist(), key=lambda p: (-scores[p], ids[p]))
    return np.array(order[:count], dtype=np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def _each_anchor(pair: pd.DataFrame) -> Iterator[tuple]:
    """Every anchor of a pair of tiles with its scores: ``(anchor, scores, ids, labels)``."""
    asks, held = pair[pair["asks"]], pair[~pair["asks"]]
    width = int(pair["vector"].map(len).max())
    rows, ids, labels = _matrix(held["vector"], width), held["id"].to_numpy(), held["label"].to_numpy()
    for start in range(0, len(asks), ANCHORS_AT_ONCE):
        some = asks.iloc[start : start + ANCHORS_AT_ONCE]
        scores = _scores(_matrix(some["vector"], width), rows)
        for anchor, own in zip(some.itertuples(), scores, strict=True):
            yield anchor, own, ids, labels


def _table(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["anchor_id", "score", "id"]).astype({"anchor_id": "int64", "score": "int64", "id": "int64"})


PAIRS = "anchor_id long, score long, id long"


def _positives_of_tile(pair: pd.DataFrame, count: int) -> pd.DataFrame:
    found = []
    for anchor, scores, ids, labels in _each_anchor(pair):
        best = first_by_score(scores, ids, (labels == anchor.label) & (ids != anchor.id), count)
        found += [(anchor.id, int(scores[p]), ids[p]) for p in best]
    return _table(found)


def _negatives_of_tile(pair: pd.DataFrame, count: int, percent: int) -> pd.DataFrame:
    found = []
    for anchor, scores, ids, labels in _each_anchor(pair):
        other, wanted = labels != anchor.label, set()
        for top in set(anchor.windows):
            inside = other & (scores <= top) & (100 * scores >= percent * int(top))
            wanted.update(first_by_score(scores, ids, inside, count).tolist())
        found += [(anchor.id, int(scores[p]), ids[p]) for p in wanted]
    return _table(found)


def _pairs_of_tiles(anchors: DataFrame, rows: DataFrame, anchor_tiles: int, row_tiles: int) -> DataFrame:
    """Every pair of an anchor tile and a row tile as one group of rows."""

    def dealt(side: DataFrame, asks: bool, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        tile = F.pmod(F.xxhash64("id"), F.lit(own_tiles)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))).alias(other)
        return side.select("*", F.lit(asks).alias("asks"), tile, every)

    asking = dealt(anchors, True, "anchor_tile", anchor_tiles, "row_tile", row_tiles)
    held = dealt(rows, False, "row_tile", row_tiles, "anchor_tile", anchor_tiles)
    return asking.unionByName(held, allowMissingColumns=True)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _open_windows(batches: Iterator[pa.RecordBatch], count: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from pairs sorted by anchor, falling score, positives first, and id."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        columns = [batch.column(n).to_pylist() for n in ("anchor_id", "score", "negative", "id")]
        for own, score, negative, row in zip(*columns, strict=True):
            if own != anchor:
                anchor, windows = own, []
            if not negative:
                windows.append([row, score, 0])
                continue
            windows = [w for w in windows if w[2] < count and 100 * score >= percent * w[1]]
            for window in windows:
                window[2] += 1
                found.append((own, window[0], window[2], row, window[1], score))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        values = zip(*found, strict=True) if found else [()] * len(kinds)
        names = [c.split()[0] for c in RESULT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(v, type=k) for v, k in zip(values, kinds, strict=True)], names=names)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score at most as high.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  A score is the inner product with the anchor, of vectors
    of whole numbers; ties go to the smaller id.  An anchor's positives are its
    ``positives`` best other rows of its label.  A negative scores ``percent`` or
    more of the positive's score and no more than it, so a positive with a
    score below zero has none.  Vectors of different lengths count as if filled up
    with zeros.  Rows with a null id, label or vector, or a component that is
    null or not finite, take no part.  Of rows that share an id, the one with
    the smallest label and vector counts.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("anchor").alias("anchors")).first()
    tiles = max(1, math.ceil(sizes["anchors"] / ANCHOR_TILE)), max(1, math.ceil(sizes["all"] / ROW_TILE))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    best = _pairs_of_tiles(anchors, rows, *tiles).groupBy("anchor_tile", "row_tile")
    best = best.applyInPandas(lambda pair: _positives_of_tile(pair, positives), PAIRS)
    # Scores are sorted by their negative, so that equal ones go by the smaller id.
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    chosen = best.groupBy("anchor_id").agg(F.slice(order, 1, positives).alias("chosen")).checkpoint()

    windows = chosen.select(F.col("anchor_id").alias("id"), F.transform("chosen", lambda c: -c["minus"]).alias("windows"))
    near = _pairs_of_tiles(anchors.join(windows, "id"), rows, *tiles).groupBy("anchor_tile", "row_tile")
    near = near.applyInPandas(lambda pair: _negatives_of_tile(pair, negatives, percent), PAIRS)
    opened = chosen.select("anchor_id", F.explode("chosen").alias("c")).select("anchor_id", (-F.col("c.minus")).alias("score"), "c.id")
    pairs = opened.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(partial(_open_windows, count=negatives, percent=percent), RESULT)
