"""Exact nearest vectors by inner product, in tiles.

Queries and vectors are dealt into tiles of bounded size.  Each pair of a query
tile and a vector tile is one matrix product, of which only every query's best
are kept; the lists of one query are then merged in a tree of fixed fan-in.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import ship_package

QUERY_TILE = 4096
VECTOR_TILE = 16384
QUERIES_AT_ONCE = 128
FAN_IN = 16


def _matrix(vectors: pd.Series) -> np.ndarray:
    rows = vectors.to_list()
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, vector in zip(matrix, rows, strict=True):
        row[: len(vector)] = vector
    return matrix


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """For each query its ``k`` best ``(-score, id)`` among the tile's other vectors, in order."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    # Whole numbers below 2**53 are exact as floats, whatever the order of summation.
    if largest * len(ids) >= 2**52:
        queries, vectors = queries.astype(object), vectors.astype(object)
        queries, vectors = (np.vectorize(int, otypes=[object])(m) if m.size else m for m in (queries, vectors))
    place = np.arange(len(ids) - 1, -1, -1)
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        own = query_ids[start : start + QUERIES_AT_ONCE]
        scores = queries[start : start + QUERIES_AT_ONCE] @ vectors.T
        # Score and place in one number, so that equal scores are told apart by the smaller id.
        ranked = scores * len(ids) + place
        take = min(k + 1, len(ids))
        if ranked.dtype == object:
            top = np.argsort(-ranked, axis=1)[:, :take]
        else:
            top = np.argpartition(-ranked, take - 1, axis=1)[:, :take]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(ranked, top, 1), axis=1), 1)
        for query, columns, row in zip(own, top, scores, strict=True):
            found.append([(-int(row[c]), int(ids[c])) for c in columns if ids[c] != query][:k])
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, <id>, score``.

    ``vectors`` holds vectors of whole numbers; ``is_query`` picks the queries
    among its rows.  Every row but those with the query's own id is a
    candidate; equal scores go to the smaller id.  Vectors of different
    lengths count as if filled up with zeros.  Rows with a null id or vector, or a
    component that is null or not finite, take no part.  Repeated rows with
    one id are one candidate.  With fewer candidates all are returned.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite).dropDuplicates(["id"])
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("query").alias("queries")).first()
    query_tiles = max(1, math.ceil(sizes["queries"] / QUERY_TILE))
    tiles = max(1, math.ceil(sizes["all"] / VECTOR_TILE))

    def dealt(side: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        own_tile = F.pmod(F.xxhash64("id"), F.lit(own_tiles)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))).alias(other)
        return side.select("id", "vector", F.lit(own == "query_tile").alias("asks"), own_tile, every)

    both = dealt(rows, "tile", tiles, "query_tile", query_tiles).unionByName(
        dealt(rows.where("query"), "query_tile", query_tiles, "tile", tiles)
    )

    def multiply(pair: pd.DataFrame) -> pd.DataFrame:
        asks, held = pair[pair["asks"]], pair[~pair["asks"]]
        if not len(asks) or not len(held):
            return pd.DataFrame({"query_id": [], "tile": [], "top": []})
        ids = asks["id"].to_numpy()
        best = best_of_tile(ids, _matrix(asks["vector"]), held["id"].to_numpy(), _matrix(held["vector"]), k)
        top = [[{"minus": m, "id": i} for m, i in one] for one in best]
        return pd.DataFrame({"query_id": ids, "tile": held["tile"].iloc[0], "top": top})

    lists = both.groupBy("query_tile", "tile").applyInPandas(
        multiply, "query_id long, tile int, top array<struct<minus: long, id: long>>"
    )
    while tiles > 1:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        lists = lists.groupBy("query_id", F.floor(F.col("tile") / FAN_IN).cast("int").alias("tile")).agg(merged)
        tiles = math.ceil(tiles / FAN_IN)
    ranked = lists.select("query_id", F.posexplode("top").alias("nth", "best"))
    return ranked.select(
        "query_id", (F.col("nth") + 1).alias("rank"), F.col("best.id").alias(id_col), (-F.col("best.minus")).alias("score")
    )
