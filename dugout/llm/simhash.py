"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
one.  By the triangle inequality two fingerprints within ``r`` bits of each
other differ by at most ``r`` in that distance, so only those just beyond a
split's radius need a place on both sides; then every pair within ``r`` bits
shares a leaf.  Distances between unrelated fingerprints lie close together,
which makes a large ``r`` costly.  Two fingerprints within ``2r + 1`` bits
differ by at most ``r`` in one of their halves, so there is one tree for each
half, with half the reach.

The upper levels of both trees are fitted on a bounded sample and deal the
fingerprints out to shards; each shard grows its own lower levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.annotate import annotate
from dugout.llm.components import connected_components

# For each value of each of a hash's bytes, which of the 64 bits it sets.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

HALVES = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
SAMPLE = 50_000
SHARD = 20_000
LEAF = 500


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case.  Every
    shingle counts as often as it occurs; a text with fewer words is one
    shingle.  A bit is set if over half of the shingles' XXH64 hashes set it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], dtype=np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _distance(points: np.ndarray, vantage: np.uint64, half: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & half)


class VantageTree:
    """Splits fingerprints until a node stands for at most ``leaf`` of them.

    ``each`` tells how many fingerprints one point of the fitted sample stands for.
    """

    def __init__(self, sample: np.ndarray, half: np.uint64, reach: int, leaf: int, each: float = 1.0):
        self.half, self.reach = half, reach
        self.root = self._grow(sample, leaf, each)

    def _grow(self, sample: np.ndarray, leaf: int, each: float) -> tuple | None:
        if len(sample) * each <= leaf or len(sample) < 32:
            return None
        best = None
        for vantage in sample[:: max(1, len(sample) // 8)][:8]:
            counts = np.cumsum(np.bincount(_distance(sample, vantage, self.half), minlength=65))
            inside = counts[np.minimum(np.arange(65) + self.reach, 64)]
            radius = int(np.argmin(larger := np.maximum(inside, len(sample) - counts)))
            if best is None or larger[radius] < best[0]:
                best = larger[radius], vantage, radius
        most, vantage, radius = best
        if most > 0.9 * len(sample):
            return None
        far = _distance(sample, vantage, self.half)
        near_side = self._grow(sample[far <= radius + self.reach], leaf, each)
        return vantage, radius, near_side, self._grow(sample[far > radius], leaf, each)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf's number and points; a point near a boundary is in the leaves on both sides."""
        waiting = [(self.root, 1, points)]
        while waiting:
            node, number, points = waiting.pop()
            if node is None:
                yield number, points
                continue
            vantage, radius, near_side, far_side = node
            far = _distance(points, vantage, self.half)
            waiting.append((near_side, 2 * number, points[far <= radius + self.reach]))
            waiting.append((far_side, 2 * number + 1, points[far > radius]))


def _linked(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of linked points, each with the point that they hang on.

    Every point is compared with those that no group has yet, so a dense
    group costs little and gives one link a point, not all its pairs.
    """
    while len(points) > 1:
        root, points = points[0], points[1:]
        waiting, members = [root], []
        while waiting and len(points):
            near = np.bitwise_count(points ^ waiting.pop()) <= max_bits
            if near.any():
                members.append(hit := points[near])
                waiting.extend(hit)
                points = points[~near]
        if members:
            yield np.concatenate(members), root


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one column of distinct 64-bit integers.  Every pair
    within the distance is joined, directly or over other links.
    """
    spark, column = fingerprints.sparkSession, fingerprints.columns[0]
    total = fingerprints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    chosen = F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r[0] for r in fingerprints.where(chosen).collect()], dtype=np.int64).view(np.uint64)
    reach = max_bits // 2
    trees = spark.sparkContext.broadcast([VantageTree(sample, half, reach, SHARD, 1 / share) for half in HALVES])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch.iloc[:, 0].to_numpy(dtype=np.int64).view(np.uint64)
            for half, tree in enumerate(trees.value):
                for number, members in tree.leaves(points):
                    yield pd.DataFrame({"half": half, "shard": number, "point": members.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        half = HALVES[shard["half"].iloc[0]]
        points = np.unique(shard["point"].to_numpy().view(np.uint64))
        found = [
            pd.DataFrame({"a": members.view(np.int64), "b": root.view(np.int64)})
            for _, leaf in VantageTree(points, half, reach, LEAF).leaves(points)
            for members, root in _linked(leaf, max_bits)
        ]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    shards = fingerprints.mapInPandas(deal, "half int, shard long, point long")
    return shards.groupBy("half", "shard").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates that it is in.

    Columns: the id column, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest id that can be reached over fingerprints
    at most ``max_bits`` bits apart.  Documents without words (null texts
    too) share fingerprint 0.  Repeated rows stay; a null id is kept and is
    nobody's component unless its whole group has null ids.
    """
    fields = [T.StructField("fingerprint", T.LongType())]

    def make():
        signed = lambda value: value - (value >> 63 << 64)
        return lambda texts: {"fingerprint": [signed(fingerprint(t, words)) for t in texts]}

    marked = annotate(docs, text_col, [id_col], fields, make).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
