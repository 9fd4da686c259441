"""Near duplicates by the overlap of their word shingles, found through bottom-k sketches.

One hash function gives every shingle a number.  A document's sketch is the
smallest numbers of its set.  The smallest number of two sets' union lies in
both with a chance equal to their Jaccard similarity ``J``, and so does each of
the next ones.  So two sets with ``J`` of 0.8 have none of the first twelve in
common once in 200 million times: lists of the documents that retain a number
among their first ones bring all similar pairs together.

Some numbers stand for lines that very many documents have.  Their lists would
be long and say little, so documents are listed under their other numbers, and
under such common ones only if most of their text is common: then the list
holds near copies.

Inside a list, the sketch of two sets' union estimates their similarity.  What
may be similar enough is compared on the full sets.

Lists too long for one task mostly hold near copies of one text.  Each has a
leader, the document with most of what the others share.  Documents similar to
it hang together, so that only the rest has to be compared with all, block by
block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.annotate import annotate
from dugout.llm.components import connected_components

SKETCH = 64
# How many of them are looked at for common ones.
LOOKED_AT = 40
# A document is listed under so many of its smallest numbers, or more if common ones are left out.
KEYS = 12
KEYS_WITHOUT_COMMON = 32
MOSTLY_OWN = 0.9
HALF_COMMON = 0.6
# Numbers that more sketches hold are common; also the size of a block of a long list.
BLOCK = 512
# Estimates may be off by so many standard deviations.
DEVIATIONS = 5

# Odd multipliers that tell a word's place in its shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _scatter(numbers: np.ndarray) -> np.ndarray:
    """Spread sums evenly over all 64-bit numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``words`` words.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, dtype=np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        # Past the table's end, its numbers serve again with another factor.
        factor = PLACES[place % len(PLACES)] * np.uint64(2 * (place // len(PLACES)) + 1)
        total += _scatter(hashed[place : place + len(total)]) * factor
    return np.unique(_scatter(total).view(np.int64))


def _sketcher(words: int):
    def sketch(texts: list) -> dict[str, list]:
        sets = [shingle_set(t, words) for t in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "sketch": [s[:SKETCH] for s in sets],
        }

    return sketch


def _set_maker(words: int):
    return lambda texts: {"full": [shingle_set(t, words) for t in texts]}


SKETCH_FIELDS = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("digest", T.BinaryType()),
    T.StructField("sketch", T.ArrayType(T.LongType())),
]
SET_FIELD = T.StructField("full", T.ArrayType(T.LongType()))


def list_keys(classes: DataFrame) -> DataFrame:
    """Under which numbers each set is listed: ``id, value, members, common, n_common``.

    ``classes`` has ``id`` and ``sketch``.  Numbers that one sketch alone holds
    are left out.  ``n_common`` tells how many common numbers the set has.
    """
    looked_at = F.slice("sketch", 1, LOOKED_AT)
    held = classes.select("id", F.size(looked_at).alias("kept"), F.posexplode(looked_at).alias("place", "value"))
    lists = held.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    shared = held.join(lists, "value").groupBy("id", "kept").agg(F.collect_list(F.struct("place", "value", "members")).alias("shared"))
    is_common = lambda x: x["members"] > BLOCK
    common = F.filter("shared", is_common)
    own_part = 1 - F.size("common") / F.col("kept")
    wanted = F.when(own_part >= MOSTLY_OWN, KEYS).otherwise(KEYS_WITHOUT_COMMON)
    rank = lambda x: x["place"] - F.size(F.filter("common", lambda c: c["place"] < x["place"]))
    chosen = F.filter(
        "shared", lambda x: F.when(is_common(x), (own_part < HALF_COMMON) & (x["place"] < KEYS)).otherwise(rank(x) < wanted)
    )
    keys = shared.withColumn("common", common).select("id", F.size("common").alias("n_common"), F.explode(chosen).alias("key"))
    return keys.select("id", "key.value", "key.members", (F.col("key.members") > BLOCK).alias("common"), "n_common")


def distinct_lists(keys: DataFrame) -> DataFrame:
    """Short lists as ``value, cell, id``, only one of those with the same members.

    Near copies share most of their numbers, so they meet in many lists; one
    comparison tells all that the others would.  Lists of one are left out.
    """
    lists = keys.groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids")).where(F.size("ids") > 1)
    lists = lists.groupBy("ids").agg(F.min("value").alias("value"))
    return lists.select("value", F.lit(0).alias("cell"), F.explode("ids").alias("id"))


def merged_lists(keys: DataFrame) -> DataFrame:
    """Long lists as ``value, id, n_common``; one is added to another that has half of its members or more.

    Near copies share most common numbers, so their lists differ little.
    Members of one list stay together, in that list or in the one it is added to.
    """
    longest = F.max(F.struct("members", "value"))["value"].alias("longest")
    held = keys.groupBy("id", "n_common").agg(longest, F.collect_set("value").alias("values"))
    held = held.select("id", "n_common", "longest", F.explode("values").alias("value")).checkpoint()
    meet = held.groupBy("value", "longest").agg(F.count(F.lit(1)).alias("both"))
    most = meet.groupBy("value").agg(F.max(F.struct("both", "longest")).alias("most"), F.sum("both").alias("size"))
    target = most.where("2 * most.both >= size").select("value", F.col("most.longest").alias("target")).checkpoint()
    # A list that is itself added to another takes in none.
    kept = target.where("value = target").select("target")
    merged = held.join(target.join(kept, "target", "left_semi"), "value", "left")
    return merged.select(F.coalesce("target", "value").alias("value"), "id", "n_common").distinct()


def beside_leaders(listed: DataFrame) -> DataFrame:
    """Deal long lists into blocks that each hold the list's leader too: ``value, cell, id, leader``."""
    leader = F.max(F.struct("n_common", "id"))["id"].alias("leader")
    lists = listed.groupBy("value").agg(leader, F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    lists = lists.checkpoint()
    cell = F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("cell")
    members = listed.join(lists, "value").where("id != leader").select("value", cell, "id", "leader")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("cell")
    return members.unionByName(lists.select("value", every, F.col("leader").alias("id"), "leader"))


def into_blocks(listed: DataFrame) -> DataFrame:
    """Deal long lists into blocks, and give pairs of blocks a ``cell`` of their own: ``value, cell, id``.

    ``listed`` has ``value, id, near``.  Two blocks of ``near`` documents, which
    hang together already, are no pair.
    """
    blocks = lambda kind: F.ceil(F.count_if(kind) / BLOCK).cast("int")
    lists = listed.groupBy("value").agg(blocks(~F.col("near")).alias("far_blocks"), blocks(F.col("near")).alias("near_blocks"))
    dealt = listed.join(lists.where("far_blocks > 0").checkpoint(), "value")
    place = F.xxhash64("id")
    own = F.when(F.col("near"), F.col("far_blocks") + F.pmod(place, "near_blocks")).otherwise(F.pmod(place, "far_blocks"))
    every = F.col("far_blocks") + F.col("near_blocks")
    others = F.sequence(F.lit(0), F.when(F.col("near"), F.col("far_blocks")).otherwise(every) - 1)
    dealt = dealt.select("value", "id", own.cast("int").alias("own"), every.alias("every"), F.explode(others).alias("other"))
    cell = F.least("own", "other") * F.col("every") + F.greatest("own", "other")
    return dealt.select("value", cell.alias("cell"), "id")


class _Groups:
    """Sets that are known to hang together, by their places in a cell."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def top(self, x: int) -> int:
        while self.above[x] != x:
            self.above[x] = x = self.above[self.above[x]]
        return x

    def join(self, a: int, b: int) -> None:
        self.above[self.top(a)] = self.top(b)


def similar_in_cell(sizes: np.ndarray, kept: list[np.ndarray], percent: int) -> list[tuple[int, int, bool]]:
    """Pairs of places that may be similar enough, as ``(a, b, sure)``.

    ``kept`` holds each set's smallest numbers or all ``sizes`` of them.
    Pairs that join what hangs together by sure ones already are left out.
    """
    count, goal = len(kept), percent / 100
    lengths = np.array([len(k) for k in kept])
    whole = lengths == sizes
    last = np.array([np.iinfo(np.int64).max if w else k[-1] for w, k in zip(whole, kept, strict=True)])
    _, column = np.unique(np.concatenate(kept), return_inverse=True)
    row = np.repeat(np.arange(count), lengths)
    times = np.bincount(column)
    shared = times[column] > 1
    narrow = np.cumsum(times > 1) - 1
    holds = np.zeros((count, int((times > 1).sum())), dtype=np.float32)
    holds[row[shared], narrow[column[shared]]] = 1
    both = holds @ holds.T
    below = np.stack([np.searchsorted(k, last, side="right") for k in kept])
    union = np.minimum(below, lengths[:, None]) + np.minimum(below.T, lengths[None, :]) - both
    smaller, larger = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    exact = np.logical_and.outer(whole, whole)
    # Two similar sets have a union of at most the smaller one's size divided by the goal.
    unseen = np.clip(1 - union * goal / smaller, 0, 1)
    slack = np.where(exact, 0, DEVIATIONS * np.sqrt(goal * (1 - goal) / union * unseen))
    fits = np.where(exact, 100 * both >= percent * union, both >= (goal - slack) * union)
    a, b = np.nonzero(np.triu(fits & (100 * smaller >= percent * larger), 1))
    sure, groups, found = exact[a, b], _Groups(count), []
    for x, y in zip(a[sure].tolist(), b[sure].tolist(), strict=True):
        if groups.top(x) != groups.top(y):
            groups.join(x, y)
            found.append((x, y, True))
    unsure = zip(a[~sure].tolist(), b[~sure].tolist(), strict=True)
    return found + [(x, y, False) for x, y in unsure if groups.top(x) != groups.top(y)]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, one batch for each cell."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rest = pa.concat_batches([rest, batch]) if rest is not None else batch
        keys = np.stack([rest.column(n).to_numpy() for n in ("value", "cell")])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield rest.slice(start, end - start)
        rest = rest.slice(starts[-1])
    if rest is not None:
        yield rest


PAIR_SCHEMA = T.StructType(
    [T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("sure", T.BooleanType())]
)


def _compare_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    a, b, sure = [], [], []
    for cell in _cells(batches):
        if cell.num_rows > 1:
            ids, sizes = cell.column("id").to_pylist(), cell.column("n").to_numpy()
            numbers = cell.column("numbers")
            ends = numbers.offsets.to_numpy()
            flat = numbers.values.to_numpy()
            kept = [flat[s:e] for s, e in zip(ends, ends[1:])]
            for x, y, certain in similar_in_cell(sizes, kept, percent):
                a.append(min(ids[x], ids[y]))
                b.append(max(ids[x], ids[y]))
                sure.append(certain)
        if len(a) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sure)], names=["a", "b", "sure"])
            a, b, sure = [], [], []
    kinds = (pa.int64(), pa.int64(), pa.bool_())
    yield pa.RecordBatch.from_arrays([pa.array(x, type=k) for x, k in zip((a, b, sure), kinds, strict=True)], names=["a", "b", "sure"])


def _compare_with_leaders(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each set is similar to its list's leader, which is in every cell."""
    for cell in _cells(batches):
        numbers = cell.column("numbers")
        ends, flat = numbers.offsets.to_numpy(), numbers.values.to_numpy()
        at = int(np.argmax(cell.column("id").to_numpy() == cell.column("leader").to_numpy()))
        leader = flat[ends[at] : ends[at + 1]]
        near = []
        for start, end in zip(ends, ends[1:]):
            both = len(np.intersect1d(leader, flat[start:end], assume_unique=True))
            near.append(100 * both >= percent * (len(leader) + int(end - start) - both))
        kept = [cell.column(n) for n in ("value", "id", "leader")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(near, type=pa.bool_())], names=["value", "id", "leader", "near"])


def compare_long_lists(keys: DataFrame, full: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b, sure`` to the leaders of long lists, and the cells ``value, cell, id`` still to be compared.

    ``keys`` is what :func:`list_keys` gives for common numbers; ``full`` has
    ``id, numbers`` with the whole sets.
    """
    led = beside_leaders(merged_lists(keys).checkpoint()).join(full.select("id", "numbers"), "id")
    cells = led.repartition("value", "cell").sortWithinPartitions("value", "cell")
    schema = "value long, id long, leader long, near boolean"
    compared = cells.mapInArrow(partial(_compare_with_leaders, percent=percent), schema).checkpoint()
    ends = F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")
    links = compared.where("near AND id != leader").select(*ends, F.lit(True).alias("sure"))
    # Where rows share an id, all of them have to be near.
    listed = compared.groupBy("value", "id").agg(F.min("near").alias("near")).checkpoint()
    return links, into_blocks(listed)


def _similar_texts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    last = (None, None)
    for batch in batches:
        keep = []
        for a, one, other in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True):
            if last[0] != a:
                last = (a, shingle_set(one.as_py(), words))
            second = shingle_set(other.as_py(), words)
            both = len(np.intersect1d(last[1], second, assume_unique=True))
            keep.append(100 * both >= percent * (len(last[1]) + len(second) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))


def similar_pairs(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets; those that follow from others may be missing.

    ``classes`` has ``id, n_shingles, sketch``, one row for each distinct set,
    and ``texts`` has ``id, text``.
    """
    keys = list_keys(classes).checkpoint()
    sketches = classes.select("id", F.col("n_shingles").alias("n"), F.col("sketch").alias("numbers"))
    full = texts.join(keys.where("common").select("id").distinct(), "id", "left_semi")
    full = annotate(full, "text", ("id",), [SET_FIELD], partial(_set_maker, words))
    full = full.select("id", F.size("full").cast("long").alias("n"), F.col("full").alias("numbers")).checkpoint()
    led, blocks = compare_long_lists(keys.where("common"), full, percent)
    columns = ["value", "cell", "id", "n", "numbers"]
    listed = distinct_lists(keys.where("NOT common")).join(sketches, "id").select(columns)
    listed = listed.unionByName(blocks.join(full, "id").select(columns))
    cells = listed.repartition("value", "cell").sortWithinPartitions("value", "cell")
    pairs = cells.mapInArrow(partial(_compare_cells, percent=percent), PAIR_SCHEMA).checkpoint()
    unsure = pairs.where("NOT sure").select("a", "b").distinct()
    one, other = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    checked = unsure.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    confirmed = checked.mapInArrow(partial(_similar_texts, words=words, percent=percent), "a long, b long")
    return pairs.where("sure").unionByName(led).select("a", "b").unionByName(confirmed)


def group_by_shingles(
    docs: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Each document's number of distinct shingles and its group: ``<id>, n_shingles, component_id``.

    Two documents are linked if their sets share ``percent`` or more of their
    union; ``component_id`` is the smallest id reachable over links.  Ids are
    whole numbers.  Documents without words are linked with nothing.
    Repeated rows each give a row of the same group; rows that share an id but
    not a text may fall into one group.  A row without an id is returned
    without a group and links nothing.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = annotate(docs, "text", ("id",), SKETCH_FIELDS, partial(_sketcher, words)).checkpoint()
    first = F.min(F.struct("id", "n_shingles", "sketch")).alias("first")
    classes = sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(first)
    classes = classes.select("digest", "first.*").checkpoint()
    links = similar_pairs(classes, docs.where("id IS NOT NULL"), words, percent)
    roots = connected_components(links).withColumnsRenamed({"node": "class"})
    groups = classes.select("digest", F.col("id").alias("class")).join(roots, "class", "left")
    groups = groups.select("digest", F.coalesce("root", "class").alias("component_id")).checkpoint()
    grouped = sketched.select("id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return grouped.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
