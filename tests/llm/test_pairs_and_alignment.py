"""Shingle groups, hard negatives and token alignment against brute force on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dugout.llm import alignment, hard_negatives, shingle_sets
from dugout.llm.bpe import byte_symbols


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def grouped(rows, words, percent):
    """Number of shingles and smallest reachable id of each document, by comparing all pairs."""
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}
    similar = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    links = [(i, j) for i in sets for j in sets if i < j and similar(sets[i], sets[j])]
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def made_up_copies(seed, lengths, groups=12, copies=12):
    """Texts with edited copies, a line that most share, and odd rows."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    line = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(draw.choice(lengths))]
        for _ in range(copies):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.04, 0.08]) else w for w in base]
            texts.append(" ".join(copy) + (f"\n{line}" if draw.random() < 0.7 else ""))
    texts += [None, "", " \t", "one", "ONE", "one two", "Ä b c d", "ä b c d", texts[0].upper(), texts[0]]
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("lengths", [[12, 40], [90, 400]])
@pytest.mark.parametrize("block", [8, 512])
def test_shingle_groups_equal_all_pairs(spark, monkeypatch, lengths, block):
    monkeypatch.setattr(shingle_sets, "BLOCK", block)
    rows = made_up_copies(block + lengths[0], lengths)
    found = shingle_sets.group_by_shingles(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == grouped(rows, 4, 80)


def test_shingle_groups_of_repeated_rows_and_rows_without_an_id(spark):
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (9, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    found = sorted(map(tuple, shingle_sets.group_by_shingles(docs).collect()), key=str)
    assert found == [(3, 1, 3), (4, 1, 3), (4, 1, 3), (9, 0, 9), (None, 1, None)]
    assert shingle_sets.group_by_shingles(docs.limit(0)).count() == 0


def test_lists_with_the_same_members_are_compared_once(spark):
    lists = {1: [5, 7], 2: [7, 5], 3: [5, 7, 9], 4: [9], 5: [5, 9], -6: [7, 5]}
    keys = spark.createDataFrame([(i, v) for v, ids in lists.items() for i in ids], "id long, value long")
    found = shingle_sets.distinct_lists(keys).collect()
    assert sorted((r.value, r.id) for r in found) == [(-6, 5), (-6, 7), (3, 5), (3, 7), (3, 9), (5, 5), (5, 9)]


def test_long_lists_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK", 8)
    # Each of 80 sets lacks one of 100 numbers and has one of its own; two others have little of them.
    sets = {i: sorted({*range(100)} - {i} | {1000 + i}) for i in range(80)} | {i: [*range(10), i] for i in (200, 201)}
    full = spark.createDataFrame(list(sets.items()), "id long, numbers array<long>")
    keys = [(i, v, 80, True, len(s) - 1) for i, s in sets.items() for v in s if v < 12]
    keys = spark.createDataFrame(keys, "id long, value long, members long, common boolean, n_common int")
    links, cells = (x.collect() for x in shingle_sets.compare_long_lists(keys, full, 80))
    assert len(links) == 79 and {i for r in links for i in (r.a, r.b)} == {*range(80)}
    # The two others meet each of the 80 once, and each other.
    met = {}
    for r in cells:
        met.setdefault((r.value, r.cell), set()).add(r.id)
    assert all(any({i, j} <= m for m in met.values()) for i in (200, 201) for j in sets)
    assert len(cells) < 2 * len(sets) + 20


def mined(rows, anchors, positives, negatives, percent):
    """Every negative of every window, by sorting all rows for each anchor."""
    found = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, own) for i, own, v in rows if i != a)
        for top, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 100 * s[0] <= percent * top and s[0] >= top]
            found += [(a, p, n, i, -top, -s) for n, (s, i, _) in enumerate(inside[:negatives], start=1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 10**8])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROW_TILE", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 10)
    draw = random.Random(size)
    rows = [(i, draw.choice([1, 1, 2, 3]), [float(draw.randint(-4, 9) * size) for _ in range(3)]) for i in range(300)]
    anchors = {i for i, _, _ in rows if i % 7 == 0}
    odd = [(900, None, [1.0] * 3), (901, 1, None), (902, 1, [1.0, None, 1.0]), (903, 2, [float("nan")] * 3), (None, 1, [9.0] * 3), rows[7]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, vector array<double>, id int")
    got = hard_negatives.mine_hard_negatives(table, table.vec_id % 7 == 0, positives=4, negatives=3)
    assert sorted(map(tuple, got.collect())) == mined(rows, anchors, 4, 3, 80)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.vec_id == 0).count() == 0


def aligned(texts):
    """What the two libraries' whole-text encodings give, with links found by comparing all ends."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols, rows, counts = byte_symbols(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt_a = [bytes(symbols[s] for s in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        spelt_b = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        ends_a, ends_b = ends(spelt_a), ends(spelt_b)
        groups = defaultdict(lambda: ([], []))
        both = sorted(set(ends_a) & set(ends_b))
        for side, ids, own in ((0, a, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, own, strict=True):
                groups[min(c for c in both if c >= end)][side].append(i)
        links = [(i, j) for i, x in zip(a, ends_a, strict=True) for j, y in zip(b, ends_b, strict=True) if x == y]
        counts.update(links)
        rows.append((a, b, [groups[c] for c in both], links))
    best = {j: max(c for (_, k), c in counts.items() if k == j) for _, j in counts}
    spell = lambda groups: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    return [
        (len(a), len(b), len(g), hashlib.sha256(spell(g).encode()).hexdigest() if a else "",
         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for a, b, g, links in rows
    ]


def test_alignment_equals_a_comparison_of_all_ends(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_ROWS", 3)
    draw = random.Random(5)
    letters = "abc de fgh äß中文\U0001f600 \n\t.,'<s>12   \u0301\u200b\xa0\x1c"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(200)]
    texts += [None, "", " ", "the cat sat on the mat", "<|endoftext|> a </s>", "▁x", "é", "ﬁ ligature", "the cat sat on the mat"]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    found = alignment.with_link_counts(alignment.align_texts(docs, *files)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == aligned(texts)
    assert alignment.with_link_counts(alignment.align_texts(docs.limit(0), *files)).count() == 0
