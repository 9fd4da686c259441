"""Encoding, decoding, counting and packing against the tokenizers library."""

import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dugout.llm import bpe
from dugout.llm.bpe import LibraryTextEncoder, MergeAutomaton, TextEncoder
from dugout.llm.coding import encode_texts
from dugout.llm.packing import HarmonicPacker, Piece, pack_sequences
from dugout.llm.token_counts import CountTransducer, count_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up to reach every branch of the split rules.
ODD = [
    None, "", " ", "\n\n  a", "It's WE'LL don't 've", "ΑΣ ΟΔΟΣ", "İstanbul ẞ", "é é", "12 345 ½²",
    "a\x1cb \x85 c d", "<|endoftext|>x <|startoftext|>", "<|endof", "字かな 한글", "😀😀!!??", "a" * 300, "tab\t\tend \n",
]


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def noise(seed, alphabet="abtheingrs éßÄ'\n\t  .,!?129́Σ\x1c字<|>", size=40):
    pick = random.Random(seed)
    return "".join(pick.choice(alphabet) for _ in range(pick.randrange(1, size)))


def merge_one_by_one(word, merges):
    """Apply each merge to the whole word, from the left, in order."""
    pieces = list(word)
    for left, right in merges:
        at = 0
        while at < len(pieces) - 1:
            if (pieces[at], pieces[at + 1]) == (left, right):
                pieces[at : at + 2] = [left + right]
            at += 1
    return pieces


@pytest.mark.parametrize("states", [3, 100_000])
def test_automaton_equals_merging_step_by_step(monkeypatch, states):
    monkeypatch.setattr(bpe, "REMEMBERED_STATES", states)
    for seed in range(150):
        pick = random.Random(seed)
        tokens, merges = list("abc"), []
        for _ in range(12):
            pair = pick.choice(tokens), pick.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(40):
            word = "".join(pick.choices("abc", weights=[4, 2, 1], k=pick.randrange(30)))
            want = merge_one_by_one(word, merges)
            assert [tokens[i] for i in automaton.encode(word.encode())] == want, (word, merges)
            assert automaton.count(word.encode()) == len(want)


def test_encoder_equals_the_library():
    ours, theirs = TextEncoder(WORDS), Tokenizer.from_file(WORDS)
    for text in [*ODD, *map(noise, range(2000))]:
        want = theirs.encode(text or "", add_special_tokens=False).ids
        assert ids_of(ours.encode(text)) == want, text
        assert ours.decode(ours.encode(text)) == theirs.decode(want, skip_special_tokens=False)


def test_encoder_for_packing_equals_the_library():
    ours, theirs = LibraryTextEncoder(WORDS), Tokenizer.from_file(WORDS)
    # The control characters are made up for the test.
    for text in [*ODD, "a\x01\x7f\u0000b", *map(noise, range(2000))]:
        assert ids_of(ours.encode(text)) == theirs.encode(text or "", add_special_tokens=False).ids, text


def test_packing_encodes_long_new_words_in_as_few_calls_as_short_ones():
    encoder, pick, calls = LibraryTextEncoder(WORDS), random.Random(5), Counter()
    for size in (8, 64):
        text = " ".join("".join(pick.choices("abcdefgh", k=size)) for _ in range(200))
        sys.setprofile(lambda frame, event, arg, size=size: calls.update([size] if "call" in event else []))
        try:
            encoder.encode(text)
        finally:
            sys.setprofile(None)
    assert calls[64] < 1.1 * calls[8]


@pytest.mark.parametrize("chunk", [3, 17, 1 << 16])
def test_counts_equal_the_library_at_any_chunk_length(chunk):
    ours, theirs = CountTransducer(BYTES), Tokenizer.from_file(BYTES)
    for text in [*(t for t in ODD if chunk > 17 or "<|" not in (t or "")), *map(noise, range(2000))]:
        assert ours.count(text, chunk) == len(theirs.encode(text or "", add_special_tokens=False).ids), text


def test_operators_on_a_table_with_odd_rows(spark):
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*ODD, ODD[4]])], "doc_id long, text string, ids int")
    counted = {r.doc_id: r for r in count_tokens(rows, BYTES).collect()}
    coded = {r.doc_id: r for r in encode_texts(rows, WORDS, keep=("doc_id", "ids")).collect()}
    assert len(counted) == len(coded) == len(ODD) + 1
    assert counted[0].n_bytes == counted[0].n_tokens == 0 and coded[0].decoded == ""
    assert coded[4].ids == coded[len(ODD)].ids
    assert count_tokens(rows.limit(0), BYTES).count() == 0


def packed_documents(pieces, texts):
    """Check every rule of a packing; returns the sequences' lengths."""
    theirs = Tokenizer.from_file(WORDS)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc, text in texts.items():
        got = sorted(by_doc[doc], key=lambda p: p.start)
        want = [*theirs.encode(text or "", add_special_tokens=False).ids, 2]
        assert [i for p in got for i in ids_of(p.ids)] == want
        assert [p.start for p in got] == np.cumsum([0, *(p.length for p in got[:-1])]).tolist()
        assert {p.doc_tokens for p in got} == {len(want)}
    for members in by_sequence.values():
        members.sort(key=lambda p: p.offset)
        assert [p.offset for p in members] == np.cumsum([0, *(p.length for p in members[:-1])]).tolist()
    return [sum(p.length for p in members) for members in by_sequence.values()]


def test_packing_keeps_every_id_once_and_fills_sequences(spark):
    texts = {i: " ".join(noise(i * 50 + j) for j in range(i % 23)) for i in range(300)} | {900 + i: t for i, t in enumerate(ODD)}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    lengths = packed_documents(pack_sequences(rows, WORDS, 2, capacity=256).collect(), texts)
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert pack_sequences(rows.limit(0), WORDS, 2).count() == 0


def test_most_documents_stay_whole():
    pick, packer, sequences = random.Random(3), HarmonicPacker(4096), []
    for doc in range(2000):
        size = int(pick.lognormvariate(6, 1)) + 1
        sequences += packer.add(Piece(doc, size, 0, bytes(4 * size)))
    sequences += packer.finish()
    pieces = [p for members in sequences for p in members]
    assert len(pieces) < 1.5 * 2000
    assert sum(p.length == p.doc_tokens for p in pieces) > 0.7 * 2000


def test_checksum_column_reads_the_same_bytes(spark):
    row = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    got = pack_sequences(row, WORDS, 2).withColumn("crc", F.crc32("ids")).collect()
    assert all(r.crc == zlib.crc32(r.ids) for r in got)
