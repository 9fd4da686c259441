"""The columns that the jobs add to what their operators give, on tables made up for the test."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dugout.llm import jobs

# The credentials are invented.
TEXTS = [
    "The ships lay in the harbour until the storm was over.",
    "Die Schiffe lagen im Hafen, bis der Sturm vorbei war.",
    "password = 'made-up-1' and AKIA" + "B2" * 10,
    "token: abcdef0123456789abcdef0123456789",
    "", None, "1 2 3", "word " * 1100,
    "The ships lay in the harbour until the storm was over.",
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def folder(spark, scratch):
    rows = [(i, t, "de" if i == 1 else "en") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def by_id(found):
    return {r.doc_id: r for r in found.collect()}


def ids_of(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_digests_of_ids_and_decoded_text(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))
    found = by_id(jobs.encode_documents(spark, folder))
    for doc, text in enumerate(TEXTS):
        ids = ids_of(jobs.WORD_VOCABULARY, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(found[doc])[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded.encode()))


def test_checksums_of_packed_pieces(spark, folder):
    for piece in jobs.pack_documents(spark, folder).collect():
        ids = [*ids_of(jobs.WORD_VOCABULARY, TEXTS[piece.doc_id]), jobs.END_OF_DOCUMENT]
        part = np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(part), len(ids))


def test_token_limit(spark, folder):
    found = by_id(jobs.count_document_tokens(spark, folder))
    for doc, text in enumerate(TEXTS):
        count = len(ids_of(jobs.BYTE_VOCABULARY, text))
        assert tuple(found[doc])[1:] == (len((text or "").encode()), count, count > 1024)
    assert found[7].over_limit


def test_held_out_documents_and_languages(spark, folder):
    found = by_id(jobs.predict_language(spark, folder))
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_vectors_are_rounded_down(spark, scratch):
    vectors = {i: [math.sin(i), math.cos(3 * i)] for i in range(60)}
    rows = [(i, v, i % 3) for i, v in vectors.items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in jobs.nearest_vectors(spark, scratch).collect()}
    for query in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        assert [found[query, n + 1] for n in range(20)] == [(i, -s) for s, i in scores[:20]]
    assert len(found) == 60
