"""Encode whole texts to token ids and decode them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dugout.llm.annotate import annotate, resident
from dugout.llm.bpe import TextEncoder


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``ids`` and ``decoded`` of each whole text.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text
    that they stand for: the tokens' own spelling with a space between each
    two.  ``tokenizer`` is the path of a lower-case vocabulary file that every
    worker can read.  A null or empty text gives no ids and an empty decoded
    text; repeated rows are encoded each for itself.
    """

    def make():
        encoder = resident(TextEncoder, tokenizer)

        def code(texts: list) -> dict[str, list]:
            ids = [encoder.encode(t) for t in texts]
            return {"ids": ids, "decoded": [encoder.decode(i) for i in ids]}

        return code

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return annotate(docs, text_col, keep, fields, make)
