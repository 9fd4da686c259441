"""The corpus pipeline on a small hand-made corpus."""

import gc
import random
import weakref

from pyspark.sql import functions as F

import corpus_pipeline
from dugout.llm.annotate import resident


def sentence(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "to", "mi", "ru", "ne"], k=4)) for _ in range(words))


def test_each_stage_takes_effect(spark, scratch):
    shared, unique = sentence(0, 60), [sentence(i, 200) for i in range(1, 9)]
    texts = [*unique, unique[0], unique[1] + " end", "123 !!", None, f"{shared}\n{sentence(20, 90)}", f"{sentence(21, 90)}\n{shared}"]
    texts.append(sentence(22, 50) + " password = 'made-up-for-this-test'")
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()} if name != "packing" else docs
    assert set(kept["language"]) == set(range(15)) - {10, 11}
    assert set(kept["near_duplicates"]) == set(range(15)) - {8, 9, 10, 11}
    assert set(kept["repeated_lines"]) == set(kept["near_duplicates"])
    assert kept["repeated_lines"][12].text == texts[12] and shared not in kept["repeated_lines"][13].text
    assert "made-up" not in kept["secrets"][14].text and kept["secrets"][0].text == texts[0]
    assert kept["secrets"][14].n_chars == len(kept["secrets"][14].text)
    whole = kept["packing"].groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert len(whole) == 11 and all(r.n == r["all"] for r in whole)


def test_a_corpus_without_labels_is_kept(spark, scratch):
    texts = ["plain words", "été", "字", "12 !?", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_repeated_rows_and_rows_without_an_id(spark, scratch):
    one, other = sentence(1, 80), sentence(2, 80)
    rows = [(1, one), (1, one), (2, one), (3, other), (None, other), (None, sentence(3, 80)), (4, sentence(4, 80)), (4, sentence(5, 80))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_texts_are_cut_once_though_filtered_afterwards(spark, capsys):
    docs = spark.createDataFrame([(1, "one two", "xx", "s", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.remove_repeated_lines(spark, docs, "").explain("simple")
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


class Model:
    def __init__(self, name):
        self.name, self.itself = name, self


def test_a_replaced_model_leaves_memory_at_once():
    gc.disable()
    try:
        first = weakref.ref(resident(Model, "first"))
        assert resident(Model, "first") is first()
        resident(Model, "second")
        assert first() is None
    finally:
        gc.enable()
