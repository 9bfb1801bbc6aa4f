"""Stages of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline
from netframe.llm import best_fit, queries
from netframe.llm.word_tokens import word_tokenizer

SCHEMA = "doc_id long, text string, lang string"


def test_packed_sequences_hold_the_tokens(spark):
    docs = spark.createDataFrame([(1, "one short text", "en"), (2, "and another", "en")], SCHEMA)
    packed = corpus_pipeline.packed(spark, docs, "")
    tokenizer = word_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
    texts = docs.select("text").toArrow()["text"].combine_chunks()
    want = sorted(int(i) for ids in tokenizer.ids(texts) for i in [*ids, 1])
    assert sorted(i for r in best_fit.sequences(packed).collect() for i in r.ids) == want


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = ("the first of three texts here", "a second text on another matter", "something else that stands alone")
    rows = [(5, one), (5, one), (2, two), (7, two), (7, three), (None, two), (1, one)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, one), (2, two), (7, three)]


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_when_no_language_is_labelled(spark, label):
    rows = [(1, "some words", label), (2, "漢字", label), (3, "12 _ 3!", label), (4, "", label), (5, None, label)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_language_is_named_where_the_label_is_missing(spark):
    """Made-up texts in two languages."""
    english, german = "the cat and the dog sat there with the others", "der Hund und die Katze sind nicht mehr hier"
    rows = [(1, english, "en"), (2, german, "de"), (3, "there with the dog and others", None), (4, "und die Katze nicht hier", None),
            (5, "\u00bd \u00b2", "en"), (6, german, "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de", 6: "en"}


def test_language_parses_each_text_once(spark, capsys):
    """Made-up texts in two languages."""
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")]
    corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_all_stages(spark, tmp_path):
    """Made-up documents: one pair of near copies, junk, an address and a text without letters."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "ter", "son") for b in ("na", "rik", "gel", "do", "fen", "sta")]

    def page():
        return " ".join(draw.choice(words) for _ in range(60)) + "."

    good, junk = [page() for _ in range(30)], [" ".join("$#%&*|<>"[(i + j) % 8] * 5 + "x" for j in range(60)) for i in range(30)]
    texts = [*good, *junk, good[0] + " more", page() + " write to jo.doe@example.org", "12 34"]
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(30), 61}
    clean = corpus_pipeline.without_personal_data(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "")
    row = clean.filter("doc_id = 61").first()
    assert "jo.doe" not in row.text and "[email]" in row.text and row.n_chars == len(row.text)
