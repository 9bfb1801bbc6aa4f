"""Periodic stretches of words against a direct search over all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netframe.llm import queries, word_runs
from netframe.llm import text_arrays as arrays


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def found_runs(texts):
    flat = np.array([x for t in texts for x in t], dtype=np.uint64)
    result = [[] for _ in texts]
    for text, *run in zip(*word_runs.runs(arrays.mix(flat + np.uint64(9)), np.array([len(t) for t in texts], dtype=np.int64))):
        result[text].append(tuple(int(x) for x in run))
    return result


@st.composite
def texts(draw):
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([1, 2, 40]))), max_size=20))
    words = words * draw(st.integers(1, 12))
    for _ in range(draw(st.integers(0, 2))):
        block = draw(st.lists(st.integers(0, 50), min_size=1, max_size=60))
        words += (block * 7)[:draw(st.integers(2, 6)) * len(block) + draw(st.integers(0, len(block)))]
    return words


@settings(max_examples=150, deadline=None)
@given(st.lists(texts(), max_size=4))
def test_runs_equal_a_direct_search(some):
    assert found_runs(some) == [plain_runs(t) for t in some]


def test_equal_hashes_of_different_stretches_are_not_trusted():
    # Sums of powers modulo 2**64 agree for long parts of this sequence, which never repeats three times.
    thue_morse = [bin(i).count("1") % 2 for i in range(1 << 13)]
    assert found_runs([thue_morse]) == [[]]


def test_texts_without_repeats(spark):
    block = [f"wörd{i}" for i in range(10)]
    rows = [(1, "lead  in\n" + " ".join(block * 4) + "\tend"), (2, None), (3, ""), (4, " \n "), (5, "one two"),
            (6, "a " * 23), (7, "a " * 24), (7, "a " * 24), (8, "x" * 70_000 + " b c" * 5000)]
    docs = spark.createDataFrame(rows, "id long, text string")
    got = docs.select("id", word_runs.word_runs(docs["text"]).alias("r")).select("id", "r.*").collect()
    assert [(r["id"], [tuple(x) for x in r["runs"]]) for r in got] == [
        (1, [(2, 40, 10)]), (2, []), (3, []), (4, []), (5, []), (6, []), (7, [(0, 24, 1)]), (7, [(0, 24, 1)]),
        (8, [(1, 10_000, 2)])]
    assert [r["collapsed"] for r in got] == ["lead in " + " ".join(block) + " end", "", "", "", "one two",
                                             " ".join("a" * 23), "a", "a", "x" * 70_000 + " b c"]


def test_report_names_the_stretch_with_most_repeats(spark):
    long, often = [f"l{i}" for i in range(20)], [f"o{i}" for i in range(8)]
    docs = spark.createDataFrame([(1, " ".join(long * 3 + often * 4 + ["x"] + often * 4)), (2, None)],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.repeated_stretches(docs).collect()}
    assert (rows[1]["n_runs"], rows[1]["start"], rows[1]["length"], rows[1]["period"], rows[1]["exponent_milli"]) == (
        3, 60, 32, 8, 4000)
    assert rows[2]["n_runs"] == 0 and rows[2]["start"] is None and rows[2]["exponent_milli"] is None
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == empty
    assert queries.repeated_stretches(docs.limit(0)).count() == 0


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        word_runs.runs(np.zeros(3, np.uint64), np.array([3]), least=12)
