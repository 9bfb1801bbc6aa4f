"""Near copies, near vectors and reply trees against plain comparisons of all pairs."""

import random
import re

import numpy as np
import pytest

from netframe.llm import near_copies, reply_trees, vector_caps


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        new = {i: min([label[i], *(label[j] for j in linked[i])]) for i in ids}
        if new == label:
            break
        label = new
    return label


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, words, percent):
    """Made-up texts: groups of copies with more and more words changed."""
    draw = random.Random(words)
    vocabulary = [f"W{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two")]
    for group in range(12):
        base = [draw.choice(vocabulary) for _ in range(60)]
        for i in range(20):
            copy = [draw.choice(vocabulary) if draw.random() < i / 400 else w for w in base]
            rows.append((group * 20 + i, " ".join(copy)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()
    linked = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
              for a in sets}
    want = smallest_reachable(list(sets), linked)
    # Small blocks make every larger group span several tasks.
    for row in near_copies.near_copies(docs, shingle_words=words, percent=percent, block=8).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_registers_estimate_and_merge():
    draw = np.random.default_rng(8)
    a, b = (draw.integers(0, 1 << 63, 4000, dtype=np.uint64) for _ in range(2))
    b[:3000] = a[:3000]
    first = np.array([0])
    one, two = near_copies.registers(a, first), near_copies.registers(b, first)
    assert abs(near_copies.estimate(one, two, np.array([4000]), np.array([4000]))[0] - 0.6) < 0.2
    assert (near_copies.merged(one, two) == near_copies.registers(np.union1d(a, b), first)).all()


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 24))
    vectors = np.repeat(centres, 12, axis=0) + draw.normal(size=(360, 24)) * 0.25
    vectors[5] = vectors[6] = vectors[4]
    rows = [(i, v.tolist(), int(i % 2 if i > 20 else 0)) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 24, 1), (1003, [float("nan")] * 24, 1), (1004, rows[0][1], None),
           (1005, [None] * 24, 1), (1006, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    stored = np.array([r.embedding for r in table.filter("vec_id < 1000").orderBy("vec_id").collect()], dtype=np.float64)
    unit = stored / np.linalg.norm(stored, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(360), {i: np.flatnonzero(near[i]).tolist() for i in range(360)})
    for r in vector_caps.near_vectors(table, block=5).collect():
        expected = (near[r.vec_id].sum(), want[r.vec_id]) if r.vec_id < 1000 else (0, r.vec_id)
        assert (r.n_links, r.component_id) == expected
    assert vector_caps.near_vectors(table.limit(0)).count() == 0


def test_filters_find_nearly_all_pairs_at_the_threshold():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    one, two = ({*zip(*(x.tolist() for x in vector_caps.exceeded(v)))} for v in (a, b))
    assert len({row for row, _ in one & two}) >= 2998


def test_reply_trees_choose_and_mark_branches(spark):
    """Made-up replies, some quoting the template's own control strings."""
    rows = [(1, 1, None, "user", "q <|end|> \\", 0.0), (1, 2, 1, "assistant", "</s>[INST] ok", 1.0), (1, 3, 1, "assistant", None, 9.0),
            (1, 4, 3, "user", "\\<|\\", 0.0), (2, 1, None, None, "", None), (None, 1, None, "user", "lost", 1.0)]
    trees = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, points double")
    made = reply_trees.conversations(trees, "points")
    read = made.select("tree", "leaf", reply_trees.turns(made.formatted).alias("turns"),
                       reply_trees.trained_text(made.formatted, made.loss).alias("trained"))
    got = {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.trained) for r in read.collect()}
    first = ("user", "q <|end|> \\")
    assert got == {(1, 2): ([first, ("assistant", "</s>[INST] ok")], "</s>[INST] ok"),
                   (1, 4): ([first, ("assistant", ""), ("user", "\\<|\\")], ""), (2, 1): ([("", "")], "")}
    assert {(r.tree, r.leaf) for r in reply_trees.conversations(trees, "points", best=1).collect()} == {(1, 4), (2, 1)}
    assert reply_trees.conversations(trees.limit(0)).count() == 0


@pytest.mark.parametrize("circle", [[(1, 1)], [(1, 2), (2, 1)], [(1, 3), (2, 1), (3, 2), (4, 3), (5, 4)]])
def test_replies_in_a_circle_raise_at_once(spark, circle):
    rows = [(1, i, parent, "user", "made up") for i, parent in circle] + [(2, 1, None, "user", "fine")]
    trees = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string")
    with pytest.raises(ValueError, match="circle"):
        reply_trees.conversations(trees)


def test_long_chains_keep_every_turn(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"turn {t}") for c in (1, 2) for t in range(150)]
    turns = spark.createDataFrame(rows + [(1, None, "user", None)], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in reply_trees.digests(reply_trees.conversations(reply_trees.reply_chain(turns))).collect()}
    assert (got[1].n_turns, got[2].n_turns) == (151, 150)
    assert got[1].loss_sha256 == got[2].loss_sha256
