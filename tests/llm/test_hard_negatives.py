"""Hard negatives against a search over all rows."""

import numpy as np

from netframe.llm import hard_negatives as mining


def plain(rows, anchors, positives=5, negatives=10):
    rows = [r for r in dict.fromkeys(rows) if r[0] is not None and r[1] is not None and r[2]
            and all(x is not None and np.isfinite(x) for x in r[2])]
    scaled = [np.floor(256 * np.float32(r[2]).astype(float)).astype(int) for r in rows]
    result = []
    for a, (key, label, vector) in enumerate(rows):
        if key not in anchors:
            continue
        others = sorted((-int(scaled[a] @ scaled[i]), r[0], r[1]) for i, r in enumerate(rows)
                        if r[0] != key and len(r[2]) == len(vector))
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            hard = [o for o in others if o[2] != label and -30 * score <= -100 * o[0] <= -90 * score][:negatives]
            result += [(key, positive, n + 1, o[1], -score, -o[0]) for n, o in enumerate(hard)]
    return sorted(result)


def test_equals_a_search_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "BATCH", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 5))
    rows = [(i, int(random.integers(4)), tuple(float(x) for x in np.float32(centres[i % 6] + random.normal(size=5) / 3)))
            for i in range(700)]
    same = tuple(float(x) for x in np.float32(centres[0]))
    rows += [(1000 + i, i % 2, same) for i in range(40)]  # ties
    rows += [rows[0], rows[9], (2000, 1, (0.0,) * 5), (2001, 2, (1.0, 2.0)), (2010, 1, (1.0, 2.0)), (2020, 1, (0.5, 0.0)),
             (2030, None, same), (2040, 1, None), (2050, 1, ()), (2060, 1, (float("nan"),) * 5), (2070, 1, (None, 1.0)),
             (None, 1, same), (2080, 1, (float("inf"), 1.0))]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], "id long, kind int, v array<float>, score int, stripe string")
    found = mining.hard_negatives(table, table["id"] % 10 == 0, "id", "kind", "v")
    assert sorted(map(tuple, found.collect())) == plain(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label string, embedding array<float>")
    found = mining.hard_negatives(table, table["vec_id"] == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert found.count() == 0


def test_neighbours_on_the_curve_differ_in_one_step():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    keys = mining.hilbert_keys(grid, 2)
    order = sorted(range(len(keys)), key=lambda i: keys[i])
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    random = np.random.default_rng(1)
    vectors, rows = random.normal(size=(20, 6)), random.normal(size=(50, 6))
    least, most = mining._bounds(vectors, rows.min(axis=0), rows.max(axis=0))
    scores = vectors @ rows.T
    assert (least <= scores.min(axis=1) + 1e-9).all() and (most >= scores.max(axis=1) - 1e-9).all()
