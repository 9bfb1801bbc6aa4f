"""Generic operators on small hand-made inputs with known answers.

The inputs below are made up for the tests: a nine-vertex graph of two
triangles joined by one edge plus a pair and an isolated vertex; one short
daily series with a gap and a missing value; a column of dirty amounts.
"""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from netframe.operators import charts as ch
from netframe.operators import dashboard as db
from netframe.operators import graph as gr
from netframe.operators import tables as tb

BRIDGE_EDGES = [(1, 2, 1), (2, 3, 1), (3, 1, 5), (3, 4, 2), (4, 5, 1), (5, 6, 1), (6, 4, 4), (7, 8, 3)]


@pytest.fixture(scope="module")
def bridge(spark):
    e = spark.createDataFrame(BRIDGE_EDGES, "src bigint, dst bigint, weight bigint")
    v = spark.createDataFrame([(i,) for i in range(1, 10)], "id bigint")
    return e, v


def _by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_degrees_undirected(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e, directed=False, vertices=v)
    assert _by_id(gr.degrees(g), "degree") == [2, 2, 3, 3, 2, 2, 1, 1, 0]


def test_assortativity(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e, directed=False, vertices=v)
    row = gr.assortativity(g).first()
    assert row.n_edges == 8 and abs(row.assortativity - 3 / 7) < 1e-12


def test_components_and_strong_components(spark, bridge):
    e, v = bridge
    und = gr.from_edges(e, directed=False, vertices=v)
    assert _by_id(gr.components(und), "component") == [1, 1, 1, 1, 1, 1, 7, 7, 9]
    dirg = gr.from_edges(e, directed=True, vertices=v)
    assert _by_id(gr.strong_components(dirg), "component") == [1, 1, 1, 4, 4, 4, 7, 8, 9]


def test_reach_and_shortest_paths(spark, bridge):
    e, v = bridge
    und = gr.from_edges(e, directed=False, vertices=v)
    src = spark.createDataFrame([(1,)], "id bigint")
    hops = {r.id: r.hops for r in gr.reach(und, src).collect()}
    assert hops == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3}
    weighted = gr.from_edges(e, weight="weight", directed=False, vertices=v)
    dist = {r.id: r.distance for r in gr.shortest_paths(weighted, src).collect()}
    assert dist == {1: 0, 2: 1, 3: 2, 4: 4, 5: 5, 6: 6}


def test_pagerank_directed(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e, directed=True, vertices=v)
    want = [0.058787, 0.072774, 0.084663, 0.245280, 0.231293, 0.219404, 0.022805, 0.042189, 0.022805]
    got = _by_id(gr.pagerank(g, tol=1e-12), "rank")
    assert all(abs(a - b) < 2e-6 for a, b in zip(got, want))


def test_closeness_betweenness_triangles(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e.withColumn("weight", F.lit(1)), directed=False, vertices=v)
    clo = {r.id: r.closeness for r in gr.closeness(g, v).collect()}
    want = [Fraction(5, 16), Fraction(5, 16), Fraction(25, 56), Fraction(25, 56), Fraction(5, 16),
            Fraction(5, 16), Fraction(1, 8), Fraction(1, 8), Fraction(0)]
    assert all(abs(clo[i + 1] - float(w)) < 1e-12 for i, w in enumerate(want))
    btw = _by_id(gr.betweenness(g, v), "betweenness")
    # summed over ordered source-target pairs, which counts each pair twice
    assert btw == [0, 0, 12, 12, 0, 0, 0, 0, 0]
    c = gr.clustering(g).orderBy("id").collect()
    assert [r.triangles for r in c] == [1, 1, 1, 1, 1, 1, 0, 0, 0]
    assert abs(c[0].transitivity - 3 / 5) < 1e-12


def test_modularity(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e.withColumn("weight", F.lit(1)), directed=False, vertices=v)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (8, 7), (9, 9)],
                                   "id bigint, community bigint")
    total = sum(r.term for r in gr.modularity(g, labels).collect())
    assert abs(total - 61 / 128) < 1e-12


def test_core_numbers_and_forest(spark, bridge):
    e, v = bridge
    g = gr.from_edges(e, directed=False, vertices=v)
    assert _by_id(gr.core_numbers(g), "core") == [2, 2, 2, 2, 2, 2, 1, 1, 0]
    forest = gr.spanning_forest(g, maximum=False).collect()
    # eight edge endpoints in two connected parts
    assert len(forest) == 8 - 2


def test_tree_levels_with_cycle(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 99)],
                                  "id bigint, parent bigint")
    got = {r.id: (r.level, r.root_id, r.in_cycle) for r in gr.tree_levels(spark, nodes).collect()}
    assert got[3] == (2, 1, False) and got[7] == (0, 7, False)
    assert got[4] == (None, None, True) and got[6] == (None, None, True)


@pytest.fixture(scope="module")
def series(spark):
    rows = [("a", dt.datetime(2024, 1, d), v) for d, v in [(1, 1.0), (2, None), (4, 4.0), (5, 4.0), (6, 100.0)]]
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, value double")


def test_series_operators(spark, series):
    q = tb.exact_quantiles(series, ["key"], "value", [0.25, 0.5, 0.75]).first()
    assert (q.q_0, q.q_1, q.q_2) == (3.25, 4.0, 28.0)
    r = tb.rank(series, ["key"], "value", descending=False).orderBy("ts").collect()
    assert [x.rank_avg for x in r] == [1.0, None, 2.5, 2.5, 4.0]
    s = tb.shift(series, ["key"], ["ts"], "value").orderBy("ts").collect()
    assert [x.value_change for x in s] == [None, None, None, 0.0, 96.0]
    roll = tb.rolling(series, ["key"], "ts", "value", frame=(-1, 0), min_count=2).orderBy("ts").collect()
    assert [x.rolling_mean for x in roll] == [None, None, None, 4.0, 52.0]
    f = tb.fill_gaps(series, ["key"], "ts", "value").orderBy("ts").collect()
    assert [x.ffill for x in f] == [1.0, 1.0, 4.0, 4.0, 100.0]
    assert [x.linear for x in f] == [1.0, 2.0, 4.0, 4.0, 100.0]
    daily = tb.resample(series, ["key"], "ts", "day", {"v": F.count("value")}).orderBy("bucket").collect()
    assert [x.v or 0 for x in daily] == [1, 0, 0, 1, 1, 1]
    h = ch.histogram(spark, series, "value", 4, 0.0, 100.0).orderBy("bin").collect()
    assert [x.n for x in h] == [3, 0, 0, 1]


def test_dirty_coerce_and_clean(spark):
    rows = [(1, "1.5"), (2, "n/a"), (3, ""), (4, None), (5, "NaN")]
    df = spark.createDataFrame(rows, "id bigint, amount string")
    out = tb.clean_missing(tb.coerce(df, {"amount": "double"}), required=["amount"])
    assert [r.id for r in out.collect()] == [1]


def test_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint, weight bigint")
    g = gr.from_edges(empty)
    assert gr.components(g).count() == 0
    assert gr.summary(g).first().n_vertices == 0
    one = spark.createDataFrame([(1, 2, 1)], "src bigint, dst bigint, weight bigint")
    g1 = gr.from_edges(one)
    assert sorted(r.rank for r in gr.pagerank(g1).collect())[0] > 0
    assert tb.describe(spark.createDataFrame([(1.0,)], "x double"), "x").first().q1 == 1.0


def test_dashboard_operators(spark):
    rows = [(1, "card", "completed", 10.0), (2, "p2p", "failed", 20.0), (3, None, "completed", 30.0),
            (4, "card", "completed", None)]
    df = spark.createDataFrame(rows, "id bigint, ch string, st string, x double")
    f = db.apply_filters(df, {"ch": {"in": ["card"]}, "x": {"between": (5, 15)}, "st": None})
    assert [r.id for r in f.collect()] == [1]
    fc = {(r.facet, r.option): (r.n, r.selected) for r in
          db.facet_counts(df, {"ch": F.col("ch"), "st": F.col("st")}, {"ch": ["card"], "st": ["completed"]}).collect()}
    assert fc[("ch", "card")] == (2, True) and fc[("ch", None)] == (1, False)
    assert fc[("st", "completed")] == (2, True)
    p = db.page(df, [("id", True)], (3,), 2).collect()
    assert [(r.position, r.id) for r in p] == [(1, 2), (2, 1)]


def test_merge_asof(spark):
    left = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 12)), ("a", dt.datetime(2024, 1, 9)),
                                  ("b", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2023, 12, 1))],
                                 "k string, t timestamp_ntz")
    right = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 1.0), ("a", dt.datetime(2024, 1, 3), 2.0),
                                   ("a", dt.datetime(2024, 1, 3), 2.0)], "k string, q timestamp_ntz, v double")
    out = {(r.k, r.t): r.v for r in tb.merge_asof(left, right, ["k"], "t", "q", ["v"]).collect()}
    assert out[("a", dt.datetime(2024, 1, 1, 12))] == 1.0
    assert out[("a", dt.datetime(2024, 1, 9))] == 2.0
    assert out[("b", dt.datetime(2024, 1, 1))] is None and out[("a", dt.datetime(2023, 12, 1))] is None


def test_segmented_windows_equal_plain_windows(spark):
    import random
    from pyspark.sql import Window
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        key = rnd.choice([1, 1, 1, 2, 3])  # key 1 holds most rows
        day = rnd.randint(1, 9)
        ts = dt.datetime(2024, 1, day, rnd.randint(0, 23), rnd.randint(0, 59))
        rows.append((i, key, ts, None if rnd.random() < 0.1 else float(rnd.randint(1, 50))))
    df = spark.createDataFrame(rows, "id bigint, k bigint, ts timestamp_ntz, v double")
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = {r.id: (r.p_ts, r.p_v) for r in df.select(
        "id", F.lag("ts").over(w).alias("p_ts"), F.lag("v").over(w).alias("p_v")).collect()}
    seg = {r.id: (r.prev_ts, r.prev_v) for r in
           tb.shift_by_segment(df, ["k"], ["ts", "id"], ["ts", "v"], F.to_date("ts")).collect()}
    assert seg == plain
    trail = {r.id: r.trailing for r in tb.trailing_by_segment(df, ["k"], ["ts", "id"], "v", 3, F.to_date("ts")).collect()}
    want = {r.id: r.t for r in df.select("id", F.collect_list(F.coalesce("v", F.lit(-1.0))).over(
        w.rowsBetween(-3, -1)).alias("t")).collect()}
    assert {i: [-1.0 if x is None else x for x in t] for i, t in trail.items()} == want
    hour_us = 3_600_000_000
    us = F.unix_micros(F.col("ts").cast("timestamp"))
    ranged = {r.id: (r.n, r.s) for r in tb.range_window_by_segment(
        df, ["k"], us, 5 * hour_us, {"n": F.count("v"), "s": F.sum("v")}, 2 * hour_us).collect()}
    rw = Window.partitionBy("k").orderBy(us).rangeBetween(-5 * hour_us + 1, 0)
    direct = {r.id: (r.n, r.s) for r in df.select("id", F.count("v").over(rw).alias("n"),
                                                   F.sum("v").over(rw).alias("s")).collect()}
    assert ranged == direct


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np
    rnd = random.Random(9)
    rows = []
    for _ in range(2000):
        key = rnd.choice(["a", "a", "a", "b", None])
        x = rnd.choice([0.0, -rnd.expovariate(0.01), rnd.lognormvariate(3, 2), float(rnd.randint(1, 5)), None])
        rows.append((key, x))
    df = spark.createDataFrame(rows, "k string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {r.k: [r[f"q_{i}"] for i in range(len(probs))] for r in tb.exact_quantiles(df, ["k"], "x", probs).collect()}
    for key in ("a", "b", None):
        xs = np.array([x for k, x in rows if k == key and x is not None])
        want = np.quantile(xs, probs, method="linear")
        assert np.allclose(got[key], want, rtol=1e-12, atol=1e-12)
