"""More generic operators on small inputs made up for the tests."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from netframe.operators import charts as ch
from netframe.operators import graph as gr
from netframe.operators import tables as tb
from netframe.plans import trade
from tests.helpers import data_root


def test_table_operators(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", 2.0, dt.datetime(2024, 1, 6, 10)), (1, "a", "y", 4.0, dt.datetime(2024, 1, 7, 11)),
         (2, "b", "x", None, dt.datetime(2024, 2, 1, 0)), (2, "b", "x", 8.0, dt.datetime(2024, 2, 2, 0))],
        "id bigint, g string, h string, v double, ts timestamp_ntz")
    first = {r.id: r.v for r in tb.deduplicate(df, ["id"], ["ts"], "first").collect()}
    assert first == {1: 2.0, 2: None}
    assert tb.deduplicate(df, ["h"], ["ts"], "none").count() == 1
    cube = tb.aggregate(df, ["g", "h"], {"n": F.count(F.lit(1))}, totals="cube").collect()
    assert {(r.g, r.h, r.level): r.n for r in cube}[(None, None, 0)] == 4
    assert len([r for r in cube if r.level == 1]) == 2 + 2
    wide = tb.pivot(df, ["g"], "h", ["x", "y"]).orderBy("g").collect()
    assert [(r.x, r.y) for r in wide] == [(1, 1), (2, 0)]
    long = tb.melt(df.select("id", "v", F.col("v").alias("w")), ["id"], ["v", "w"])
    assert long.count() == 8 and long.filter(F.col("value").isNull()).count() == 2
    a = df.select("g")
    b = spark.createDataFrame([("a",), ("c",)], "g string")
    assert sorted(r.g for r in tb.combine(a, b, "union").collect()) == ["a", "b", "c"]
    assert tb.combine(a, b, "union", distinct=False).count() == 6
    assert [r.g for r in tb.combine(a, b, "intersect").collect()] == ["a"]
    assert tb.combine(a, b, "except", distinct=False).count() == 3
    txt = spark.createDataFrame([("  Hello,  World INV-42 ",)], "t string")
    out = tb.clean_text(txt, "t", [("trim",), ("lower",), ("collapse",), ("extract", r"inv-(\d+)", 1)], "n").first()
    assert out.n == "42"
    parts = tb.date_parts(df, "ts").orderBy("ts").first()
    assert (parts.year, parts.quarter, parts.day_of_week, parts.is_weekend) == (2024, 1, 5, True)
    z = tb.rescale(df, ["g"], "v", "zscore").filter("id = 1").orderBy("ts").collect()
    assert abs(z[0].v_zscore + 0.7071067811865475) < 1e-12
    mm = tb.rescale(df, ["g"], "v", "minmax").filter("id = 2").collect()
    assert {r.v_minmax for r in mm} == {None}
    js = spark.createDataFrame([('{"a": 1, "b": [1, 2]}',)], "j string")
    flat = tb.flatten(js, "j", "a int, b array<int>").first()
    assert flat.a == 1 and flat.b == [1, 2]

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": [pdf.g.iloc[0]], "spread": [pdf.v.max() - pdf.v.min()]})

    res = {r.g: r.spread for r in tb.apply_groups(df.fillna(0.0, ["v"]), ["g"], spread, "g string, spread double").collect()}
    assert res == {"a": 2.0, "b": 8.0}


def test_graph_construction_and_similarity(spark):
    baskets = spark.createDataFrame([(1, "p"), (1, "q"), (1, "r"), (2, "p"), (2, "q"), (3, "p"), (3, "p")],
                                    "basket bigint, item string")
    co = {(r.a, r.b): r.weight for r in gr.projection(baskets, "basket", "item").collect()}
    assert co == {("p", "q"): 2, ("p", "r"): 1, ("q", "r"): 1}
    assert gr.projection(baskets, "basket", "item", min_weight=2).count() == 1
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (1, 5), (5, 4), (6, 6)], "src bigint, dst bigint")
    g = gr.from_edges(e, directed=False)
    assert g.vertices.count() == 5
    sub = gr.subgraph(g, F.col("id") <= 3)
    assert sorted((r.src, r.dst) for r in sub.edges.collect()) == [(1, 2), (2, 3)]
    for method in ("jaccard", "common", "adamic_adar"):
        top = {(r.id, r.place): r.candidate_id for r in gr.similarity(g, 1, method=method).collect()}
        assert top[(1, 1)] == 3 and top[(2, 1)] == 4
    levels = {r.id: r.level for r in gr.dag_levels(gr.from_edges(e.filter("src < dst"))).collect()}
    assert levels == {1: 0, 2: 1, 5: 1, 3: 2, 4: 3}
    cyc = gr.from_edges(spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint"))
    with pytest.raises(ValueError):
        gr.dag_levels(cyc)


def test_chart_operators(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, h), float(v)) for h, v in
                                [(0, 5), (1, 1), (2, 9), (3, 9), (4, 2)]], "k string, ts timestamp_ntz, v double")
    m4 = ch.downsample(df, ["k"], "ts", "v", 1, "2024-01-01", "2024-01-02").collect()
    roles = {r.ts.hour: r.roles for r in m4}
    assert roles == {0: ["first"], 1: ["min"], 2: ["max"], 4: ["last"]}
    h = ch.hierarchy(df.withColumn("c", F.lit("x")), ["c", "k"]).collect()
    assert {r.id: (r.parent, r.value) for r in h} == {"all": (None, 5), "x": ("all", 5), "x|a": ("x", 5)}
    steps = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (2, 1, "a")], "e bigint, t bigint, s string")
    f = {(r.from_state, r.to_state): (r.n, r.n_entities) for r in ch.flows(steps, ["e"], ["t"], "s").collect()}
    assert f == {("start", "a"): (2, 2), ("a", "b"): (1, 1), ("b", "b"): (1, 1)}


def test_nation_trade_top_rows(spark):
    rows = trade.nation_trade_exports(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert [r.nation for r in rows] == ["NATION_3", "NATION_8", "NATION_19", "NATION_20", "NATION_18"]
    assert all(r.partners == 24 for r in rows)
    assert abs(float(rows[0].exports) - 30827006.7685) < 1e-3
