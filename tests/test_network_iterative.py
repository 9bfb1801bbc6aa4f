"""Iterative graph jobs against plain-Python implementations of the same algorithms."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from netframe.operators import graph as gr
from netframe.plans import network
from tests import brute
from tests.helpers import data_dir

HOUSE = list(range(1_000_000_001, 1_000_000_013))


@pytest.fixture(scope="module")
def graph():
    return brute.load_graph(data_dir("sf0.01"))


def _rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def _rel_close(a, b, rel=1e-4, floor=1e-9):
    if abs(a) < floor and abs(b) < floor:
        return True
    return abs(a - b) <= rel * max(abs(a), abs(b))


def test_account_pagerank(spark, graph):
    vertices, edges, _ = graph
    want = brute.pagerank(vertices, edges)
    got = _rows(network.account_pagerank(spark, data_dir()))
    assert set(got) == set(vertices)
    assert abs(sum(v[0] for v in got.values()) - 1) < 1e-9
    assert all(_rel_close(got[v][0], want[v]) for v in vertices)


def test_fraud_proximity_rank(spark, graph):
    vertices, edges, con = graph
    seeds = {r[0] for r in con.sql("SELECT DISTINCT account_id FROM case_reviews WHERE outcome = 'fraud'").fetchall()}
    allv = sorted(set(vertices) | seeds)
    want = brute.pagerank(allv, edges, seeds=seeds)
    got = _rows(network.fraud_proximity_rank(spark, data_dir()))
    for v in allv:
        if want[v] > 1e-12:
            assert v in got and _rel_close(got[v][0], want[v]), v
    assert all(r[0] > 0 for r in got.values())


def test_eigenvector_centrality(spark, graph):
    vertices, edges, _ = graph
    nb, _ = brute.undirected(edges)
    want = brute.eigenvector(vertices, nb)
    got = _rows(network.eigenvector_centrality(spark, data_dir()))
    assert all(_rel_close(got[v][0], want[v]) for v in vertices)


def test_eigenvector_rounds_do_not_grow_with_hubs(spark):
    """A hub with 400 partners scores 20 times as much as each of them."""
    star = gr.from_edges(spark.range(1, 401).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")), directed=False)
    got = _rows(gr.eigenvector(star, max_iter=40))
    assert all(_rel_close(got[v][0], 0.5 ** 0.5 if v == 0 else 0.5 ** 0.5 / 20) for v in range(401))


def test_strong_components(spark, graph):
    vertices, edges, _ = graph
    want = brute.scc(vertices, edges)
    got = _rows(network.strong_components(spark, data_dir()))
    assert got == want


def test_weak_components_sizes(spark, graph):
    vertices, edges, _ = graph
    nb, _ = brute.undirected(edges)
    got = _rows(network.weak_components(spark, data_dir()))
    for v in vertices:
        comp = brute.bfs(nb, v)
        assert got[v] == (min(comp), len(comp))
        break


def test_broker_betweenness(spark, graph):
    vertices, edges, _ = graph
    nb, _ = brute.undirected(edges)
    want = brute.betweenness(vertices, nb, HOUSE)
    got = _rows(network.broker_betweenness(spark, data_dir()))
    assert all(abs(got[v][0] - want[v]) <= 1e-6 * max(1, want[v]) for v in vertices)


def test_house_account_closeness(spark, graph):
    vertices, edges, _ = graph
    nb, _ = brute.undirected(edges)
    n = len(vertices)
    got = _rows(network.house_account_closeness(spark, data_dir()))
    present = [h for h in HOUSE if h in set(vertices)]
    assert sorted(got) == present
    for h in present:
        dist = brute.bfs(nb, h)
        ds = [d for v, d in dist.items() if v != h]
        r = len(ds)
        clo = r * r / ((n - 1) * sum(ds)) if r else 0.0
        har = sum(1 / d for d in ds)
        ecc = max(ds) if ds else None
        assert got[h][0] == r and abs(got[h][1] - clo) < 1e-9 and abs(got[h][2] - har) < 1e-9
        assert got[h][3] == ecc


def test_core_numbers(spark, graph):
    vertices, edges, _ = graph
    nb, _ = brute.undirected(edges)
    want = brute.core_numbers(vertices, nb)
    got = _rows(network.core_numbers(spark, data_dir()))
    assert {v: got[v] for v in vertices} == {v: (want[v], len(nb[v])) for v in vertices}


def test_label_propagation(spark, graph):
    vertices, edges, _ = graph
    _, weights = brute.undirected(edges)
    want = brute.label_propagation(vertices, weights)
    got = _rows(network.label_propagation_communities(spark, data_dir()))
    sizes = defaultdict(int)
    for lab in want.values():
        sizes[lab] += 1
    assert got == {v: (want[v], sizes[want[v]]) for v in vertices}


def test_strongest_tie_forest(spark, graph):
    _, edges, _ = graph
    _, weights = brute.undirected(edges)
    want = sorted(brute.max_spanning_forest(weights))
    got = sorted(tuple(r) for r in network.strongest_tie_forest(spark, data_dir()).collect())
    assert got == want


def test_tie_strength_paths(spark, graph):
    _, edges, _ = graph
    got = {(r[0], r[1]): (r[2], r[3]) for r in network.tie_strength_paths(spark, data_dir()).collect()}
    want = {}
    for s in (1_000_000_002, 1_000_000_003, 1_000_000_004):
        for v, (d, h) in brute.least_cost_paths(edges, s).items():
            if v != s:
                want[(s, v)] = (float(d), h)
    assert set(got) == set(want)
    for k, (d, h) in want.items():
        assert abs(got[k][0] - d) < 1e-9 and got[k][1] == h, k


def test_link_suggestions(spark, graph):
    _, edges, _ = graph
    nb, _ = brute.undirected(edges)
    allowed = {m for m in nb if len(nb[m]) <= 1000}
    want = {}
    for u in nb:
        cands = defaultdict(int)
        for m in nb[u] & allowed:
            for v in nb[m]:
                if v != u and v not in nb[u]:
                    cands[v] += 1
        scored = sorted(((-c / len(nb[u] | nb[v]), v, c) for v, c in cands.items()))[:5]
        for place, (neg, v, c) in enumerate(scored, 1):
            want[(u, place)] = (v, c, -neg)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in network.link_suggestions(spark, data_dir()).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-12, k


def test_hub_removal_impact(spark, graph):
    vertices, edges, con = graph
    ex = {r[0] for r in con.sql(
        "SELECT account_id FROM accounts WHERE lower(trim(holder_kind)) = 'exchange'").fetchall()}
    nb, _ = brute.undirected(edges)

    def profile(vs):
        vs = set(vs)
        seen, sizes = set(), []
        for v in vs:
            if v in seen:
                continue
            comp, stack = {v}, [v]
            while stack:
                x = stack.pop()
                for y in nb[x]:
                    if y in vs and y not in comp:
                        comp.add(y)
                        stack.append(y)
            seen |= comp
            sizes.append(len(comp))
        return (len(vs), len(sizes), max(sizes), sum(s * (s - 1) // 2 for s in sizes))

    got = {r[0]: tuple(r[1:]) for r in network.hub_removal_impact(spark, data_dir()).collect()}
    assert got["before"] == profile(vertices)
    assert got["after"] == profile(set(vertices) - ex)


def test_fraud_link_paths(spark, graph):
    _, edges, con = graph
    fraud = {r[0] for r in con.sql("SELECT DISTINCT account_id FROM case_reviews WHERE outcome = 'fraud'").fetchall()}
    following = defaultdict(list)
    for a, b in edges:
        following[a].append(b)
    want = {}
    for start in fraud:
        paths, seen = [(start,)], {start}
        while paths and start not in want:
            # the smallest path to each newly reached account is enough for the smallest path overall
            longer = {}
            for path in sorted(paths):
                for b in sorted(following[path[-1]]):
                    if b not in seen:
                        longer.setdefault(b, path + (b,))
            seen |= set(longer)
            ends = [p for b, p in longer.items() if b in fraud]
            if ends:
                want[start] = min(ends)
            paths = list(longer.values())
    got = {r.account_id: r for r in network.fraud_link_paths(spark, data_dir()).collect()}
    assert {a: tuple(r.path) for a, r in got.items()} == want
    assert all(r.linked_account == r.path[-1] and r.hops == len(r.path) - 1 for r in got.values())


def test_hub_authority_scores(spark, graph):
    vertices, edges, _ = graph
    hub = dict.fromkeys(vertices, 1.0)
    for _ in range(2000):
        authority, new = dict.fromkeys(vertices, 0.0), dict.fromkeys(vertices, 0.0)
        for (a, b), w in edges.items():
            authority[b] += w * hub[a]
        total = sum(authority.values())
        authority = {v: x / total for v, x in authority.items()}
        for (a, b), w in edges.items():
            new[a] += w * authority[b]
        total = sum(new.values())
        new = {v: x / total for v, x in new.items()}
        settled = all(abs(new[v] - hub[v]) <= 1e-12 for v in vertices)
        hub = new
        if settled:
            break
    got = _rows(network.hub_authority_scores(spark, data_dir()))
    assert set(got) == set(vertices)
    assert all(_rel_close(got[v][0], hub[v]) and _rel_close(got[v][1], authority[v]) for v in vertices)


def test_paths_tell_apart_costs_that_doubles_confuse(spark):
    """1/1338 + 1/577 + 1/1207 is less than 1/460 + 1/881 by less than 1e-12."""
    pairs = spark.createDataFrame([(1, 2, 1338), (2, 3, 577), (3, 9, 1207), (1, 4, 460), (4, 9, 881)],
                                  "src bigint, dst bigint, n bigint")
    cost = (F.lit(1).cast("decimal(31,30)") / F.col("n").cast("decimal(20,0)")).cast("decimal(37,30)")
    g = gr.from_edges(pairs.withColumn("cost", cost), weight="cost")
    best = gr.shortest_paths(g, spark.createDataFrame([(1,)], "id bigint"))
    assert best.filter("id = 9").first().hops == 3
