"""Graph analytics on vertex and edge DataFrames.

A :class:`Graph` is ``vertices(id)`` plus ``edges(src, dst, weight)`` and a
``directed`` flag. Undirected graphs store each edge once with
``src < dst``; :meth:`Graph.adjacency` mirrors it for traversal. Iterative
algorithms run one Spark plan per round, write their state as a table below
the checkpoint folder, and bring back only convergence scalars (see
:mod:`netframe.operators.iterate`).

Scale notes. Message passing joins the adjacency with per-vertex state on
the sender id; a vertex with a huge degree makes one skewed join key, which
adaptive execution splits. Only vertices whose state changed in the last
round send messages. Triangle and two-hop listings orient edges by
``(degree, id)`` so no vertex expands more than about ``sqrt(2m)`` pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from netframe.operators.iterate import Rounds
from netframe.operators.partners import leading_partners
from netframe.operators.tables import attach_totals


@dataclass
class Graph:
    vertices: DataFrame  # id
    edges: DataFrame  # src, dst, weight
    directed: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    def adjacency(self) -> DataFrame:
        """``src, dst, weight`` with both orientations for undirected graphs."""
        e = self.edges.select("src", "dst", "weight")
        if self.directed:
            return e
        return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))

    def as_undirected(self) -> Graph:
        """Pairs linked either way, weights of both directions summed."""
        if not self.directed:
            return self
        e = self.edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                              "weight")
        e = e.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        return Graph(self.vertices, e, directed=False)

    def reversed(self) -> Graph:
        return Graph(self.vertices, self.edges.select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"), self.directed)


# G1 -------------------------------------------------------------------------
def from_edges(df: DataFrame, src: str = "src", dst: str = "dst", weight: str | Column | None = None,
               directed: bool = True, vertices: DataFrame | None = None,
               loops: bool = False) -> Graph:
    """Build a graph: NULL endpoints dropped, parallel edges merged by summing
    weight (default 1), self-loops dropped unless ``loops``; undirected edges
    stored once with ``src <= dst``. Vertices are ``vertices`` (column ``id``)
    plus every endpoint."""
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    e = df.select(F.col(src).alias("src"), F.col(dst).alias("dst"), w.alias("weight"))
    e = e.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if not loops:
        e = e.filter(F.col("src") != F.col("dst"))
    if not directed:
        e = e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "weight")
    e = e.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    ends = e.select(F.explode(F.array("src", "dst")).alias("id"))
    v = ends if vertices is None else vertices.select("id").unionByName(ends)
    return Graph(v.distinct(), e, directed)


# G3 -------------------------------------------------------------------------
def subgraph(g: Graph, vertex_where: Column | DataFrame | None = None,
             edge_where: Column | None = None) -> Graph:
    """Kept vertices (a predicate on ``vertices`` or a frame of ids) and the
    kept edges between them."""
    v = g.vertices
    if isinstance(vertex_where, DataFrame):
        v = v.join(vertex_where.select("id").distinct(), "id", "left_semi")
    elif vertex_where is not None:
        v = v.filter(vertex_where)
    e = g.edges if edge_where is None else g.edges.filter(edge_where)
    e = (e.join(v.select(F.col("id").alias("src")), "src", "left_semi")
         .join(v.select(F.col("id").alias("dst")), "dst", "left_semi"))
    return Graph(v, e.select("src", "dst", "weight"), g.directed)


# G4 -------------------------------------------------------------------------
def degrees(g: Graph) -> DataFrame:
    """``id, in_degree, out_degree, degree, in_weight, out_weight, centrality``.

    Undirected graphs report ``degree`` = neighbours (in = out = degree).
    Centrality is degree / (n - 1), NULL when n is 1; isolated vertices get 0.
    """
    if g.directed:
        ends = g.edges.select(F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"),
                     F.lit(0).alias("wi"), F.col("weight").alias("wo")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                     F.col("weight").alias("wi"), F.lit(0).alias("wo")))).alias("x"))
        per = ends.groupBy(F.col("x.id").alias("id")).agg(
            F.sum("x.i").alias("in_degree"), F.sum("x.o").alias("out_degree"),
            F.sum("x.wi").alias("in_weight"), F.sum("x.wo").alias("out_weight"))
    else:
        adj = g.adjacency()
        per = adj.groupBy(F.col("src").alias("id")).agg(
            F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("in_weight"))
        per = per.select("id", "in_degree", F.col("in_degree").alias("out_degree"),
                         "in_weight", F.col("in_weight").alias("out_weight"))
    out = g.vertices.join(per, "id", "left").fillna(0, ["in_degree", "out_degree", "in_weight",
                                                       "out_weight"])
    deg = (F.col("in_degree") + F.col("out_degree")) if g.directed else F.col("in_degree")
    out = out.withColumn("degree", deg.cast("bigint"))
    n = g.vertices.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_totals(out, n)
    return out.select(
        "id", F.col("in_degree").cast("bigint"), F.col("out_degree").cast("bigint"), "degree",
        "in_weight", "out_weight",
        F.when(F.col("_n") > 1, F.col("degree") / (F.col("_n") - 1)).alias("centrality"))


def neighbour_counts(g: Graph) -> DataFrame:
    """``id, degree`` = distinct neighbours in the undirected view, isolated = 0."""
    u = g.as_undirected()
    per = u.adjacency().groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return g.vertices.join(per, "id", "left").fillna(0, ["degree"])


# G5 -------------------------------------------------------------------------
def summary(g: Graph) -> DataFrame:
    """One row: n_vertices, n_edges, n_isolated, density, reciprocity."""
    n = g.vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    m = g.edges.agg(F.count(F.lit(1)).alias("n_edges"))
    touched = g.edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    iso = g.vertices.join(touched, "id", "left_anti").agg(F.count(F.lit(1)).alias("n_isolated"))
    rev = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    recip = (g.edges.join(rev, ["src", "dst"], "left_semi")
             .agg(F.count(F.lit(1)).alias("n_recip")))
    row = attach_totals(attach_totals(attach_totals(n, m), iso), recip)
    nv, ne = F.col("n_vertices"), F.col("n_edges")
    pairs = nv * (nv - 1) if g.directed else nv * (nv - 1) / 2
    return row.select(
        nv.cast("bigint").alias("n_vertices"), ne.cast("bigint").alias("n_edges"),
        F.col("n_isolated").cast("bigint"),
        F.when(nv >= 2, ne / pairs).alias("density"),
        F.when(ne > 0, F.col("n_recip") / ne).alias("reciprocity"))


# G6 -------------------------------------------------------------------------
def assortativity(g: Graph) -> DataFrame:
    """Degree assortativity (Newman 2002) of the undirected simple view."""
    u = g.as_undirected()
    deg = neighbour_counts(u)
    adj = u.adjacency()
    x = adj.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("dx")), "src")
    x = x.join(deg.select(F.col("id").alias("dst"), F.col("degree").alias("dy")), "dst")
    row = x.agg(F.count(F.lit(1)).alias("_rows"), F.covar_pop("dx", "dy").alias("_c"),
                F.stddev_pop("dx").alias("_sx"), F.stddev_pop("dy").alias("_sy"))
    ok = (F.col("_rows") > 0) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return row.select((F.col("_rows") / 2).cast("bigint").alias("n_edges"),
                      F.when(ok, F.col("_c") / (F.col("_sx") * F.col("_sy"))).alias("assortativity"))


# G7 -------------------------------------------------------------------------
def connected_labels(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Smallest connected vertex of every vertex on an edge: ``id, component``.

    ``edges`` has ``src`` and ``dst``. Each round first links the larger
    neighbours of a vertex to its smallest neighbour, then the smaller ones
    (large-star and small-star steps), until every vertex hangs directly below the
    smallest of its component. The rounds grow with the logarithm of the graph,
    not with the length of its chains, and no step gathers a vertex's neighbours.
    """
    rounds = Rounds(edges.sparkSession, max_iter, "components")

    def below(links: DataFrame) -> DataFrame:
        return links.groupBy("src").agg(F.min("dst").alias("low"))

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())

    links = rounds.cut(edges.filter(F.col("src") != F.col("dst"))
                       .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = state(links)
    while before[0]:
        rounds.step()
        both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (both.join(below(both), "src").filter(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        small = (large.join(below(large), "src")
                 .select(F.explode(F.array(F.struct("src", F.col("low").alias("dst")),
                                           F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e"))
                 .select("e.*").filter(F.col("src") != F.col("dst")).distinct())
        links = rounds.cut(small)
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("dst").alias("id")).distinct()
    return (links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
            .unionAll(roots.select("id", F.col("id").alias("component"))))


def components(g: Graph, max_iter: int = 200) -> DataFrame:
    """Weakly connected components: ``id, component`` (smallest member id)."""
    labels = connected_labels(g.edges.select("src", "dst"), max_iter)
    return (g.vertices.select("id").join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(labels: DataFrame, label: str = "component") -> DataFrame:
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, label)


# G8 -------------------------------------------------------------------------
def strong_components(g: Graph, max_iter: int = 10_000) -> DataFrame:
    """Strongly connected components: ``id, component`` (smallest member id).

    Forward-backward colouring: each phase trims vertices with no in- or no
    out-edge (singletons), propagates the smallest id forward to every vertex
    it reaches, then walks backward from each colour's root inside the
    colour. The vertices reached back form the root's component; they leave,
    and edges between different colours are dropped before the next phase.
    """
    spark = g.spark
    rounds = Rounds(spark, max_iter, "strong_components")
    active = rounds.cut(g.vertices.select("id"))
    edges = rounds.cut(g.edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())

    def add(found: DataFrame):
        rounds.add("done", found.select("id", "component"))

    while active.limit(1).count() > 0:
        rounds.step()
        # trim: no incoming or no outgoing edge inside the active set
        for _ in range(2):
            has_in = edges.select(F.col("dst").alias("id")).distinct()
            has_out = edges.select(F.col("src").alias("id")).distinct()
            keep = active.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi")
            keep = rounds.cut(keep)
            trimmed = active.join(keep, "id", "left_anti").select("id", F.col("id").alias("component"))
            add(trimmed)
            active = keep
            edges = rounds.cut(edges.join(active.select(F.col("id").alias("src")), "src", "left_semi")
                               .join(active.select(F.col("id").alias("dst")), "dst", "left_semi"))
        if active.limit(1).count() == 0:
            break
        # forward colouring
        color = active.select("id", F.col("id").alias("c"), F.lit(True).alias("changed"))
        color = rounds.cut(color)
        while True:
            rounds.step()
            send = color.filter("changed").select(F.col("id").alias("src"), "c")
            msgs = edges.join(send, "src").groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("m"))
            new = color.join(msgs, "id", "left").select(
                "id", F.least("c", F.coalesce("m", "c")).alias("c"),
                (F.coalesce("m", "c") < F.col("c")).alias("changed"))
            color = rounds.cut(new)
            if color.filter("changed").limit(1).count() == 0:
                break
        color = rounds.cut(color.select("id", "c"))
        # backward reach from each root inside its colour
        ce = (edges.join(color.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
              .join(color.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
              .filter(F.col("cs") == F.col("cd")).select("src", "dst"))
        ce = rounds.cut(ce)
        reached = rounds.cut(color.filter(F.col("id") == F.col("c")).select("id", "c"))
        frontier = reached
        while True:
            rounds.step()
            back = (ce.join(frontier.select(F.col("id").alias("dst")), "dst")
                    .select(F.col("src").alias("id")).distinct())
            back = back.join(color, "id").join(reached.select("id"), "id", "left_anti")
            frontier = rounds.cut(back)
            if frontier.limit(1).count() == 0:
                break
            reached = rounds.cut(reached.unionByName(frontier))
        add(reached.select("id", F.col("c").alias("component")))
        active = rounds.cut(active.join(reached.select("id"), "id", "left_anti"))
        edges = rounds.cut(
            ce.join(reached.select(F.col("id").alias("src")), "src", "left_anti")
            .join(reached.select(F.col("id").alias("dst")), "dst", "left_anti"))
    done = rounds.table("done")
    if done is None:
        return g.vertices.select("id", F.col("id").alias("component")).limit(0)
    return done.select("id", "component")


# G9 -------------------------------------------------------------------------
def reach(g: Graph, sources: DataFrame, max_hops: int | None = None,
          max_iter: int = 10_000) -> DataFrame:
    """Hop distances from every source: ``source, id, hops`` (sources at 0).

    Breadth-first over (source, vertex) pairs; a pair is expanded once.
    Undirected graphs are traversed both ways.
    """
    spark = g.spark
    rounds = Rounds(spark, max_iter, "reach")
    adj = rounds.cut(g.adjacency().select("src", "dst").distinct())
    frontier = rounds.add("visited", sources.select(F.col("id").alias("source"), "id").distinct())
    hop = 0
    while not frontier.isEmpty() and (max_hops is None or hop < max_hops):
        rounds.step()
        hop += 1
        frontier = rounds.add("visited", frontier.select("source", F.col("id").alias("src")).join(adj, "src")
                              .select("source", F.col("dst").alias("id")).distinct()
                              .join(rounds.table("visited").select("source", "id"), ["source", "id"], "left_anti"))
    return rounds.table("visited").select("source", "id", F.col("part").alias("hops"))


# G10 ------------------------------------------------------------------------
def shortest_paths(g: Graph, sources: DataFrame, cost: str = "weight", max_iter: int = 10_000,
                   nearest: bool = False) -> DataFrame:
    """Least total cost from each source: ``source, id, distance, hops, via``.

    ``via`` is the vertex before ``id`` on such a path, null for a source;
    :func:`traced_paths` reads whole paths from it. With ``nearest``, one search starts from
    all sources at once and finds the cheapest way from any of them; ``source`` is then 0.

    Bellman-Ford relaxation from the vertices improved in the previous round,
    ordered by (distance, hops). Decimal costs are summed with 30 decimal places
    and tie within 1e-25, which tells apart sums of fractions that doubles
    confuse; other costs are summed as doubles and tie within 1e-12. Negative
    costs are rejected.
    """
    spark = g.spark
    exact = isinstance(g.edges.schema[cost].dataType, DecimalType)
    kind, eps = ("decimal(37,30)", F.lit(Decimal("1e-25"))) if exact else ("double", F.lit(1e-12))
    adj = g.adjacency().select("src", "dst", F.col(cost).cast(kind).alias("cost"))
    if adj.filter(F.col("cost") < 0).limit(1).count() > 0:
        raise ValueError("shortest_paths needs non-negative costs")
    rounds = Rounds(spark, max_iter, "shortest_paths")
    adj = rounds.cut(adj)
    best = rounds.cut(sources.select((F.lit(0) if nearest else F.col("id")).alias("source"), "id").distinct()
                      .withColumn("distance", F.lit(0).cast(kind)).withColumn("hops", F.lit(0))
                      .withColumn("via", F.lit(None).cast(sources.schema["id"].dataType)))
    frontier = best
    while True:
        rounds.step()
        cand = (frontier.select("source", F.col("id").alias("src"), "distance", "hops")
                .join(adj, "src")
                .select("source", F.col("dst").alias("id"), F.col("src").alias("via"),
                        (F.col("distance") + F.col("cost")).cast(kind).alias("distance"),
                        (F.col("hops") + 1).alias("hops")))
        w = Window.partitionBy("source", "id")
        cand = (cand.withColumn("_md", F.min("distance").over(w))
                .filter(F.col("distance") <= F.col("_md") + eps)
                .groupBy("source", "id").agg(F.min("_md").alias("distance"), F.min(F.struct("hops", "via")).alias("_last"))
                .select("source", "id", "distance", "_last.*"))
        old = best.select("source", "id", F.col("distance").alias("od"), F.col("hops").alias("oh"))
        better = cand.join(old, ["source", "id"], "left").filter(
            F.col("od").isNull() | (F.col("distance") < F.col("od") - eps)
            | ((F.col("distance") <= F.col("od") + eps) & (F.col("hops") < F.col("oh"))))
        better = better.select("source", "id", F.least("distance", F.coalesce("od", "distance"))
                               .alias("distance"), "hops", "via")
        frontier = rounds.cut(better)
        if frontier.limit(1).count() == 0:
            return best
        best = rounds.cut(best.join(frontier.select("source", "id"), ["source", "id"], "left_anti")
                          .unionByName(frontier))


def traced_paths(tree: DataFrame, max_iter: int = 64) -> DataFrame:
    """The path to every vertex of search trees: ``source, id, path``, both ends included.

    ``tree`` has ``source, id, via`` as :func:`shortest_paths` returns them. Each round, every
    vertex puts the stretch that its predecessor knows before its own, which doubles the
    length of all stretches; a path of n vertices takes about log2(n) rounds.
    """
    rounds = Rounds(tree.sparkSession, max_iter, "traced_paths")
    known = rounds.cut(tree.select("source", "id", F.col("via").alias("up"), F.array("id").alias("path")))
    while not known.filter(F.col("up").isNotNull()).isEmpty():
        rounds.step()
        above = known.select("source", F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        known = rounds.cut(known.join(above, ["source", "up"], "left").select(
            "source", "id", F.col("next").alias("up"),
            F.when(F.col("before").isNull(), F.col("path")).otherwise(F.concat("before", "path")).alias("path")))
    return known.select("source", "id", "path")


def nearest_other(g: Graph, targets: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """The shortest directed path from each target to another target: ``id, path``.

    ``targets`` has ``id``; among equally short paths the smallest, compared id by
    id, wins. All targets are searched at once against the edges' direction. A
    vertex keeps its best path to each of its two nearest targets: whichever
    target asks, one of the two is another one.
    """
    rounds = Rounds(g.spark, max_iter, "nearest_other")
    adj = rounds.cut(g.adjacency().select("src", "dst").distinct())
    frontier = found = rounds.cut(targets.select("id").distinct().select(
        "id", F.col("id").alias("target"), F.array("id").alias("path")))
    best = Window.partitionBy("id").orderBy("path")
    while not frontier.isEmpty():
        rounds.step()
        steps = (adj.join(frontier.select(F.col("id").alias("dst"), "target", "path"), "dst")
                 .groupBy(F.col("src").alias("id"), "target").agg(F.min("path").alias("path")))
        held = found.groupBy("id").agg(F.collect_set("target").alias("held"))
        fresh = (steps.join(held, "id", "left").withColumn("held", F.coalesce("held", F.array().cast("array<bigint>")))
                 .filter((F.size("held") < 2) & ~F.array_contains("held", F.col("target")))
                 .withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= 2)
                 .filter(F.col("_n") <= 2 - F.size("held")))
        frontier = rounds.cut(fresh.select("id", "target", F.concat(F.array("id"), "path").alias("path")))
        found = rounds.cut(found.unionByName(frontier))
    return found.filter(F.col("id") != F.col("target")).join(targets.select("id"), "id", "left_semi").select("id", "path")


# G11 ------------------------------------------------------------------------
def pagerank(g: Graph, damping: float = 0.85, seeds: DataFrame | None = None,
             tol: float = 1e-5, max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank ``id, rank`` summing to 1 (Page et al. 1999).

    Teleport and dangling mass follow the uniform vector, or ``seeds`` (a
    frame of ids, each weighted equally) for personalised PageRank. Iteration
    stops once no rank changed by more than ``tol`` of itself in a round.
    """
    spark = g.spark
    rounds = Rounds(spark, max_iter, "pagerank")
    adj = g.adjacency()
    out_w = adj.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("_W"))
    trans = rounds.stationary(adj.join(out_w.withColumnRenamed("id", "src"), "src")
                              .select("src", "dst", (F.col("weight") / F.col("_W")).alias("p")))
    v = g.vertices.select("id")
    if seeds is not None:
        s = seeds.select("id").distinct()
        v = v.unionByName(s).distinct()
        ns = s.agg(F.count(F.lit(1)).alias("_ns"))
        tele = attach_totals(s, ns).select("id", (1.0 / F.col("_ns")).alias("t"))
        v = v.join(tele, "id", "left").fillna(0.0, ["t"])
    else:
        n = v.agg(F.count(F.lit(1)).alias("_n"))
        v = attach_totals(v, n).select("id", (1.0 / F.col("_n")).alias("t"))
    v = v.join(out_w.select("id", F.lit(False).alias("dangling")), "id", "left").fillna(True, ["dangling"])
    state = rounds.cut(v.withColumn("rank", F.col("t")))
    # mass of vertices without out-edges; it follows the teleport vector. The
    # scalar for the next round comes back with each round's convergence check.
    dangling = state.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    while True:
        rounds.step()
        contrib = (trans.join(state.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        rank = ((1 - damping) * F.col("t")
                + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(float(dangling)) * F.col("t")))
        new = rounds.keep(state.join(contrib, "id", "left").select(
            "id", "t", "dangling", rank.alias("rank"), F.col("rank").alias("old")))
        rel = F.when(F.col("rank") > 0, F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
        delta, dangling = new.agg(F.max(rel), F.sum(F.when(F.col("dangling"), F.col("rank")))).first()
        dangling = dangling or 0.0
        state = new.drop("old")
        if delta is None or delta < tol:
            return state.select("id", "rank")


# G12 ------------------------------------------------------------------------
def eigenvector(g: Graph, tol: float = 1e-7, max_iter: int = 5000, floor: float = 1e-10
                ) -> DataFrame:
    """Eigenvector centrality by power iteration on A + cI from a uniform start,
    L2-normalised each round (Bonacich 1972). ``id, centrality``.

    Every c > 0 leads to the same limit. Around a hub, A has an eigenvalue almost as low
    as its greatest is high; with c = 1 their parts of the vector would shrink against each
    other ever more slowly as hubs grow. A c of half the greatest eigenvalue, estimated
    anew each round, cuts the low part to a third per round at any size.

    Stops when every value of at least ``floor`` changed by less than ``tol``
    of itself; values decaying toward 0 (smaller components) must first drop
    below ``floor``."""
    spark = g.spark
    rounds = Rounds(spark, max_iter, "eigenvector")
    adj = rounds.stationary(g.as_undirected().adjacency().select("src", "dst"))
    n = g.vertices.agg(F.count(F.lit(1)).alias("_n"))
    x = rounds.cut(attach_totals(g.vertices.select("id"), n)
                   .select("id", (1.0 / F.sqrt(F.col("_n"))).alias("x")))
    while True:
        rounds.step()
        s = (adj.join(x.select(F.col("id").alias("src"), "x"), "src")
             .groupBy(F.col("dst").alias("id")).agg(F.sum("x").alias("s")))
        y = rounds.keep(x.join(s, "id", "left").select("id", "x", F.coalesce("s", F.lit(0.0)).alias("s")))
        # the norm and the extreme growths s / x come back in one action; the
        # largest relative change of x follows from them without another pass
        growth = F.when((F.col("x") >= floor) & (F.col("x") > 0), F.col("s") / F.col("x"))
        ss, sx, xx, low, high = y.agg(F.sum(F.col("s") * F.col("s")), F.sum(F.col("s") * F.col("x")),
                                      F.sum(F.col("x") * F.col("x")), F.min(growth), F.max(growth)).first()
        if low is None:
            return x.select("id", F.col("x").alias("centrality"))
        shift = max(ss ** 0.5 / 2, 1.0)
        norm = (ss + 2 * shift * sx + shift * shift * xx) ** 0.5
        x = y.select("id", ((F.col("s") + F.lit(shift) * F.col("x")) / F.lit(norm)).alias("x"))
        if max(abs(1 - norm / (low + shift)), abs(1 - norm / (high + shift))) < tol:
            return x.select("id", F.col("x").alias("centrality"))


def hubs_authorities(g: Graph, tol: float = 1e-5, floor: float = 1e-10, max_iter: int = 5000) -> DataFrame:
    """Hub and authority scores (Kleinberg 1999), each summing to 1: ``id, hub, authority``.

    Starts from equal hub scores. Stops once the remaining relative error of every
    hub of at least ``floor``, estimated from how fast the changes shrink, is below
    ``tol``. All scores are 0 in a graph without edges.
    """
    rounds = Rounds(g.spark, max_iter, "hubs_authorities")
    adj = rounds.stationary(g.adjacency().select("src", "dst", F.col("weight").cast("double").alias("weight")))

    def authority(hubs: DataFrame) -> DataFrame:
        return (adj.join(hubs.select(F.col("id").alias("src"), "hub"), "src").groupBy("dst")
                .agg(F.sum(F.col("weight") * F.col("hub")).alias("authority")))

    hubs = adj.select(F.col("src").alias("id")).distinct().withColumn("hub", F.lit(1.0))
    before = None
    while True:
        rounds.step()
        paid = (adj.join(authority(hubs), "dst").groupBy(F.col("src").alias("id"))
                .agg(F.sum(F.col("weight") * F.col("authority")).alias("new")))
        state = rounds.keep(paid.join(hubs, "id"))
        total = state.agg(F.sum("new")).first()[0]
        if not total:
            return g.vertices.select("id", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))
        new = F.col("new") / F.lit(float(total))
        delta = state.filter(F.greatest(new, "hub") >= floor).agg(
            F.max(F.abs(new - F.col("hub")) / F.greatest(new, "hub"))).first()[0] or 0.0
        hubs = state.select("id", new.alias("hub"))
        shrink = delta / before if before else 1.0
        if delta == 0 or (shrink < 1 and delta * max(1.0, shrink / (1 - shrink)) < tol):
            break
        before = delta
    scores = rounds.cut(authority(hubs))
    share = F.col("authority") / scores.agg(F.sum("authority")).scalar()
    return (g.vertices.select("id").join(hubs, "id", "left")
            .join(scores.select(F.col("dst").alias("id"), share.alias("authority")), "id", "left")
            .fillna(0.0, ["hub", "authority"]))


# G13 ------------------------------------------------------------------------
def closeness(g: Graph, sources: DataFrame) -> DataFrame:
    """Closeness r^2 / ((n - 1) sum d) over the r other reached vertices (0 if
    none), harmonic sum 1/d and eccentricity, per source present in ``g``."""
    src = sources.select("id").distinct().join(g.vertices, "id", "left_semi")
    hops = reach(g.as_undirected(), src)
    n = g.vertices.agg(F.count(F.lit(1)).alias("_n"))
    per = hops.filter(F.col("hops") > 0).groupBy(F.col("source").alias("id")).agg(
        F.count(F.lit(1)).alias("reached"), F.sum("hops").alias("_sum"),
        F.sum(1.0 / F.col("hops")).alias("harmonic"), F.max("hops").alias("eccentricity"))
    out = attach_totals(src.join(per, "id", "left"), n)
    r = F.coalesce(F.col("reached"), F.lit(0))
    return out.select(
        "id", r.cast("bigint").alias("reached"),
        F.when((r > 0) & (F.col("_n") > 1), r * r / ((F.col("_n") - 1) * F.col("_sum")))
        .otherwise(0.0).alias("closeness"),
        F.coalesce("harmonic", F.lit(0.0)).alias("harmonic"),
        F.col("eccentricity").cast("int").alias("eccentricity"))


# G14 ------------------------------------------------------------------------
def betweenness(g: Graph, sources: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Shortest-path (fewest edges) betweenness summed over ``sources``
    (Brandes 2001): ``id, betweenness``; no halving. Exact with all sources."""
    spark = g.spark
    rounds = Rounds(spark, max_iter, "betweenness")
    adj = rounds.cut((g.adjacency() if g.directed else g.as_undirected().adjacency())
                     .select("src", "dst").distinct())
    src = sources.select("id").distinct().join(g.vertices, "id", "left_semi")
    level = rounds.cut(src.select(F.col("id").alias("source"), "id", F.lit(0).alias("d"),
                                  F.lit(1.0).alias("sigma")))
    levels = [level]
    seen = level
    while True:
        rounds.step()
        nxt = (levels[-1].select("source", F.col("id").alias("src"), "sigma").join(adj, "src")
               .groupBy("source", F.col("dst").alias("id")).agg(F.sum("sigma").alias("sigma"))
               .join(seen.select("source", "id"), ["source", "id"], "left_anti")
               .withColumn("d", F.lit(len(levels))))
        nxt = rounds.cut(nxt.select("source", "id", "d", "sigma"))
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
        seen = rounds.cut(seen.unionByName(nxt))
    # backward accumulation: delta(v) = sum over children w of sigma(v)/sigma(w) (1 + delta(w))
    delta_next = None
    total = None
    for k in range(len(levels) - 1, 0, -1):
        cur = levels[k].select("source", "id", "sigma")
        if delta_next is None:
            dl = cur.select("source", "id", F.lit(0.0).alias("delta"), "sigma")
        else:
            child = delta_next.select("source", F.col("id").alias("dst"),
                                      ((1.0 + F.col("delta")) / F.col("sigma")).alias("f"))
            pulled = (child.join(adj, "dst").select("source", F.col("src").alias("id"), "f")
                      .groupBy("source", "id").agg(F.sum("f").alias("acc")))
            dl = cur.join(pulled, ["source", "id"], "left").select(
                "source", "id", (F.col("sigma") * F.coalesce("acc", F.lit(0.0))).alias("delta"), "sigma")
        dl = rounds.cut(dl)
        part = dl.select("id", "delta")
        total = part if total is None else total.unionByName(part)
        delta_next = dl
    out = g.vertices.select("id")
    if total is None:
        return out.withColumn("betweenness", F.lit(0.0))
    sums = total.groupBy("id").agg(F.sum("delta").alias("betweenness"))
    return out.join(sums, "id", "left").fillna(0.0, ["betweenness"])


# G15 ------------------------------------------------------------------------
def _oriented(g: Graph) -> tuple[DataFrame, DataFrame]:
    """Undirected simple edges oriented from lower to higher (degree, id)."""
    u = g.as_undirected()
    deg = neighbour_counts(u)
    e = u.edges.select("src", "dst")
    e = (e.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("ds")), "src")
         .join(deg.select(F.col("id").alias("dst"), F.col("degree").alias("dd")), "dst"))
    low_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    o = e.select(F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
                 F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("b"))
    return o, deg


def triangles(g: Graph) -> DataFrame:
    """Every triangle once as ``x < y < z`` of the undirected simple view.

    Each wedge is expanded only at its lowest-(degree, id) corner, which
    bounds any corner's expansion by about sqrt(2m) partners.
    """
    o, _ = _oriented(g)
    w1 = o.select(F.col("a"), F.col("b").alias("v"))
    w2 = o.select(F.col("a"), F.col("b").alias("w"))
    wedges = w1.join(w2, "a").filter(F.col("v") < F.col("w"))
    close = o.select(F.least("a", "b").alias("v"), F.greatest("a", "b").alias("w"))
    tri = wedges.join(close, ["v", "w"], "left_semi")
    return tri.select(F.array_sort(F.array("a", "v", "w")).alias("t")).select(
        F.col("t")[0].alias("x"), F.col("t")[1].alias("y"), F.col("t")[2].alias("z"))


def clustering(g: Graph) -> DataFrame:
    """``id, degree, triangles, clustering, transitivity`` (undirected view)."""
    tri = triangles(g)
    _, deg = _oriented(g)
    per = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    out = deg.join(per, "id", "left").fillna(0, ["triangles"])
    tot = out.agg(F.sum("triangles").alias("_t3"),
                  F.sum(F.col("degree") * (F.col("degree") - 1) / 2).alias("_paths"))
    out = attach_totals(out, tot)
    d = F.col("degree")
    return out.select(
        "id", d.cast("bigint").alias("degree"), F.col("triangles").cast("bigint"),
        F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).otherwise(0.0).alias("clustering"),
        F.when(F.col("_paths") > 0, F.col("_t3") / F.col("_paths")).otherwise(0.0).alias("transitivity"))


# G16 ------------------------------------------------------------------------
def core_numbers(g: Graph, max_iter: int = 10_000) -> DataFrame:
    """Core number of every vertex (Seidman 1983): ``id, core, degree``.

    Distributed h-index iteration: each vertex's estimate starts at its
    degree and becomes the largest k such that k neighbours have an estimate
    of at least k; it only decreases and stops at the core number. The h-index
    is computed on per-vertex counts of distinct neighbour estimates, never on
    neighbour lists.
    """
    spark = g.spark
    rounds = Rounds(spark, max_iter, "core_numbers")
    deg = neighbour_counts(g)
    adj = rounds.stationary(g.as_undirected().adjacency().select("src", "dst"))
    est = rounds.cut(deg.select("id", F.col("degree").alias("k"), F.lit(True).alias("changed"), "degree"))
    while True:
        rounds.step()
        nb = (adj.join(est.select(F.col("id").alias("dst"), F.col("k").alias("kn")), "dst")
              .join(est.select(F.col("id").alias("src"), F.col("k").alias("ks")), "src")
              .select(F.col("src").alias("id"), F.least("kn", "ks").alias("e"))
              .groupBy("id", "e").agg(F.count(F.lit(1)).alias("c")))
        w = Window.partitionBy("id").orderBy(F.col("e").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = (nb.withColumn("cum", F.sum("c").over(w))
             .groupBy("id").agg(F.max(F.least("e", "cum")).alias("h")))
        new = est.join(h, "id", "left").select(
            "id", "degree", F.least("k", F.coalesce("h", F.lit(0))).alias("k"), F.col("k").alias("old"))
        new = rounds.cut(new.select("id", "degree", "k", (F.col("k") != F.col("old")).alias("changed")))
        if new.filter("changed").limit(1).count() == 0:
            return new.select("id", F.col("k").cast("int").alias("core"), F.col("degree").cast("bigint"))
        est = new


def k_core(g: Graph, k: int) -> Graph:
    """The k-core: vertices with core number at least k and the edges among them."""
    core = core_numbers(g)
    return subgraph(g, core.filter(F.col("core") >= k).select("id"))


# G17 ------------------------------------------------------------------------
def communities(g: Graph, iters: int = 10) -> DataFrame:
    """Synchronous weighted label propagation (Raghavan et al. 2007) for
    exactly ``iters`` rounds: a label scores the summed weight of neighbours
    holding it plus 1 for the vertex's own label; ties go to the smallest
    label. ``id, label``."""
    spark = g.spark
    rounds = Rounds(spark, iters, "communities")
    adj = rounds.stationary(g.as_undirected().adjacency())
    lab = rounds.cut(g.vertices.select("id", F.col("id").alias("label")))
    for _ in range(iters):
        rounds.step()
        votes = (adj.join(lab.select(F.col("id").alias("src"), "label"), "src")
                 .select(F.col("dst").alias("id"), "label", F.col("weight").cast("double").alias("s")))
        votes = votes.unionByName(lab.select("id", "label", F.lit(1.0).alias("s")))
        score = votes.groupBy("id", "label").agg(F.sum("s").alias("s"))
        best = score.groupBy("id").agg(F.min(F.struct((-F.col("s")).alias("ns"), "label")).alias("b"))
        lab = rounds.cut(best.select("id", F.col("b.label").alias("label")))
    return lab


# G18 ------------------------------------------------------------------------
def modularity(g: Graph, labels: DataFrame) -> DataFrame:
    """Per community of an undirected weighted graph (Newman and Girvan 2004):
    ``community, n_members, internal_weight, cut_weight, term``; the terms
    sum to the modularity. ``labels`` is ``id, community``."""
    u = g.as_undirected()
    e = (u.edges.join(labels.select(F.col("id").alias("src"), F.col("community").alias("cs")), "src")
         .join(labels.select(F.col("id").alias("dst"), F.col("community").alias("cd")), "dst"))
    total = u.edges.agg(F.sum("weight").alias("_W"))
    sides = e.select(F.explode(F.array(
        F.struct(F.col("cs").alias("c"), F.when(F.col("cs") == F.col("cd"), F.col("weight")).otherwise(0).alias("i"),
                 F.when(F.col("cs") != F.col("cd"), F.col("weight")).otherwise(0).alias("x"),
                 F.col("weight").alias("v")),
        F.struct(F.col("cd").alias("c"), F.lit(0).alias("i"),
                 F.when(F.col("cs") != F.col("cd"), F.col("weight")).otherwise(0).alias("x"),
                 F.col("weight").alias("v")))).alias("s"))
    per = sides.groupBy(F.col("s.c").alias("community")).agg(
        F.sum("s.i").alias("internal_weight"), F.sum("s.x").alias("cut_weight"), F.sum("s.v").alias("vol"))
    members = labels.groupBy("community").agg(F.count(F.lit(1)).alias("n_members"))
    out = attach_totals(per.join(members, "community", "left"), total)
    return out.select(
        "community", F.col("n_members").cast("bigint"), "internal_weight",
        "cut_weight",
        (F.col("internal_weight") / F.col("_W") - F.pow(F.col("vol") / (2 * F.col("_W")), 2)).alias("term"))


def unlinked_pairs(adj: DataFrame, max_degree: int, marked: DataFrame | None = None,
                   pairs_a_task: int = 2_000_000) -> DataFrame:
    """Every unlinked pair that shares a neighbour of at most ``max_degree`` neighbours, once.

    ``adj`` has each tie in both directions (``src, dst``). Returns ``a, b`` (a < b), their
    degrees ``da, db``, the number of shared neighbours ``shared`` and ``aa``, the sum of
    1 / log degree over these; ``marked`` tells whether the pair is in the table of that name
    (``src, dst``, in any direction). A pair belongs to its vertex of lower (degree, id), so no hub
    gathers the pairs of all its partners. Shared neighbours send each owner one list of
    partners; the pairs themselves are only written out, counted and left in that task.
    """
    deg = adj.groupBy("src").agg(F.count(F.lit(1)).alias("ds"))
    ties = adj.join(deg, "src").join(deg.select(F.col("src").alias("dst"), F.col("ds").alias("dd")), "dst")
    d = F.col("ds").cast("double")
    paths = deg.filter(F.col("ds") <= max_degree).agg(F.sum(d * (d - 1) / 2)).first()[0] or 0
    tasks = max(int(paths / pairs_a_task) + 1, int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    around = (ties.filter(F.col("ds") <= max_degree).groupBy("src", "ds")
              .agg(F.array_sort(F.collect_list(F.struct("dd", "dst"))).alias("n"))
              .select("ds", F.col("n.dst").alias("ids"), F.col("n.dd").alias("degrees")))
    after = F.col("i") + 2
    shared = (around.select("ds", "ids", "degrees", F.posexplode("ids").alias("i", "owner"))
              .filter(F.col("i") < F.size("ids") - 1)
              .select("owner", F.get("degrees", F.col("i")).alias("own"), F.slice("ids", after, F.size("ids")).alias("ids"),
                      F.slice("degrees", after, F.size("ids")).alias("degrees"),
                      (1.0 / F.log(F.greatest("ds", F.lit(2)))).alias("w")))
    # Ties and marked pairs meet the pairs in the same tasks, as lists of one partner without weight.
    known = ties.withColumn("mark", F.lit(2))
    if marked is not None:
        both = marked.select("src", "dst").unionAll(marked.select("dst", "src"))
        known = known.unionByName(both.join(deg, "src").join(
            deg.select(F.col("src").alias("dst"), F.col("ds").alias("dd")), "dst").withColumn("mark", F.lit(1)))
    known = (known.filter(F.struct("ds", "src") < F.struct("dd", "dst"))
             .select(F.col("src").alias("owner"), F.col("ds").alias("own"), F.array("dst").alias("ids"),
                     F.array("dd").alias("degrees"), F.lit(None).cast("double").alias("w"), "mark"))
    pairs = (shared.withColumn("mark", F.lit(0)).unionAll(known).repartition(tasks, "owner")
             .select("owner", "own", "w", "mark", F.inline(F.arrays_zip("ids", "degrees")).alias("other", "others"))
             .groupBy("owner", "other").agg(F.max("own").alias("own"), F.max("others").alias("others"),
                                            F.count("w").alias("shared"), F.sum("w").alias("aa"),
                                            F.max("mark").alias("mark"))
             .filter((F.col("shared") > 0) & (F.col("mark") < 2)))
    first = F.col("owner") < F.col("other")
    return pairs.select(F.least("owner", "other").alias("a"), F.greatest("owner", "other").alias("b"),
                        F.when(first, F.col("own")).otherwise(F.col("others")).alias("da"),
                        F.when(first, F.col("others")).otherwise(F.col("own")).alias("db"), "shared", "aa",
                        (F.col("mark") == 1).alias("marked"))


# G19 ------------------------------------------------------------------------
def similarity(g: Graph, k: int, max_degree: int | None = None, method: str = "jaccard") -> DataFrame:
    """Top ``k`` unlinked two-hop partners per vertex (Liben-Nowell and
    Kleinberg 2007): ``id, place, candidate_id, shared, score``; ties by
    candidate id. ``method`` is ``jaccard`` (shared / union of neighbourhoods),
    ``common`` (shared neighbours) or ``adamic_adar`` (sum of 1 / log degree
    of the shared neighbours).

    Neighbours with more than ``max_degree`` neighbours never serve as the
    shared neighbour, which bounds the pairs any one vertex expands.
    """
    adj = g.as_undirected().adjacency().select("src", "dst")
    found = leading_partners(adj, k, max_degree, method)
    common = F.lit(0)
    if max_degree is not None and method == "jaccard":
        # Common neighbours above max_degree still count in |N(u) | N(v)|: each
        # vertex carries the (short) sorted list of such hubs it touches.
        many = adj.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_degree)
        hubs = adj.join(many, "src").groupBy("dst").agg(F.array_sort(F.collect_list("src")).alias("hubs"))
        found = (found.join(hubs.toDF("id", "hu"), "id", "left").join(hubs.toDF("candidate_id", "hv"), "candidate_id", "left"))
        both = F.col("hu").isNotNull() & F.col("hv").isNotNull()
        common = F.when(both, F.size(F.array_intersect("hu", "hv"))).otherwise(0)
    union = F.col("d_id") + F.col("d_candidate") - F.col("shared") - common
    score = {"jaccard": F.col("shared") / union, "common": F.col("shared").cast("double"),
             "adamic_adar": F.col("aa")}[method]
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("candidate_id"))
    top = (found.select("id", "candidate_id", "shared", score.alias("score"))
           .withColumn("place", F.row_number().over(w).cast("int")).filter(F.col("place") <= k))
    return top.select("id", "place", "candidate_id", "shared", "score")


# G20 ------------------------------------------------------------------------
def spanning_forest(g: Graph, maximum: bool = True, max_iter: int = 200) -> DataFrame:
    """Unique minimum (or maximum) spanning forest of the undirected view
    under the order (weight, src, dst) (Borůvka 1926): ``src, dst, weight``.

    Each round every component picks its best outgoing edge; picked edges
    join the forest and components merge through a components run on the
    component graph of the picked edges.
    """
    spark = g.spark
    rounds = Rounds(spark, max_iter, "spanning_forest")
    e = g.as_undirected().edges.select("src", "dst", "weight")
    e = rounds.cut(e)
    w_key = -F.col("weight") if maximum else F.col("weight")
    comp = rounds.cut(e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                      .select("id", F.col("id").alias("c")))
    forest = None
    while True:
        rounds.step()
        ec = (e.join(comp.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
              .join(comp.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
              .filter(F.col("cs") != F.col("cd")))
        ec = rounds.cut(ec)
        if ec.limit(1).count() == 0:
            break
        key = F.struct(w_key.alias("k"), F.col("src"), F.col("dst"), F.col("weight"), F.col("cs"), F.col("cd"))
        sides = ec.select(F.explode(F.array(
            F.struct(F.col("cs").alias("c"), key.alias("e")),
            F.struct(F.col("cd").alias("c"), key.alias("e")))).alias("x"))
        picked = sides.groupBy(F.col("x.c").alias("c")).agg(F.min("x.e").alias("e"))
        picked = rounds.cut(picked.select("e.*").distinct())
        new_edges = picked.select("src", "dst", "weight")
        forest = new_edges if forest is None else forest.unionByName(new_edges)
        forest = rounds.cut(forest)
        cg = Graph(comp.select(F.col("c").alias("id")).distinct(),
                   picked.select(F.col("cs").alias("src"), F.col("cd").alias("dst"), F.lit(1).alias("weight")),
                   directed=False)
        merged = components(cg)
        comp = rounds.cut(comp.join(merged.select(F.col("id").alias("c"), "component"), "c")
                          .select("id", F.col("component").alias("c")))
    if forest is None:
        return e.limit(0)
    return forest


# G21 ------------------------------------------------------------------------
def tree_levels(spark: SparkSession, nodes: DataFrame, max_iter: int = 100_000) -> DataFrame:
    """Depth in a parent-pointer forest: ``id, level, root_id, in_cycle``.

    ``nodes`` has ``id, parent``. A node whose parent is NULL or unknown is a
    root (level 0). Levels spread downward from the roots one layer per
    round; nodes never reached sit on a parent cycle or below one.
    """
    rounds = Rounds(spark, max_iter, "tree_levels")
    nodes = rounds.cut(nodes.select("id", "parent"))
    known = nodes.select(F.col("id").alias("parent"))
    roots = nodes.join(known, "parent", "left_anti").select("id", F.lit(0).alias("level"),
                                                             F.col("id").alias("root_id"))
    frontier = rounds.add("placed", roots)
    depth = 0
    while True:
        rounds.step()
        depth += 1
        kids = (nodes.join(frontier.select(F.col("id").alias("parent"), "root_id"), "parent")
                .select("id", F.lit(depth).alias("level"), "root_id"))
        frontier = rounds.add("placed", kids)
        if frontier.isEmpty():
            break
    out = nodes.select("id").join(rounds.table("placed").drop("part"), "id", "left")
    return out.select("id", F.col("level").cast("int"), "root_id",
                      F.col("level").isNull().alias("in_cycle"))


def dag_levels(g: Graph, max_iter: int = 100_000) -> DataFrame:
    """Topological level (longest path of edges from a source) and heaviest
    incoming path weight of a DAG: ``id, level, path_weight``; raises on a cycle."""
    spark = g.spark
    rounds = Rounds(spark, max_iter, "dag_levels")
    edges = rounds.cut(g.edges.select("src", "dst", "weight"))
    remaining = rounds.cut(g.vertices.select("id"))
    state = g.vertices.select("id", F.lit(0).alias("level"), F.lit(0.0).alias("path_weight"))
    state = rounds.cut(state)
    level = 0
    while remaining.limit(1).count() > 0:
        rounds.step()
        has_in = edges.select(F.col("dst").alias("id")).distinct()
        peel = remaining.join(has_in, "id", "left_anti")
        peel = rounds.cut(peel.join(state, "id"))
        if peel.limit(1).count() == 0:
            raise ValueError("dag_levels: the graph has a cycle")
        peel = rounds.add("levels", peel.withColumn("level", F.lit(level)))
        out = (edges.join(peel.select(F.col("id").alias("src"), "path_weight"), "src")
               .groupBy(F.col("dst").alias("id"))
               .agg(F.max(F.col("path_weight") + F.col("weight")).alias("pw")))
        state = rounds.cut(state.join(out, "id", "left").select(
            "id", "level", F.greatest("path_weight", F.coalesce("pw", "path_weight")).alias("path_weight")))
        remaining = rounds.cut(remaining.join(peel.select("id"), "id", "left_anti"))
        edges = rounds.cut(edges.join(peel.select(F.col("id").alias("src")), "src", "left_anti"))
        level += 1
    found = rounds.table("levels")
    return (state if found is None else found).select("id", "level", "path_weight")


# G22 ------------------------------------------------------------------------
def component_profile(g: Graph) -> DataFrame:
    """One row: n_vertices, n_components, largest_component, connected_pairs."""
    sizes = components(g).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_vertices"),
        F.count(F.lit(1)).cast("bigint").alias("n_components"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest_component"),
        F.coalesce(F.sum(F.expr("size * (size - 1) div 2")), F.lit(0)).cast("bigint")
        .alias("connected_pairs"))


def removal_impact(g: Graph, removed: DataFrame) -> DataFrame:
    """Component profile before and after removing the ``removed`` ids."""
    before = component_profile(g).withColumn("scenario", F.lit("before"))
    kept = g.vertices.join(removed.select("id"), "id", "left_anti")
    after = component_profile(subgraph(g, kept)).withColumn("scenario", F.lit("after"))
    cols = ["scenario", "n_vertices", "n_components", "largest_component", "connected_pairs"]
    return before.select(cols).unionByName(after.select(cols))


def projection(df: DataFrame, group: str, item: str, min_weight: int = 1,
               max_group: int | None = None) -> DataFrame:
    """Co-occurrence graph (G2): items linked by the number of groups they share,
    ``a < b``. Groups with more than ``max_group`` distinct items are skipped."""
    pairs = df.select(F.col(group).alias("g"), F.col(item).alias("i")).distinct()
    if max_group is not None:
        sizes = pairs.groupBy("g").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= max_group)
        pairs = pairs.join(sizes.select("g"), "g", "left_semi")
    a = pairs.select("g", F.col("i").alias("a"))
    b = pairs.select("g", F.col("i").alias("b"))
    co = a.join(b, "g").filter(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("weight"))
    return co.filter(F.col("weight") >= min_weight)


__all__ = [
    "Graph", "from_edges", "projection", "subgraph", "degrees", "summary", "assortativity",
    "components", "strong_components", "reach", "shortest_paths", "traced_paths", "pagerank", "eigenvector",
    "closeness", "betweenness", "triangles", "clustering", "core_numbers", "k_core",
    "communities", "modularity", "similarity", "spanning_forest", "tree_levels", "dag_levels",
    "component_profile", "removal_impact", "neighbour_counts",
]
