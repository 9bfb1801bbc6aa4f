"""Graph jobs over the account network of settled transfers.

The transfer graph links accounts by their current, completed transfers
between two known, different accounts; an edge's weight is the number of
such transfers. Its vertices are every account plus every transfer endpoint
(external accounts included), so isolated accounts appear in per-vertex
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim
from netframe.operators import graph as gr
from netframe.plans.common import current, with_usd
from netframe.plans.reports import CURRENT_SQL
from netframe.sources.payments import (
    HOUSE_ACCOUNTS, PAYROLL_ACCOUNTS, account_ids, graph_transfers, load, norm_currency,
    transfer_edges,
)


def transfer_graph(spark: SparkSession, data_dir: str, directed: bool = True,
                   with_accounts: bool = True) -> gr.Graph:
    """The account graph of settled transfers (weights = transfer counts)."""
    e = transfer_edges(spark, data_dir)
    v = account_ids(spark, data_dir) if with_accounts else None
    g = gr.from_edges(e, weight="weight", directed=True, vertices=v)
    return g if directed else g.as_undirected()


def _fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load(spark, data_dir, "case_reviews").filter(F.col("outcome") == "fraud")
            .select(F.col("account_id").alias("id")).distinct())


def _ids(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


EDGE_CTES = f"""{CURRENT_SQL.strip()},
e AS (SELECT src_account_id AS src, dst_account_id AS dst, count(*) AS w FROM cur
      WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
        AND src_account_id <> dst_account_id GROUP BY 1, 2),
v AS (SELECT account_id AS id FROM accounts UNION SELECT src FROM e UNION SELECT dst FROM e)"""
EDGES_SQL = "WITH " + EDGE_CTES


# ---------------------------------------------------------------------------
def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree, weighted degrees and degree centrality."""
    d = gr.degrees(transfer_graph(spark, data_dir))
    return d.withColumnRenamed("id", "account_id")


ACCOUNT_DEGREES_SQL = f"""
{EDGES_SQL},
o AS (SELECT src AS id, count(*) AS od, sum(w) AS ow FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS idg, sum(w) AS iw FROM e GROUP BY 1)
SELECT v.id AS account_id, coalesce(idg, 0)::BIGINT AS in_degree, coalesce(od, 0)::BIGINT AS out_degree,
       (coalesce(idg, 0) + coalesce(od, 0))::BIGINT AS degree, coalesce(iw, 0)::BIGINT AS in_weight,
       coalesce(ow, 0)::BIGINT AS out_weight,
       (coalesce(idg, 0) + coalesce(od, 0)) / ((SELECT count(*) FROM v) - 1) AS centrality
FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, edges, isolated accounts, density and reciprocity."""
    return gr.summary(transfer_graph(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""
{EDGES_SQL}
SELECT (SELECT count(*) FROM v)::BIGINT AS n_vertices, (SELECT count(*) FROM e)::BIGINT AS n_edges,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e UNION SELECT dst FROM e))::BIGINT AS n_isolated,
  (SELECT count(*) FROM e) / ((SELECT count(*) FROM v) * ((SELECT count(*) FROM v) - 1)) AS density,
  (SELECT count(*) FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src) / (SELECT count(*) FROM e) AS reciprocity
"""


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of endpoint degrees over the undirected transfer graph."""
    return gr.assortativity(transfer_graph(spark, data_dir, with_accounts=False))


DEGREE_ASSORTATIVITY_SQL = f"""
{EDGES_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
m AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u),
d AS (SELECT x AS id, count(*) AS deg FROM m GROUP BY 1)
SELECT ((SELECT count(*) FROM u))::BIGINT AS n_edges, corr(dx.deg, dy.deg) AS assortativity
FROM m JOIN d dx ON m.x = dx.id JOIN d dy ON m.y = dy.id
"""


def clustering_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles, local clustering coefficient and transitivity per account."""
    c = gr.clustering(transfer_graph(spark, data_dir))
    return c.withColumnRenamed("id", "account_id")


CLUSTERING_TRIANGLES_SQL = f"""
{EDGES_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
m AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u),
d AS (SELECT x AS id, count(*) AS deg FROM m GROUP BY 1),
t AS (SELECT u1.a AS x, u1.b AS y, u2.b AS z FROM u u1 JOIN u u2 ON u1.a = u2.a AND u1.b < u2.b
      JOIN u u3 ON u3.a = u1.b AND u3.b = u2.b),
pt AS (SELECT id, count(*) AS tri FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY 1),
tot AS (SELECT (SELECT count(*) FROM t) * 3.0 AS t3, (SELECT sum(deg * (deg - 1) / 2) FROM d) AS paths)
SELECT v.id AS account_id, coalesce(deg, 0)::BIGINT AS degree, coalesce(tri, 0)::BIGINT AS triangles,
  CASE WHEN coalesce(deg, 0) >= 2 THEN 2.0 * coalesce(tri, 0) / (deg * (deg - 1)) ELSE 0.0 END AS clustering,
  CASE WHEN paths > 0 THEN t3 / paths ELSE 0.0 END AS transitivity
FROM v LEFT JOIN d USING (id) LEFT JOIN pt USING (id), tot
"""


def institution_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity terms of the transfer graph partitioned by account institution."""
    g = transfer_graph(spark, data_dir)
    acc = load(spark, data_dir, "accounts").select(F.col("account_id").alias("id"), "institution_id")
    labels = g.vertices.join(acc, "id", "left").select(
        "id", F.coalesce("institution_id", F.lit(-1)).cast("bigint").alias("community"))
    return gr.modularity(g, labels)


INSTITUTION_MODULARITY_SQL = f"""
{EDGES_SQL},
u AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(w) AS w FROM e GROUP BY 1, 2),
lab AS (SELECT v.id, coalesce(acc.institution_id, -1) AS c FROM v LEFT JOIN accounts acc ON v.id = acc.account_id),
ue AS (SELECT la.c AS ca, lb.c AS cb, w FROM u JOIN lab la ON u.a = la.id JOIN lab lb ON u.b = lb.id),
s AS (SELECT ca AS c, CASE WHEN ca = cb THEN w ELSE 0 END AS i, CASE WHEN ca <> cb THEN w ELSE 0 END AS x, w AS v FROM ue
      UNION ALL SELECT cb, 0, CASE WHEN ca <> cb THEN w ELSE 0 END, w FROM ue),
per AS (SELECT c, sum(i) AS i, sum(x) AS x, sum(v) AS vol FROM s GROUP BY c),
mem AS (SELECT c, count(*) AS n FROM lab GROUP BY c),
tw AS (SELECT sum(w) AS W FROM u)
SELECT per.c::BIGINT AS community, mem.n::BIGINT AS n_members, per.i::BIGINT AS internal_weight,
       per.x::BIGINT AS cut_weight, per.i / W - pow(vol / (2 * W), 2) AS term
FROM per JOIN mem USING (c), tw
"""


def link_suggestions(spark: SparkSession, data_dir: str, k: int = 5,
                     max_degree: int = 1000) -> DataFrame:
    """Per account, the ``k`` unlinked accounts with the highest Jaccard overlap."""
    g = transfer_graph(spark, data_dir, with_accounts=False)
    s = gr.similarity(g, k, max_degree)
    return s.select(F.col("id").alias("account_id"), "place", "candidate_id", "shared", "score")


def hub_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and connected pairs before and after removing exchange accounts."""
    g = transfer_graph(spark, data_dir, directed=False)
    exchanges = (load(spark, data_dir, "accounts").filter(lower_trim("holder_kind") == "exchange")
                 .select(F.col("account_id").alias("id")))
    return gr.removal_impact(g, exchanges)


HUB_REMOVAL_IMPACT_SQL = f"""
WITH RECURSIVE {EDGE_CTES},
ex AS (SELECT account_id AS id FROM accounts WHERE lower(trim(holder_kind)) = 'exchange'),
m AS (SELECT src AS x, dst AS y FROM e UNION SELECT dst, src FROM e),
r(id, c) AS (SELECT id, id FROM v UNION SELECT m.y, r.c FROM r JOIN m ON r.id = m.x),
v2 AS (SELECT id FROM v WHERE id NOT IN (SELECT id FROM ex)),
m2 AS (SELECT x, y FROM m WHERE x IN (SELECT id FROM v2) AND y IN (SELECT id FROM v2)),
r2(id, c) AS (SELECT id, id FROM v2 UNION SELECT m2.y, r2.c FROM r2 JOIN m2 ON r2.id = m2.x),
s1 AS (SELECT c, count(*) AS n FROM (SELECT id, min(c) AS c FROM r GROUP BY id) GROUP BY c),
s2 AS (SELECT c, count(*) AS n FROM (SELECT id, min(c) AS c FROM r2 GROUP BY id) GROUP BY c)
SELECT 'before' AS scenario, sum(n)::BIGINT AS n_vertices, count(*)::BIGINT AS n_components,
       max(n)::BIGINT AS largest_component, sum(n * (n - 1) / 2)::BIGINT AS connected_pairs FROM s1
UNION ALL
SELECT 'after', sum(n)::BIGINT, count(*)::BIGINT, max(n)::BIGINT, sum(n * (n - 1) / 2)::BIGINT FROM s2
"""


def strongest_tie_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum spanning forest of the undirected graph weighted by transfer counts."""
    g = transfer_graph(spark, data_dir, directed=False, with_accounts=False)
    f = gr.spanning_forest(g, maximum=True)
    return f.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").cast("bigint"))


def ownership_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top owner in the parent-account hierarchy, marking cycles."""
    acc = load(spark, data_dir, "accounts").select(F.col("account_id").alias("id"),
                                                   F.col("parent_account_id").alias("parent"))
    lv = gr.tree_levels(spark, acc)
    kids = acc.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    out = lv.join(kids, "id", "left").fillna(0, ["n_children"])
    return out.select(F.col("id").alias("account_id"), "level", "root_id", "in_cycle",
                      F.col("n_children").cast("bigint"))


OWNERSHIP_LEVELS_SQL = """
WITH RECURSIVE walk AS (
  SELECT account_id AS id, account_id AS root_id, 0 AS level FROM accounts
  WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL
  SELECT a.account_id, w.root_id, w.level + 1 FROM accounts a JOIN walk w ON a.parent_account_id = w.id
),
kids AS (SELECT parent_account_id AS id, count(*) AS n FROM accounts GROUP BY 1)
SELECT a.account_id, w.level::INT AS level, w.root_id, w.id IS NULL AS in_cycle,
       coalesce(kids.n, 0)::BIGINT AS n_children
FROM accounts a LEFT JOIN walk w ON a.account_id = w.id LEFT JOIN kids ON kids.id = a.account_id
"""


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component (smallest member) and its size per account."""
    c = gr.component_sizes(gr.components(transfer_graph(spark, data_dir)))
    return c.select(F.col("id").alias("account_id"), "component", F.col("size").cast("bigint"))


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGE_CTES},
m AS (SELECT src AS x, dst AS y FROM e UNION SELECT dst, src FROM e),
r(id, c) AS (SELECT id, id FROM v UNION SELECT m.y, r.c FROM r JOIN m ON r.id = m.x),
lab AS (SELECT id, min(c) AS component FROM r GROUP BY id)
SELECT id AS account_id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM lab
"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected component (smallest member) and its size per account."""
    c = gr.component_sizes(gr.strong_components(transfer_graph(spark, data_dir)))
    return c.select(F.col("id").alias("account_id"), "component", F.col("size").cast("bigint"))


def funds_reach(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Accounts reachable from confirmed fraud accounts within ``max_hops`` transfers."""
    g = transfer_graph(spark, data_dir, with_accounts=False)
    hops = gr.reach(g, _fraud_accounts(spark, data_dir), max_hops)
    best = hops.groupBy("id").agg(
        F.min(F.struct("hops", "source")).alias("b"), F.count_distinct("source").alias("n_sources"))
    return best.select(F.col("id").alias("account_id"), F.col("b.hops").cast("int").alias("hops"),
                       F.col("b.source").alias("nearest_source"), F.col("n_sources").cast("bigint"))


FUNDS_REACH_SQL = f"""
WITH RECURSIVE {EDGE_CTES},
s AS (SELECT DISTINCT account_id AS id FROM case_reviews WHERE outcome = 'fraud'),
r(source, id, hops) AS (SELECT id, id, 0 FROM s
   UNION SELECT r.source, e.dst, r.hops + 1 FROM r JOIN e ON r.id = e.src WHERE r.hops < 3),
b AS (SELECT source, id, min(hops) AS hops FROM r GROUP BY 1, 2)
SELECT id AS account_id, min(hops)::INT AS hops, arg_min(source, (hops, source)) AS nearest_source,
       count(DISTINCT source)::BIGINT AS n_sources
FROM b GROUP BY id
"""


def tie_strength_paths(spark: SparkSession, data_dir: str, sources=PAYROLL_ACCOUNTS, paths: bool = False) -> DataFrame:
    """Least-cost paths from payroll payers; a pair with n transfers costs 1/n, summed as exact decimals.

    With ``paths``, each row also lists the accounts of such a path."""
    g = transfer_graph(spark, data_dir, with_accounts=False)
    cost = (F.lit(1).cast("decimal(31,30)") / F.col("weight").cast("decimal(20,0)")).cast("decimal(37,30)")
    g = gr.Graph(g.vertices, g.edges.withColumn("weight", cost), True)
    found = gr.shortest_paths(g, _ids(spark, sources))
    columns = ["source", F.col("id").alias("account_id"), F.col("distance").cast("double"), F.col("hops").cast("int")]
    if paths:
        found = found.join(gr.traced_paths(found), ["source", "id"])
        columns.append("path")
    return found.filter(F.col("source") != F.col("id")).select(*columns)


def fraud_link_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How suspects are connected: the shortest chain of transfers from each fraud account to another one."""
    fraud = _fraud_accounts(spark, data_dir)
    p = gr.nearest_other(transfer_graph(spark, data_dir, with_accounts=False), fraud)
    return p.select(F.col("id").alias("account_id"), F.element_at("path", -1).alias("linked_account"),
                    (F.size("path") - 1).alias("hops"), "path")


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who pays the important receivers (hubs), and who is paid by the important payers (authorities)."""
    return gr.hubs_authorities(transfer_graph(spark, data_dir)).withColumnRenamed("id", "account_id")


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account, edges weighted by transfer counts."""
    r = gr.pagerank(transfer_graph(spark, data_dir), damping=0.85)
    return r.select(F.col("id").alias("account_id"), "rank")


def fraud_proximity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank personalised on confirmed fraud accounts."""
    r = gr.pagerank(transfer_graph(spark, data_dir), damping=0.85, seeds=_fraud_accounts(spark, data_dir))
    return r.filter(F.col("rank") > 0).select(F.col("id").alias("account_id"), "rank")


def eigenvector_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvector centrality of every account in the undirected graph."""
    x = gr.eigenvector(transfer_graph(spark, data_dir, directed=False))
    return x.select(F.col("id").alias("account_id"), "centrality")


def house_account_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness, harmonic closeness and eccentricity of the twelve house accounts."""
    g = transfer_graph(spark, data_dir, directed=False)
    c = gr.closeness(g, _ids(spark, HOUSE_ACCOUNTS))
    return c.withColumnRenamed("id", "account_id")


def broker_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betweenness summed over shortest paths out of the house accounts."""
    g = transfer_graph(spark, data_dir, directed=False)
    b = gr.betweenness(g, _ids(spark, HOUSE_ACCOUNTS))
    return b.select(F.col("id").alias("account_id"), "betweenness")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number and degree of every account in the undirected graph."""
    c = gr.core_numbers(transfer_graph(spark, data_dir, directed=False))
    return c.select(F.col("id").alias("account_id"), "core", "degree")


def label_propagation_communities(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Communities after ten synchronous rounds of weighted label propagation."""
    lab = gr.communities(transfer_graph(spark, data_dir, directed=False), rounds)
    sizes = lab.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return lab.join(sizes, "label").select(F.col("id").alias("account_id"), "label",
                                           F.col("community_size").cast("bigint"))


def high_risk_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer edges whose both ends are high-risk accounts."""
    g = transfer_graph(spark, data_dir)
    risky = (load(spark, data_dir, "accounts").filter(lower_trim("risk_tier") == "high")
             .select(F.col("account_id").alias("id")))
    s = gr.subgraph(g, risky)
    return s.edges.select("src", "dst", F.col("weight").cast("bigint"))


HIGH_RISK_SUBGRAPH_SQL = f"""
{EDGES_SQL},
h AS (SELECT account_id FROM accounts WHERE lower(trim(risk_tier)) = 'high')
SELECT src, dst, w::BIGINT AS weight FROM e
WHERE src IN (SELECT account_id FROM h) AND dst IN (SELECT account_id FROM h)
"""


def shared_payee_projection(spark: SparkSession, data_dir: str, min_weight: int = 2,
                            max_payers: int = 500) -> DataFrame:
    """Senders linked by the number of receivers both have paid."""
    t = graph_transfers(current(spark, data_dir, ["src_account_id", "dst_account_id", "status"]))
    p = gr.projection(t, "dst_account_id", "src_account_id", min_weight, max_payers)
    return p.select("a", "b", F.col("weight").cast("bigint"))


SHARED_PAYEE_PROJECTION_SQL = f"""
{EDGES_SQL},
p AS (SELECT dst, src FROM e WHERE dst IN (SELECT dst FROM e GROUP BY dst HAVING count(*) <= 500))
SELECT x.src AS a, y.src AS b, count(*)::BIGINT AS weight FROM p x JOIN p y ON x.dst = y.dst AND x.src < y.src
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def fraud_ring_report(spark: SparkSession, data_dir: str, min_amount: float = 3000) -> DataFrame:
    """Strongly connected groups of three or more accounts among large transfers."""
    t = graph_transfers(current(spark, data_dir, ["src_account_id", "dst_account_id", "status", "amount"]))
    t = t.filter(F.col("amount") >= F.lit(min_amount)).select("src_account_id", "dst_account_id")
    g = gr.from_edges(t, "src_account_id", "dst_account_id", directed=True)
    scc = gr.component_sizes(gr.strong_components(g)).filter(F.col("size") >= 3)
    ring_of = scc.select("id", "component")
    inside = (t.join(ring_of.select(F.col("id").alias("src_account_id"), F.col("component").alias("cs")),
                     "src_account_id")
              .join(ring_of.select(F.col("id").alias("dst_account_id"), F.col("component").alias("cd")),
                    "dst_account_id")
              .filter(F.col("cs") == F.col("cd"))
              .groupBy(F.col("cs").alias("component")).agg(F.count(F.lit(1)).alias("ring_transfers")))
    out = scc.join(inside, "component", "left").fillna(0, ["ring_transfers"])
    return out.select(F.col("component").alias("ring_id"), F.col("id").alias("account_id"),
                      F.col("size").cast("bigint").alias("ring_size"),
                      F.col("ring_transfers").cast("bigint"))


def round_trip_triangles(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Time-ordered three-account transfer cycles that return within a week.

    Cycles are found on the account graph first (each triangle listed once
    from its lowest-degree corner), so transfer-level joins run only on the
    edges of directed three-cycles.
    """
    t = graph_transfers(current(spark, data_dir, ["src_account_id", "dst_account_id", "status", "created_at"]))
    t = t.select(F.col("src_account_id").alias("s"), F.col("dst_account_id").alias("d"), "created_at")
    g = gr.from_edges(t, "s", "d", directed=True)
    tri = gr.triangles(g)
    e = g.edges.select(F.col("src").alias("p"), F.col("dst").alias("q"))

    def has(a: str, b: str) -> DataFrame:
        return e.select(F.col("p").alias(a), F.col("q").alias(b))

    fwd = tri.join(has("x", "y"), ["x", "y"], "left_semi").join(has("y", "z"), ["y", "z"], "left_semi") \
        .join(has("z", "x"), ["z", "x"], "left_semi").select("x", "y", "z")
    bwd = tri.join(has("x", "z"), ["x", "z"], "left_semi").join(has("z", "y"), ["z", "y"], "left_semi") \
        .join(has("y", "x"), ["y", "x"], "left_semi").select("x", F.col("z").alias("y"), F.col("y").alias("z"))
    cycles = fwd.unionByName(bwd)
    rot = cycles.select("x", "y", "z", F.explode(F.array(
        F.struct(F.col("x").alias("a"), F.col("y").alias("b"), F.col("z").alias("c")),
        F.struct(F.col("y").alias("a"), F.col("z").alias("b"), F.col("x").alias("c")),
        F.struct(F.col("z").alias("a"), F.col("x").alias("b"), F.col("y").alias("c")))).alias("r"))
    rot = rot.select("x", "y", "z", "r.*")
    win = F.make_interval(days=F.lit(window_days))
    t1 = t.select(F.col("s").alias("a"), F.col("d").alias("b"), F.col("created_at").alias("t1"))
    t2 = t.select(F.col("s").alias("b"), F.col("d").alias("c"), F.col("created_at").alias("t2"))
    t3 = t.select(F.col("s").alias("c"), F.col("d").alias("a"), F.col("created_at").alias("t3"))
    trips = (rot.join(t1, ["a", "b"]).join(t2, ["b", "c"])
             .filter((F.col("t2") > F.col("t1")) & (F.col("t2") <= F.col("t1") + win))
             .join(t3, ["c", "a"])
             .filter((F.col("t3") > F.col("t2")) & (F.col("t3") <= F.col("t1") + win)))
    return trips.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n_trips"),
                                            F.min("t1").alias("first_at"))


ROUND_TRIP_TRIANGLES_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT src_account_id AS s, dst_account_id AS d, created_at FROM cur
      WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
        AND src_account_id <> dst_account_id),
tr AS (SELECT t1.s AS a, t1.d AS b, t2.d AS c, t1.created_at AS t1 FROM t t1
       JOIN t t2 ON t2.s = t1.d AND t2.created_at > t1.created_at AND t2.created_at <= t1.created_at + INTERVAL 7 DAY
       JOIN t t3 ON t3.s = t2.d AND t3.d = t1.s AND t3.created_at > t2.created_at
                AND t3.created_at <= t1.created_at + INTERVAL 7 DAY
       WHERE t2.d <> t1.s AND t2.d <> t1.d),
n AS (SELECT CASE WHEN a < b AND a < c THEN a WHEN b < c THEN b ELSE c END AS x,
             CASE WHEN a < b AND a < c THEN b WHEN b < c THEN c ELSE a END AS y,
             CASE WHEN a < b AND a < c THEN c WHEN b < c THEN a ELSE b END AS z, t1 FROM tr)
SELECT x, y, z, count(*)::BIGINT AS n_trips, min(t1) AS first_at FROM n GROUP BY 1, 2, 3
"""


def build_transfer_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the directed account graph (edges with counts, USD totals and time
    range; vertices flagged whether they are known accounts) and return the edges."""
    from netframe.session import work_dir
    t = graph_transfers(current(spark, data_dir, ["src_account_id", "dst_account_id", "status",
                                                  "amount", "currency", "created_at"]))
    t = with_usd(t.withColumn("currency", norm_currency()), load(spark, data_dir, "fx_rates"))
    edges = t.groupBy(F.col("src_account_id").alias("src"), F.col("dst_account_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.coalesce(F.sum("usd_amount"), F.lit(0.0)).alias("usd_total"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    out = out_dir or work_dir(spark, "transfer-graph")
    edges.write.mode("errorifexists").parquet(f"{out}/edges")
    written = spark.read.parquet(f"{out}/edges")
    acc = account_ids(spark, data_dir).withColumn("in_accounts", F.lit(True))
    ends = written.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    vertices = (acc.join(ends, "id", "full").select("id", F.coalesce("in_accounts", F.lit(False))
                                                    .alias("in_accounts")))
    vertices.write.mode("errorifexists").parquet(f"{out}/vertices")
    return written


BUILD_TRANSFER_GRAPH_SQL = f"""
WITH {CURRENT_SQL},
q AS (SELECT DISTINCT upper(trim(currency)) AS currency, quoted_at, usd_per_unit
      FROM fx_rates WHERE usd_per_unit IS NOT NULL),
t AS (SELECT *, upper(trim(currency)) AS ccy FROM cur
      WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
        AND src_account_id <> dst_account_id),
u AS (SELECT t.*, t.amount::DOUBLE * (CASE WHEN t.ccy = 'USD' THEN 1.0 ELSE q.usd_per_unit END) AS usd
      FROM t ASOF LEFT JOIN q ON t.ccy = q.currency AND t.created_at >= q.quoted_at)
SELECT src_account_id AS src, dst_account_id AS dst, count(*)::BIGINT AS n_transfers,
       coalesce(sum(usd), 0.0) AS usd_total, min(created_at) AS first_at, max(created_at) AS last_at
FROM u GROUP BY 1, 2
"""
