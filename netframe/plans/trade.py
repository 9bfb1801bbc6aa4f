"""Trade between nations, from the order tables (suppliers, customers, line items)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.operators import graph as gr
from netframe.operators.tables import top_k
from netframe.sources.payments import load


def trade_graph(spark: SparkSession, data_dir: str) -> gr.Graph:
    """Directed graph from supplier nation to customer nation weighted by
    revenue (extended price less discount, in exact decimals); a nation's
    trade with itself is left out."""
    li = load(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
    orders = load(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    cust = load(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    supp = load(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    revenue = (F.col("l_extendedprice").cast("decimal(12,2)")
               * (F.lit(1) - F.col("l_discount").cast("decimal(3,2)")))
    flows = (li.join(orders, li.l_orderkey == orders.o_orderkey)
             .join(cust, orders.o_custkey == cust.c_custkey)
             .join(supp, li.l_suppkey == supp.s_suppkey)
             .select(F.col("s_nationkey").alias("src"), F.col("c_nationkey").alias("dst"), revenue.alias("w")))
    return gr.from_edges(flows, weight="w", directed=True)


def nation_trade_exports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nations exporting the most, with their number of partner nations."""
    g = trade_graph(spark, data_dir)
    deg = gr.degrees(g).select("id", "out_degree")
    exports = g.edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("exports"))
    nation = load(spark, data_dir, "nation").select(F.col("n_nationkey").alias("id"), F.col("n_name").alias("nation"))
    per = exports.join(deg, "id").join(nation, "id").select(
        "nation", F.col("out_degree").alias("partners"), "exports")
    top = top_k(per, [F.col("exports").desc(), F.col("nation")], k)
    return top.select("nation", "partners", "exports")


NATION_TRADE_EXPORTS_SQL = """
WITH trade AS (
  SELECT s_nationkey AS src, c_nationkey AS dst,
         sum(l_extendedprice::DECIMAL(12,2) * (1 - l_discount::DECIMAL(3,2))) AS weight
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
  JOIN supplier ON l_suppkey = s_suppkey
  WHERE s_nationkey <> c_nationkey GROUP BY 1, 2)
SELECT n_name AS nation, count(*)::BIGINT AS partners, sum(weight) AS exports
FROM trade JOIN nation ON src = n_nationkey
GROUP BY n_name ORDER BY exports DESC, n_name LIMIT 5
"""
