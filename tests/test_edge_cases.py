"""Small cases at the edges: NULL keys, exact limits, odd payloads, long chains and unfinished batches."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from netframe.operators import charts, graph, tables
from netframe.plans import behaviour
from netframe.streaming.state import BatchLog, table_stream


def test_null_keys_stay(spark):
    rows = spark.createDataFrame([(None, 1.0), ("a", 2.0), ("a", 3.0)], "k string, v double")
    assert [tuple(r) for r in tables.deduplicate(rows, ["k"], ["v"], keep="none").select("k", "v").collect()] == [(None, 1.0)]
    assert {r.k: r.n for r in charts.box_stats(rows, ["k"], "v").collect()} == {None: 1, "a": 2}
    timed = rows.withColumn("at", F.lit("2025-01-01").cast("timestamp_ntz"))
    assert {r.k: r.n for r in tables.resample(timed, ["k"], "at", "day", {}).collect()} == {None: 1, "a": 2}


def test_treemap_by_amount(spark):
    rows = spark.createDataFrame([("x", "p", 1.5), ("x", "q", 2.0), ("y", "p", 4.0)], "a string, b string, amount double")
    nodes = {r.id: r.value for r in charts.hierarchy(rows, ["a", "b"], value=F.sum("amount")).collect()}
    assert sorted(nodes.values()) == [1.5, 2.0, 3.5, 4.0, 4.0, 7.5]


def test_fractional_weights_stay(spark):
    g = graph.from_edges(spark.createDataFrame([(1, 2, 0.5), (3, 2, 0.25)], "src long, dst long, w double"), weight="w")
    assert {r.id: r.in_weight for r in graph.degrees(g).collect()}[2] == 0.75


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(5000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = graph.connected_labels(edges, max_iter=30)
    assert labels.count() == 5000 and labels.filter("component <> 0").count() == 0


def test_pass_through_compares_exactly(spark, tmp_path):
    columns = ("transfer_id long, src_account_id long, dst_account_id long, amount decimal(18,2), currency string, "
               "status string, created_at timestamp_ntz, ingested_at timestamp_ntz")
    paid = [(1, 9, "400.20"), (2, 9, "300.00"), (3, 9, "300.00"), (9, 4, "800.16")]
    rows = spark.createDataFrame([(i, a, b, Decimal(x)) for i, (a, b, x) in enumerate(paid)],
                                 "transfer_id long, src_account_id long, dst_account_id long, amount decimal(18,2)")
    day = F.lit("2025-05-05 10:00:00").cast("timestamp_ntz")
    full = rows.withColumns({"currency": F.lit("USD"), "status": F.lit("completed"), "created_at": day, "ingested_at": day})
    full.selectExpr(*[c.split()[0] for c in columns.split(", ")]).write.parquet(f"{tmp_path}/transfers.parquet")
    assert [r.account_id for r in behaviour.pass_through_days(spark, str(tmp_path)).collect()] == [9]


def test_unfinished_batches_and_folder_tables(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log")
    (tmp_path / "log" / "batch=0" / "_temporary").mkdir(parents=True)
    assert log.all() is None
    log.write(spark.range(3), 1)
    assert log.all().count() == 3
    spark.range(10).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    query = (table_stream(spark, str(tmp_path), "numbers", "id long").writeStream.format("memory").queryName("numbers")
             .option("checkpointLocation", f"{tmp_path}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("numbers").count() == 10
