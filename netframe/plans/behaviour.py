"""Behavioural reports: who pays whom, how often and how unusually."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.operators.iterate import Rounds
from netframe.operators.tables import exact_quantiles
from netframe.plans.common import current
from netframe.plans.reports import CURRENT_SQL
from netframe.sources.payments import graph_transfers, load, norm_currency


def institution_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled transfer counts between sender and receiver institutions."""
    t = current(spark, data_dir, ["src_account_id", "dst_account_id", "status"]).filter(
        F.col("status") == "completed")
    inst = load(spark, data_dir, "institutions").select("institution_id")
    acc = (load(spark, data_dir, "accounts").select("account_id", "institution_id")
           .join(inst, "institution_id", "left_semi"))
    t = (t.join(acc.select(F.col("account_id").alias("src_account_id"),
                           F.col("institution_id").alias("src_institution")), "src_account_id")
         .join(acc.select(F.col("account_id").alias("dst_account_id"),
                          F.col("institution_id").alias("dst_institution")), "dst_account_id"))
    m = t.groupBy("src_institution", "dst_institution").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.count_distinct("src_account_id").alias("n_senders"))
    out_total = m.groupBy("src_institution").agg(F.sum("n_transfers").alias("_out"))
    return m.join(out_total, "src_institution").select(
        "src_institution", "dst_institution", F.col("n_transfers").cast("bigint"),
        F.col("n_senders").cast("bigint"), (F.col("n_transfers") / F.col("_out")).alias("share"))


INSTITUTION_FLOW_MATRIX_SQL = f"""
WITH {CURRENT_SQL},
a AS (SELECT account_id, institution_id FROM accounts
      WHERE institution_id IN (SELECT institution_id FROM institutions)),
t AS (SELECT sa.institution_id AS si, da.institution_id AS di, cur.src_account_id FROM cur
      JOIN a sa ON cur.src_account_id = sa.account_id JOIN a da ON cur.dst_account_id = da.account_id
      WHERE status = 'completed')
SELECT si AS src_institution, di AS dst_institution, count(*)::BIGINT AS n_transfers,
       count(DISTINCT src_account_id)::BIGINT AS n_senders,
       count(*) / sum(count(*)) OVER (PARTITION BY si) AS share
FROM t GROUP BY 1, 2
"""


def sender_amount_outliers(spark: SparkSession, data_dir: str, min_count: int = 10,
                           threshold: float = 3.5) -> DataFrame:
    """USD transfers far from the sender's median by a robust (MAD) z-score."""
    t = (current(spark, data_dir, ["src_account_id", "amount", "currency"])
         .filter(F.col("src_account_id").isNotNull() & F.col("amount").isNotNull()
                 & (norm_currency() == "USD"))
         .select("transfer_id", "src_account_id", "amount", F.col("amount").cast("double").alias("x")))
    med = exact_quantiles(t, ["src_account_id"], "x", [0.5]).filter(F.col("n") >= min_count)
    med = med.select("src_account_id", F.col("q_0").alias("median"))
    dev = t.join(med, "src_account_id").withColumn("ad", F.abs(F.col("x") - F.col("median")))
    mad = exact_quantiles(dev, ["src_account_id"], "ad", [0.5]).select(
        "src_account_id", F.col("q_0").alias("mad"))
    out = dev.join(mad, "src_account_id").filter(F.col("mad") > 0)
    out = out.withColumn("z", 0.6745 * (F.col("x") - F.col("median")) / F.col("mad"))
    return out.filter(F.abs("z") > threshold).select(
        "transfer_id", "src_account_id", "amount", "median", "mad", "z")


SENDER_AMOUNT_OUTLIERS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT transfer_id, src_account_id, amount, amount::DOUBLE AS x FROM cur
      WHERE src_account_id IS NOT NULL AND amount IS NOT NULL AND upper(trim(currency)) = 'USD'),
m AS (SELECT src_account_id, quantile_cont(x, 0.5) AS median FROM t GROUP BY 1 HAVING count(*) >= 10),
d AS (SELECT t.*, m.median, abs(x - m.median) AS ad FROM t JOIN m USING (src_account_id)),
md AS (SELECT src_account_id, quantile_cont(ad, 0.5) AS mad FROM d GROUP BY 1)
SELECT transfer_id, src_account_id, amount, median, mad, 0.6745 * (x - median) / mad AS z
FROM d JOIN md USING (src_account_id) WHERE mad > 0 AND abs(0.6745 * (x - median) / mad) > 3.5
"""


def first_time_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, settled transfers to a receiver the sender had never paid before."""
    t = graph_transfers(current(spark, data_dir, ["src_account_id", "dst_account_id", "status",
                                                  "created_at"]))
    t = t.withColumn("month", F.trunc("created_at", "month"))
    monthly = t.groupBy("month").agg(F.count(F.lit(1)).alias("n_transfers"))
    firsts = (t.groupBy("src_account_id", "dst_account_id")
              .agg(F.min(F.struct("created_at", "transfer_id")).alias("f"))
              .groupBy(F.trunc("f.created_at", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_first")))
    out = monthly.join(firsts, "month", "left").fillna(0, ["n_first"])
    # one row per month: a short, bounded series
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("month", F.col("n_transfers").cast("bigint"), F.col("n_first").cast("bigint"),
                      (F.col("n_first") / F.col("n_transfers")).alias("share_first"),
                      F.sum("n_first").over(run).cast("bigint").alias("n_new_pairs_total"))


FIRST_TIME_COUNTERPARTIES_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, date_trunc('month', created_at)::DATE AS month,
             row_number() OVER (PARTITION BY src_account_id, dst_account_id ORDER BY created_at, transfer_id) AS rn
      FROM cur WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
        AND src_account_id <> dst_account_id),
m AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE rn = 1) AS f FROM t GROUP BY month)
SELECT month, n::BIGINT AS n_transfers, f::BIGINT AS n_first, f / n AS share_first,
       (sum(f) OVER (ORDER BY month))::BIGINT AS n_new_pairs_total FROM m
"""


def _passed_through(payments: DataFrame, min_in: float, min_ratio: float, min_senders: int) -> DataFrame:
    """Account-days of ``payments`` that took in money from several senders and passed most of it on."""
    inflow = payments.groupBy(F.col("dst_account_id").alias("account_id"), "day").agg(
        F.sum("amount").alias("in_total"), F.count_distinct("src_account_id").alias("n_senders"))
    inflow = inflow.filter((F.col("in_total") >= min_in) & (F.col("n_senders") >= min_senders))
    outflow = payments.groupBy(F.col("src_account_id").alias("account_id"), "day").agg(
        F.sum("amount").alias("out_total"))
    j = inflow.join(outflow, ["account_id", "day"], "left").withColumn(
        "out_total", F.coalesce("out_total", F.lit(0).cast("decimal(28,2)")))
    return j.filter(F.col("out_total") >= F.lit(Decimal(str(min_ratio))) * F.col("in_total"))


def _settled_usd_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled US dollar transfers between two known, different accounts."""
    return (current(spark, data_dir, ["src_account_id", "dst_account_id", "status", "amount", "currency",
                                      "created_at"])
            .filter((F.col("status") == "completed") & (norm_currency() == "USD")
                    & F.col("amount").isNotNull() & (F.col("src_account_id") != F.col("dst_account_id")))
            .select("src_account_id", "dst_account_id", "amount", F.to_date("created_at").alias("day")))


def pass_through_days(spark: SparkSession, data_dir: str, min_in: float = 1000,
                      min_ratio: float = 0.8, min_senders: int = 3) -> DataFrame:
    """Account-days where money from several senders came in and mostly went out again."""
    days = _passed_through(_settled_usd_payments(spark, data_dir), min_in, min_ratio, min_senders)
    return days.select("account_id", "day", F.col("in_total").cast("decimal(28,2)"),
                       F.col("out_total").cast("decimal(28,2)"), F.col("n_senders").cast("bigint"))


PASS_THROUGH_DAYS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, created_at::DATE AS day FROM cur WHERE status = 'completed'
      AND upper(trim(currency)) = 'USD' AND amount IS NOT NULL AND src_account_id <> dst_account_id),
i AS (SELECT dst_account_id AS account_id, day, sum(amount) AS in_total, count(DISTINCT src_account_id) AS n_senders
      FROM t GROUP BY 1, 2),
o AS (SELECT src_account_id AS account_id, day, sum(amount) AS out_total FROM t GROUP BY 1, 2)
SELECT i.account_id, i.day, in_total::DECIMAL(28,2) AS in_total,
       coalesce(out_total, 0)::DECIMAL(28,2) AS out_total, n_senders::BIGINT AS n_senders
FROM i LEFT JOIN o USING (account_id, day)
WHERE in_total >= 1000 AND n_senders >= 3 AND coalesce(out_total, 0) >= 0.8 * in_total
"""


def mule_chain_paths(spark: SparkSession, data_dir: str, min_in: float = 1000, min_ratio: float = 0.8,
                     min_senders: int = 3, min_steps: int = 3) -> DataFrame:
    """Chains of pass-through account-days within two consecutive days, over both payment rails.

    Paths grow by one account-day a round. A path is reported when no account-day
    fits before or after it, so no reported path is part of a longer one.
    """
    instant = load(spark, data_dir, "instant_payments").dropDuplicates(["payment_id"]).filter(
        F.col("amount").isNotNull() & (F.col("src_account_id") != F.col("dst_account_id")))
    rounds = Rounds(spark, 10_000, "mule-chains")
    paid = rounds.cut(
        _settled_usd_payments(spark, data_dir)
        .unionByName(instant.select("src_account_id", "dst_account_id", "amount", F.to_date("settled_at").alias("day")))
        .groupBy("src_account_id", "dst_account_id", "day").agg(F.sum("amount").alias("amount")))
    mules = rounds.cut(_passed_through(paid, min_in, min_ratio, min_senders).select("account_id", "day"))
    links = rounds.cut(
        paid.join(mules.toDF("src_account_id", "day"), ["src_account_id", "day"])
        .select(F.col("src_account_id").alias("a"), F.col("day").alias("d"), F.col("dst_account_id").alias("b"),
                F.explode(F.array("day", F.date_add("day", 1))).alias("e"), F.col("amount").alias("link"))
        .join(mules.toDF("b", "e"), ["b", "e"], "left_semi"))

    def step(account: str, day: str) -> Column:
        return F.struct(F.col(account).alias("account"), F.col(day).alias("day"))

    def absent(account: str) -> Column:
        return ~F.exists("steps", lambda s: s["account"] == F.col(account))

    first, last = F.element_at("steps", 1), F.element_at("steps", -1)
    after = ((last["account"] == F.col("a")) & (last["day"] == F.col("d")) & absent("b")
             & (F.col("e") <= F.date_add(first["day"], 1)))
    before = ((first["account"] == F.col("b")) & (first["day"] == F.col("e")) & absent("a")
              & (last["day"] <= F.date_add("d", 1)))
    paths = rounds.cut(links.select(F.array(step("a", "d"), step("b", "e")).alias("steps"),
                                    F.col("link").alias("passed")))
    whole = paths.limit(0)
    while not paths.isEmpty():
        rounds.step()
        ended = paths.filter(F.size("steps") >= min_steps).join(links, after, "left_anti")
        whole = rounds.cut(whole.unionByName(ended.join(links, before, "left_anti")))
        paths = rounds.cut(paths.join(links, after).select(
            F.concat("steps", F.array(step("b", "e"))).alias("steps"), F.least("passed", "link").alias("passed")))
    text = F.transform("steps", lambda s: F.concat_ws("@", s["account"].cast("string"), s["day"].cast("string")))
    return whole.select(F.array_join(text, ">").alias("path"), F.size("steps").alias("n_steps"),
                        first["day"].alias("first_day"), last["day"].alias("last_day"),
                        F.col("passed").cast("decimal(28,2)"))


MULE_CHAIN_PATHS_SQL = f"""
WITH RECURSIVE {CURRENT_SQL.strip()},
p AS (SELECT src_account_id AS a, dst_account_id AS b, created_at::DATE AS d, amount FROM cur
      WHERE status = 'completed' AND upper(trim(currency)) = 'USD'
      UNION ALL SELECT src_account_id, dst_account_id, settled_at::DATE, amount
      FROM (SELECT DISTINCT ON (payment_id) * FROM instant_payments)),
t AS (SELECT a, b, d, sum(amount) AS amount FROM p WHERE a <> b AND amount IS NOT NULL GROUP BY 1, 2, 3),
i AS (SELECT b AS a, d, sum(amount) AS total FROM t GROUP BY 1, 2 HAVING count(*) >= 3 AND total >= 1000),
o AS (SELECT a, d, sum(amount) AS total FROM t GROUP BY 1, 2),
m AS (SELECT a, d FROM i JOIN o USING (a, d) WHERE o.total >= 0.8 * i.total),
l AS (SELECT t.a, t.d, t.b, y.d AS e, amount FROM t JOIN m x ON t.a = x.a AND t.d = x.d
      JOIN m y ON t.b = y.a AND y.d IN (t.d, t.d + 1)),
r AS (SELECT [a, b] AS ids, [d, e] AS days, amount AS passed FROM l
      UNION ALL SELECT list_append(ids, b), list_append(days, e), least(passed, amount)
      FROM r JOIN l ON ids[-1] = a AND days[-1] = d AND NOT list_contains(ids, b) AND e <= days[1] + 1)
SELECT array_to_string(list_transform(list_zip(ids, days), lambda x: x[1]::VARCHAR || '@' || x[2]::VARCHAR), '>') AS path,
       len(ids)::INT AS n_steps, days[1] AS first_day, days[-1] AS last_day, passed
FROM r WHERE len(ids) >= 3
  AND NOT EXISTS (SELECT 1 FROM l WHERE ids[-1] = a AND days[-1] = d AND NOT list_contains(ids, b) AND e <= days[1] + 1)
  AND NOT EXISTS (SELECT 1 FROM l WHERE ids[1] = b AND days[1] = e AND NOT list_contains(ids, a) AND days[-1] <= d + 1)
"""
