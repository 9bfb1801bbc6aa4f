"""Approximate and sampled summaries for dashboards over very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.operators.tables import attach_totals
from netframe.plans.common import current
from netframe.sources.payments import norm_channel, norm_currency

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_daily_active_senders(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct senders per day.

    A DataSketches HLL with ``2**lg_k`` buckets (relative standard error about
    1.04 / 2**(lg_k / 2), 0.8% at the default) keeps exact coupon lists while
    a day has few senders, so small days are counted exactly. Sketches are
    merged on the map side; only fixed-size sketches cross the shuffle.
    """
    t = current(spark, data_dir, ["src_account_id", "status", "created_at"]).filter(
        (F.col("status") == "completed") & F.col("src_account_id").isNotNull())
    return t.groupBy(F.to_date("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src_account_id", lg_k)).cast("double").alias("senders_est"),
        F.count(F.lit(1)).alias("n_transfers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, probs=QUANTILE_PROBS,
                            accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style approximate percentiles of amounts per currency.

    ``accuracy`` bounds the rank error by 1/accuracy of the group size, with
    memory per group independent of its size.
    """
    t = current(spark, data_dir, ["amount", "currency"]).filter(
        F.col("amount").isNotNull() & F.col("currency").isNotNull())
    t = t.select(norm_currency().alias("currency"), F.col("amount").cast("double").alias("x"))
    q = t.groupBy("currency").agg(
        F.percentile_approx("x", list(probs), accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))
    return q.select("currency", F.explode(pairs).alias("z"), "n").select(
        "currency", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def approx_heavy_receivers(spark: SparkSession, data_dir: str, support: float = 0.01,
                           error: float = 0.005) -> DataFrame:
    """Receivers of at least ``support`` of all settled transfers.

    Per-receiver counts are combined on the map side before the shuffle, so
    the exchange account that takes a large share of rows costs one partial
    count per task; the reported counts are exact, which meets any error
    bound ``error``.
    """
    t = current(spark, data_dir, ["dst_account_id", "status"]).filter(
        (F.col("status") == "completed") & F.col("dst_account_id").isNotNull())
    counts = t.groupBy(F.col("dst_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("_N"))
    cut = support - error / 2
    return (attach_totals(counts, total).filter(F.col("c") >= F.lit(cut) * F.col("_N"))
            .select("account_id", F.col("c").cast("double").alias("count_est")))


def stratified_transfer_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 17) -> DataFrame:
    """An independent ``fraction`` Bernoulli sample of current transfers in each channel.

    Inclusion is decided by a seeded 64-bit hash of (channel, transfer_id), so
    the same seed gives the same sample regardless of partitioning or reruns.
    """
    t = current(spark, data_dir, ["src_account_id", "dst_account_id", "amount", "currency",
                                  "status", "created_at", "channel"])
    t = t.withColumn("channel", norm_channel())
    h = F.xxhash64(F.lit(seed), F.col("channel"), F.col("transfer_id"))
    u = F.pmod(h, F.lit(1 << 62)) / float(1 << 62)
    return t.filter(u < fraction).select("transfer_id", "channel", "src_account_id", "dst_account_id",
                                         "amount", "currency", "status", "created_at")
