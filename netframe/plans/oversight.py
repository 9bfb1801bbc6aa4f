"""Jobs for operations and compliance: reviews, service levels and intraday liquidity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim
from netframe.functions.time import seconds_between
from netframe.operators.intervals import overlapping, within
from netframe.operators.iterate import Rounds
from netframe.plans.common import current
from netframe.plans.reports import CURRENT_SQL
from netframe.session import work_dir
from netframe.sources.payments import load, norm_channel, settled, settled_payments

MONEY = "decimal(28,2)"


def status_spans(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Longest stretches of unchanged status per account: ``account_id, status, since, until``.

    ``since`` is null for the status that the account table gives before the first change,
    ``until`` for the last one. Accounts that are only in the change log start with a null status.
    """
    changes = (updates.filter(F.col("field") == "status").groupBy("account_id", F.col("changed_at").alias("since"))
               .agg(F.max_by("new_value", "update_id").alias("status")))
    start = F.lit(None).cast("timestamp_ntz").alias("since")
    first = accounts.select("account_id", start, "status").unionAll(
        changes.join(accounts, "account_id", "left_anti").select("account_id", start, F.lit(None).cast("string")).distinct())
    order = Window.partitionBy("account_id").orderBy(F.col("since").asc_nulls_first())
    rows = first.unionAll(changes.select("account_id", "since", "status")).withColumn("status", lower_trim("status"))
    kept = (rows.withColumn("_before", F.lag(F.struct("status")).over(order))
            .filter(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status"))))
    return kept.select("account_id", "status", "since", F.lead("since").over(order).alias("until"))


def review_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every case review, the account's status through its course and the transfers sent meanwhile."""
    tables = Rounds(spark, 1, "review-exposure")
    reviews = load(spark, data_dir, "case_reviews").select("review_id", "account_id", "opened_at", "closed_at")
    accounts = load(spark, data_dir, "accounts").select("account_id", "status")
    known = reviews.select("account_id").distinct()
    spans = status_spans(
        known.join(accounts, "account_id", "left"),
        load(spark, data_dir, "account_updates").join(known, "account_id", "left_semi"))
    parts = overlapping(reviews, spans, ["account_id"], ("opened_at", "closed_at"), ("since", "until"))
    parts = tables.cut(parts.select(
        "review_id", "account_id", F.greatest("opened_at", "since").alias("from_at"),
        F.least("closed_at", "until").alias("to_at"), "status"))
    sent = settled(current(spark, data_dir, ["src_account_id", "status", "created_at"])).select(
        F.col("src_account_id").alias("account_id"), "created_at").join(known, "account_id", "left_semi")
    counts = (within(sent, parts, ["account_id"], "created_at", "from_at", "to_at")
              .groupBy("review_id", "from_at").agg(F.count(F.lit(1)).alias("n_sent")))
    return (parts.join(counts, ["review_id", "from_at"], "left")
            .select("review_id", "account_id", "from_at", "to_at", "status", F.coalesce("n_sent", F.lit(0)).alias("n_sent")))


REVIEW_EXPOSURE_SQL = f"""
WITH {CURRENT_SQL},
u AS (SELECT account_id, changed_at AS since, arg_max(struct_pack(v := new_value), update_id).v AS status
      FROM account_updates WHERE field = 'status' GROUP BY 1, 2),
r AS (SELECT * FROM case_reviews WHERE closed_at IS NULL OR closed_at > opened_at),
p AS (SELECT review_id, account_id, closed_at, opened_at AS moment FROM r
      UNION SELECT review_id, r.account_id, closed_at, since FROM r JOIN u USING (account_id)
      WHERE since > opened_at AND (closed_at IS NULL OR since < closed_at)),
s AS (SELECT p.*, CASE WHEN u.since IS NULL THEN lower(trim(a.status)) ELSE lower(trim(u.status)) END AS status
      FROM p ASOF LEFT JOIN u ON p.account_id = u.account_id AND p.moment >= u.since
      LEFT JOIN accounts a ON a.account_id = p.account_id),
k AS (SELECT *, lag(status) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY review_id ORDER BY moment)),
f AS (SELECT *, coalesce(lead(moment) OVER (PARTITION BY review_id ORDER BY moment), closed_at) AS to_at
      FROM k WHERE n = 1 OR before IS DISTINCT FROM status)
SELECT review_id, account_id, moment AS from_at, to_at, status,
       (SELECT count(*) FROM cur WHERE cur.src_account_id = f.account_id AND cur.status = 'completed'
        AND cur.created_at >= f.moment AND (f.to_at IS NULL OR cur.created_at < f.to_at))::BIGINT AS n_sent
FROM f
"""


def daily_delays(transfers: DataFrame, size: int = 800) -> DataFrame:
    """Summary of arrival delays per channel and day of creation: ``channel, day, n, delays``.

    ``delays`` is a KLL sketch (Karnin, Lang and Liberty 2016). With 800 its ranks are off by
    about 0.4% of the delays, whatever their number, also after merging days.
    """
    first = transfers.groupBy("transfer_id").agg(F.min_by(F.struct("channel", "created_at", "ingested_at"), "ingested_at").alias("t"))
    delay = first.select(norm_channel("t.channel").alias("channel"), F.to_date("t.created_at").alias("day"),
                         seconds_between("t.created_at", "t.ingested_at").alias("delay"))
    return delay.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("n"),
                                               F.kll_sketch_agg_double("delay", F.lit(size)).alias("delays"))


def delay_percentiles(summary: DataFrame, ranges: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Delay percentiles of any date ranges from the daily summary alone.

    ``ranges`` has ``first_day, last_day`` and any other columns, which name the range. Returns those
    with ``channel, p, n, delay_seconds``, for channels with a transfer in the range.
    """
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = summary.join(days, "day").groupBy("channel", *ranges.columns).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("delays").alias("delays"))
    levels = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("delays", F.lit(float(p))).alias("delay_seconds"))
                       for p in shares])
    return (merged.select(*ranges.columns, "channel", "n", F.inline(levels))
            .select(*ranges.columns, "channel", "p", "n", "delay_seconds"))


def delay_service_levels(spark: SparkSession, data_dir: str, shares: Sequence[float] = (0.5, 0.95, 0.99),
                         days: int = 28, out_dir: str | None = None) -> DataFrame:
    """Percentiles of arrival delay per channel over the ``days`` up to each day.

    Writes the daily summary to ``out_dir``, so that :func:`delay_percentiles` can answer any other range from it.
    """
    path = f"{out_dir or work_dir(spark, 'delay-levels')}/daily"
    daily_delays(load(spark, data_dir, "transfers")).write.mode("errorifexists").parquet(path)
    summary = spark.read.parquet(path)
    calendar = (summary.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter(F.col("a").isNotNull())
                .select(F.explode(F.sequence("a", "b")).alias("last_day")))
    ranges = calendar.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day")
    return delay_percentiles(summary, ranges, shares).select(
        "channel", F.col("last_day").alias("day"), "p", "n", "delay_seconds")


def intraday_liquidity_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money each institution must have at hand per day and currency to pay in real time.

    Payments of the same moment count together, before their running sum within the day.
    """
    home = (load(spark, data_dir, "accounts")
            .join(load(spark, data_dir, "institutions").select("institution_id"), "institution_id", "left_semi")
            .select("account_id", "institution_id"))
    paid = settled_payments(spark, data_dir, columns=True).filter("amount is not null and currency is not null")
    paid = (paid.join(home.select(F.col("account_id").alias("src"), F.col("institution_id").alias("payer")), "src")
            .join(home.select(F.col("account_id").alias("dst"), F.col("institution_id").alias("receiver")), "dst")
            .filter(F.col("payer") != F.col("receiver")))
    sides = F.array(F.struct(F.col("payer").alias("institution_id"), (-F.col("amount")).alias("amount")),
                    F.struct(F.col("receiver").alias("institution_id"), F.col("amount").alias("amount")))
    moments = (paid.select("currency", "paid_at", F.inline(sides)).groupBy("institution_id", "currency", "paid_at")
               .agg(F.sum("amount").cast(MONEY).alias("amount")))
    keys = ["day", "currency", "institution_id"]
    running = Window.partitionBy(*keys).orderBy("paid_at").rowsBetween(Window.unboundedPreceding, 0)
    position = (moments.withColumn("day", F.to_date("paid_at"))
                .withColumn("position", F.sum("amount").over(running).cast(MONEY)))
    lowest = position.groupBy(*keys).agg(F.min(F.struct("position", "paid_at")).alias("low"), F.sum("amount").cast(MONEY).alias("closing"))
    short = F.col("low.position") < 0
    return lowest.select(*keys, F.when(short, -F.col("low.position")).otherwise(0).cast(MONEY).alias("peak_need"),
                         F.when(short, F.col("low.paid_at")).alias("peak_at"), "closing")


INTRADAY_LIQUIDITY_NEEDS_SQL = f"""
WITH {CURRENT_SQL},
p AS (SELECT src_account_id AS s, dst_account_id AS d, amount, upper(trim(currency)) AS currency, created_at AS moment
      FROM cur WHERE status = 'completed'
      UNION ALL SELECT src_account_id, dst_account_id, amount, 'USD', settled_at
      FROM (SELECT DISTINCT * FROM instant_payments)),
h AS (SELECT account_id, institution_id FROM accounts WHERE institution_id IN (SELECT institution_id FROM institutions)),
k AS (SELECT p.*, a.institution_id AS pay, b.institution_id AS get FROM p JOIN h a ON a.account_id = s
      JOIN h b ON b.account_id = d WHERE a.institution_id <> b.institution_id AND amount IS NOT NULL AND currency IS NOT NULL),
l AS (SELECT pay AS i, currency, moment, -amount AS amount FROM k UNION ALL SELECT get, currency, moment, amount FROM k),
m AS (SELECT i, currency, moment, sum(amount) AS amount FROM l GROUP BY ALL),
r AS (SELECT *, moment::DATE AS day, sum(amount) OVER (PARTITION BY i, currency, moment::DATE ORDER BY moment) AS pos FROM m)
SELECT day, currency, i AS institution_id, greatest(-min(pos), 0)::DECIMAL(28,2) AS peak_need,
       CASE WHEN min(pos) < 0 THEN arg_min(moment, (pos, moment)) END AS peak_at, sum(amount)::DECIMAL(28,2) AS closing
FROM r GROUP BY ALL
"""
