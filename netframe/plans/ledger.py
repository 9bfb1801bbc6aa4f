"""Statements, settlement and restatement jobs over the settled transfers.

These jobs answer questions about balances, obligations and what was known at a
given time. Transfers are turned into *legs* (one row per account they touch) and
combined per account and day or month before anything is shuffled further, so an
account with a large share of all transfers costs no more than its distinct days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim, upper_trim
from netframe.operators.tables import attach_totals
from netframe.plans.common import current, settled_usd, with_usd
from netframe.plans.reports import CURRENT_SQL, QUOTES_SQL
from netframe.sources.payments import load, norm_channel, norm_currency, settled

MONEY = "decimal(28,2)"

#: Settled transfers with their USD rate, for the SQL statements below.
USD_SQL = f"""{CURRENT_SQL.strip()}, {QUOTES_SQL.strip()},
s AS (SELECT transfer_id, src_account_id, dst_account_id, amount, fee, channel, created_at,
             upper(trim(currency)) AS currency FROM cur WHERE status = 'completed'),
usd AS (SELECT s.*, CASE WHEN s.currency = 'USD' THEN 1.0 ELSE q.usd_per_unit END AS rate
        FROM s ASOF LEFT JOIN q ON s.currency = q.currency AND s.created_at >= q.quoted_at)"""


def _month(c: str) -> Column:
    return F.trunc(c, "month")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement per account and currency: opening balance, received, sent, fees, closing balance.

    A transfer from an account to itself counts in both sums and as one transfer.
    """
    t = (settled(current(spark, data_dir, ["src_account_id", "dst_account_id", "amount", "fee", "currency",
                                           "status", "created_at"]))
         .filter(F.col("amount").isNotNull() & F.col("currency").isNotNull()))
    nothing = F.lit(0).cast("decimal(18,2)")
    own = F.col("src_account_id").eqNullSafe(F.col("dst_account_id"))
    legs = F.array(
        F.struct(F.col("src_account_id").alias("account_id"), nothing.alias("received"),
                 F.col("amount").alias("sent"), F.coalesce("fee", F.lit(0)).cast("decimal(18,2)").alias("fees"),
                 F.lit(1).alias("n")),
        F.struct(F.col("dst_account_id").alias("account_id"), F.col("amount").alias("received"),
                 nothing.alias("sent"), nothing.alias("fees"), F.when(own, 0).otherwise(1).alias("n")))
    months = (t.select(norm_currency().alias("currency"), _month("created_at").alias("month"), F.inline(legs))
              .filter(F.col("account_id").isNotNull())
              .groupBy("account_id", "currency", "month")
              .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("received", "sent", "fees")],
                   F.sum("n").alias("n_transfers"))
              .join(load(spark, data_dir, "accounts").select("account_id"), "account_id", "left_semi"))
    change = F.col("received") - F.col("sent") - F.col("fees")
    upto = Window.partitionBy("account_id", "currency").orderBy("month")
    out = months.withColumn("closing", F.sum(change).over(upto))
    return out.select("account_id", "currency", "month", (F.col("closing") - change).cast(MONEY).alias("opening"),
                      "received", "sent", "fees", F.col("closing").cast(MONEY), "n_transfers")


ACCOUNT_STATEMENTS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, upper(trim(currency)) AS ccy, date_trunc('month', created_at)::DATE AS month FROM cur
      WHERE status = 'completed' AND amount IS NOT NULL AND currency IS NOT NULL),
l AS (SELECT transfer_id, src_account_id AS account_id, ccy, month, 0 AS received, amount AS sent,
             coalesce(fee, 0) AS fees FROM t
      UNION ALL SELECT transfer_id, dst_account_id, ccy, month, amount, 0, 0 FROM t),
m AS (SELECT account_id, ccy, month, sum(received) AS received, sum(sent) AS sent, sum(fees) AS fees,
             count(DISTINCT transfer_id) AS n
      FROM l WHERE account_id IN (SELECT account_id FROM accounts) GROUP BY 1, 2, 3),
c AS (SELECT *, sum(received - sent - fees) OVER (PARTITION BY account_id, ccy ORDER BY month) AS closing FROM m)
SELECT account_id, ccy AS currency, month, closing - received + sent + fees AS opening, received, sent, fees,
       closing, n AS n_transfers FROM c
"""


def institution_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each institution owes or is owed per day and currency after netting; nets sum to 0."""
    known = load(spark, data_dir, "institutions").select("institution_id")
    member = (load(spark, data_dir, "accounts").select("account_id", "institution_id")
              .join(known, "institution_id", "left_semi").select("account_id", "institution_id"))
    t = (settled(current(spark, data_dir, ["src_account_id", "dst_account_id", "amount", "currency", "status",
                                           "created_at"]))
         .filter(F.col("amount").isNotNull() & F.col("currency").isNotNull()))
    flows = (t.join(member.toDF("src_account_id", "payer"), "src_account_id")
             .join(member.toDF("dst_account_id", "payee"), "dst_account_id")
             .filter(F.col("payer") != F.col("payee"))
             .groupBy(F.to_date("created_at").alias("day"), norm_currency().alias("currency"), "payer", "payee")
             .agg(F.sum("amount").alias("amount")))
    nothing = F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(F.col("payer").alias("institution_id"), F.col("payee").alias("other"),
                 F.col("amount").alias("to_pay"), nothing.alias("to_receive")),
        F.struct(F.col("payee").alias("institution_id"), F.col("payer").alias("other"),
                 nothing.alias("to_pay"), F.col("amount").alias("to_receive")))
    out = (flows.select("day", "currency", F.inline(sides)).groupBy("day", "currency", "institution_id")
           .agg(F.sum("to_pay").cast(MONEY).alias("to_pay"), F.sum("to_receive").cast(MONEY).alias("to_receive"),
                F.count_distinct("other").alias("n_counterparties")))
    return out.select("day", "currency", "institution_id", "to_pay", "to_receive",
                      (F.col("to_receive") - F.col("to_pay")).cast(MONEY).alias("net"), "n_counterparties")


INSTITUTION_NET_SETTLEMENT_SQL = f"""
WITH {CURRENT_SQL},
m AS (SELECT account_id, institution_id AS i FROM accounts
      WHERE institution_id IN (SELECT institution_id FROM institutions)),
f AS (SELECT created_at::DATE AS day, upper(trim(currency)) AS ccy, a.i AS payer, b.i AS payee, amount
      FROM cur JOIN m a ON src_account_id = a.account_id JOIN m b ON dst_account_id = b.account_id
      WHERE status = 'completed' AND amount IS NOT NULL AND currency IS NOT NULL AND a.i <> b.i),
l AS (SELECT day, ccy, payer AS i, payee AS o, amount AS p, 0 AS r FROM f
      UNION ALL SELECT day, ccy, payee, payer, 0, amount FROM f)
SELECT day, ccy AS currency, i AS institution_id, sum(p) AS to_pay, sum(r) AS to_receive, sum(r) - sum(p) AS net,
       count(DISTINCT o) AS n_counterparties FROM l GROUP BY 1, 2, 3
"""


def sender_corridor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD flows between sender and receiver countries per month, with the change against the month before.

    Every country pair has a row for each month of the whole span; months without transfers show 0.
    """
    country = (load(spark, data_dir, "accounts").filter(F.col("country_code").isNotNull())
               .select("account_id", upper_trim("country_code").alias("country")))
    flows = (settled_usd(spark, data_dir, ["src_account_id", "dst_account_id"])
             .filter(F.col("usd_amount").isNotNull())
             .join(country.toDF("src_account_id", "src_country"), "src_account_id")
             .join(country.toDF("dst_account_id", "dst_country"), "dst_account_id")
             .groupBy("src_country", "dst_country", _month("created_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n_transfers"), F.sum("usd_amount").alias("usd_total")))
    span = flows.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    grid = attach_totals(flows.select("src_country", "dst_country").distinct(), span).select(
        "src_country", "dst_country",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(flows, ["src_country", "dst_country", "month"], "left").fillna(0, ["n_transfers", "usd_total"])
    before = F.lag("usd_total").over(Window.partitionBy("src_country", "dst_country").orderBy("month"))
    change = F.col("usd_total") - F.col("_before")
    return full.withColumn("_before", before).select(
        "src_country", "dst_country", "month", "n_transfers", "usd_total", change.alias("change"),
        F.when(F.col("_before") != 0, change / F.col("_before")).alias("pct_change"))


SENDER_CORRIDOR_FLOWS_SQL = f"""
WITH {USD_SQL},
a AS (SELECT account_id, upper(trim(country_code)) AS c FROM accounts WHERE country_code IS NOT NULL),
f AS (SELECT x.c AS s, y.c AS d, date_trunc('month', created_at)::DATE AS month, count(*) AS n,
             sum(amount::DOUBLE * rate) AS u
      FROM usd JOIN a x ON src_account_id = x.account_id JOIN a y ON dst_account_id = y.account_id
      WHERE amount IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT s, d, unnest(generate_series((SELECT min(month) FROM f), (SELECT max(month) FROM f),
                                          INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT DISTINCT s, d FROM f)),
z AS (SELECT s, d, month, coalesce(n, 0) AS n, coalesce(u, 0) AS u FROM g LEFT JOIN f USING (s, d, month)),
b AS (SELECT *, lag(u) OVER (PARTITION BY s, d ORDER BY month) AS p FROM z)
SELECT s AS src_country, d AS dst_country, month, n AS n_transfers, u AS usd_total, u - p AS change,
       CASE WHEN p <> 0 THEN (u - p) / p END AS pct_change FROM b
"""


def fee_revenue_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD fee income as parent-child rows: institution kind, institution, channel below one root."""
    t = (settled(current(spark, data_dir, ["src_account_id", "fee", "currency", "channel", "status", "created_at"]))
         .filter(F.col("fee") > 0).withColumn("currency", norm_currency()))
    fees = with_usd(t, load(spark, data_dir, "fx_rates"), amount="fee").filter(F.col("usd_amount").isNotNull())
    bank = load(spark, data_dir, "institutions").select("institution_id", "kind", "name")
    member = (load(spark, data_dir, "accounts").select(F.col("account_id").alias("src_account_id"), "institution_id")
              .join(bank, "institution_id"))
    leaves = (fees.join(member, "src_account_id", "left")
              .groupBy(F.coalesce("kind", F.lit("unknown")).alias("kind"),
                       F.coalesce(F.col("institution_id").cast("string"), F.lit("unknown")).alias("institution"),
                       F.coalesce("name", F.lit("unknown")).alias("name"), norm_channel().alias("channel"))
              .agg(F.sum("usd_amount").alias("value")))
    kind, inst = F.col("kind"), F.concat_ws("|", "kind", "institution")
    leaf = F.concat_ws("|", "kind", "institution", "channel")
    root = F.lit("all")

    def node(path: Column, parent: Column, label: Column, depth: int) -> Column:
        return F.struct(path.alias("id"), parent.alias("parent"), label.alias("label"), F.lit(depth).alias("depth"))

    nodes = F.array(node(root, F.lit(None).cast("string"), root, 0), node(kind, root, kind, 1),
                    node(inst, kind, F.col("name"), 2), node(leaf, inst, F.col("channel"), 3))
    return (leaves.select("value", F.inline(nodes)).groupBy("id", "parent", "label", "depth")
            .agg(F.sum("value").alias("value")))


FEE_REVENUE_TREEMAP_SQL = f"""
WITH {USD_SQL},
b AS (SELECT account_id, i.institution_id, i.kind, i.name FROM accounts JOIN institutions i USING (institution_id)),
l AS (SELECT coalesce(kind, 'unknown') AS k, coalesce(institution_id::VARCHAR, 'unknown') AS i,
             coalesce(name, 'unknown') AS name, lower(trim(channel)) AS c, fee::DOUBLE * rate AS v
      FROM usd LEFT JOIN b ON src_account_id = account_id WHERE fee > 0 AND rate IS NOT NULL)
SELECT 'all' AS id, NULL AS parent, 'all' AS label, 0 AS depth, sum(v) AS value FROM l HAVING count(*) > 0
UNION ALL SELECT k, 'all', k, 1, sum(v) FROM l GROUP BY k
UNION ALL SELECT k || '|' || i, k, name, 2, sum(v) FROM l GROUP BY k, i, name
UNION ALL SELECT k || '|' || i || '|' || c, k || '|' || i, c, 3, sum(v) FROM l GROUP BY k, i, c
"""


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that took their sender over the daily limit in force at that moment.

    Limits come from the account table until the first change; a cleared or
    non-numeric limit means none.
    """
    t = (settled(current(spark, data_dir, ["src_account_id", "amount", "currency", "status", "created_at"]))
         .filter((norm_currency() == "USD") & F.col("amount").isNotNull()))
    today = Window.partitionBy("src_account_id", F.to_date("created_at")).orderBy("created_at", "transfer_id")
    t = t.withColumn("sent_today", F.sum("amount").over(
        today.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY))
    start = load(spark, data_dir, "accounts").select(
        "account_id", F.lit(None).cast("timestamp_ntz").alias("since"), F.col("daily_limit").alias("limit_in_force"))
    amount = F.regexp_replace(F.trim("new_value"), ",", "").try_cast("decimal(14,2)")
    changes = (load(spark, data_dir, "account_updates").filter(F.col("field") == "daily_limit")
               .join(start.select("account_id"), "account_id", "left_semi")
               .groupBy("account_id", F.col("changed_at").alias("since"))
               .agg(F.max_by(F.struct(amount.alias("v")), "update_id")["v"].alias("limit_in_force")))
    until = F.lead("since").over(Window.partitionBy("account_id").orderBy(F.col("since").asc_nulls_first()))
    limits = (start.unionByName(changes).withColumn("until", until).filter(F.col("limit_in_force").isNotNull())
              .withColumnRenamed("account_id", "src_account_id"))
    at = F.col("created_at")
    in_force = (F.col("since").isNull() | (at >= F.col("since"))) & (F.col("until").isNull() | (at < F.col("until")))
    return (t.join(limits, "src_account_id").filter(in_force & (F.col("sent_today") > F.col("limit_in_force")))
            .select("transfer_id", "src_account_id", "created_at", "amount", "sent_today", "limit_in_force"))


DAILY_LIMIT_BREACHES_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT transfer_id, src_account_id, created_at, amount,
             sum(amount) OVER (PARTITION BY src_account_id, created_at::DATE ORDER BY created_at, transfer_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sent_today
      FROM cur WHERE status = 'completed' AND upper(trim(currency)) = 'USD' AND amount IS NOT NULL),
u AS (SELECT account_id, changed_at, TRY_CAST(replace(trim(new_value), ',', '') AS DECIMAL(14,2)) AS lim
      FROM account_updates WHERE field = 'daily_limit'
      QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1),
l AS (SELECT t.*, CASE WHEN u.changed_at IS NULL THEN a.daily_limit ELSE u.lim END AS lim
      FROM t JOIN accounts a ON t.src_account_id = a.account_id
      ASOF LEFT JOIN u ON t.src_account_id = u.account_id AND t.created_at >= u.changed_at)
SELECT transfer_id, src_account_id, created_at, amount, sent_today, lim AS limit_in_force FROM l WHERE sent_today > lim
"""


def account_risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and active day: the risk tier at the day's end and the settled USD sent and received.

    A day has a row when the account sent or received money or its tier changed.
    """
    accounts = load(spark, data_dir, "accounts").select("account_id", lower_trim("risk_tier").alias("_first"))
    usd = settled_usd(spark, data_dir, ["src_account_id", "dst_account_id"])
    none = F.lit(None).cast("double")
    legs = F.array(
        F.struct(F.col("src_account_id").alias("account_id"), F.col("usd_amount").alias("sent"),
                 none.alias("received")),
        F.struct(F.col("dst_account_id").alias("account_id"), none.alias("sent"),
                 F.col("usd_amount").alias("received")))
    moved = (usd.select(F.to_date("created_at").alias("day"), F.inline(legs)).groupBy("account_id", "day")
             .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    tiers = (load(spark, data_dir, "account_updates").filter(F.col("field") == "risk_tier")
             .groupBy("account_id", F.to_date("changed_at").alias("day"))
             .agg(F.max_by(F.struct(lower_trim("new_value").alias("tier")), F.struct("changed_at", "update_id"))
                  .alias("_change")))
    days = moved.join(tiers, ["account_id", "day"], "full").join(accounts, "account_id")
    last = F.last("_change", ignorenulls=True).over(Window.partitionBy("account_id").orderBy("day"))
    return days.withColumn("_tier", last).select(
        "account_id", "day",
        F.when(F.col("_tier").isNull(), F.col("_first")).otherwise(F.col("_tier")["tier"]).alias("risk_tier"),
        F.coalesce("sent", F.lit(0.0)).alias("usd_sent"), F.coalesce("received", F.lit(0.0)).alias("usd_received"))


ACCOUNT_RISK_TIMELINE_SQL = f"""
WITH {USD_SQL},
l AS (SELECT src_account_id AS account_id, created_at::DATE AS day, amount::DOUBLE * rate AS s, NULL AS r FROM usd
      UNION ALL SELECT dst_account_id, created_at::DATE, NULL, amount::DOUBLE * rate FROM usd
      UNION ALL SELECT account_id, changed_at::DATE, NULL, NULL FROM account_updates WHERE field = 'risk_tier'),
d AS (SELECT account_id, day, coalesce(sum(s), 0) AS s, coalesce(sum(r), 0) AS r FROM l GROUP BY 1, 2),
u AS (SELECT account_id, changed_at::DATE AS day, new_value, TRUE AS changed FROM account_updates
      WHERE field = 'risk_tier'
      QUALIFY row_number() OVER (PARTITION BY account_id, changed_at::DATE
                                 ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT d.account_id, d.day, lower(trim(CASE WHEN u.changed THEN u.new_value ELSE a.risk_tier END)) AS risk_tier,
       s AS usd_sent, r AS usd_received
FROM d JOIN accounts a USING (account_id) ASOF LEFT JOIN u ON d.account_id = u.account_id AND d.day >= u.day
"""


def volume_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's settled volume, as first reported, changed at later month-ends.

    Each delivery counts from the month it arrived until the month before the next
    delivery of its transfer. Deliveries with the same span are summed first; only
    those few sums are then spread over the month-ends they cover.
    """
    seen = (load(spark, data_dir, "transfers")
            .groupBy("transfer_id", _month("ingested_at").alias("known"))
            .agg(F.max_by(F.struct("status", "amount", "currency", "created_at"), "ingested_at").alias("v")))
    following = F.lead("known").over(Window.partitionBy("transfer_id").orderBy("known"))
    spans = (seen.withColumn("replaced", following).select("known", "replaced", "v.*")
             .withColumn("currency", norm_currency()))
    settled_spans = with_usd(spans.filter(F.col("status") == "completed"), load(spark, data_dir, "fx_rates"))
    sums = settled_spans.groupBy(_month("created_at").alias("month"), "known", "replaced").agg(
        F.count(F.lit(1)).alias("n"), F.sum("usd_amount").alias("usd"))

    raw = load(spark, data_dir, "transfers")
    last = raw.agg(_month(F.max("ingested_at")).alias("_last"))
    step = F.expr("INTERVAL 1 MONTH")
    months = attach_totals(raw.select(_month("created_at").alias("month")).distinct(), last)
    grid = months.filter(F.col("month") <= F.col("_last")).select(
        "month", "_last", F.explode(F.sequence("month", "_last", step)).alias("as_of"))
    first = F.greatest("month", "known")
    final = F.coalesce(F.add_months("replaced", -1), F.col("_last"))
    reported = (attach_totals(sums, last).filter(first <= final)
                .select("month", "n", "usd", F.explode(F.sequence(first, final, step)).alias("as_of"))
                .groupBy("month", "as_of").agg(F.sum("n").alias("n_transfers"), F.sum("usd").alias("usd_total")))
    out = grid.join(reported, ["month", "as_of"], "left").fillna(0, ["n_transfers", "usd_total"])
    latest = F.max(F.when(F.col("as_of") == F.col("_last"), F.col("n_transfers"))).over(Window.partitionBy("month"))
    return out.withColumn("_n", latest).select(
        "month", "as_of", "n_transfers", "usd_total",
        F.when(F.col("_n") != 0, F.col("n_transfers") / F.col("_n")).alias("share_final"))


VOLUME_RESTATEMENTS_SQL = f"""
WITH {QUOTES_SQL},
g AS (SELECT month, unnest(generate_series(month, (SELECT date_trunc('month', max(ingested_at)) FROM transfers),
                                           INTERVAL 1 MONTH))::DATE AS as_of
      FROM (SELECT DISTINCT date_trunc('month', created_at) AS month FROM transfers)),
a AS (SELECT DISTINCT as_of FROM g),
k AS (SELECT as_of, t.* FROM a JOIN transfers t ON t.ingested_at < as_of + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY as_of, transfer_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT as_of, date_trunc('month', created_at) AS month, created_at, amount, upper(trim(currency)) AS currency
      FROM k WHERE status = 'completed'),
u AS (SELECT c.*, amount::DOUBLE * CASE WHEN c.currency = 'USD' THEN 1.0 ELSE q.usd_per_unit END AS usd
      FROM c ASOF LEFT JOIN q ON c.currency = q.currency AND c.created_at >= q.quoted_at),
s AS (SELECT month, as_of, count(*) AS n, sum(usd) AS usd FROM u GROUP BY 1, 2),
r AS (SELECT g.month, g.as_of, coalesce(n, 0) AS n, coalesce(usd, 0) AS usd FROM g LEFT JOIN s USING (month, as_of))
SELECT month::DATE AS month, as_of, n AS n_transfers, usd AS usd_total,
       n / nullif(last_value(n) OVER (PARTITION BY month ORDER BY as_of
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_final
FROM r
"""


def case_evidence_snapshot(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """What was known about an account when each of its reviews was opened.

    Every delivery of a transfer is valid from its arrival until the next one
    arrives, so a review sees the version known at that moment and no later
    correction. A version therefore counts in all reviews opened within one span
    of time. Where spans begin and end, sums per account go up and down, and a review
    reads off how they stand. So no review is paired with the transfers it sees, however
    many reviews and transfers an account has.
    """
    reviews = load(spark, data_dir, "case_reviews").select("review_id", "account_id", "opened_at", "closed_at",
                                                           "outcome")
    window = F.make_dt_interval(days=F.lit(window_days))
    versions = load(spark, data_dir, "transfers").select(
        "transfer_id", "ingested_at", "created_at", "src_account_id", "dst_account_id",
        (F.col("status") == "completed").alias("completed"), F.when(norm_currency() == "USD", F.col("amount")).alias("usd"))
    # Of copies that arrived together, all but the last are corrected at once, so their span is empty.
    corrected = F.lead("ingested_at").over(Window.partitionBy("transfer_id").orderBy("ingested_at"))
    known = (versions.withColumn("corrected_at", corrected)
             .filter(F.col("completed") & (F.col("src_account_id") != F.col("dst_account_id"))
                     & F.col("created_at").isNotNull() & F.col("ingested_at").isNotNull())
             .withColumns({"begin": F.greatest("created_at", "ingested_at"),
                           "end": F.least(F.col("created_at") + window, F.col("corrected_at"))})
             .filter(F.col("begin") < F.col("end")))
    legs = F.array(
        F.struct(F.col("src_account_id").alias("account_id"), F.col("dst_account_id").alias("other"), F.lit(False).alias("incoming")),
        F.struct(F.col("dst_account_id").alias("account_id"), F.col("src_account_id").alias("other"), F.lit(True).alias("incoming")))

    def slice_of(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit("1970-01-01")) / window_days)

    asked = reviews.select("account_id", F.explode(F.sequence(
        slice_of(F.to_date(F.col("opened_at") - window)), slice_of(F.to_date("opened_at")))).alias("slice")).distinct()
    seen = (known.select("begin", "end", "usd", slice_of(F.to_date("created_at")).alias("slice"), F.inline(legs))
            .join(asked, ["account_id", "slice"], "left_semi").drop("slice"))

    # A counterparty counts once, so of overlapping spans only the part after the earlier ones adds to it.
    earlier = Window.partitionBy("account_id", "other").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    fraud_since = (reviews.filter((F.col("outcome") == "fraud") & F.col("closed_at").isNotNull())
                   .groupBy(F.col("account_id").alias("other")).agg(F.min("closed_at").alias("fraud_since")))
    spans = (seen.withColumn("met", F.greatest("begin", F.max("end").over(earlier)))
             .withColumn("met", F.when(F.col("met") < F.col("end"), F.col("met")))
             .join(fraud_since, "other", "left")
             .withColumn("met_fraud", F.when(F.col("met").isNotNull() & (F.col("fraud_since") < F.col("end")),
                                             F.greatest("met", "fraud_since"))))

    def change(since: str, by: Column) -> Column:
        return F.when(F.col("at") == F.col(since), by).when(F.col(since).isNotNull() & (F.col("at") == F.col("end")), -by)

    one = F.lit(1)
    moments = F.array_distinct(F.array_compact(F.array("begin", "met", "met_fraud", "end")))
    changes = spans.withColumn("at", F.explode(moments)).select(
        "account_id", "at",
        F.when(F.col("incoming"), change("begin", one)).alias("n_in"), F.when(~F.col("incoming"), change("begin", one)).alias("n_out"),
        F.when(F.col("incoming"), change("begin", F.col("usd"))).alias("usd_in"),
        F.when(~F.col("incoming"), change("begin", F.col("usd"))).alias("usd_out"),
        change("met", one).alias("n_counterparties"), change("met_fraud", one).alias("n_fraud_counterparties"))
    sums = changes.columns[2:]

    # Sums run within each day, reviews before changes of the same instant, and are carried over days.
    marks = (changes.unionByName(reviews.select("review_id", "account_id", F.col("opened_at").alias("at")), allowMissingColumns=True)
             .withColumn("day", F.unix_date(F.to_date("at"))))
    today = Window.partitionBy("account_id", "day").orderBy("at", F.col("review_id").isNull())
    stands = (marks.select("review_id", "account_id", "day", F.lead("at").over(today).isNull().alias("last"),
                           *[F.sum(c).over(today.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums])
              .filter(F.col("last") | F.col("review_id").isNotNull()))
    days_before = Window.partitionBy("account_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    facts = stands.select("review_id", *[
        (F.coalesce(c, F.lit(0)) + F.coalesce(F.sum(F.when(F.col("last"), F.col(c))).over(days_before), F.lit(0))).alias(c)
        for c in sums]).filter(F.col("review_id").isNotNull())
    # A review that is listed twice keeps its two rows, each with the transfers of both and every counterparty once.
    facts = facts.groupBy("review_id").agg(*[F.sum(c).alias(c) for c in sums[:4]], *[F.max(c).alias(c) for c in sums[4:]])
    # openings sort before closings of the same instant, so only earlier closings count
    events = F.array(F.struct(F.col("opened_at").alias("at"), F.lit(0).alias("closing")),
                     F.struct(F.col("closed_at").alias("at"), F.lit(1).alias("closing")))
    closed = F.sum("closing").over(Window.partitionBy("account_id").orderBy("at", "closing")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.coalesce((F.col("closed_at") < F.col("opened_at")).cast("bigint"), F.lit(0))
    prior = (reviews.select("review_id", "account_id", own.alias("_own"), F.inline(events))
             .filter(F.col("at").isNotNull()).withColumn("_closed", closed).filter(F.col("closing") == 0)
             .select("review_id", "account_id", (F.col("_closed") - F.col("_own")).alias("n_prior_reviews")))
    counts = ["n_in", "n_out", "n_counterparties", "n_fraud_counterparties"]
    return prior.join(facts, "review_id", "left").fillna(0, counts).select(
        "review_id", "account_id", "n_in", "n_out", _zero("usd_in").alias("usd_in"),
        _zero("usd_out").alias("usd_out"), "n_counterparties", "n_fraud_counterparties", "n_prior_reviews")


CASE_EVIDENCE_SNAPSHOT_SQL = """
WITH k AS (SELECT r.review_id, r.account_id AS a, r.opened_at AS t, x.*
           FROM case_reviews r JOIN transfers x
             ON x.ingested_at < r.opened_at AND (x.src_account_id = r.account_id OR x.dst_account_id = r.account_id)
           QUALIFY row_number() OVER (PARTITION BY r.review_id, x.transfer_id ORDER BY x.ingested_at DESC) = 1),
w AS (SELECT *, dst_account_id = a AS incoming, CASE WHEN dst_account_id = a THEN src_account_id
             ELSE dst_account_id END AS other, CASE WHEN upper(trim(currency)) = 'USD' THEN amount END AS usd
      FROM k WHERE status = 'completed' AND created_at >= t - INTERVAL 30 DAY AND created_at < t
        AND src_account_id <> dst_account_id),
f AS (SELECT account_id, min(closed_at) AS c FROM case_reviews WHERE outcome = 'fraud' GROUP BY 1),
s AS (SELECT review_id, count(*) FILTER (WHERE incoming) AS ni, count(*) FILTER (WHERE NOT incoming) AS no,
             sum(usd) FILTER (WHERE incoming) AS ui, sum(usd) FILTER (WHERE NOT incoming) AS uo,
             count(DISTINCT other) AS nc, count(DISTINCT other) FILTER (WHERE f.c < t) AS nf
      FROM w LEFT JOIN f ON f.account_id = other GROUP BY 1)
SELECT r.review_id, r.account_id, coalesce(ni, 0) AS n_in, coalesce(no, 0) AS n_out, coalesce(ui, 0) AS usd_in,
       coalesce(uo, 0) AS usd_out, coalesce(nc, 0) AS n_counterparties, coalesce(nf, 0) AS n_fraud_counterparties,
       (SELECT count(*) FROM case_reviews p WHERE p.account_id = r.account_id AND p.review_id <> r.review_id
          AND p.closed_at < r.opened_at) AS n_prior_reviews
FROM case_reviews r LEFT JOIN s USING (review_id)
"""
