"""Table reports over the payment network: cleaning, joins, rankings, windows.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame.
Constants ending in ``_SQL`` state the same result in plain SQL over the
tables registered as views; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim, upper_trim
from netframe.functions.time import seconds_between, wall_micros
from netframe.operators import tables as tb
from netframe.plans.common import current, settled_usd, with_usd
from netframe.sources.payments import load, norm_channel, norm_currency

SCORES = ["kyc_score", "device_score", "velocity_score"]

# The current version of every transfer, as a reusable SQL prefix.
CURRENT_SQL = """
cur AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1
)"""

QUOTES_SQL = """
q AS (
  SELECT DISTINCT upper(trim(currency)) AS currency, quoted_at, usd_per_unit
  FROM fx_rates WHERE usd_per_unit IS NOT NULL
)"""


def _micros(c: str):
    return wall_micros(c)


def _no_nan(c: str):
    return F.when(F.isnan(c), None).otherwise(F.col(c))


# ---------------------------------------------------------------------------
def cross_border_corridors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sender countries moving the most USD abroad, with partner counts."""
    t = settled_usd(spark, data_dir, ["src_account_id", "dst_account_id"])
    acc = (load(spark, data_dir, "accounts")
           .select("account_id", upper_trim("country_code").alias("country"))
           .filter(F.col("country").isNotNull()))
    s = acc.select(F.col("account_id").alias("src_account_id"), F.col("country").alias("s_c"))
    d = acc.select(F.col("account_id").alias("dst_account_id"), F.col("country").alias("d_c"))
    flows = (t.filter(F.col("usd_amount").isNotNull())
             .join(s, "src_account_id").join(d, "dst_account_id")
             .filter(F.col("s_c") != F.col("d_c")))
    per_country = flows.groupBy(F.col("s_c").alias("country")).agg(
        F.count_distinct("d_c").alias("partners"), F.sum("usd_amount").alias("exports"))
    return per_country.orderBy(F.col("exports").desc(), F.col("country")).limit(k)


CROSS_BORDER_CORRIDORS_SQL = f"""
WITH {CURRENT_SQL}, {QUOTES_SQL},
t AS (SELECT *, upper(trim(currency)) AS ccy FROM cur WHERE status = 'completed'),
u AS (
  SELECT t.*, CASE WHEN t.ccy = 'USD' THEN 1.0 ELSE q.usd_per_unit END AS rate
  FROM t ASOF LEFT JOIN q ON t.ccy = q.currency AND t.created_at >= q.quoted_at
),
a AS (SELECT account_id, upper(trim(country_code)) AS c FROM accounts WHERE country_code IS NOT NULL)
SELECT sa.c AS country, count(DISTINCT da.c)::BIGINT AS partners,
       sum(u.amount::DOUBLE * u.rate) AS exports
FROM u JOIN a sa ON u.src_account_id = sa.account_id JOIN a da ON u.dst_account_id = da.account_id
WHERE sa.c <> da.c AND u.amount IS NOT NULL AND u.rate IS NOT NULL
GROUP BY 1 ORDER BY exports DESC, country LIMIT 5
"""


# ---------------------------------------------------------------------------
def channel_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each (channel, status) among current transfers."""
    t = current(spark, data_dir, ["channel", "status"])
    return tb.value_counts(t, [norm_channel().alias("channel"), "status"])


CHANNEL_STATUS_COUNTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT lower(trim(channel)) AS channel, status, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def currency_shares(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` currencies of settled transfers and one 'other' row, with shares."""
    t = current(spark, data_dir, ["currency", "status"]).filter(F.col("status") == "completed")
    counts = (t.groupBy(F.coalesce(norm_currency(), F.lit("(none)")).alias("currency"))
              .agg(F.count(F.lit(1)).alias("n")))
    # one row per currency code: a bounded, small frame
    ranked = counts.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("n").desc(), "currency")).cast("int"))
    folded = ranked.select(
        F.when(F.col("place") <= k, F.col("currency")).otherwise(F.lit("other")).alias("currency"),
        F.least(F.col("place"), F.lit(k + 1)).alias("place"), "n")
    out = folded.groupBy("currency", "place").agg(F.sum("n").alias("n"))
    total = out.agg(F.sum("n").alias("_total"))
    return (tb.attach_totals(out, total)
            .select("currency", F.col("n").cast("bigint").alias("n"),
                    (F.col("n") / F.col("_total")).alias("share"), "place"))


CURRENCY_SHARES_SQL = f"""
WITH {CURRENT_SQL},
c AS (SELECT coalesce(upper(trim(currency)), '(none)') AS currency, count(*) AS n
      FROM cur WHERE status = 'completed' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, currency) AS place FROM c),
f AS (SELECT CASE WHEN place <= 5 THEN currency ELSE 'other' END AS currency,
             least(place, 6) AS place, n FROM r)
SELECT currency, sum(n)::BIGINT AS n, sum(n) / (SELECT sum(n) FROM c) AS share, place::INT AS place
FROM f GROUP BY currency, place
"""


# ---------------------------------------------------------------------------
def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, deviation, range and quartiles of amounts per currency."""
    t = current(spark, data_dir, ["currency", "amount"]).withColumn("currency", norm_currency())
    return tb.describe(t, "amount", ["currency"])


DESCRIBE_AMOUNTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT upper(trim(currency)) AS currency, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS n_null,
       avg(amount::DOUBLE) AS mean, stddev_samp(amount::DOUBLE) AS stddev,
       min(amount::DOUBLE) AS min, quantile_cont(amount::DOUBLE, 0.25) AS q1,
       quantile_cont(amount::DOUBLE, 0.5) AS median, quantile_cont(amount::DOUBLE, 0.75) AS q3,
       max(amount::DOUBLE) AS max
FROM cur GROUP BY 1
"""


# ---------------------------------------------------------------------------
def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, senders and amounts by currency > channel > status with subtotals."""
    t = (current(spark, data_dir, ["currency", "channel", "status", "src_account_id", "amount"])
         .select(norm_currency().alias("currency"), norm_channel().alias("channel"),
                 "status", "src_account_id", "amount"))
    out = tb.aggregate(t, ["currency", "channel", "status"], {
        "n_transfers": F.count(F.lit(1)),
        "n_senders": F.count_distinct("src_account_id"),
        "amount_sum": F.sum("amount"), "amount_min": F.min("amount"),
        "amount_max": F.max("amount")}, totals="rollup")
    grand = F.col("level") == 0
    return out.select(
        "currency", "channel", "status", "level", "n_transfers", "n_senders",
        *[F.when(~grand, F.col(c)).alias(c) for c in ("amount_sum", "amount_min", "amount_max")])


VOLUME_ROLLUP_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT upper(trim(currency)) AS currency, lower(trim(channel)) AS channel, status,
             src_account_id, amount FROM cur)
SELECT currency, channel, status,
       (3 - grouping(currency) - grouping(channel) - grouping(status))::INT AS level,
       count(*)::BIGINT AS n_transfers, count(DISTINCT src_account_id)::BIGINT AS n_senders,
       CASE WHEN grouping(currency) = 1 THEN NULL ELSE sum(amount) END::DECIMAL(28,2) AS amount_sum,
       CASE WHEN grouping(currency) = 1 THEN NULL ELSE min(amount) END AS amount_min,
       CASE WHEN grouping(currency) = 1 THEN NULL ELSE max(amount) END AS amount_max
FROM t GROUP BY ROLLUP (currency, channel, status)
"""


# ---------------------------------------------------------------------------
CHANNELS = ["card", "p2p", "ach", "wire", "crypto", "cash"]


def monthly_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transfer counts per creation month, one column per channel."""
    t = current(spark, data_dir, ["channel", "created_at"]).select(
        F.trunc("created_at", "month").alias("month"), norm_channel().alias("channel"))
    wide = tb.pivot(t, ["month"], "channel", CHANNELS)
    totals = t.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    return wide.join(totals, "month").select(
        "month", *[F.col(c).cast("bigint").alias(c) for c in CHANNELS], "total")


MONTHLY_CHANNEL_PIVOT_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT date_trunc('month', created_at)::DATE AS month, lower(trim(channel)) AS ch FROM cur)
SELECT month, {", ".join(f"count(*) FILTER (WHERE ch = '{c}')::BIGINT AS {c}" for c in CHANNELS)},
       count(*)::BIGINT AS total
FROM t GROUP BY month
"""


# ---------------------------------------------------------------------------
def account_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account and risk score; missing scores stay as NULL rows."""
    a = load(spark, data_dir, "accounts").select("account_id", *[_no_nan(c).alias(c) for c in SCORES])
    return tb.melt(a, ["account_id"], SCORES, "score_name", "score_value")


ACCOUNT_SCORES_LONG_SQL = """
SELECT account_id, score_name, CASE WHEN isnan(score_value) THEN NULL ELSE score_value END AS score_value
FROM accounts UNPIVOT INCLUDE NULLS (score_value FOR score_name IN (kyc_score, device_score, velocity_score))
"""


# ---------------------------------------------------------------------------
def account_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and sample covariance between each pair of risk scores."""
    a = load(spark, data_dir, "accounts").select(*[_no_nan(c).alias(c) for c in SCORES])
    return tb.correlate(a, SCORES)


ACCOUNT_SCORE_CORRELATIONS_SQL = """
WITH a AS (SELECT CASE WHEN isnan(kyc_score) THEN NULL ELSE kyc_score END AS k,
                  CASE WHEN isnan(device_score) THEN NULL ELSE device_score END AS d,
                  CASE WHEN isnan(velocity_score) THEN NULL ELSE velocity_score END AS v FROM accounts),
p AS (SELECT 'kyc_score' AS x, 'device_score' AS y, k AS a, d AS b FROM a
      UNION ALL SELECT 'kyc_score', 'velocity_score', k, v FROM a
      UNION ALL SELECT 'device_score', 'velocity_score', d, v FROM a),
q AS (SELECT x, y, a, b FROM p WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT x, y, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 THEN covar_samp(a, b) END AS covariance,
       CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS correlation
FROM q GROUP BY x, y
"""


# ---------------------------------------------------------------------------
def clean_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN to NULL, default device score 0.5, drop accounts without kyc or country."""
    a = load(spark, data_dir, "accounts").select(
        "account_id", upper_trim("country_code").alias("country_code"), *SCORES)
    a = a.withColumn("country_code", F.when(F.col("country_code") != "", F.col("country_code")))
    return tb.clean_missing(a, fill={"device_score": 0.5},
                            required=["kyc_score", "country_code"], nan_columns=SCORES)


CLEAN_ACCOUNT_SCORES_SQL = """
WITH a AS (
  SELECT account_id, upper(trim(country_code)) AS country_code,
         CASE WHEN isnan(kyc_score) THEN NULL ELSE kyc_score END AS kyc_score,
         coalesce(CASE WHEN isnan(device_score) THEN NULL ELSE device_score END, 0.5) AS device_score,
         CASE WHEN isnan(velocity_score) THEN NULL ELSE velocity_score END AS velocity_score
  FROM accounts)
SELECT * FROM a WHERE kyc_score IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''
"""


# ---------------------------------------------------------------------------
def standardize_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country z-score and min-max of kyc, log of velocity, clipped device score."""
    a = load(spark, data_dir, "accounts").select(
        "account_id", upper_trim("country_code").alias("country"),
        *[_no_nan(c).alias(c) for c in SCORES])
    a = tb.rescale(a, ["country"], "kyc_score", "zscore", "kyc_z")
    a = tb.rescale(a, ["country"], "kyc_score", "minmax", "kyc_minmax")
    a = tb.rescale(a, [], "velocity_score", "log", "velocity_log")
    a = tb.rescale(a, [], "device_score", "clip", "device_clip", clip=(0.05, 0.95))
    return a.select("account_id", "country", "kyc_z", "kyc_minmax", "velocity_log", "device_clip")


STANDARDIZE_ACCOUNT_SCORES_SQL = """
WITH a AS (SELECT account_id, upper(trim(country_code)) AS country,
                  CASE WHEN isnan(kyc_score) THEN NULL ELSE kyc_score END AS k,
                  CASE WHEN isnan(device_score) THEN NULL ELSE device_score END AS d,
                  CASE WHEN isnan(velocity_score) THEN NULL ELSE velocity_score END AS v FROM accounts),
g AS (SELECT country, avg(k) AS m, stddev_samp(k) AS sd, min(k) AS mn, max(k) AS mx, count(k) AS n
      FROM a GROUP BY country)
SELECT account_id, a.country,
       CASE WHEN n >= 2 AND sd > 0 THEN (k - m) / sd END AS kyc_z,
       CASE WHEN mx > mn THEN (k - mn) / (mx - mn) END AS kyc_minmax,
       ln(1 + v) AS velocity_log, least(greatest(d, 0.05), 0.95) AS device_clip
FROM a JOIN g ON a.country IS NOT DISTINCT FROM g.country
"""


# ---------------------------------------------------------------------------
def _received_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    t = current(spark, data_dir, ["dst_account_id", "status"]).filter(F.col("status") == "completed")
    n = t.groupBy(F.col("dst_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n_received"))
    acc = load(spark, data_dir, "accounts").select(
        "account_id", upper_trim("country_code").alias("country"))
    return n.join(acc, "account_id")


def rank_receivers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, dense, average and percent rank of receivers within their country."""
    r = _received_by_account(spark, data_dir)
    return tb.rank(r, ["country"], "n_received").select(
        "country", "account_id", "n_received", "rank_min", "rank_dense", "rank_avg", "pct_rank")


RANK_RECEIVERS_BY_COUNTRY_SQL = f"""
WITH {CURRENT_SQL},
n AS (SELECT dst_account_id AS account_id, count(*) AS n_received FROM cur
      WHERE status = 'completed' GROUP BY 1),
r AS (SELECT upper(trim(a.country_code)) AS country, n.account_id, n.n_received
      FROM n JOIN accounts a USING (account_id))
SELECT country, account_id, n_received::BIGINT AS n_received,
  (rank() OVER w)::INT AS rank_min, (dense_rank() OVER w)::INT AS rank_dense,
  rank() OVER w + (count(*) OVER (PARTITION BY country, n_received) - 1) / 2.0 AS rank_avg,
  CASE WHEN count(*) OVER (PARTITION BY country) > 1
       THEN (rank() OVER w - 1) / (count(*) OVER (PARTITION BY country) - 1) ELSE 0.0 END AS pct_rank
FROM r WINDOW w AS (PARTITION BY country ORDER BY n_received DESC)
"""


def top_receivers_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` accounts per country receiving the most settled transfers."""
    r = _received_by_account(spark, data_dir).filter(F.col("country").isNotNull())
    top = tb.top_k(r, [F.col("n_received").desc(), F.col("account_id")], k, ["country"])
    return top.select("country", "place", "account_id", "n_received")


TOP_RECEIVERS_PER_COUNTRY_SQL = f"""
WITH {CURRENT_SQL},
n AS (SELECT dst_account_id AS account_id, count(*) AS n_received FROM cur
      WHERE status = 'completed' GROUP BY 1),
r AS (SELECT upper(trim(a.country_code)) AS country, n.account_id, n.n_received
      FROM n JOIN accounts a USING (account_id) WHERE a.country_code IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_received DESC, account_id) AS place FROM r)
SELECT country, place::INT AS place, account_id, n_received::BIGINT AS n_received FROM p WHERE place <= 5
"""


# ---------------------------------------------------------------------------
def sender_transfer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the sender's previous transfer and the change in amount.

    The previous transfer is found per sender and day and stitched across
    days, so a sender with a large share of all transfers is not one task.
    """
    t = current(spark, data_dir, ["src_account_id", "created_at", "amount"]).filter(
        F.col("src_account_id").isNotNull())
    t = tb.shift_by_segment(t, ["src_account_id"], ["created_at", "transfer_id"],
                            ["created_at", "amount"], F.to_date("created_at"))
    prev_amount = F.col("prev_amount")
    return t.select(
        "transfer_id", "src_account_id", "created_at", "prev_created_at",
        seconds_between("prev_created_at", "created_at").alias("gap_seconds"),
        "amount", (F.col("amount") - prev_amount).alias("amount_change"),
        F.when(prev_amount != 0, F.col("amount").cast("double") / prev_amount.cast("double") - 1)
        .alias("amount_ratio"))


SENDER_TRANSFER_GAPS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, lag(created_at) OVER w AS prev_created_at, lag(amount) OVER w AS prev_amount
      FROM cur WHERE src_account_id IS NOT NULL
      WINDOW w AS (PARTITION BY src_account_id ORDER BY created_at, transfer_id))
SELECT transfer_id, src_account_id, created_at, prev_created_at,
       (epoch_us(created_at) - epoch_us(prev_created_at)) / 1e6 AS gap_seconds, amount,
       (amount - prev_amount)::DECIMAL(19,2) AS amount_change,
       CASE WHEN prev_amount <> 0 THEN amount::DOUBLE / prev_amount::DOUBLE - 1 END AS amount_ratio
FROM t
"""


# ---------------------------------------------------------------------------
def rolling_sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per USD transfer: trailing-24h count and sum, and mean of the last five amounts.

    Both windows are evaluated per sender and day (the 24-hour range with each
    row also copied into the next day, the last five with the tail of earlier
    days carried over), so no task holds all of one sender's transfers.
    """
    t = (current(spark, data_dir, ["src_account_id", "created_at", "amount", "currency"])
         .filter(F.col("src_account_id").isNotNull() & (norm_currency() == "USD"))
         .select("transfer_id", "src_account_id", "created_at", "amount"))
    day_us = 86_400_000_000
    t = tb.range_window_by_segment(t, ["src_account_id"], wall_micros("created_at"), day_us,
                                   {"n_24h": F.count("amount"), "amount_24h": F.sum("amount")}, day_us)
    t = tb.trailing_by_segment(t, ["src_account_id"], ["created_at", "transfer_id"], "amount", 4,
                               F.to_date("created_at"), "_prev4")
    last5 = F.concat(F.transform("_prev4", lambda x: x.cast("double")),
                     F.array(F.col("amount").cast("double")))
    present = F.filter(last5, lambda x: x.isNotNull())
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present)
    return t.select("transfer_id", "src_account_id", "created_at", "n_24h", "amount_24h",
                    F.when(F.size(present) >= 3, mean).alias("mean_last5"))


ROLLING_SENDER_VELOCITY_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT * FROM cur WHERE src_account_id IS NOT NULL AND upper(trim(currency)) = 'USD')
SELECT transfer_id, src_account_id, created_at,
  count(amount) OVER (PARTITION BY src_account_id ORDER BY created_at
        RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)::BIGINT AS n_24h,
  sum(amount) OVER (PARTITION BY src_account_id ORDER BY created_at
        RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS amount_24h,
  CASE WHEN count(amount) OVER l >= 3 THEN avg(amount::DOUBLE) OVER l END AS mean_last5
FROM t WINDOW l AS (PARTITION BY src_account_id ORDER BY created_at, transfer_id
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------------------
def fill_fx_daily(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                  end: str = "2026-06-30") -> DataFrame:
    """Daily closing rate per currency with forward and time-linear fills."""
    q = load(spark, data_dir, "fx_rates").filter(F.col("usd_per_unit").isNotNull())
    closes = (q.groupBy("currency", F.to_date("quoted_at").alias("day"))
              .agg(F.max_by("usd_per_unit", "quoted_at").alias("close")))
    bounds = closes.groupBy("currency").agg(
        F.least(F.min("day"), F.lit(start).cast("date")).alias("_lo"),
        F.greatest(F.max("day"), F.lit(end).cast("date")).alias("_hi"))
    cal = bounds.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    filled = tb.fill_gaps(cal.join(closes, ["currency", "day"], "left"), ["currency"], "day", "close")
    return (filled.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("currency", "day", "close", "ffill", "linear"))


FILL_FX_DAILY_SQL = """
WITH q AS (SELECT currency, quoted_at, usd_per_unit FROM fx_rates WHERE usd_per_unit IS NOT NULL),
c AS (SELECT currency, quoted_at::DATE AS day, arg_max(usd_per_unit, quoted_at) AS close FROM q GROUP BY 1, 2),
cal AS (SELECT cu.currency, g.day::DATE AS day FROM (SELECT DISTINCT currency FROM q) cu,
        generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) g(day)),
x AS (SELECT cal.currency, cal.day, p.day AS pd, p.close AS pc FROM cal
      ASOF LEFT JOIN c p ON cal.currency = p.currency AND cal.day >= p.day),
y AS (SELECT x.*, n.day AS nd, n.close AS nc FROM x
      ASOF LEFT JOIN c n ON x.currency = n.currency AND x.day <= n.day)
SELECT y.currency, y.day, c.close, y.pc AS ffill,
       CASE WHEN c.close IS NOT NULL THEN c.close
            WHEN y.pc IS NULL OR y.nc IS NULL THEN NULL
            ELSE y.pc + (y.nc - y.pc) * (y.day - y.pd) / (y.nd - y.pd) END AS linear
FROM y LEFT JOIN c ON c.currency = y.currency AND c.day = y.day
"""


# ---------------------------------------------------------------------------
def retained_senders(spark: SparkSession, data_dir: str,
                     first=("2025-10-01", "2025-12-31"),
                     second=("2026-01-01", "2026-03-31")) -> DataFrame:
    """Senders retained, lost and new between two quarters."""
    t = (current(spark, data_dir, ["src_account_id", "status", "created_at"])
         .filter((F.col("status") == "completed") & F.col("src_account_id").isNotNull())
         .withColumn("d", F.to_date("created_at")))
    in_first = F.col("d").between(F.lit(first[0]).cast("date"), F.lit(first[1]).cast("date"))
    in_second = F.col("d").between(F.lit(second[0]).cast("date"), F.lit(second[1]).cast("date"))
    counts = (t.filter(in_first | in_second)
              .groupBy(F.col("src_account_id").alias("account_id"))
              .agg(F.count_if(in_first).alias("n_first"), F.count_if(in_second).alias("n_second")))
    segment = (F.when((F.col("n_first") > 0) & (F.col("n_second") > 0), "retained")
               .when(F.col("n_first") > 0, "lost").otherwise("new"))
    return counts.select("account_id", segment.alias("segment"), "n_first", "n_second")


RETAINED_SENDERS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT src_account_id AS account_id, created_at::DATE AS d FROM cur
      WHERE status = 'completed' AND src_account_id IS NOT NULL),
c AS (SELECT account_id,
        count(*) FILTER (WHERE d BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS n_first,
        count(*) FILTER (WHERE d BETWEEN DATE '2026-01-01' AND DATE '2026-03-31') AS n_second
      FROM t GROUP BY 1)
SELECT account_id,
  CASE WHEN n_first > 0 AND n_second > 0 THEN 'retained' WHEN n_first > 0 THEN 'lost' ELSE 'new' END AS segment,
  n_first::BIGINT AS n_first, n_second::BIGINT AS n_second
FROM c WHERE n_first > 0 OR n_second > 0
"""


# ---------------------------------------------------------------------------
# White space for memo normalisation: Unicode white space plus the ASCII
# information separators 0x1c-0x1f.
_SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def normalize_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised memo text, invoice number and word list per transfer."""
    t = current(spark, data_dir, ["memo"]).filter(F.col("memo").isNotNull())
    clean = F.lower(F.trim(F.regexp_replace("memo", _SPACE_RUN, " ")))
    t = t.select("transfer_id", clean.alias("memo_clean"))
    digits = F.regexp_extract("memo_clean", r"(?s)^.*?inv-([0-9]*)", 1)
    words = F.filter(F.split("memo_clean", r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    return t.select(
        "transfer_id", "memo_clean",
        F.when(digits != "", digits.try_cast("bigint")).alias("invoice_no"),
        words.alias("words"), F.length("memo_clean").cast("int").alias("n_chars"))


# ---------------------------------------------------------------------------
def transfer_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of each transfer and the sender account's age in days."""
    t = current(spark, data_dir, ["src_account_id", "created_at"])
    acc = load(spark, data_dir, "accounts").select(
        F.col("account_id").alias("src_account_id"), "opened_at")
    parts = tb.date_parts(t.join(acc, "src_account_id", "left"), "created_at", since="opened_at")
    return parts.select(
        "transfer_id", F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.col("month").cast("int"), F.col("day_of_week").cast("int"), F.col("hour").cast("int"),
        "is_weekend", F.col("days_since").cast("int").alias("account_age_days"))


TRANSFER_CALENDAR_PARTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT transfer_id, year(created_at)::INT AS year, quarter(created_at)::INT AS quarter,
       month(created_at)::INT AS month, ((dayofweek(created_at) + 6) % 7)::INT AS day_of_week,
       hour(created_at)::INT AS hour, dayofweek(created_at) IN (0, 6) AS is_weekend,
       (created_at::DATE - a.opened_at::DATE)::INT AS account_age_days
FROM cur LEFT JOIN accounts a ON cur.src_account_id = a.account_id
"""


# ---------------------------------------------------------------------------
def explode_transfer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transfer tag (or one NULL row), with the location as columns."""
    t = current(spark, data_dir, ["tags", "geo"])
    rows = tb.flatten(t, "tags", explode=True, pos="pos", item="tag")
    return rows.select("transfer_id", F.col("pos").cast("int"), "tag",
                       F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"),
                       F.col("geo.city").alias("city"))


EXPLODE_TRANSFER_TAGS_SQL = f"""
WITH {CURRENT_SQL}
SELECT transfer_id, (g.pos - 1)::INT AS pos, g.tag, geo.lat AS lat, geo.lon AS lon, geo.city AS city
FROM cur, LATERAL (SELECT unnest(generate_series(1, len(tags))) AS pos, unnest(tags) AS tag) g
WHERE len(tags) > 0
UNION ALL
SELECT transfer_id, NULL, NULL, geo.lat, geo.lon, geo.city FROM cur
WHERE tags IS NULL OR len(tags) = 0
"""


# ---------------------------------------------------------------------------
def select_large_transfers(spark: SparkSession, data_dir: str, min_amount: float = 1000,
                           channels=("wire", "crypto", "p2p")) -> DataFrame:
    """Current transfers at or above ``min_amount`` on the chosen channels."""
    t = current(spark, data_dir, ["src_account_id", "dst_account_id", "amount", "currency",
                                  "channel", "created_at", "ingested_at"])
    return tb.select_rows(
        t, (F.col("amount") >= F.lit(min_amount)) & norm_channel().isin(list(channels)),
        {"transfer_id": "transfer_id", "src_account_id": "src_account_id",
         "dst_account_id": "dst_account_id", "amount": "amount",
         "currency": norm_currency(), "channel": norm_channel(), "created_at": "created_at",
         "delay_seconds": F.floor((_micros("ingested_at") - _micros("created_at")) / 1e6)
         .cast("bigint"),
         "self_transfer": F.col("src_account_id") == F.col("dst_account_id")})


SELECT_LARGE_TRANSFERS_SQL = f"""
WITH {CURRENT_SQL}
SELECT transfer_id, src_account_id, dst_account_id, amount, upper(trim(currency)) AS currency,
       lower(trim(channel)) AS channel, created_at,
       floor((epoch_us(ingested_at) - epoch_us(created_at)) / 1e6)::BIGINT AS delay_seconds,
       src_account_id = dst_account_id AS self_transfer
FROM cur WHERE amount >= 1000 AND lower(trim(channel)) IN ('wire', 'crypto', 'p2p')
"""


# ---------------------------------------------------------------------------
def transfers_with_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transfers with sender and receiver account and institution details."""
    t = current(spark, data_dir, ["src_account_id", "dst_account_id", "created_at", "amount",
                                  "currency"])
    inst = load(spark, data_dir, "institutions").select("institution_id", "name")
    acc = load(spark, data_dir, "accounts").select(
        "account_id", "institution_id", lower_trim("holder_kind").alias("kind"),
        upper_trim("country_code").alias("country"))
    acc = acc.join(inst, "institution_id", "left").withColumn(
        "known_inst", F.when(F.col("name").isNotNull(), F.col("institution_id")))

    def side(prefix: str, key: str) -> DataFrame:
        return acc.select(F.col("account_id").alias(key),
                          F.col("kind").alias(f"{prefix}_kind"),
                          F.col("country").alias(f"{prefix}_country"),
                          F.col("name").alias(f"{prefix}_institution"),
                          F.col("known_inst").alias(f"{prefix}_iid"))

    j = (t.join(side("sender", "src_account_id"), "src_account_id", "left")
         .join(side("receiver", "dst_account_id"), "dst_account_id", "left"))
    same = F.when(F.col("sender_iid").isNotNull() & F.col("receiver_iid").isNotNull(),
                  F.col("sender_iid") == F.col("receiver_iid"))
    return j.select("transfer_id", "created_at", "amount", norm_currency().alias("currency"),
                    "sender_kind", "receiver_kind", "sender_country", "receiver_country",
                    "sender_institution", "receiver_institution", same.alias("same_institution"))


TRANSFERS_WITH_PARTIES_SQL = f"""
WITH {CURRENT_SQL},
a AS (SELECT a.account_id, lower(trim(a.holder_kind)) AS kind, upper(trim(a.country_code)) AS country,
             i.name, i.institution_id AS iid
      FROM accounts a LEFT JOIN institutions i ON a.institution_id = i.institution_id)
SELECT transfer_id, created_at, amount, upper(trim(currency)) AS currency,
       s.kind AS sender_kind, r.kind AS receiver_kind, s.country AS sender_country,
       r.country AS receiver_country, s.name AS sender_institution, r.name AS receiver_institution,
       CASE WHEN s.iid IS NOT NULL AND r.iid IS NOT NULL THEN s.iid = r.iid END AS same_institution
FROM cur LEFT JOIN a s ON cur.src_account_id = s.account_id
         LEFT JOIN a r ON cur.dst_account_id = r.account_id
"""


# ---------------------------------------------------------------------------
def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on neither side of any settled transfer."""
    t = current(spark, data_dir, ["src_account_id", "dst_account_id", "status"]).filter(
        F.col("status") == "completed")
    active = t.select(F.explode(F.array("src_account_id", "dst_account_id")).alias("account_id"))
    active = active.filter(F.col("account_id").isNotNull()).distinct()
    acc = load(spark, data_dir, "accounts")
    return tb.merge(acc, active, "account_id", "anti").select(
        "account_id", lower_trim("holder_kind").alias("holder_kind"), "opened_at", "status")


DORMANT_ACCOUNTS_SQL = f"""
WITH {CURRENT_SQL},
act AS (SELECT src_account_id AS id FROM cur WHERE status = 'completed'
        UNION SELECT dst_account_id FROM cur WHERE status = 'completed')
SELECT account_id, lower(trim(holder_kind)) AS holder_kind, opened_at, status FROM accounts
WHERE account_id NOT IN (SELECT id FROM act WHERE id IS NOT NULL)
"""


# ---------------------------------------------------------------------------
def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transfer with the latest USD rate at or before its creation."""
    t = current(spark, data_dir, ["currency", "created_at", "amount"]).withColumn(
        "currency", norm_currency())
    u = with_usd(t, load(spark, data_dir, "fx_rates"))
    return u.select("transfer_id", "currency", "created_at", "amount", "usd_per_unit",
                    "quoted_at", "usd_amount")


CONVERT_TO_USD_SQL = f"""
WITH {CURRENT_SQL}, {QUOTES_SQL},
t AS (SELECT transfer_id, upper(trim(currency)) AS currency, created_at, amount FROM cur)
SELECT t.transfer_id, t.currency, t.created_at, t.amount,
       CASE WHEN t.currency = 'USD' THEN 1.0 ELSE q.usd_per_unit END AS usd_per_unit,
       CASE WHEN t.currency = 'USD' THEN NULL ELSE q.quoted_at END AS quoted_at,
       t.amount::DOUBLE * (CASE WHEN t.currency = 'USD' THEN 1.0 ELSE q.usd_per_unit END) AS usd_amount
FROM t ASOF LEFT JOIN q ON t.currency = q.currency AND t.created_at >= q.quoted_at
"""


# ---------------------------------------------------------------------------
def daily_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settled counts, senders and USD totals per channel, empty days included."""
    t = (settled_usd(spark, data_dir, ["channel", "src_account_id"])
         .withColumn("channel", norm_channel())
         .withColumn("day", F.to_date("created_at")))
    daily = t.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count_distinct("src_account_id").alias("n_senders"),
        F.sum("usd_amount").alias("usd_total"))
    span = t.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    channels = t.select("channel").distinct()
    cal = tb.attach_totals(channels, span).select(
        "channel", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return (cal.join(daily, ["day", "channel"], "left")
            .select("day", "channel",
                    F.coalesce("n_transfers", F.lit(0)).cast("bigint").alias("n_transfers"),
                    F.coalesce("n_senders", F.lit(0)).cast("bigint").alias("n_senders"),
                    "usd_total"))


DAILY_FLOW_REPORT_SQL = f"""
WITH {CURRENT_SQL}, {QUOTES_SQL},
t AS (SELECT *, upper(trim(currency)) AS ccy, lower(trim(channel)) AS ch, created_at::DATE AS day
      FROM cur WHERE status = 'completed'),
u AS (SELECT t.*, t.amount::DOUBLE * (CASE WHEN t.ccy = 'USD' THEN 1.0 ELSE q.usd_per_unit END) AS usd
      FROM t ASOF LEFT JOIN q ON t.ccy = q.currency AND t.created_at >= q.quoted_at),
d AS (SELECT day, ch, count(*) AS n, count(DISTINCT src_account_id) AS s, sum(usd) AS usd
      FROM u GROUP BY 1, 2),
cal AS (SELECT g.day::DATE AS day, c.ch FROM (SELECT DISTINCT ch FROM t) c,
        generate_series((SELECT min(day) FROM t)::TIMESTAMP, (SELECT max(day) FROM t)::TIMESTAMP,
                        INTERVAL 1 DAY) g(day))
SELECT cal.day, cal.ch AS channel, coalesce(d.n, 0)::BIGINT AS n_transfers,
       coalesce(d.s, 0)::BIGINT AS n_senders, d.usd AS usd_total
FROM cal LEFT JOIN d ON cal.day = d.day AND cal.ch = d.ch
"""
