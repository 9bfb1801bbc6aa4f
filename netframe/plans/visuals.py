"""Chart and dashboard jobs: small tables a chart or a dashboard widget draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim, upper_trim
from netframe.operators import charts as ch
from netframe.operators import dashboard as db
from netframe.plans.common import current
from netframe.plans.reports import CURRENT_SQL
from netframe.sources.payments import load, norm_channel, norm_currency, transfer_edges


def _settled_usd_amounts(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    t = current(spark, data_dir, ["status", "currency", "amount", *extra])
    return t.filter((F.col("status") == "completed") & (norm_currency() == "USD")
                    & F.col("amount").isNotNull())


# ---------------------------------------------------------------------------
def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 12, lo: float = 0.0,
                     hi: float = 6.0) -> DataFrame:
    """Histogram of log10 settled USD amounts with density and cumulative share."""
    t = _settled_usd_amounts(spark, data_dir, []).filter(F.col("amount") > 0)
    x = t.select(F.log10(F.col("amount").cast("double")).alias("x"))
    return ch.histogram(spark, x, "x", bins, lo, hi)


AMOUNT_HISTOGRAM_SQL = f"""
WITH {CURRENT_SQL},
x AS (SELECT log10(amount::DOUBLE) AS x FROM cur
      WHERE status = 'completed' AND upper(trim(currency)) = 'USD' AND amount > 0),
b AS (SELECT CASE WHEN x = 6 THEN 11 ELSE floor(x / 0.5)::INT END AS bin FROM x WHERE x BETWEEN 0 AND 6),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
f AS (SELECT g.bin::INT AS bin, coalesce(c.n, 0) AS n FROM range(12) g(bin) LEFT JOIN c ON c.bin = g.bin),
tot AS (SELECT sum(n) AS total FROM f)
SELECT bin, bin * 0.5 AS lower, (bin + 1) * 0.5 AS upper, n::BIGINT AS n,
       CASE WHEN total > 0 THEN n / (total * 0.5) END AS density,
       CASE WHEN total > 0 THEN sum(n) OVER (ORDER BY bin) / total END AS cum_share
FROM f, tot
"""


# ---------------------------------------------------------------------------
def amount_box_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of settled USD amounts per channel."""
    t = _settled_usd_amounts(spark, data_dir, ["channel"]).select(
        norm_channel().alias("channel"), F.col("amount").cast("double").alias("amount"))
    return ch.box_stats(t, ["channel"], "amount").select(
        "channel", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker",
        "upper_whisker", F.col("n_outliers").cast("bigint"))


AMOUNT_BOX_BY_CHANNEL_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT lower(trim(channel)) AS channel, amount::DOUBLE AS x FROM cur
      WHERE status = 'completed' AND upper(trim(currency)) = 'USD' AND amount IS NOT NULL),
q AS (SELECT channel, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM t GROUP BY channel)
SELECT q.channel, n::BIGINT AS n, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM t JOIN q USING (channel) GROUP BY q.channel, n, q1, median, q3
"""


# ---------------------------------------------------------------------------
def geo_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer counts and distinct senders per latitude/longitude cell."""
    t = current(spark, data_dir, ["geo", "src_account_id"]).select(
        F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"), "src_account_id")
    t = t.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    g = ch.density_grid(t, "lat", "lon", (20.0, 60.0, 40), (-125.0, 25.0, 50),
                        {"n_senders": F.count_distinct("src_account_id")})
    return g.select(F.col("x_bin").alias("lat_bin"), F.col("y_bin").alias("lon_bin"),
                    F.col("x_low").alias("lat_low"), F.col("y_low").alias("lon_low"),
                    F.col("n").cast("bigint"), F.col("n_senders").cast("bigint"))


GEO_DENSITY_GRID_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT geo.lat AS lat, geo.lon AS lon, src_account_id FROM cur
      WHERE geo.lat IS NOT NULL AND geo.lon IS NOT NULL
        AND geo.lat BETWEEN 20 AND 60 AND geo.lon BETWEEN -125 AND 25),
b AS (SELECT CASE WHEN lat = 60 THEN 39 ELSE floor(lat - 20)::INT END AS lat_bin,
             CASE WHEN lon = 25 THEN 49 ELSE floor((lon + 125) / 3)::INT END AS lon_bin, src_account_id FROM t)
SELECT lat_bin, lon_bin, 20.0 + lat_bin AS lat_low, -125.0 + lon_bin * 3.0 AS lon_low,
       count(*)::BIGINT AS n, count(DISTINCT src_account_id)::BIGINT AS n_senders
FROM b GROUP BY lat_bin, lon_bin
"""


# ---------------------------------------------------------------------------
def sender_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled transfer counts by sender country > institution > holder kind."""
    t = current(spark, data_dir, ["src_account_id", "status"]).filter(F.col("status") == "completed")
    acc = load(spark, data_dir, "accounts").select(
        F.col("account_id").alias("src_account_id"),
        upper_trim("country_code").alias("country"),
        F.col("institution_id").cast("string").alias("institution"),
        lower_trim("holder_kind").alias("kind"))
    return ch.hierarchy(t.join(acc, "src_account_id"), ["country", "institution", "kind"])


SENDER_TREEMAP_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT coalesce(upper(trim(a.country_code)), 'unknown') AS c,
             coalesce(a.institution_id::VARCHAR, 'unknown') AS i,
             coalesce(lower(trim(a.holder_kind)), 'unknown') AS k
      FROM cur JOIN accounts a ON cur.src_account_id = a.account_id WHERE cur.status = 'completed')
SELECT 'all' AS id, NULL AS parent, 'all' AS label, 0 AS depth, count(*)::BIGINT AS value FROM t
UNION ALL SELECT c, 'all', c, 1, count(*) FROM t GROUP BY c
UNION ALL SELECT c || '|' || i, c, i, 2, count(*) FROM t GROUP BY c, i
UNION ALL SELECT c || '|' || i || '|' || k, c || '|' || i, k, 3, count(*) FROM t GROUP BY c, i, k
"""


# ---------------------------------------------------------------------------
def account_status_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between consecutive status changes per account, for a Sankey."""
    u = load(spark, data_dir, "account_updates").filter(F.col("field") == "status").distinct()
    u = u.withColumn("value", F.coalesce(lower_trim("new_value"), F.lit("none")))
    f = ch.flows(u, ["account_id"], ["changed_at", "update_id"], "value", entity="account_id")
    return f.select(F.col("from_state").alias("from_status"), F.col("to_state").alias("to_status"),
                    F.col("n").cast("bigint"), F.col("n_entities").cast("bigint").alias("n_accounts"))


ACCOUNT_STATUS_FLOWS_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates WHERE field = 'status'),
v AS (SELECT account_id, coalesce(lower(trim(new_value)), 'none') AS v,
             coalesce(lag(coalesce(lower(trim(new_value)), 'none'))
                      OVER (PARTITION BY account_id ORDER BY changed_at, update_id), 'start') AS p
      FROM u)
SELECT p AS from_status, v AS to_status, count(*)::BIGINT AS n,
       count(DISTINCT account_id)::BIGINT AS n_accounts
FROM v GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def fx_m4_downsample(spark: SparkSession, data_dir: str, buckets: int = 200,
                     start: str = "2024-12-25", end: str = "2026-07-01") -> DataFrame:
    """First, last, lowest and highest quote per currency and time bucket (M4)."""
    q = (load(spark, data_dir, "fx_rates").filter(F.col("usd_per_unit").isNotNull())
         .select("currency", "quoted_at", "usd_per_unit").distinct())
    return ch.downsample(q, ["currency"], "quoted_at", "usd_per_unit", buckets, start, end)


FX_M4_DOWNSAMPLE_SQL = """
WITH q AS (SELECT DISTINCT currency, quoted_at, usd_per_unit FROM fx_rates WHERE usd_per_unit IS NOT NULL),
b AS (SELECT *, floor((epoch_us(quoted_at) - epoch_us(TIMESTAMP '2024-12-25')) / 238896000000)::INT AS bucket
      FROM q WHERE quoted_at >= TIMESTAMP '2024-12-25' AND quoted_at < TIMESTAMP '2026-07-01'),
r AS (SELECT *,
        row_number() OVER (PARTITION BY currency, bucket ORDER BY quoted_at) = 1 AS f,
        row_number() OVER (PARTITION BY currency, bucket ORDER BY quoted_at DESC) = 1 AS l,
        row_number() OVER (PARTITION BY currency, bucket ORDER BY usd_per_unit, quoted_at) = 1 AS mn,
        row_number() OVER (PARTITION BY currency, bucket ORDER BY usd_per_unit DESC, quoted_at) = 1 AS mx
      FROM b)
SELECT currency, bucket, quoted_at, usd_per_unit,
       list_filter([CASE WHEN f THEN 'first' END, CASE WHEN l THEN 'last' END,
                    CASE WHEN mn THEN 'min' END, CASE WHEN mx THEN 'max' END], lambda x: x IS NOT NULL) AS roles
FROM r WHERE f OR l OR mn OR mx
"""


# ---------------------------------------------------------------------------
def currency_share_chart(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Pie-chart shares of settled transfers per currency (top k and 'other')."""
    t = current(spark, data_dir, ["currency", "status"]).filter(F.col("status") == "completed")
    s = ch.shares(t, norm_currency(), k, missing="(none)")
    return s.select(F.col("category").alias("currency"), "n", "share", "place")


# ---------------------------------------------------------------------------
def top_network_view(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` busiest accounts and the settled-transfer edges among them."""
    edges = transfer_edges(spark, data_dir)
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("weight").alias("w")),
        F.struct(F.col("dst").alias("id"), F.col("weight").alias("w")))).alias("e"))
    scores = ends.groupBy(F.col("e.id").alias("id")).agg(F.sum("e.w").alias("score"))
    v = ch.network_view(edges, scores, k)
    return v.select("src", "dst", F.col("weight").cast("bigint"),
                    F.col("src_score").cast("bigint"), F.col("dst_score").cast("bigint"))


TOP_NETWORK_VIEW_SQL = f"""
WITH {CURRENT_SQL},
e AS (SELECT src_account_id AS src, dst_account_id AS dst, count(*) AS w FROM cur
      WHERE status = 'completed' AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL
        AND src_account_id <> dst_account_id GROUP BY 1, 2),
s AS (SELECT id, sum(w) AS score FROM (SELECT src AS id, w FROM e UNION ALL SELECT dst, w FROM e) GROUP BY id),
top AS (SELECT * FROM s ORDER BY score DESC, id LIMIT 50)
SELECT e.src, e.dst, e.w::BIGINT AS weight, a.score::BIGINT AS src_score, b.score::BIGINT AS dst_score
FROM e JOIN top a ON e.src = a.id JOIN top b ON e.dst = b.id
"""


# ---------------------------------------------------------------------------
def filtered_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard filter: channel list, amount range, date range and memo search."""
    t = current(spark, data_dir, ["created_at", "channel", "amount", "currency", "memo"])
    sel = {
        "channel": {"in": ["card", "p2p"]},
        "amount": {"between": (10, 500)},
        "created_at": {"from": dt.datetime(2026, 1, 1), "until": dt.datetime(2026, 4, 1)},
        "memo": {"contains": "rent"},
    }
    f = db.apply_filters(t, sel, {"channel": norm_channel()})
    return f.select("transfer_id", "created_at", norm_channel().alias("channel"), "amount",
                    norm_currency().alias("currency"), "memo")


FILTERED_TRANSFERS_SQL = f"""
WITH {CURRENT_SQL}
SELECT transfer_id, created_at, lower(trim(channel)) AS channel, amount,
       upper(trim(currency)) AS currency, memo
FROM cur WHERE lower(trim(channel)) IN ('card', 'p2p') AND amount BETWEEN 10 AND 500
  AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-04-01'
  AND contains(lower(memo), 'rent')
"""


def transfer_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet counts for channel, status and currency under the other selections."""
    t = current(spark, data_dir, ["channel", "status", "currency"])
    facets = {"channel": norm_channel(), "status": F.col("status"), "currency": norm_currency()}
    sel = {"channel": ["card", "p2p"], "status": ["completed"], "currency": ["USD", "EUR"]}
    return db.facet_counts(t, facets, sel)


TRANSFER_FACETS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT lower(trim(channel)) AS ch, status AS st, upper(trim(currency)) AS cu FROM cur),
p AS (SELECT *, coalesce(ch IN ('card', 'p2p'), false) AS pc, coalesce(st IN ('completed'), false) AS ps,
             coalesce(cu IN ('USD', 'EUR'), false) AS pu FROM t)
SELECT 'channel' AS facet, ch AS option, count(*)::BIGINT AS n, coalesce(ch IN ('card', 'p2p'), false) AS selected
FROM p WHERE ps AND pu GROUP BY ch
UNION ALL SELECT 'status', st, count(*), coalesce(st IN ('completed'), false) FROM p WHERE pc AND pu GROUP BY st
UNION ALL SELECT 'currency', cu, count(*), coalesce(cu IN ('USD', 'EUR'), false) FROM p WHERE pc AND ps GROUP BY cu
"""


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """June 2026 against May 2026: transfers, senders, receivers and USD volume."""
    t = current(spark, data_dir, ["status", "created_at", "src_account_id", "dst_account_id",
                                  "amount", "currency"]).filter(F.col("status") == "completed")
    usd = F.when(norm_currency() == "USD", F.col("amount"))
    measures = {
        "n_transfers": ("count", F.lit(1)),
        "n_senders": ("count_distinct", F.col("src_account_id")),
        "n_receivers": ("count_distinct", F.col("dst_account_id")),
        "usd_volume": ("sum", usd),
    }
    return db.kpi(t, "created_at", (dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)),
                  (dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)), measures)


PERIOD_KPIS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT *, CASE WHEN created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-07-01' THEN 'c'
                     WHEN created_at >= TIMESTAMP '2026-05-01' AND created_at < TIMESTAMP '2026-06-01' THEN 'p'
                END AS per FROM cur WHERE status = 'completed'),
m AS (
  SELECT 'n_transfers' AS measure, count(*) FILTER (WHERE per = 'c')::DOUBLE AS cur_v,
         count(*) FILTER (WHERE per = 'p')::DOUBLE AS prev_v FROM t
  UNION ALL SELECT 'n_senders', count(DISTINCT src_account_id) FILTER (WHERE per = 'c'),
         count(DISTINCT src_account_id) FILTER (WHERE per = 'p') FROM t
  UNION ALL SELECT 'n_receivers', count(DISTINCT dst_account_id) FILTER (WHERE per = 'c'),
         count(DISTINCT dst_account_id) FILTER (WHERE per = 'p') FROM t
  UNION ALL SELECT 'usd_volume',
         sum(amount) FILTER (WHERE per = 'c' AND upper(trim(currency)) = 'USD')::DOUBLE,
         sum(amount) FILTER (WHERE per = 'p' AND upper(trim(currency)) = 'USD')::DOUBLE FROM t)
SELECT measure, cur_v AS current, prev_v AS previous, cur_v - prev_v AS change,
       CASE WHEN prev_v <> 0 THEN (cur_v - prev_v) / prev_v END AS pct_change FROM m
"""


def transfer_page(spark: SparkSession, data_dir: str, size: int = 50,
                  cursor=(dt.datetime(2026, 3, 1), 0)) -> DataFrame:
    """The next newest-first page of current transfers after a cursor."""
    t = current(spark, data_dir, ["created_at", "src_account_id", "dst_account_id", "amount",
                                  "status"])
    p = db.page(t, [("created_at", True), ("transfer_id", True)], cursor, size)
    return p.select("position", "transfer_id", "created_at", "src_account_id", "dst_account_id",
                    "amount", "status")


TRANSFER_PAGE_SQL = f"""
WITH {CURRENT_SQL},
r AS (SELECT * FROM cur WHERE created_at < TIMESTAMP '2026-03-01'
        OR (created_at = TIMESTAMP '2026-03-01' AND transfer_id < 0)
      ORDER BY created_at DESC, transfer_id DESC LIMIT 50)
SELECT (row_number() OVER (ORDER BY created_at DESC, transfer_id DESC))::INT AS position,
       transfer_id, created_at, src_account_id, dst_account_id, amount, status FROM r
"""


# ---------------------------------------------------------------------------
def fx_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close of each currency's USD rate per day, for a candlestick chart.

    Quotes without a rate are ignored and repeated ones count once.
    """
    rate = F.col("usd_per_unit")
    quotes = load(spark, data_dir, "fx_rates").filter(rate.isNotNull() & ~F.isnan(rate)).distinct()
    return (quotes.groupBy("currency", F.to_date("quoted_at").alias("day"))
            .agg(F.min_by(rate, "quoted_at").alias("open"), F.max(rate).alias("high"), F.min(rate).alias("low"),
                 F.max_by(rate, "quoted_at").alias("close"), F.count(F.lit(1)).alias("n_quotes")))


FX_DAILY_CANDLES_SQL = """
WITH quotes AS (SELECT DISTINCT * FROM fx_rates WHERE usd_per_unit IS NOT NULL AND NOT isnan(usd_per_unit))
SELECT currency, quoted_at::DATE AS day, arg_min(usd_per_unit, quoted_at) AS open, max(usd_per_unit) AS high,
       min(usd_per_unit) AS low, arg_max(usd_per_unit, quoted_at) AS "close", count(*) AS n_quotes
FROM quotes GROUP BY 1, 2
"""


def transfer_map_tiles(spark: SparkSession, data_dir: str, deepest: int = 12) -> DataFrame:
    """Transfers per map tile at every zoom level, from the whole world down to a town."""
    return ch.map_tiles(current(spark, data_dir, ["geo"]), "geo.lat", "geo.lon", deepest)


TRANSFER_MAP_TILES_SQL = f"""
WITH {CURRENT_SQL},
p AS (SELECT (geo.lon + 180) / 360 AS x, (1 - asinh(tan(radians(geo.lat))) / pi()) / 2 AS y FROM cur
      WHERE geo.lat BETWEEN -85 AND 85 AND geo.lon >= -180 AND geo.lon < 180)
SELECT z.zoom::INT AS zoom, floor(x * 2 ** z.zoom)::INT AS x, floor(y * 2 ** z.zoom)::INT AS y, count(*)::BIGINT AS n
FROM p, range(13) z(zoom) GROUP BY ALL
"""
