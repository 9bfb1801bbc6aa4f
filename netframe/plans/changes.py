"""Jobs over the account change log: current attributes and validity history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.session import work_dir
from netframe.sources.io import publish_version
from netframe.sources.payments import load

UPDATABLE = ("status", "risk_tier", "country_code", "display_name", "daily_limit")


def normalised_value(field: str, value: Column) -> Column:
    """How a change-log value is stored in the account table."""
    v = F.trim(value)
    if field in ("status", "risk_tier"):
        return F.lower(v)
    if field == "country_code":
        return F.upper(v)
    if field == "daily_limit":
        return F.regexp_replace(v, ",", "").try_cast("decimal(14,2)")
    return v


def apply_account_updates(spark: SparkSession, data_dir: str, target: str | None = None,
                          rejected: str | None = None) -> DataFrame:
    """Merge the change log into the account table.

    Per account and field the update with the greatest ``(changed_at,
    update_id)`` wins (repeats count once, ``op`` is ignored). Updates of
    unknown accounts go to a side table. Both tables are written as new versions
    below ``target`` and ``rejected``, never over the input or an earlier run;
    rerunning gives the same table. ``latest_version`` finds the newest finished one.
    """
    acc = load(spark, data_dir, "accounts")
    upd = load(spark, data_dir, "account_updates").distinct()
    known = upd.join(acc.select("account_id"), "account_id", "left_semi")
    base = target or work_dir(spark, "accounts-merged")
    publish_version(upd.join(acc.select("account_id"), "account_id", "left_anti"), rejected or f"{base}-rejected")
    win = (known.filter(F.col("field").isin(list(UPDATABLE)))
           .groupBy("account_id", "field")
           .agg(F.max_by(F.struct("new_value"), F.struct("changed_at", "update_id")).alias("w"),
                F.max("changed_at").alias("at")))
    wide = win.groupBy("account_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("w"))).alias(f"_u_{f}") for f in UPDATABLE],
        F.max("at").alias("last_changed_at"))
    merged = acc.join(wide, "account_id", "left")
    cols = []
    for c in acc.columns:
        if c in UPDATABLE:
            has = F.col(f"_u_{c}").isNotNull()
            new = normalised_value(c, F.col(f"_u_{c}.new_value")).cast(acc.schema[c].dataType)
            cols.append(F.when(has, new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return publish_version(merged.select(*cols, "last_changed_at"), base)


APPLY_ACCOUNT_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates WHERE account_id IN (SELECT account_id FROM accounts)),
w AS (SELECT account_id, field, new_value AS v, changed_at AS last_at FROM u
      QUALIFY row_number() OVER (PARTITION BY account_id, field ORDER BY changed_at DESC, update_id DESC) = 1),
p AS (SELECT account_id, max(last_at) AS last_changed_at,
        bool_or(field = 'status') AS hs, max(v) FILTER (WHERE field = 'status') AS vs,
        bool_or(field = 'risk_tier') AS hr, max(v) FILTER (WHERE field = 'risk_tier') AS vr,
        bool_or(field = 'country_code') AS hc, max(v) FILTER (WHERE field = 'country_code') AS vc,
        bool_or(field = 'display_name') AS hd, max(v) FILTER (WHERE field = 'display_name') AS vd,
        bool_or(field = 'daily_limit') AS hl, max(v) FILTER (WHERE field = 'daily_limit') AS vl
      FROM w GROUP BY account_id)
SELECT a.account_id, a.institution_id, a.holder_kind,
  CASE WHEN hd THEN trim(vd) ELSE a.display_name END AS display_name,
  CASE WHEN hc THEN upper(trim(vc)) ELSE a.country_code END AS country_code,
  a.opened_at,
  CASE WHEN hs THEN lower(trim(vs)) ELSE a.status END AS status,
  CASE WHEN hr THEN lower(trim(vr)) ELSE a.risk_tier END AS risk_tier,
  a.parent_account_id, a.kyc_score, a.device_score, a.velocity_score,
  CASE WHEN hl THEN TRY_CAST(replace(trim(vl), ',', '') AS DECIMAL(14,2)) ELSE a.daily_limit END AS daily_limit,
  p.last_changed_at
FROM accounts a LEFT JOIN p USING (account_id)
"""


def account_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Status and risk-tier versions per account as validity intervals."""
    acc = load(spark, data_dir, "accounts").select("account_id")
    u = (load(spark, data_dir, "account_updates").filter(F.col("field").isin("status", "risk_tier"))
         .distinct().join(acc, "account_id", "left_semi"))
    u = u.withColumn("v", F.lower(F.trim("new_value")))
    # one change per account, field and instant: the greater update_id wins
    per = (u.groupBy("account_id", "field", "changed_at")
           .agg(F.max_by(F.struct("v"), "update_id").alias("s")))
    inst = per.groupBy("account_id", "changed_at").agg(
        F.max(F.when(F.col("field") == "status", F.col("s"))).alias("s_status"),
        F.max(F.when(F.col("field") == "risk_tier", F.col("s"))).alias("s_risk"))
    w = Window.partitionBy("account_id").orderBy("changed_at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = inst.select(
        "account_id", "changed_at",
        F.last("s_status", ignorenulls=True).over(upto).getField("v").alias("status"),
        F.last("s_risk", ignorenulls=True).over(upto).getField("v").alias("risk_tier"))
    prev = F.lag(F.struct("status", "risk_tier")).over(w)
    first = F.row_number().over(w) == 1
    versions = state.withColumn("_new", first | ~prev.eqNullSafe(F.struct("status", "risk_tier")))
    versions = versions.filter("_new")
    vw = Window.partitionBy("account_id").orderBy("changed_at")
    out = versions.select(
        "account_id", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(vw).alias("valid_to"), "status", "risk_tier")
    out = out.withColumn("is_current", F.col("valid_to").isNull())
    base = target or work_dir(spark, "account-history")
    out.write.mode("errorifexists").parquet(base)
    return spark.read.parquet(base)


ACCOUNT_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates
           WHERE field IN ('status', 'risk_tier') AND account_id IN (SELECT account_id FROM accounts)),
w AS (SELECT account_id, field, changed_at, lower(trim(new_value)) AS v FROM u
      QUALIFY row_number() OVER (PARTITION BY account_id, field, changed_at ORDER BY update_id DESC) = 1),
i AS (SELECT account_id, changed_at,
             bool_or(field = 'status') AS hs, max(v) FILTER (WHERE field = 'status') AS vs,
             bool_or(field = 'risk_tier') AS hr, max(v) FILTER (WHERE field = 'risk_tier') AS vr
      FROM w GROUP BY 1, 2),
s AS (SELECT account_id, changed_at,
        (last_value(CASE WHEN hs THEN {'v': vs} END IGNORE NULLS) OVER o).v AS status,
        (last_value(CASE WHEN hr THEN {'v': vr} END IGNORE NULLS) OVER o).v AS risk_tier
      FROM i WINDOW o AS (PARTITION BY account_id ORDER BY changed_at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT *, lag(status) OVER o AS ps, lag(risk_tier) OVER o AS pr, row_number() OVER o AS rn
      FROM s WINDOW o AS (PARTITION BY account_id ORDER BY changed_at)),
k AS (SELECT account_id, changed_at AS valid_from,
             lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to, status, risk_tier
      FROM v WHERE rn = 1 OR status IS DISTINCT FROM ps OR risk_tier IS DISTINCT FROM pr)
SELECT *, valid_to IS NULL AS is_current FROM k
"""


def account_bitemporal_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """What was on record about an account for any past moment, as known at any other moment.

    ``valid_from`` and ``valid_to`` say for which time a value applies, ``known_from`` and
    ``known_to`` during which time the log said so. For one moment of each kind at most one row
    per account and field applies. The table is written as a new version below ``target``.

    An update ends at the next later change that is known. Each time an earlier one becomes
    known, the end moves forward and a new row begins. Only updates whose next change was
    recorded after a later one have more than one end to look for.
    """
    field = ["account_id", "field"]
    u = load(spark, data_dir, "account_updates").select(
        "update_id", *field, "changed_at", "recorded_at", F.col("new_value").alias("value")).distinct()
    greater = (Window.partitionBy(*field, "changed_at").orderBy(F.desc("update_id"))
               .rowsBetween(Window.unboundedPreceding, -1))
    u = u.withColumn("hidden_at", F.min("recorded_at").over(greater))
    changes = u.groupBy(*field, "changed_at").agg(F.min("recorded_at").alias("known_at"))
    back = Window.partitionBy(*field).orderBy(F.desc("changed_at"))
    follow = changes.select(
        *field, "changed_at", F.lag("changed_at").over(back).alias("next_at"), F.lag("known_at").over(back).alias("next_known"),
        F.min("known_at").over(back.rowsBetween(Window.unboundedPreceding, -2)).alias("later_known"))
    shown = (u.filter(F.col("hidden_at").isNull() | (F.col("hidden_at") > F.col("recorded_at")))
             .join(follow, [*field, "changed_at"]))
    ends = changes.select(*field, F.col("changed_at").alias("end_at"), F.col("known_at").alias("end_known"))
    more = (shown.filter(F.col("later_known") < F.col("next_known")).join(ends, field)
            .filter((F.col("end_at") > F.col("next_at")) & (F.col("end_known") < F.col("next_known"))))
    known = F.greatest("recorded_at", "end_known")
    row = ["update_id", *field, "value", "changed_at", "hidden_at"]
    steps = (shown.select(*row, F.col("recorded_at").alias("known_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
             .unionAll(shown.filter(F.col("next_at").isNotNull()).select(
                 *row, F.greatest("recorded_at", "next_known"), "next_at"))
             .unionAll(more.select(*row, known, "end_at"))
             .filter(F.col("hidden_at").isNull() | (F.col("known_from") < F.col("hidden_at")))
             .groupBy(*row, "known_from").agg(F.min("valid_to").alias("valid_to")))
    order = Window.partitionBy("update_id").orderBy("known_from")
    before = F.min("valid_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    kept = (steps.withColumns({"before": before, "first": F.row_number().over(order) == 1})
            .filter(F.col("first") | F.col("before").isNull() | (F.col("valid_to") < F.col("before"))))
    history = kept.select(
        "update_id", *field, "value", F.col("changed_at").alias("valid_from"), "valid_to", "known_from",
        F.coalesce(F.lead("known_from").over(order), "hidden_at").alias("known_to"))
    return publish_version(history, target or work_dir(spark, "account-bitemporal"))


ACCOUNT_BITEMPORAL_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_updates),
k AS (SELECT DISTINCT account_id, field, recorded_at AS k FROM u),
s AS (SELECT u.update_id, u.account_id, u.field, u.new_value, u.changed_at, k.k,
             min(v.changed_at) FILTER (WHERE v.changed_at > u.changed_at) AS valid_to,
             bool_or(v.changed_at = u.changed_at AND v.update_id > u.update_id) AS hidden
      FROM u JOIN k USING (account_id, field) JOIN u v USING (account_id, field)
      WHERE k.k >= u.recorded_at AND v.recorded_at <= k.k GROUP BY ALL),
n AS (SELECT *, lead(k) OVER w AS next_k, row_number() OVER w AS i, lag(valid_to) OVER w AS before,
             lag(hidden) OVER w AS was_hidden FROM s WINDOW w AS (PARTITION BY update_id ORDER BY k)),
c AS (SELECT * FROM n WHERE i = 1 OR valid_to IS DISTINCT FROM before OR hidden <> was_hidden),
e AS (SELECT *, lead(k) OVER (PARTITION BY update_id ORDER BY k) AS known_to FROM c)
SELECT update_id, account_id, field, new_value AS value, changed_at AS valid_from, valid_to, k AS known_from, known_to
FROM e WHERE NOT hidden
"""
