"""Structured Streaming jobs over the transfer export, the change log and the feed.

Every job reads its source as a file stream, handles each micro-batch with
``foreachBatch`` and keeps its state and results in :class:`BatchLog` and :class:`KeyedTable`
tables, so a stop and restart at any point resumes from the stream
checkpoint without losing or repeating rows. Each ``run_*`` function takes
the source folder and an output folder and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim, upper_trim
from netframe.functions.time import truncate, wall_micros
from netframe.plans.quality import good_feed_transfers, parse_payloads
from netframe.session import work_dir
from netframe.sources.payments import (
    ACCOUNT_UPDATE_SCHEMA, FEED_SCHEMA, TRANSFER_COLUMNS, TRANSFER_SCHEMA, load,
)
from netframe.streaming.state import BatchLog, KeyedTable, run_to_end, table_stream



def _hour(c: str):
    """Start of the clock hour, as wall-clock time."""
    return truncate("hour", c)


def _first_delivery(batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    rest = [c for c in batch.columns if c != key]
    return (batch.groupBy(key).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_r"))
            .select(key, "_r.*"))


def _new_keys(rows: DataFrame, seen: DataFrame | None, keys: list[str]) -> DataFrame:
    if seen is None:
        return rows
    return rows.join(seen.select(*keys), keys, "left_anti")


def _seen_ids(spark: SparkSession, path: str) -> KeyedTable:
    """Transfers met so far, in ranges of a million ids; a batch reads only the ranges of its own transfers."""
    return KeyedTable(spark, path, "transfer_id bigint", F.floor(F.col("transfer_id") / (1 << 20)))


def _unseen(first: DataFrame, seen: KeyedTable, batch_id: int) -> DataFrame:
    """The transfers not met before this batch (cached), which are then marked as seen."""
    known = seen.near(first, batch_id)
    new = first.join(known, "transfer_id", "left_anti").persist()
    seen.replace(known.unionAll(new.select("transfer_id")), batch_id)
    return new


# ---------------------------------------------------------------------------
def run_dedupe_transfers(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Pass each transfer_id downstream once, as its first (earliest) delivery."""
    out = BatchLog(spark, f"{out_dir}/transfers")
    seen = _seen_ids(spark, f"{out_dir}/seen")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(_first_delivery(batch, "transfer_id", ["ingested_at"]), seen, batch_id)
        out.write(new, batch_id)
        new.unpersist()

    run_to_end(table_stream(spark, source_dir, "transfers", TRANSFER_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    return out.rows(TRANSFER_SCHEMA).select(*TRANSFER_COLUMNS)


# ---------------------------------------------------------------------------
def run_velocity_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                        threshold: int = 5) -> DataFrame:
    """Senders with at least ``threshold`` distinct transfers in a clock hour."""
    alerts = BatchLog(spark, f"{out_dir}/alerts")
    seen = _seen_ids(spark, f"{out_dir}/seen")
    counts = KeyedTable(spark, f"{out_dir}/hourly_counts", "src_account_id bigint, window_start timestamp_ntz, "
                        "n_transfers bigint, first_at timestamp_ntz, last_at timestamp_ntz", F.to_date("window_start"))
    keys = ["src_account_id", "window_start"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        b = batch.filter(F.col("src_account_id").isNotNull()).select(
            "transfer_id", "src_account_id", "created_at", "ingested_at")
        new = _unseen(_first_delivery(b, "transfer_id", ["ingested_at"]), seen, batch_id)
        delta = new.groupBy("src_account_id", _hour("created_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_transfers"), F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at")).persist()
        merged = counts.near(delta, batch_id).unionAll(delta).groupBy(*keys).agg(
            F.sum("n_transfers").alias("n_transfers"), F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at")).persist()
        counts.replace(merged, batch_id)
        touched = merged.join(delta.select(*keys), keys, "left_semi")
        alerts.write(touched.filter(F.col("n_transfers") >= threshold), batch_id)
        for part in (merged, delta, new):
            part.unpersist()

    run_to_end(table_stream(spark, source_dir, "transfers", TRANSFER_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    final = alerts.current(keys)
    if final is None:
        return spark.createDataFrame([], "src_account_id bigint, window_start timestamp_ntz, "
                                         "n_transfers bigint, first_at timestamp_ntz, last_at timestamp_ntz")
    return final.select(*keys, F.col("n_transfers").cast("bigint"), "first_at", "last_at")


# ---------------------------------------------------------------------------
def run_hourly_channel_volume(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Hourly settled counts and senders per channel over the latest version of
    every transfer; corrections move a transfer in or out of its hour."""
    versions = BatchLog(spark, f"{out_dir}/versions")
    senders = BatchLog(spark, f"{out_dir}/window_senders")
    result = BatchLog(spark, f"{out_dir}/hourly")
    skeys = ["window_start", "channel", "sender"]

    def contribution(df: DataFrame, sign: int) -> DataFrame:
        kept = df.filter(F.col("status") == "completed")
        return kept.select(_hour("created_at").alias("window_start"),
                           lower_trim("channel").alias("channel"),
                           F.coalesce(F.col("src_account_id").cast("string"), F.lit("")).alias("sender"),
                           F.lit(sign).alias("d"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        cols = ["transfer_id", "ingested_at", "created_at", "channel", "status", "src_account_id"]
        latest = (batch.select(*cols).groupBy("transfer_id")
                  .agg(F.max_by(F.struct(*cols[1:]), "ingested_at").alias("_r")).select("transfer_id", "_r.*"))
        prev = versions.current(["transfer_id"], batch_id)
        if prev is not None:
            prev = prev.join(latest.select("transfer_id"), "transfer_id", "left_semi")
            newer = latest.join(prev.select("transfer_id", F.col("ingested_at").alias("_old")),
                                "transfer_id", "left").filter(
                F.col("_old").isNull() | (F.col("ingested_at") > F.col("_old"))).drop("_old")
            replaced = prev.join(newer.select("transfer_id"), "transfer_id", "left_semi")
        else:
            newer, replaced = latest, None
        newer = newer.persist()
        versions.write(newer, batch_id)
        delta = contribution(newer, 1)
        if replaced is not None:
            delta = delta.unionByName(contribution(replaced, -1))
        delta = delta.groupBy(*skeys).agg(F.sum("d").alias("d"))
        old = senders.current(skeys, batch_id)
        if old is not None:
            old = old.join(delta.select(*skeys), skeys, "left_semi")
            merged = delta.join(old, skeys, "left").select(
                *skeys, (F.col("d") + F.coalesce("c", F.lit(0))).alias("c"))
        else:
            merged = delta.select(*skeys, F.col("d").alias("c"))
        merged = merged.persist()
        senders.write(merged, batch_id)
        touched = merged.select("window_start", "channel").distinct()
        state = senders.current(skeys)
        state = state.join(touched, ["window_start", "channel"], "left_semi").filter(F.col("c") > 0)
        agg = state.groupBy("window_start", "channel").agg(
            F.sum("c").alias("n_transfers"),
            F.count_if(F.col("sender") != "").alias("n_senders"))
        agg = touched.join(agg, ["window_start", "channel"], "left").fillna(0, ["n_transfers", "n_senders"])
        result.write(agg, batch_id)
        merged.unpersist()
        newer.unpersist()

    run_to_end(table_stream(spark, source_dir, "transfers", TRANSFER_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    final = result.latest(["window_start", "channel"],
                          "window_start timestamp_ntz, channel string, n_transfers bigint, n_senders bigint")
    return final.filter(F.col("n_transfers") > 0).select(
        "window_start", "channel", F.col("n_transfers").cast("bigint"), F.col("n_senders").cast("bigint"))


# ---------------------------------------------------------------------------
def run_account_state(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Current value per account and field; late changes never overwrite newer ones."""
    updates = BatchLog(spark, f"{out_dir}/updates")
    state = BatchLog(spark, f"{out_dir}/state")
    ukeys = ["account_id", "field", "update_id"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*ukeys, "changed_at", "new_value").dropDuplicates(ukeys)
        new = _new_keys(b, updates.before(batch_id), ukeys).persist()
        updates.write(new, batch_id)
        touched = new.select("account_id", "field").distinct()
        everything = updates.all().join(touched, ["account_id", "field"], "left_semi")
        s = everything.groupBy("account_id", "field").agg(
            F.max_by(F.struct(F.trim("new_value").alias("value"), "changed_at", "update_id"),
                     F.struct("changed_at", "update_id")).alias("w"),
            F.count_distinct("update_id").alias("n_updates"))
        state.write(s.select("account_id", "field", "w.*", "n_updates"), batch_id)
        new.unpersist()

    run_to_end(table_stream(spark, source_dir, "account_updates", ACCOUNT_UPDATE_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    final = state.latest(["account_id", "field"], "account_id bigint, field string, value string, "
                         "changed_at timestamp_ntz, update_id bigint, n_updates bigint")
    return final.select("account_id", "field", "value", "changed_at", "update_id",
                        F.col("n_updates").cast("bigint"))


# ---------------------------------------------------------------------------
def run_sender_sessions(spark: SparkSession, source_dir: str, out_dir: str,
                        gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per sender split by ``gap_minutes`` of quiet; a late
    record that bridges two sessions merges them."""
    seen = BatchLog(spark, f"{out_dir}/transfers")
    sessions = BatchLog(spark, f"{out_dir}/sessions")
    gap_us = gap_minutes * 60 * 1_000_000

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        b = batch.filter(F.col("src_account_id").isNotNull()).select(
            "transfer_id", "src_account_id", "created_at", "ingested_at")
        new = _new_keys(_first_delivery(b, "transfer_id", ["ingested_at"]), seen.before(batch_id),
                        ["transfer_id"]).drop("ingested_at").persist()
        seen.write(new, batch_id)
        senders = new.select("src_account_id").distinct()
        hist = seen.all().join(senders, "src_account_id", "left_semi")
        sessions.write(sessionize(hist, gap_us), batch_id)
        new.unpersist()

    run_to_end(table_stream(spark, source_dir, "transfers", TRANSFER_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    allrows = sessions.rows("src_account_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                            "n_transfers bigint, batch int")
    newest = allrows.groupBy("src_account_id").agg(F.max("batch").alias("batch"))
    final = allrows.join(newest, ["src_account_id", "batch"], "left_semi")
    return final.select("src_account_id", "session_start", "session_end", F.col("n_transfers").cast("bigint"))


def sessionize(df: DataFrame, gap_us: int) -> DataFrame:
    """Sessions of ``src_account_id`` over ``created_at`` split by gaps above ``gap_us``.

    Session starts are found per sender and day (the previous transfer is
    stitched across days); session numbers are a running count of starts,
    summed per day first and then within the day.
    """
    from pyspark.sql import Window

    from netframe.operators.tables import shift_by_segment
    keys = ["src_account_id"]
    day = F.to_date("created_at")
    s = shift_by_segment(df.select("transfer_id", "src_account_id", "created_at"), keys,
                         ["created_at", "transfer_id"], ["created_at"], day)
    gap = wall_micros("created_at") - wall_micros("prev_created_at")
    s = s.withColumn("_start", F.when(gap <= gap_us, 0).otherwise(1)).withColumn("_day", day)
    per_day = s.groupBy(*keys, "_day").agg(F.sum("_start").alias("_n"))
    before = per_day.select(*keys, "_day", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_base"))
    within = Window.partitionBy(*keys, "_day").orderBy("created_at", "transfer_id")
    s = s.withColumn("_run", F.sum("_start").over(within)).join(before, keys + ["_day"])
    s = s.withColumn("_sid", F.col("_base") + F.col("_run"))
    return s.groupBy("src_account_id", "_sid").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_transfers")).drop("_sid")


# ---------------------------------------------------------------------------
def run_feed_institution_inflow(spark: SparkSession, source_dir: str, out_dir: str,
                                accounts: DataFrame) -> DataFrame:
    """Daily inflow per receiving institution from parsed feed transfers."""
    txs = BatchLog(spark, f"{out_dir}/transfers")
    result = BatchLog(spark, f"{out_dir}/daily")
    acc = accounts.filter(F.col("institution_id").isNotNull()).select(
        F.col("account_id").alias("dst_account_id"), "institution_id")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        p = parse_payloads(batch)
        good = p.filter(good_feed_transfers(p, need_ccy=False)).select(
            "tx", "src_account_id", "dst_account_id", "event_at", "received_at", "feed_partition", "msg_offset")
        first = _first_delivery(good, "tx", ["received_at", "feed_partition", "msg_offset"])
        new = _new_keys(first, txs.before(batch_id), ["tx"])
        new = new.join(acc, "dst_account_id").withColumn("day", F.to_date("event_at")).persist()
        txs.write(new, batch_id)
        touched = new.select("institution_id", "day").distinct()
        hist = txs.all().join(touched, ["institution_id", "day"], "left_semi")
        agg = hist.groupBy("institution_id", "day").agg(
            F.count(F.lit(1)).alias("n_transfers"), F.count_distinct("src_account_id").alias("n_senders"))
        result.write(agg, batch_id)
        new.unpersist()

    run_to_end(table_stream(spark, source_dir, "feed_messages", FEED_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    final = result.latest(["institution_id", "day"],
                          "institution_id bigint, day date, n_transfers bigint, n_senders bigint")
    return final.select("institution_id", "day", F.col("n_transfers").cast("bigint"),
                        F.col("n_senders").cast("bigint"))


# ---------------------------------------------------------------------------
def run_ingest_feed(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Parse the feed by schema, quarantine bad messages once with their raw
    text, drop redelivered offsets and retried transfers, append the rest."""
    offsets = BatchLog(spark, f"{out_dir}/offsets")
    quarantine = BatchLog(spark, f"{out_dir}/quarantine")
    out = BatchLog(spark, f"{out_dir}/transfers")
    pos = ["feed_partition", "msg_offset"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        msgs = (batch.groupBy(*pos).agg(F.min_by(F.struct("received_at", "payload"), "received_at").alias("_m"))
                .select(*pos, "_m.*"))
        msgs = _new_keys(msgs, offsets.before(batch_id), pos).persist()
        offsets.write(msgs.select(*pos), batch_id)
        p = parse_payloads(msgs)
        ok = good_feed_transfers(p, need_ccy=True)
        quarantine.write(p.filter(~ok).select(*pos, "received_at", "payload",
                                              F.when(F.col("malformed"), "malformed")
                                              .otherwise("invalid_fields").alias("reason")), batch_id)
        good = p.filter(ok).select(
            F.col("tx").alias("transfer_id"), "src_account_id", "dst_account_id", "amount",
            upper_trim("ccy").alias("currency"), F.col("event_at").alias("created_at"), "received_at",
            *pos)
        first = _first_delivery(good, "transfer_id", ["received_at", "feed_partition", "msg_offset"])
        out.write(_new_keys(first, out.before(batch_id), ["transfer_id"]).drop(*pos), batch_id)
        msgs.unpersist()

    run_to_end(table_stream(spark, source_dir, "feed_messages", FEED_SCHEMA), batch_fn,
               f"{out_dir}/_checkpoint")
    written = out.rows("transfer_id bigint, src_account_id bigint, dst_account_id bigint, amount decimal(18,2), "
                       "currency string, created_at timestamp_ntz, received_at timestamp_ntz")
    return written.select("transfer_id", "src_account_id", "dst_account_id", "amount", "currency",
                          "created_at", "received_at")


def feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "accounts").select("account_id", "institution_id")


# Jobs over a data folder, each writing below a fresh folder of the session's
# checkpoint root -------------------------------------------------------------
def stream_dedupe_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every transfer from the export read as a stream."""
    return run_dedupe_transfers(spark, data_dir, work_dir(spark, "stream-dedupe"))


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders making five or more transfers within a clock hour."""
    return run_velocity_alerts(spark, data_dir, work_dir(spark, "stream-velocity"))


def stream_hourly_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly settled transfer counts per channel, corrections included."""
    return run_hourly_channel_volume(spark, data_dir, work_dir(spark, "stream-hourly"))


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per account and field from the change log stream."""
    return run_account_state(spark, data_dir, work_dir(spark, "stream-account-state"))


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender activity sessions separated by 30 quiet minutes."""
    return run_sender_sessions(spark, data_dir, work_dir(spark, "stream-sessions"))


def stream_feed_institution_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily real-time inflow per receiving institution."""
    return run_feed_institution_inflow(spark, data_dir, work_dir(spark, "stream-inflow"),
                                       feed_accounts(spark, data_dir))


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers ingested from the real-time feed, one row per distinct tx."""
    return run_ingest_feed(spark, data_dir, work_dir(spark, "stream-feed"))


# Final results stated over the whole input tables --------------------------
STREAM_DEDUPE_TRANSFERS_SQL = """
SELECT * FROM transfers
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at) = 1
"""

STREAM_VELOCITY_ALERTS_SQL = """
WITH t AS (SELECT transfer_id, src_account_id, created_at FROM transfers WHERE src_account_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at) = 1)
SELECT src_account_id, date_trunc('hour', created_at) AS window_start, count(*)::BIGINT AS n_transfers,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM t GROUP BY 1, 2 HAVING count(*) >= 5
"""

STREAM_HOURLY_CHANNEL_VOLUME_SQL = """
WITH cur AS (SELECT * FROM transfers
             QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1)
SELECT date_trunc('hour', created_at) AS window_start, lower(trim(channel)) AS channel,
       count(*)::BIGINT AS n_transfers, count(DISTINCT src_account_id)::BIGINT AS n_senders
FROM cur WHERE status = 'completed' GROUP BY 1, 2
"""

STREAM_ACCOUNT_STATE_SQL = """
WITH u AS (SELECT DISTINCT account_id, field, update_id, changed_at, new_value FROM account_updates),
r AS (SELECT *, count(DISTINCT update_id) OVER (PARTITION BY account_id, field) AS n FROM u
      QUALIFY row_number() OVER (PARTITION BY account_id, field ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT account_id, field, trim(new_value) AS value, changed_at, update_id, n::BIGINT AS n_updates FROM r
"""

STREAM_SENDER_SESSIONS_SQL = """
WITH t AS (SELECT transfer_id, src_account_id, created_at FROM transfers WHERE src_account_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at) = 1),
g AS (SELECT *, CASE WHEN epoch_us(created_at) - epoch_us(lag(created_at) OVER w) <= 1800000000
                     THEN 0 ELSE 1 END AS s FROM t
      WINDOW w AS (PARTITION BY src_account_id ORDER BY created_at, transfer_id)),
h AS (SELECT *, sum(s) OVER (PARTITION BY src_account_id ORDER BY created_at, transfer_id) AS sid FROM g)
SELECT src_account_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*)::BIGINT AS n_transfers FROM h GROUP BY src_account_id, sid
"""
