"""Live balances over both payment rails, kept current from two streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.functions.text import upper_trim
from netframe.session import work_dir
from netframe.sources.payments import TRANSFER_SCHEMA
from netframe.streaming.state import KeyedTable, run_to_end, table_stream

INSTANT_SCHEMA = ("payment_id bigint, src_account_id bigint, dst_account_id bigint, amount decimal(18,2), "
                  "settled_at timestamp_ntz")
PAYMENT = ("rail string, id bigint, src bigint, dst bigint, amount decimal(18,2), fee decimal(12,2), currency string, "
           "counted boolean, at timestamp_ntz")
POSITION = "account_id bigint, currency string, balance decimal(28,2), n_payments bigint"
MONEY = "decimal(28,2)"


def _legs(payment: str, sign: int) -> Column:
    """What one payment adds to the positions of its payer and its payee, or takes back with sign -1."""
    def of(c: str) -> Column:
        return F.col(f"{payment}.{c}")

    spent = -(of("amount") + F.coalesce(of("fee"), F.lit(0))) * sign
    own = of("src").eqNullSafe(of("dst"))
    return F.when(of("counted"), F.array(
        F.struct(of("src").alias("account_id"), of("currency").alias("currency"), spent.cast(MONEY).alias("balance"),
                 F.lit(sign).cast("long").alias("n_payments")),
        F.struct(of("dst").alias("account_id"), of("currency").alias("currency"),
                 (of("amount") * sign).cast(MONEY).alias("balance"),
                 F.when(own, 0).otherwise(sign).cast("long").alias("n_payments"))))


def run_account_positions(spark: SparkSession, source_dir: str, out_dir: str, files_a_batch: int = 16,
                          ids_a_bucket: int = 1 << 20) -> DataFrame:
    """Balance and number of counted payments per account and currency.

    Both streams feed one query, so one checkpoint records the progress of both. The latest
    delivery of a payment decides: its effect is added and that of the delivery it replaces
    is taken back, so the order and number of batches and repeated rows change nothing.
    """
    payments = KeyedTable(spark, f"{out_dir}/payments", PAYMENT,
                          F.concat("rail", F.floor(F.col("id") / ids_a_bucket).cast("string")))
    positions = KeyedTable(spark, f"{out_dir}/positions", POSITION, F.pmod(F.xxhash64("account_id"), F.lit(64)))
    name = ["rail", "id"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        row = F.struct(*[c for c in batch.columns if c not in name])
        newest = batch.groupBy(*name).agg(F.max_by(row, "at").alias("new")).persist()
        known = payments.near(newest, batch_id)
        changed = (newest.join(known.select(*name, F.struct(*[c for c in known.columns if c not in name]).alias("old")), name, "left")
                   .filter(F.col("old").isNull() | (F.col("new.at") > F.col("old.at"))).persist())
        payments.replace(known.join(changed.select(*name), name, "left_anti").unionByName(changed.select(*name, "new.*")), batch_id)
        nothing = F.array().cast("array<struct<account_id:bigint,currency:string,balance:decimal(28,2),n_payments:bigint>>")
        legs = F.concat(F.coalesce(_legs("new", 1), nothing), F.coalesce(_legs("old", -1), nothing))
        moved = changed.select(F.inline(legs)).filter(F.col("account_id").isNotNull())
        moved = moved.groupBy("account_id", "currency").agg(F.sum("balance").cast(MONEY).alias("balance"),
                                                           F.sum("n_payments").alias("n_payments")).persist()
        total = positions.near(moved, batch_id).unionByName(moved).groupBy("account_id", "currency").agg(
            F.sum("balance").cast(MONEY).alias("balance"), F.sum("n_payments").alias("n_payments"))
        positions.replace(total, batch_id)
        for part in (moved, changed, newest):
            part.unpersist()

    transfers = table_stream(spark, source_dir, "transfers", TRANSFER_SCHEMA, files_a_batch).select(
        F.lit("T").alias("rail"), F.col("transfer_id").alias("id"), F.col("src_account_id").alias("src"),
        F.col("dst_account_id").alias("dst"), "amount", "fee", upper_trim("currency").alias("currency"),
        (F.col("status") == "completed").alias("counted"), F.col("ingested_at").alias("at"))
    instant = table_stream(spark, source_dir, "instant_payments", INSTANT_SCHEMA, files_a_batch).select(
        F.lit("I").alias("rail"), F.col("payment_id").alias("id"), F.col("src_account_id").alias("src"),
        F.col("dst_account_id").alias("dst"), "amount", F.lit(None).cast("decimal(12,2)").alias("fee"),
        F.lit("USD").alias("currency"), F.lit(True).alias("counted"), F.col("settled_at").alias("at"))
    both = transfers.unionByName(instant)
    usable = F.col("counted") & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    run_to_end(both.withColumn("counted", F.coalesce(usable, F.lit(False))), batch_fn, f"{out_dir}/_checkpoint")
    return positions.rows().filter(F.col("n_payments") > 0)


def stream_account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live position of every account and currency over both rails, corrections included."""
    return run_account_positions(spark, data_dir, work_dir(spark, "stream-positions"))


STREAM_ACCOUNT_POSITIONS_SQL = """
WITH t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1),
p AS (SELECT 'T' || transfer_id AS name, src_account_id AS src, dst_account_id AS dst, amount, coalesce(fee, 0) AS fee,
             upper(trim(currency)) AS currency FROM t WHERE status = 'completed'
      UNION ALL SELECT DISTINCT 'I' || payment_id, src_account_id, dst_account_id, amount, 0, 'USD' FROM instant_payments),
l AS (SELECT name, src AS account_id, currency, -amount - fee AS moved FROM p WHERE amount IS NOT NULL
      UNION ALL SELECT name, dst, currency, amount FROM p WHERE amount IS NOT NULL)
SELECT account_id, currency, sum(moved) AS balance, count(DISTINCT name) AS n_payments
FROM l WHERE account_id IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2
"""
