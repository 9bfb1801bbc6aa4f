"""Loaders for the payment-network tables and the views most jobs start from.

The transfer export is at-least-once: a transfer can be delivered several
times, and a correction arrives as a later delivery with the same
``transfer_id``. Almost every job therefore starts from the *current*
version of each transfer, the delivery with the greatest ``ingested_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.functions.text import lower_trim, upper_trim

PAYMENT_TABLES = (
    "institutions", "fx_rates", "accounts", "transfers", "account_updates",
    "case_reviews", "feed_messages", "instant_payments",
)

# Account ids of the platform's own accounts: one exchange, three payroll
# payers and eight billers.
HOUSE_ACCOUNTS = tuple(range(1_000_000_001, 1_000_000_013))
PAYROLL_ACCOUNTS = (1_000_000_002, 1_000_000_003, 1_000_000_004)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_rows(df: DataFrame, key: str | Sequence[str], order: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    An aggregate with ``max_by`` instead of a ranking window: the partial
    aggregate runs before the shuffle, so repeated deliveries collapse on the
    map side, and no sort by key is needed. Only ``columns`` travel through
    the shuffle; the scan reads nothing else.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    if order not in cols:
        cols.append(order)
    packed = F.max_by(F.struct(*cols), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*")


def current_transfers(transfers: DataFrame,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The latest delivery of every transfer_id, restricted to ``columns``."""
    return latest_rows(transfers, "transfer_id", "ingested_at", columns)


def settled(df: DataFrame) -> DataFrame:
    """Transfers whose current status is completed."""
    return df.filter(F.col("status") == "completed")


def graph_transfers(df: DataFrame) -> DataFrame:
    """Settled transfers that can form an edge: two known, different accounts."""
    return settled(df).filter(
        F.col("src_account_id").isNotNull() & F.col("dst_account_id").isNotNull()
        & (F.col("src_account_id") != F.col("dst_account_id")))


def transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed account pairs of settled transfers: ``src, dst, weight``."""
    t = current_transfers(load(spark, data_dir, "transfers"),
                          ["src_account_id", "dst_account_id", "status"])
    return (graph_transfers(t)
            .groupBy(F.col("src_account_id").alias("src"),
                     F.col("dst_account_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def settled_payments(spark: SparkSession, data_dir: str, columns: bool = False) -> DataFrame:
    """Settled payments of both rails: ``src, dst, paid_at``.

    Transfers count with their latest version, instant payments once each. With
    ``columns``, also ``name`` (``T`` or ``I`` and the payment's number), ``currency`` and ``amount``.
    """
    more = ["currency", "amount"] if columns else []
    t = settled(current_transfers(load(spark, data_dir, "transfers"),
                                  ["src_account_id", "dst_account_id", "status", "created_at", *more]))
    i = load(spark, data_dir, "instant_payments").dropDuplicates(["payment_id"])
    both = [(t, "T", "transfer_id", "created_at", upper_trim("currency") if columns else None),
            (i, "I", "payment_id", "settled_at", F.lit("USD"))]
    rails = [df.select(F.col("src_account_id").alias("src"), F.col("dst_account_id").alias("dst"), F.col(at).alias("paid_at"),
                       *([F.concat(F.lit(letter), F.col(key).cast("string")).alias("name"), currency.alias("currency"),
                          F.col("amount").cast("decimal(18,2)").alias("amount")] if columns else []))
             for df, letter, key, at, currency in both]
    return rails[0].unionAll(rails[1])


def account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "accounts").select(F.col("account_id").alias("id"))


def usd_quotes(fx_rates: DataFrame) -> DataFrame:
    """Usable quotes: null rates dropped, the currency code normalised."""
    return (fx_rates.filter(F.col("usd_per_unit").isNotNull())
            .select(F.upper(F.trim("currency")).alias("currency"),
                    "quoted_at", "usd_per_unit"))


def norm_currency(col: str | Column = "currency") -> Column:
    return upper_trim(col)


def norm_channel(col: str | Column = "channel") -> Column:
    return lower_trim(col)


TRANSFER_COLUMNS = ["transfer_id", "src_account_id", "dst_account_id", "amount", "fee", "currency",
                    "channel", "status", "created_at", "ingested_at", "memo", "tags", "geo"]

# Declared schemas of the raw inputs, so readers never infer types.
TRANSFER_SCHEMA = (
    "transfer_id bigint, src_account_id bigint, dst_account_id bigint, amount decimal(18,2), "
    "fee decimal(12,2), currency string, channel string, status string, "
    "created_at timestamp_ntz, ingested_at timestamp_ntz, memo string, tags array<string>, "
    "geo struct<lat:double,lon:double,city:string>")
ACCOUNT_UPDATE_SCHEMA = (
    "update_id bigint, account_id bigint, field string, new_value string, op string, "
    "source string, changed_at timestamp_ntz, recorded_at timestamp_ntz")
FEED_SCHEMA = "feed_partition int, msg_offset bigint, received_at timestamp_ntz, payload string"
# Fields of a feed payload; tx, from and to must be JSON integers, amount may be
# a number or a numeric string (read as text and converted afterwards).
PAYLOAD_SCHEMA = (
    "tx bigint, `from` bigint, `to` bigint, amount string, ccy string, ts string, "
    "meta struct<device:string>")
