"""Building blocks shared by the payment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.operators.tables import merge_asof
from netframe.sources.payments import (
    current_transfers, load, norm_currency, usd_quotes,
)


def with_usd(transfers: DataFrame, fx_rates: DataFrame, currency: str = "currency",
             ts: str = "created_at", amount: str | None = "amount") -> DataFrame:
    """Add ``usd_per_unit``, ``quoted_at`` and ``usd_amount`` to transfers.

    The rate is that of the latest non-null quote of the (normalised) currency
    at or before ``ts``; USD converts at 1 with no quote. ``currency`` must
    already be normalised (trimmed, upper case).
    """
    quotes = usd_quotes(fx_rates).withColumnRenamed("currency", currency)
    joined = merge_asof(transfers, quotes, [currency], ts, "quoted_at", ["usd_per_unit"])
    is_usd = F.col(currency) == "USD"
    out = (joined
           .withColumn("usd_per_unit", F.when(is_usd, F.lit(1.0)).otherwise(F.col("usd_per_unit")))
           .withColumn("quoted_at", F.when(is_usd, F.lit(None).cast("timestamp_ntz"))
                       .otherwise(F.col("quoted_at"))))
    if amount is not None:
        out = out.withColumn("usd_amount", F.col(amount).cast("double") * F.col("usd_per_unit"))
    return out


def current(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current transfers with only ``columns`` (plus transfer_id)."""
    return current_transfers(load(spark, data_dir, "transfers"), columns)


def settled_usd(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current settled transfers with a normalised currency and USD amount."""
    need = sorted(set(columns) | {"status", "currency", "amount", "created_at"})
    t = current(spark, data_dir, need).filter(F.col("status") == "completed")
    t = t.withColumn("currency", norm_currency("currency"))
    return with_usd(t, load(spark, data_dir, "fx_rates"))
