"""Bounded samples of labelled texts, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def crc_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``; splits rows into stable folds."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def labelled_texts(texts: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> list[tuple[str, object]]:
    """At most ``max_rows`` (text, label) pairs, as many for each label, chosen by a hash of the key.

    The keys are chosen from the label table alone, in one pass for all labels, so the
    texts are scanned once and only the chosen ones move. Null labels and null texts are
    not used for fitting. The same tables always give the same sample, in the same order.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).alias("_label"))
    kinds = known.select("_label").distinct().count()
    if not kinds:
        return []
    order = Window.partitionBy("_label").orderBy(F.xxhash64("_key"), "_key")
    chosen = (known.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= max(1, max_rows // kinds))
              .limit(max_rows).drop("_place"))
    text = texts.select(F.col(key).alias("_key"), F.col("text").alias("_text"))
    rows = (text.filter(F.col("_text").isNotNull()).join(F.broadcast(chosen), "_key")
            .select("_key", "_text", "_label").distinct().collect())
    rows.sort(key=lambda r: (hash_order(r["_key"]), r["_text"]))
    return [(r["_text"], r["_label"]) for r in rows]


def hash_order(key: object) -> int:
    """A fixed shuffling of keys, so that training does not see labels in blocks."""
    import zlib
    return zlib.crc32(str(key).encode())
