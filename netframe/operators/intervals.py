"""Joins between moments and stretches of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netframe.functions.time import wall_micros

#: Stretches up to 2**32 microseconds (71 minutes) share the smallest buckets.
SHORTEST = 32
ENDLESS = 62


def _bucket(micros: Column, level: Column | int) -> Column:
    return F.floor(micros / F.pow(F.lit(2.0), level)) if isinstance(level, Column) else F.floor(micros / float(1 << level))


def within(moments: DataFrame, spans: DataFrame, on: Sequence[str], at: str, start: str, end: str) -> DataFrame:
    """Every moment with every span of equal ``on`` that holds it: ``start <= at < end``.

    A null ``start`` or ``end`` is open. Columns of both tables are returned; apart from ``on``
    their names must differ.

    A span goes to buckets of the smallest power of two that is as long as the span, so it
    needs two copies at most, however long it is. A moment looks into one bucket for each
    length in use, some fifteen for a table that spans years. Keys with many moments and
    many spans are so compared bucket by bucket, never all with all.
    """
    first, last = wall_micros(start), wall_micros(end) - 1
    level = F.when(F.col(start).isNull() | F.col(end).isNull(), ENDLESS).otherwise(
        F.greatest(F.lit(SHORTEST), F.ceil(F.log2((last - first + 1).cast("double"))).cast("int")))
    whole = F.col("_level") == ENDLESS
    placed = (spans.filter(F.col(start).isNull() | F.col(end).isNull() | (F.col(start) < F.col(end)))
              .withColumn("_level", level)
              .withColumn("_bucket", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(
                  F.sequence(_bucket(first, F.col("_level")), _bucket(last, F.col("_level")))))))
    levels = [r[0] for r in placed.select("_level").distinct().collect()]
    if not levels:
        levels = [ENDLESS]
    places = F.array(*[F.struct(F.lit(n).alias("_level"), (F.lit(0).cast("long") if n == ENDLESS else
                                                           _bucket(wall_micros(at), n)).alias("_bucket")) for n in levels])
    looked = moments.withColumn("_place", F.explode(places)).select(*moments.columns, "_place.*")
    held = (F.col(start).isNull() | (F.col(at) >= F.col(start))) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return looked.join(placed, [*on, "_level", "_bucket"]).filter(held).drop("_level", "_bucket")


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], left_span: tuple[str, str],
                right_span: tuple[str, str]) -> DataFrame:
    """Every pair of spans with equal ``on`` that share a moment; ``left`` needs a start, a null end is open.

    Two spans overlap when the later of their starts lies in the other, so each pair is found
    once by one of two searches with :func:`within`.
    """
    (start, end), (other_start, other_end) = left_span, right_span
    columns = [*on, *(c for c in left.columns if c not in on), *(c for c in right.columns if c not in on)]
    real = F.col(end).isNull() | (F.col(start) < F.col(end))
    begun = within(left.filter(real), right, on, start, other_start, other_end).select(columns)
    later = within(right.filter(F.col(other_start).isNotNull()
                                & (F.col(other_end).isNull() | (F.col(other_start) < F.col(other_end)))),
                   left, on, other_start, start, end).filter(F.col(other_start) > F.col(start)).select(columns)
    return begun.unionAll(later)
