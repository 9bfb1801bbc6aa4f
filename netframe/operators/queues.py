"""Matching what goes into a queue with what leaves it, first in, first out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netframe.operators.iterate import Rounds

AMOUNT = "decimal(38,2)"


def first_in_first_out(moves: DataFrame, keys: Sequence[str], at: str, rows_a_share: int = 50_000) -> DataFrame:
    """Which incoming amount pays for which outgoing one: ``*keys, received, sent, amount``.

    ``moves`` has ``keys``, a time column ``at``, ``name``, ``outgoing`` (boolean) and a positive
    ``amount``. Each key has a queue, empty at first. Moves are taken by time, at equal times
    incoming before outgoing, then by name. What a queue can't cover has no row, nor has a move
    without a key or time.

    Put end to end, incoming amounts cover a line from 0 on, and so do the covered parts of
    outgoing ones. A part of the line then belongs to one of each. What stays uncovered follows
    from running sums alone: it is the most by which the outgoing sum has exceeded the incoming
    sum so far. A queue of up to ``rows_a_share`` moves is matched as a whole, so its moves are
    shuffled once. The few longer ones are spread over many tasks (:func:`_spread_queues`).
    """
    tables = Rounds(moves.sparkSession, 1, "first-in-first-out")
    keys = list(keys)
    zero = F.lit(0).cast(AMOUNT)
    moves = moves.select(*keys, at, "name", "outgoing", F.col("amount").cast(AMOUNT).alias("amount"))
    for c in (*keys, at):
        moves = moves.filter(F.col(c).isNotNull())
    moves = tables.cut(moves)
    # At most one row for every rows_a_share moves. Written, so that Spark knows how small it is.
    long = tables.cut(moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("moves")).filter(F.col("moves") > rows_a_share).select(*keys))

    short = _running_sums(moves.join(long, keys, "left_anti"), keys, at)
    parts = _parts(_ends(short, keys, zero, zero, zero), keys).select(
        *keys, "received", "sent", (F.col("end") - F.coalesce("start", zero)).alias("amount"))
    if not long.isEmpty():
        parts = parts.unionByName(_spread_queues(moves.join(long, keys, "left_semi"), keys, at, rows_a_share, tables))
    # A received and a sent amount that end at the same point leave a part without length.
    return (parts.filter("received is not null and sent is not null and amount > 0")
            .withColumn("amount", F.col("amount").cast("decimal(18,2)")))


def _running_sums(moves: DataFrame, within: Sequence[str], at: str) -> DataFrame:
    """Adds what came in (``got``) and went out (``spent``) so far, and the ``peak`` of their difference."""
    zero = F.lit(0).cast(AMOUNT)
    order = Window.partitionBy(*within).orderBy(at, "outgoing", "name")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    into = F.when(F.col("outgoing"), zero).otherwise(F.col("amount"))
    out = F.when(F.col("outgoing"), F.col("amount")).otherwise(zero)
    return (moves.withColumns({"got": F.sum(into).over(so_far).cast(AMOUNT), "spent": F.sum(out).over(so_far).cast(AMOUNT)})
            .withColumn("excess", (F.col("spent") - F.col("got")).cast(AMOUNT))
            .withColumns({"peak": F.max("excess").over(so_far),
                          "peak_before": F.max("excess").over(order.rowsBetween(Window.unboundedPreceding, -1))})
            .drop(at, "excess"))


def _ends(rows: DataFrame, keys: Sequence[str], got0: Column, spent0: Column, short0: Column) -> DataFrame:
    """Where each move ends on the line of its key. ``got0``, ``spent0`` and ``short0``: came in, went out and
    stayed uncovered before the running sums of ``rows`` begin."""
    def uncovered(peak: str) -> Column:
        return F.greatest(short0, (spent0 - got0 + F.col(peak)).cast(AMOUNT))

    end = F.when(F.col("outgoing"), spent0 + F.col("spent") - uncovered("peak")).otherwise(got0 + F.col("got")).cast(AMOUNT)
    covered = ~F.col("outgoing") | (F.col("amount") > uncovered("peak") - uncovered("peak_before"))
    return rows.filter(covered).select(*keys, end.alias("end"), F.when(~F.col("outgoing"), F.col("name")).alias("received"),
                                       F.when(F.col("outgoing"), F.col("name")).alias("sent"))


def _parts(ends: DataFrame, within: Sequence[str]) -> DataFrame:
    """The part of the line before each end, with the next received and sent name from there on."""
    back = Window.partitionBy(*within).orderBy(F.desc("end"))
    upto = back.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(*within, "end", F.lead("end").over(back).alias("start"),
                       *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("received", "sent")])


def _spread_queues(moves: DataFrame, keys: Sequence[str], at: str, rows_a_share: int, tables: Rounds) -> DataFrame:
    """The parts of long queues. Sums run within each day and are carried over days; the line is cut into
    shares of about ``rows_a_share`` moves."""
    zero = F.lit(0).cast(AMOUNT)
    rows = tables.cut(_running_sums(moves.withColumn("day", F.to_date(at)), [*keys, "day"], at))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*keys, "day").agg(F.max("got").alias("got"), F.max("spent").alias("spent"), F.max("peak").alias("peak"))
            .withColumns({"got0": F.coalesce(F.sum("got").over(earlier), zero).cast(AMOUNT),
                          "spent0": F.coalesce(F.sum("spent").over(earlier), zero).cast(AMOUNT)})
            .withColumn("short0", F.greatest(zero, F.max((F.col("spent0") - F.col("got0") + F.col("peak")).cast(AMOUNT)).over(earlier)))
            .select(*keys, "day", "got0", "spent0", "short0"))
    ends = tables.cut(_ends(rows.join(days, [*keys, "day"]), keys, F.col("got0"), F.col("spent0"), F.col("short0")))

    size = ends.groupBy(*keys).agg(F.max("end").cast("double").alias("whole"),
                                   F.ceil(F.count(F.lit(1)) / rows_a_share).alias("shares"))
    shared = ends.join(size, keys).withColumn(
        "share", F.floor(F.col("end").cast("double") / F.col("whole") * F.col("shares"))).drop("whole", "shares")
    later = Window.partitionBy(*keys).orderBy(F.desc("share")).rowsBetween(Window.unboundedPreceding, -1)
    edges = (shared.groupBy(*keys, "share").agg(
                F.max("end").alias("last"),
                *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(c) for c in ("received", "sent")])
             .select(*keys, "share", F.lag("last").over(Window.partitionBy(*keys).orderBy("share")).alias("begin"),
                     *[F.last(c, ignorenulls=True).over(later).alias(f"next_{c}") for c in ("received", "sent")]))
    return (_parts(shared, [*keys, "share"]).join(edges, [*keys, "share"])
            .select(*keys, F.coalesce("received", "next_received").alias("received"), F.coalesce("sent", "next_sent").alias("sent"),
                    (F.col("end") - F.coalesce("start", "begin", zero)).alias("amount")))
