"""Chart data: reduce large inputs to the small tables a chart draws.

Each operator returns at most a bounded number of rows per group (bins,
cells, categories, points per bucket), so the result can go to a plotting
client without moving the raw rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netframe.operators.iterate import Rounds
from netframe.operators.tables import attach_totals, exact_quantiles, join_keys
from netframe.functions.time import ntz, wall_micros


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``x`` over ``[lo, hi]``: closed below, the last bin
    also holds ``hi``; NULL outside the range."""
    width = (hi - lo) / bins
    idx = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    idx = F.when(x == F.lit(hi), F.lit(bins - 1)).otherwise(idx)
    return F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), idx)


# C1 -------------------------------------------------------------------------
def histogram(spark: SparkSession, df: DataFrame, value: str | Column, bins: int,
              lo: float, hi: float) -> DataFrame:
    """Count, density and cumulative share per bin, empty bins included."""
    b = df.select(bin_index(_col(value), lo, hi, bins).alias("bin")).filter(F.col("bin").isNotNull())
    counts = b.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / bins
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_total"))
    # bins is a small fixed number: one sorted window over the bin rows
    run = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = attach_totals(out, total)
    has = F.col("_total") > 0
    return out.select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"), "n",
        F.when(has, F.col("n") / (F.col("_total") * F.lit(width))).alias("density"),
        F.when(has, F.sum("n").over(run) / F.col("_total")).alias("cum_share"))


# C2 -------------------------------------------------------------------------
def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    keys = list(keys)
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col(value).cast("double")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    j = join_keys(df.filter(F.col(value).isNotNull()), q, keys)
    agg = j.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).alias("n_outliers"))
    return agg


# C3 -------------------------------------------------------------------------
def density_grid(df: DataFrame, x: str | Column, y: str | Column,
                 x_bins: tuple[float, float, int], y_bins: tuple[float, float, int],
                 measures: dict[str, Column] | None = None) -> DataFrame:
    """Two-dimensional bins (edges as in ``histogram``); non-empty cells only."""
    (xlo, xhi, nx), (ylo, yhi, ny) = x_bins, y_bins
    b = (df.withColumn("x_bin", bin_index(_col(x), xlo, xhi, nx))
         .withColumn("y_bin", bin_index(_col(y), ylo, yhi, ny))
         .filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull()))
    aggs = [F.count(F.lit(1)).alias("n")] + [m.alias(k) for k, m in (measures or {}).items()]
    out = b.groupBy("x_bin", "y_bin").agg(*aggs)
    return (out.withColumn("x_low", F.lit(xlo) + F.col("x_bin") * F.lit((xhi - xlo) / nx))
            .withColumn("y_low", F.lit(ylo) + F.col("y_bin") * F.lit((yhi - ylo) / ny)))


# C4 -------------------------------------------------------------------------
def shares(df: DataFrame, category: str | Column, k: int, other: str = "other",
           missing: str | None = None) -> DataFrame:
    """Top ``k`` categories by count, ties by name, and one remainder row.

    Returns ``category, n, share, place``; the remainder has place ``k + 1``
    and appears only when categories remain.
    """
    cat = _col(category)
    if missing is not None:
        cat = F.coalesce(cat, F.lit(missing))
    counts = df.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    # one row per category value: rank the aggregated rows, not the input
    ranked = counts.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("n").desc(), "category")))
    folded = ranked.select(
        F.when(F.col("place") <= k, F.col("category")).otherwise(F.lit(other)).alias("category"),
        F.least(F.col("place"), F.lit(k + 1)).cast("int").alias("place"), "n")
    out = folded.groupBy("category", "place").agg(F.sum("n").cast("bigint").alias("n"))
    total = out.agg(F.sum("n").alias("_total"))
    return attach_totals(out, total).select(
        "category", "n", (F.col("n") / F.col("_total")).alias("share"), "place")


# C5 -------------------------------------------------------------------------
def hierarchy(df: DataFrame, path: Sequence[str], value: Column | None = None,
              root: str = "all", sep: str = "|", missing: str = "unknown") -> DataFrame:
    """``id, parent, label, depth, value`` rows for a treemap, from a rollup.

    Node ids join the path parts with ``sep``; a parent's value is the sum of
    its children's. Nodes with value 0 are dropped.
    """
    parts = [F.coalesce(F.col(p).cast("string"), F.lit(missing)).alias(p) for p in path]
    measure = value if value is not None else F.count(F.lit(1))
    base = df.select(*parts, *[c for c in df.columns if c not in path])
    r = base.rollup(*path).agg(measure.alias("value"), F.grouping_id().alias("_g"))
    n = len(path)
    depth = F.lit(n)
    for i in range(n):
        depth = depth - F.shiftright(F.col("_g"), n - 1 - i).bitwiseAND(1)
    r = r.withColumn("depth", depth.cast("int"))
    ids, parents = [], []
    for d in range(n + 1):
        ids.append(F.lit(root) if d == 0 else F.concat_ws(sep, *[F.col(p) for p in path[:d]]))
        parents.append(F.lit(None).cast("string") if d == 0 else (
            F.lit(root) if d == 1 else F.concat_ws(sep, *[F.col(p) for p in path[:d - 1]])))
    node_id = F.lit(None).cast("string")
    parent = F.lit(None).cast("string")
    label = F.lit(root)
    for d in range(n + 1):
        node_id = F.when(F.col("depth") == d, ids[d]).otherwise(node_id)
        parent = F.when(F.col("depth") == d, parents[d]).otherwise(parent)
        if d > 0:
            label = F.when(F.col("depth") == d, F.col(path[d - 1])).otherwise(label)
    return (r.filter(F.col("value") > 0)
            .select(node_id.alias("id"), parent.alias("parent"), label.alias("label"),
                    "depth", "value"))


# C6 -------------------------------------------------------------------------
def flows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], state: str,
          start: str = "start", entity: str | None = None) -> DataFrame:
    """Transition counts between consecutive states, for Sankey diagrams.

    The first state of each key comes from ``start``. ``n_entities`` counts
    the distinct ``entity`` values (default: the first key) making a transition.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    entity = entity or keys[0]
    t = df.select(entity, F.coalesce(F.lag(state).over(w), F.lit(start)).alias("from_state"),
                  F.col(state).alias("to_state"))
    return t.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(entity).alias("n_entities"))


# C7 -------------------------------------------------------------------------
def downsample(df: DataFrame, keys: Sequence[str], ts: str, value: str, buckets: int,
               start: str, end: str) -> DataFrame:
    """M4 reduction: first, last, lowest and highest point per key and time bucket.

    Ties in value go to the earliest time. Returns one row per kept distinct
    point with ``roles`` listing first, last, min and max in that order.
    """
    keys = list(keys)
    span = dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)
    span_us = span.days * 86_400_000_000 + span.seconds * 1_000_000 + span.microseconds
    t0 = wall_micros(ntz(start))
    t = wall_micros(ts)
    if span_us % buckets == 0:
        # whole-microsecond bucket length: exact bucket edges
        bucket = F.floor((t - t0) / F.lit(span_us // buckets)).cast("int")
    else:
        bucket = F.floor((t - t0).cast("decimal(38,0)") * F.lit(buckets) / F.lit(span_us)).cast("int")
    b = df.withColumn("bucket", bucket).filter(
        (F.col("bucket") >= 0) & (F.col("bucket") < buckets))
    point = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    agg = b.groupBy(*keys, "bucket").agg(
        F.min_by(point, F.col(ts)).alias("first"), F.max_by(point, F.col(ts)).alias("last"),
        F.min_by(point, F.struct(F.col(value), F.col(ts))).alias("min"),
        F.max_by(point, F.struct(F.col(value), -wall_micros(ts)))
        .alias("max"))
    roles = ["first", "last", "min", "max"]
    tagged = agg.select(*keys, "bucket", F.explode(F.array(*[
        F.struct(F.col(r).alias("p"), F.lit(i).alias("i"), F.lit(r).alias("role"))
        for i, r in enumerate(roles)])).alias("x"))
    out = tagged.groupBy(*keys, "bucket", F.col("x.p.t").alias(ts), F.col("x.p.v").alias(value)).agg(
        F.sort_array(F.collect_list(F.struct("x.i", "x.role"))).alias("_r"))
    return out.select(*keys, "bucket", ts, value, F.col("_r.role").alias("roles"))


# C8 -------------------------------------------------------------------------
def network_view(edges: DataFrame, scores: DataFrame, k: int, id_col: str = "id",
                 score: str = "score") -> DataFrame:
    """Top ``k`` vertices by score (ties by id) and the edges among them."""
    top = scores.orderBy(F.col(score).desc(), F.col(id_col)).limit(k)
    top = F.broadcast(top.select(id_col, score))
    s = top.select(F.col(id_col).alias("src"), F.col(score).alias("src_score"))
    d = top.select(F.col(id_col).alias("dst"), F.col(score).alias("dst_score"))
    return edges.join(s, "src").join(d, "dst")


def map_tiles(df: DataFrame, lat: str | Column, lon: str | Column, deepest: int = 12) -> DataFrame:
    """Points per Web Mercator tile at every zoom level: ``zoom, x, y, n``.

    The points are counted once, at the deepest level; every level above sums the four
    tiles below each of its own, so all levels add up to the same total. Tiles are
    numbered from the north-west corner. Points beyond 85 degrees north or south, from 180 degrees
    east on, or without a position are left out.
    """
    rounds = Rounds(df.sparkSession, deepest + 1, "map-tiles")
    lat, lon = _col(lat), _col(lon)
    across = (lon + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    inside = lat.between(-85, 85) & (lon >= -180) & (lon < 180)
    tiles = df.filter(inside).select(*[F.floor(part * (1 << deepest)).cast("int").alias(name)
                                       for part, name in ((across, "x"), (down, "y"))], F.lit(1).alias("n"))
    for zoom in range(deepest, -1, -1):
        tiles = rounds.add("tiles", tiles.groupBy("x", "y").agg(F.sum("n").alias("n"))).select(
            F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"), "n")
    return rounds.table("tiles").select((deepest - F.col("part")).alias("zoom"), "x", "y", "n")
