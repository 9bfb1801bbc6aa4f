"""Generic table operators: selection, cleaning, joins, aggregation, windows.

Every operator returns a lazy DataFrame; nothing is collected unless a
docstring says so. Where a textbook formulation would put a whole key group
into one task (ranking, quantiles), the operators first collapse rows to
distinct values so the per-key work is bounded by the number of distinct
values rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netframe.functions.time import truncate, wall_micros


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL equals NULL, as grouping treats it; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    on = [left[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
    return left.join(renamed, on, how).drop(*[f"_key_{k}" for k in keys])


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    Each column becomes a scalar subquery: Spark evaluates the aggregate once
    (merging subqueries over the same input) and uses the value as a
    constant, with no join.
    """
    for name in totals.columns:
        df = df.withColumn(name, totals.select(name).scalar())
    return df


# T3 -------------------------------------------------------------------------
def select_rows(df: DataFrame, where: Column | None = None,
                columns: Sequence[str | Column] | Mapping[str, str | Column] | None = None
                ) -> DataFrame:
    """Filter, then project or derive columns. A NULL predicate drops the row."""
    if where is not None:
        df = df.filter(F.coalesce(where, F.lit(False)))
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[_col(v).alias(k) for k, v in columns.items()])
    return df.select(*[_col(c) for c in columns])


# T4 -------------------------------------------------------------------------
def coerce(df: DataFrame, types: Mapping[str, str | T.DataType],
           timestamp_format: str | None = None) -> DataFrame:
    """Convert column types; values that do not parse become NULL."""
    out = []
    for name in df.columns:
        if name not in types:
            out.append(F.col(name))
            continue
        target = types[name]
        type_name = target if isinstance(target, str) else target.simpleString()
        src = F.col(name)
        if type_name in ("timestamp", "timestamp_ntz") and timestamp_format:
            conv = F.try_to_timestamp(src.cast("string"), F.lit(timestamp_format))
            conv = conv.cast(type_name)
        elif type_name in ("double", "float"):
            trimmed = F.trim(src.cast("string"))
            conv = F.when(trimmed == "", None).otherwise(trimmed.try_cast(type_name))
        else:
            conv = src.try_cast(target)
        out.append(conv.alias(name))
    return df.select(*out)


# T5 -------------------------------------------------------------------------
def clean_missing(df: DataFrame, fill: Mapping[str, object] | None = None,
                  required: Sequence[str] | None = None,
                  nan_columns: Sequence[str] | None = None) -> DataFrame:
    """NaN to NULL on floating columns, then fill defaults, then drop incomplete rows."""
    floats = {f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    nan_cols = set(nan_columns) if nan_columns is not None else floats
    df = df.select(*[
        (F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if c in nan_cols and c in floats
         else F.col(c)) for c in df.columns])
    if fill:
        df = df.fillna(dict(fill))
    if required:
        df = df.dropna(subset=list(required))
    return df


# T6 -------------------------------------------------------------------------
def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                keep: str = "first") -> DataFrame:
    """Keep the first, the last or none of each repeated key.

    ``first``/``last`` run as a hash aggregate (``min_by``/``max_by`` on the
    order), which combines rows before the shuffle; ``none`` needs the group
    size and joins back the keys that occur once.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[_col(o) for o in order])
    if keep in ("first", "last"):
        pick = F.min_by if keep == "first" else F.max_by
        return (df.groupBy(*keys).agg(pick(F.struct(*rest), order_key).alias("_row"))
                .select(*keys, "_row.*"))
    if keep == "none":
        singles = df.groupBy(*keys).count().filter("count = 1").drop("count")
        return join_keys(df, singles, keys, "left_semi")
    raise ValueError(f"keep must be first, last or none, not {keep!r}")


# T7 -------------------------------------------------------------------------
def merge(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
          how: str = "inner") -> DataFrame:
    """Inner, outer, semi and anti joins on keys or a predicate.

    NULL keys never match. Cross products are deliberately not offered.
    """
    how = {"outer": "full", "semi": "left_semi", "anti": "left_anti"}.get(how, how)
    if how not in ("inner", "left", "right", "full", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    return left.join(right, on if isinstance(on, Column) else _names(on), how)


def day(c: str | Column) -> Column:
    """Day number since 1970-01-01 of a date or timestamp."""
    return F.unix_date(F.to_date(_col(c)))


# T8 -------------------------------------------------------------------------
def merge_asof(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str,
               right_on: str, values: Sequence[str],
               tolerance_days: int | None = None, broadcast: bool | None = None
               ) -> DataFrame:
    """Attach to each left row the latest right row at or before it, else NULLs.

    The right side becomes validity intervals ``[t_i, t_{i+1})`` per ``by`` key,
    replicated into every calendar day they touch. Left rows then find their
    interval with an equi-join on ``(by, day)`` and a range check, so the join
    is split by day as well as by key: a key holding a large share of rows does
    not end up in one task. Left rows after the last right row look up that
    key's last day. Ties in ``right_on`` keep the greatest values.
    ``right_on`` appears in the output as ``<right_on>`` (NULL when unmatched).
    """
    by = list(by)
    vals = list(values)
    r = (right.groupBy(*by, F.col(right_on).alias("_r_ts"))
         .agg(F.max(F.struct(*vals)).alias("_v"))
         .filter(F.col("_r_ts").isNotNull()))
    w = Window.partitionBy(*by).orderBy("_r_ts")
    r = r.withColumn("_r_next", F.lead("_r_ts").over(w))
    last_day = r.groupBy(*by).agg(F.max(day("_r_ts")).alias("_last_day"))
    end = F.when(F.col("_r_next").isNull(), day("_r_ts")).otherwise(
        day(F.col("_r_next") - F.expr("INTERVAL 1 MICROSECOND")))
    intervals = r.select(*[F.col(k).alias(f"_i_{k}") for k in by], "_r_ts", "_r_next", "_v",
                         F.explode(F.sequence(day("_r_ts"), end)).alias("_i_day"))
    last_day = last_day.select(*[F.col(k).alias(f"_l_{k}") for k in by], "_last_day")
    if broadcast:
        intervals, last_day = F.broadcast(intervals), F.broadcast(last_day)
    lt = F.col(left_on)
    probe = left.join(last_day, [F.col(k) == F.col(f"_l_{k}") for k in by], "left")
    probe = probe.withColumn("_day", F.least(day(lt), F.col("_last_day")))
    cond = [F.col(k) == F.col(f"_i_{k}") for k in by] + [
        F.col("_day") == F.col("_i_day"), lt >= F.col("_r_ts"),
        F.col("_r_next").isNull() | (lt < F.col("_r_next"))]
    if tolerance_days is not None:
        cond.append(lt <= F.col("_r_ts") + F.make_interval(days=F.lit(tolerance_days)))
    joined = probe.join(intervals, cond, "left")
    return joined.select(*left.columns, F.col("_r_ts").alias(right_on),
                         *[F.col("_v")[v].alias(v) for v in vals])


# T9 -------------------------------------------------------------------------
def aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column],
              totals: str | None = None, level_name: str = "level") -> DataFrame:
    """Grouped measures; ``totals`` of ``rollup`` or ``cube`` adds subtotals.

    With totals, a ``level`` column counts the grouped keys (0 is the grand
    total), which tells a NULL key apart from a subtotal.
    """
    keys = [_col(k) for k in keys]
    aggs = [m.alias(n) for n, m in measures.items()]
    if totals is None:
        return df.groupBy(*keys).agg(*aggs)
    grouped = {"rollup": df.rollup, "cube": df.cube}[totals](*keys)
    n = len(keys)
    gid = F.grouping_id()
    level = F.lit(n)
    for i in range(n):
        level = level - F.shiftright(gid, n - 1 - i).bitwiseAND(1)
    return grouped.agg(*aggs, level.cast("int").alias(level_name))


def value_bucket(x: Column, per_decade: int = 64) -> Column:
    """A monotone coarse bucket of a number: sign and ``per_decade`` steps per
    power of ten of its magnitude (zero is its own bucket)."""
    mag = F.floor(F.log10(F.abs(x)) * F.lit(per_decade))
    return (F.when(x > 0, F.lit(1_000_000) + mag).when(x < 0, F.lit(-1_000_000) - mag)
            .otherwise(F.lit(0))).cast("long")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles at position ``p (n - 1)``, per key.

    Two passes keep every sort small even when one key holds most rows. The
    first counts rows per (key, coarse value bucket) and finds, from running
    counts over the buckets, which bucket holds each needed order statistic.
    The second reads only those buckets, reduces them to distinct values with
    counts, and picks the exact values from running counts inside each bucket.
    Returns ``keys..., n, q_<i>`` with one column per probability.
    """
    keys = list(keys)
    x = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    x = x.withColumn("_b", value_bucket(F.col("_x")))
    per_bucket = x.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*keys)
    run = w_all.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (per_bucket.withColumn("_hi", F.sum("_c").over(run))
                  .withColumn("_n", F.sum("_c").over(w_all))
                  .withColumn("_lo", F.col("_hi") - F.col("_c")))
    # the order statistics each probability needs: positions floor and ceil of p (n - 1)
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                                   idx.cast("long").alias("pos"), (pos - F.floor(pos)).alias("frac")))
    targets = (per_bucket.select(*keys, "_b", "_lo", "_hi", "_n", F.explode(F.array(*wanted)).alias("t"))
               .filter((F.col("t.pos") >= F.col("_lo")) & (F.col("t.pos") < F.col("_hi")))
               .select(*keys, "_b", "_lo", "_n", "t.*"))
    tb_keys = targets.select(*keys, "_b").distinct()
    inside = (x.join(tb_keys, [x[k].eqNullSafe(tb_keys[k]) for k in keys] + [x["_b"] == tb_keys["_b"]],
                     "left_semi")
              .groupBy(*keys, "_b", "_x").agg(F.count(F.lit(1)).alias("_c")))
    w_b = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    inside = inside.withColumn("_hi_in", F.sum("_c").over(w_b)).withColumn(
        "_lo_in", F.col("_hi_in") - F.col("_c"))
    tr = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_b").alias("_t_b"),
                        "_lo", "_n", "i", "side", "pos", "frac")
    cond = [inside[k].eqNullSafe(tr[f"_t_{k}"]) for k in keys] + [inside["_b"] == tr["_t_b"]]
    hit = inside.join(tr, cond).filter(
        (F.col("pos") - F.col("_lo") >= F.col("_lo_in")) & (F.col("pos") - F.col("_lo") < F.col("_hi_in")))
    picked = hit.select(*[F.col(f"_t_{k}").alias(k) for k in keys], "_n", "i", "side", "frac", "_x")
    aggs = [F.first("_n").alias("n")]
    for i, _ in enumerate(probs):
        lo = F.max(F.when((F.col("i") == i) & (F.col("side") == "lo"), F.col("_x")))
        hi = F.max(F.when((F.col("i") == i) & (F.col("side") == "hi"), F.col("_x")))
        frac = F.max(F.when(F.col("i") == i, F.col("frac")))
        aggs.append((lo + (hi - lo) * frac).alias(f"q_{i}"))
    return picked.groupBy(*keys).agg(*aggs)


# T10 ------------------------------------------------------------------------
def describe(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count, nulls, mean, sample deviation, range and interpolated quartiles."""
    keys = list(keys)
    x = F.col(value).cast("double")
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(value).isNull()).alias("n_null"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    q = exact_quantiles(df.select(*keys, x.alias(value)), keys, value, [0.25, 0.5, 0.75])
    q = q.select(*keys, F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
                 F.col("q_2").alias("q3"))
    out = stats.join(q, [stats[k].eqNullSafe(q[k]) for k in keys] or F.lit(True), "left")
    return out.select(*[stats[k] for k in keys], "n_rows", "n_null", "mean", "stddev",
                      "min", "q1", "median", "q3", "max")


# T11 ------------------------------------------------------------------------
def value_counts(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Frequency and share of each value combination; NULL is a value."""
    counts = df.groupBy(*[_col(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (attach_totals(counts, total)
            .withColumn("share", F.col("n") / F.col("_total")).drop("_total"))


# T12 ------------------------------------------------------------------------
def correlate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation and sample covariance for each ordered pair x before y.

    Each pair uses the rows where both values are present; correlation is NULL
    for fewer than two rows or a constant column. One pass computes all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a))
        xb = F.when(both, F.col(b))
        aggs += [F.count(xa).alias(f"n{i}"), F.covar_samp(xa, xb).alias(f"c{i}"),
                 F.stddev_samp(xa).alias(f"sa{i}"), F.stddev_samp(xb).alias(f"sb{i}")]
    row = df.agg(*aggs)
    parts = []
    for i, (a, b) in enumerate(pairs):
        n = F.col(f"n{i}")
        cov = F.when(n >= 2, F.col(f"c{i}"))
        ok = (n >= 2) & (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0)
        corr = F.when(ok, F.col(f"c{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}")))
        parts.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                              n.cast("bigint").alias("n_pairs"),
                              cov.alias("covariance"), corr.alias("correlation")))
    return row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


# T13 ------------------------------------------------------------------------
def pivot(df: DataFrame, index: Sequence[str | Column], column: str | Column,
          values: Sequence, measure: Column | None = None, fill=None) -> DataFrame:
    """Long to wide with the listed column values (no extra pass to discover them).

    Missing cells get ``fill``; without it, counts are 0 and other measures null."""
    if measure is None:
        measure, fill = F.count(F.lit(1)), 0 if fill is None else fill
    out = df.groupBy(*[_col(i) for i in index]).pivot(column, list(values)).agg(measure)
    if fill is not None:
        out = out.fillna(fill, subset=[str(v) for v in values])
    return out


# T14 ------------------------------------------------------------------------
def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long; NULL values stay as rows."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


# T15 ------------------------------------------------------------------------
def rank(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True
         ) -> DataFrame:
    """Min, dense, average and percent ranks of ``value`` within each key group.

    Ranks are computed on the ladder of distinct values per group (with their
    counts) and joined back, so a group with many rows costs one sort of its
    distinct values. NULL values get NULL ranks.
    """
    keys = list(keys)
    ladder = (df.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_ties")))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w_all = Window.partitionBy(*keys)
    w = w_all.orderBy(order)
    ladder = (ladder
              .withColumn("_before", F.coalesce(
                  F.sum("_ties").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("rank_dense", F.row_number().over(w).cast("int"))
              .withColumn("_size", F.sum("_ties").over(w_all))
              .select(*keys, value, "rank_dense",
                      (F.col("_before") + 1).cast("int").alias("rank_min"),
                      (F.col("_before") + 1 + (F.col("_ties") - 1) / 2.0).alias("rank_avg"),
                      F.when(F.col("_size") > 1, F.col("_before") / (F.col("_size") - 1))
                      .otherwise(0.0).alias("pct_rank")))
    cond = [df[k].eqNullSafe(ladder[k]) for k in keys] + [df[value] == ladder[value]]
    return df.join(ladder, cond, "left").select(
        df["*"], "rank_min", "rank_dense", "rank_avg", "pct_rank")


# T16 ------------------------------------------------------------------------
def shift(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
          n: int = 1, prefix: str = "prev_") -> DataFrame:
    """Previous (``n`` > 0) or next (``n`` < 0) value, difference and relative change."""
    w = Window.partitionBy(*keys).orderBy(*order)
    other = F.lag(value, n).over(w) if n > 0 else F.lead(value, -n).over(w)
    return (df.withColumn(f"{prefix}{value}", other)
            .withColumn(f"{value}_change", F.col(value) - F.col(f"{prefix}{value}"))
            .withColumn(f"{value}_ratio",
                        F.try_divide(F.col(value).cast("double"),
                                     F.col(f"{prefix}{value}").cast("double")) - 1))


# T17 ------------------------------------------------------------------------
def rolling(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], measure: str,
            frame: tuple[int, int] | None = None, range_frame: tuple | None = None,
            min_count: int = 1, name: str = "rolling_mean", func=F.avg) -> DataFrame:
    """Moving or cumulative aggregate; NULL while fewer than ``min_count`` values."""
    w = Window.partitionBy(*keys).orderBy(*_names(order))
    w = w.rangeBetween(*range_frame) if range_frame is not None else w.rowsBetween(
        *(frame or (Window.unboundedPreceding, Window.currentRow)))
    value = F.when(F.count(measure).over(w) >= min_count, func(measure).over(w))
    return df.withColumn(name, value)


# T18 ------------------------------------------------------------------------
def fill_gaps(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Forward fill, backward fill and time-linear fill (no extrapolation)."""
    w = Window.partitionBy(*keys).orderBy(ts)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known_t = F.when(F.col(value).isNotNull(), wall_micros(ts))
    prev_v = F.last(value, ignorenulls=True).over(before)
    next_v = F.first(value, ignorenulls=True).over(after)
    prev_t = F.last(known_t, ignorenulls=True).over(before)
    next_t = F.first(known_t, ignorenulls=True).over(after)
    t = wall_micros(ts)
    linear = F.when(F.col(value).isNotNull(), F.col(value)).when(
        next_t == prev_t, prev_v).otherwise(
        prev_v + (next_v - prev_v) * (t - prev_t) / (next_t - prev_t))
    return (df.withColumn("ffill", prev_v).withColumn("bfill", next_v)
            .withColumn("linear", linear))


# T19 ------------------------------------------------------------------------
def top_k(df: DataFrame, order: Sequence[Column], k: int, keys: Sequence[str] | None = None,
          place: str = "place") -> DataFrame:
    """First ``k`` rows overall or per group, numbered from 1.

    Per group, the row-number filter lets Spark apply a partial group limit
    before the shuffle; overall, a sort with limit keeps ``k`` rows per task.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (df.withColumn(place, F.row_number().over(w).cast("int"))
                .filter(F.col(place) <= k))
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(place, F.row_number().over(w).cast("int"))


# T20 ------------------------------------------------------------------------
def combine(a: DataFrame, b: DataFrame, op: str = "union", distinct: bool = True
            ) -> DataFrame:
    """Union, intersection or difference, as sets or as bags."""
    if op == "union":
        out = a.unionByName(b)
        return out.distinct() if distinct else out
    if op == "intersect":
        return a.intersect(b) if distinct else a.intersectAll(b)
    if op in ("difference", "except"):
        return a.subtract(b) if distinct else a.exceptAll(b)
    raise ValueError(f"unknown set operation {op!r}")


# T21 ------------------------------------------------------------------------
def resample(df: DataFrame, keys: Sequence[str], ts: str, unit: str,
             measures: Mapping[str, Column], start=None, end=None) -> DataFrame:
    """Left-closed time buckets per key, empty buckets included.

    The calendar is built per key from its first to its last bucket (or the
    given bounds) with ``sequence``; empty buckets get count 0 and NULL measures.
    """
    keys = list(keys)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    b = df.withColumn("bucket", truncate(unit, ts))
    agg = b.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"),
                                          *[m.alias(n) for n, m in measures.items()])
    lo = F.lit(start).cast(b.schema["bucket"].dataType) if start is not None else F.min("bucket")
    hi = F.lit(end).cast(b.schema["bucket"].dataType) if end is not None else F.max("bucket")
    bounds = b.groupBy(*keys).agg(lo.alias("_lo"), hi.alias("_hi"))
    cal = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias("bucket"))
    return (join_keys(cal, agg, [*keys, "bucket"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))


# T22 ------------------------------------------------------------------------
def clean_text(df: DataFrame, column: str, steps: Sequence[tuple], output: str | None = None
               ) -> DataFrame:
    """Apply text steps in order: ("trim",), ("lower",), ("upper",),
    ("collapse",), ("replace", pattern, repl), ("extract", pattern, group),
    ("split", pattern). Patterns are Java regular expressions."""
    c = F.col(column)
    for step in steps:
        kind = step[0]
        if kind == "trim":
            c = F.trim(c)
        elif kind == "lower":
            c = F.lower(c)
        elif kind == "upper":
            c = F.upper(c)
        elif kind == "collapse":
            c = F.regexp_replace(c, r"\s+", " ")
        elif kind == "replace":
            c = F.regexp_replace(c, step[1], step[2])
        elif kind == "extract":
            c = F.regexp_extract(c, step[1], step[2] if len(step) > 2 else 0)
        elif kind == "split":
            c = F.split(c, step[1])
        else:
            raise ValueError(f"unknown text step {kind!r}")
    return df.withColumn(output or column, c)


# T23 ------------------------------------------------------------------------
def date_parts(df: DataFrame, ts: str, since: str | None = None) -> DataFrame:
    """Calendar fields (day_of_week: Monday 0 to Sunday 6) and elapsed days."""
    c = F.col(ts)
    out = (df.withColumn("year", F.year(c)).withColumn("quarter", F.quarter(c))
           .withColumn("month", F.month(c)).withColumn("day_of_week", F.weekday(c))
           .withColumn("hour", F.hour(c))
           .withColumn("is_weekend", F.weekday(c) >= 5))
    if since is not None:
        out = out.withColumn("days_since", F.datediff(F.to_date(c), F.to_date(F.col(since))))
    return out


# T24 ------------------------------------------------------------------------
def rescale(df: DataFrame, keys: Sequence[str], value: str, method: str,
            name: str | None = None, clip: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """Z-score, min-max, log1p or clip; NULL where undefined.

    Group statistics come from one aggregate joined back on the keys.
    """
    name = name or f"{value}_{method}"
    x = F.col(value)
    if method == "log":
        return df.withColumn(name, F.when(x > -1, F.log1p(x)))
    if method == "clip":
        return df.withColumn(name, F.least(F.greatest(x, F.lit(clip[0])), F.lit(clip[1])))
    keys = list(keys)
    stats = df.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"),
                                  F.min(value).alias("_min"), F.max(value).alias("_max"),
                                  F.count(value).alias("_n"))
    joined = df.join(stats, [df[k].eqNullSafe(stats[k]) for k in keys] or F.lit(True), "left")
    if method == "zscore":
        val = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), (x - F.col("_mean")) / F.col("_sd"))
    elif method == "minmax":
        val = F.when(F.col("_max") > F.col("_min"),
                     (x - F.col("_min")) / (F.col("_max") - F.col("_min")))
    else:
        raise ValueError(f"unknown rescale method {method!r}")
    return joined.select(df["*"], val.alias(name))


# T25 ------------------------------------------------------------------------
def flatten(df: DataFrame, column: str, schema: T.DataType | str | None = None,
            explode: bool = False, pos: str = "pos", item: str = "item") -> DataFrame:
    """JSON text or a struct to columns; an array or map to one row per element.

    ``explode=True`` keeps rows whose collection is NULL or empty, with NULL
    position and element.
    """
    c = F.col(column)
    if schema is not None:
        c = F.from_json(c, schema)
    if explode:
        rest = [x for x in df.columns if x != column]
        return df.select(*rest, F.posexplode_outer(c).alias(pos, item))
    tmp = df.withColumn(column, c)
    rest = [x for x in df.columns if x != column]
    return tmp.select(*rest, f"{column}.*")


# T26 ------------------------------------------------------------------------
def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable,
                 schema: T.StructType | str) -> DataFrame:
    """Run a pandas function per group (``applyInPandas``).

    Each group is handed to one Python worker as one pandas frame, so it must
    fit in that worker's memory; keys with unbounded groups need a
    pre-aggregation first.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


# Ordered work on keys that may hold a large share of all rows ---------------
# A window partitioned by key puts a whole key in one task. The helpers below
# split each key's sequence into segments (for example calendar days), work
# inside (key, segment) groups, and stitch the segments together through one
# small row per (key, segment), so no task holds more than one segment of a key.

def _seg_join(rows: DataFrame, per_seg: DataFrame, keys: list[str], segment: str) -> DataFrame:
    ren = per_seg.select(*[F.col(k).alias(f"_s_{k}") for k in keys + [segment]],
                         *[c for c in per_seg.columns if c not in keys + [segment]])
    cond = [rows[k].eqNullSafe(ren[f"_s_{k}"]) for k in keys + [segment]]
    return rows.join(ren, cond, "left").drop(*[f"_s_{k}" for k in keys + [segment]])


def shift_by_segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                     segment: str | Column, prefix: str = "prev_") -> DataFrame:
    """The previous row's ``values`` per key in ``order`` (NULL for the first).

    Computed per (key, segment); a segment's first row takes the last row of
    the key's previous non-empty segment. ``segment`` must be non-decreasing
    along ``order`` (such as the day of an ordering timestamp).
    """
    keys, order, values = list(keys), list(order), list(values)
    df = df.withColumn("_seg", _col(segment))
    packed = F.struct(*[F.col(c) for c in values])
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    inner = (df.withColumn("_prev", F.lag(packed).over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    last = df.groupBy(*keys, "_seg").agg(F.max_by(packed, F.struct(*order)).alias("_last"))
    carry = last.select(*keys, "_seg", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg"))
                        .alias("_carry"))
    out = _seg_join(inner, carry, keys, "_seg")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    base = [c for c in df.columns if c != "_seg"]
    return out.select(*base, *[prev.getField(c).alias(f"{prefix}{c}") for c in values])


def trailing_by_segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        n_prev: int, segment: str | Column, name: str = "trailing") -> DataFrame:
    """An array of the ``n_prev`` previous values per key in ``order`` (oldest
    first, shorter at the start of a key), computed per (key, segment) with
    the tail of earlier segments carried over."""
    keys, order = list(keys), list(order)
    df = df.withColumn("_seg", _col(segment))
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    inner = df.withColumn("_within", F.collect_list(item).over(w.rowsBetween(-n_prev, -1)))
    back = Window.partitionBy(*keys, "_seg").orderBy(*[F.col(c).desc() for c in order])
    tails = (df.withColumn("_rn", F.row_number().over(back)).filter(F.col("_rn") <= n_prev)
             .groupBy(*keys, "_seg").agg(F.array_sort(F.collect_list(item)).alias("_tail")))
    ws = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(-n_prev, -1)
    carry = tails.select(*keys, "_seg", F.array_sort(F.flatten(F.collect_list("_tail").over(ws))).alias("_carry"))
    out = _seg_join(inner, carry, keys, "_seg")
    both = F.concat(F.coalesce("_carry", F.array().cast(out.schema["_within"].dataType)), F.col("_within"))
    last_n = F.slice(both, F.greatest(F.size(both) - n_prev + 1, F.lit(1)), n_prev)
    base = [c for c in df.columns if c != "_seg"]
    return out.select(*base, F.transform(last_n, lambda x: x["_v"]).alias(name))


def range_window_by_segment(df: DataFrame, keys: Sequence[str], position: str | Column, width: int,
                            measures: Mapping[str, Column], segment_width: int) -> DataFrame:
    """Aggregates over each row's trailing range ``(position - width, position]``
    per key, where ``position`` is a number such as microseconds.

    Rows are cut into segments of ``segment_width`` and each row is copied into
    the following segments its range can reach, so each (key, segment) window
    holds at most ``1 + ceil(width / segment_width)`` segments of one key.
    ``measures`` map output names to aggregate columns (like ``F.count("x")``).
    """
    keys = list(keys)
    reach = -(-width // segment_width)
    pos = _col(position)
    seg = F.floor(pos / F.lit(segment_width))
    copies = df.withColumn("_pos", pos).withColumn("_home", seg).withColumn(
        "_seg", F.explode(F.sequence(F.col("_home"), F.col("_home") + F.lit(reach))))
    w = Window.partitionBy(*keys, "_seg").orderBy("_pos").rangeBetween(-width + 1, 0)
    out = copies.select(*df.columns, "_home", "_seg", *[m.over(w).alias(n) for n, m in measures.items()])
    return out.filter(F.col("_seg") == F.col("_home")).drop("_home", "_seg")
