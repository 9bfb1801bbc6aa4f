"""Dashboard queries: filters, facet counts, period KPIs and keyset paging.

A selection is a mapping from a column name (or expression) to one of:
``{"in": [...]}`` a value list, ``{"between": (lo, hi)}`` an inclusive
range, ``{"from": lo, "until": hi}`` a half-open range, or
``{"contains": text}`` a case-insensitive search. An empty or missing
selection keeps every row; a NULL value fails any non-empty test.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netframe.operators.tables import attach_totals
from netframe.functions.time import literal_like


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def predicate(column: str | Column, selection: Mapping | None, data_type=None) -> Column:
    """The test one selection puts on one column (TRUE when empty).

    With ``data_type`` given, bounds are cast to the column's type, so a
    wall-clock bound compares as wall-clock time in any session zone."""
    c = _col(column)
    if not selection:
        return F.lit(True)

    def lit(v):
        return literal_like(v, data_type) if data_type is not None else F.lit(v)

    tests = []
    if "in" in selection and selection["in"] is not None:
        tests.append(c.isin(list(selection["in"])))
    if "between" in selection:
        lo, hi = selection["between"]
        tests.append(c.between(lit(lo), lit(hi)))
    if "from" in selection:
        tests.append(c >= lit(selection["from"]))
    if "until" in selection:
        tests.append(c < lit(selection["until"]))
    if "contains" in selection:
        tests.append(F.lower(c).contains(str(selection["contains"]).lower()))
    out = F.lit(True)
    for t in tests:
        out = out & F.coalesce(t, F.lit(False))
    return out


# D1 -------------------------------------------------------------------------
def apply_filters(df: DataFrame, selections: Mapping[str, Mapping | None],
                  columns: Mapping[str, Column] | None = None) -> DataFrame:
    """AND of all selections. ``columns`` maps selection names to expressions."""
    columns = columns or {}
    cond = F.lit(True)
    for name, sel in selections.items():
        expr = columns.get(name, F.col(name))
        cond = cond & predicate(expr, sel, df.select(expr).schema[0].dataType)
    return df.filter(cond)


# D2 -------------------------------------------------------------------------
def facet_counts(df: DataFrame, facets: Mapping[str, Column],
                 selections: Mapping[str, Sequence]) -> DataFrame:
    """Counts per option of each facet under every other facet's selection.

    One pass: each row is tagged with one struct per facet that it counts for
    (it passes all the other facets' selections), exploded, and counted. A
    NULL value is an option of its own. ``selected`` tells whether the option
    is in the facet's own selection.
    """
    names = list(facets)
    passes = {n: F.coalesce(facets[n].isin(list(selections[n])), F.lit(False))
              if selections.get(n) else F.lit(True) for n in names}
    tags = []
    for n in names:
        others = F.lit(True)
        for m in names:
            if m != n:
                others = others & passes[m]
        tags.append(F.when(others, F.struct(F.lit(n).alias("facet"),
                                            facets[n].cast("string").alias("option"),
                                            passes[n].alias("selected"))))
    exploded = df.select(F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("t"))
    counts = exploded.groupBy(F.col("t.facet").alias("facet"), F.col("t.option").alias("option")
                              ).agg(F.count(F.lit(1)).alias("n"))
    sel = F.lit(False)
    for n in names:
        if selections.get(n):
            sel = F.when(F.col("facet") == n, F.coalesce(
                F.col("option").isin([str(v) for v in selections[n]]), F.lit(False))).otherwise(sel)
        else:
            sel = F.when(F.col("facet") == n, F.lit(False)).otherwise(sel)
    return counts.select("facet", "option", "n", sel.alias("selected"))


# D3 -------------------------------------------------------------------------
def kpi(df: DataFrame, ts: str | Column, current: tuple, previous: tuple,
        measures: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Measures for a current and a previous half-open period, with change.

    ``measures`` maps a name to ``(kind, column)`` where kind is ``count``,
    ``count_distinct`` or ``sum``. One aggregate pass computes both periods.
    """
    t = _col(ts)
    kind = df.select(t).schema[0].dataType
    in_cur = (t >= literal_like(current[0], kind)) & (t < literal_like(current[1], kind))
    in_prev = (t >= literal_like(previous[0], kind)) & (t < literal_like(previous[1], kind))
    aggs = []
    for name, (kind, col) in measures.items():
        for tag, cond in (("cur", in_cur), ("prev", in_prev)):
            v = F.when(cond, col)
            if kind == "count":
                a = F.count(v)
            elif kind == "count_distinct":
                a = F.count_distinct(v)
            elif kind == "sum":
                a = F.sum(v)
            else:
                raise ValueError(f"unknown measure kind {kind!r}")
            aggs.append(a.cast("double").alias(f"{name}__{tag}"))
    row = df.filter(in_cur | in_prev).agg(*aggs)
    parts = [F.struct(F.lit(n).alias("measure"), F.col(f"{n}__cur").alias("current"),
                      F.col(f"{n}__prev").alias("previous")) for n in measures]
    long = row.select(F.explode(F.array(*parts)).alias("m")).select("m.*")
    change = F.col("current") - F.col("previous")
    return long.select("measure", "current", "previous", change.alias("change"),
                       F.when(F.col("previous") != 0, change / F.col("previous")).alias("pct_change"))


# D4 -------------------------------------------------------------------------
def page(df: DataFrame, order: Sequence[tuple[str, bool]], after: Sequence | None,
         size: int, position: str = "position") -> DataFrame:
    """The ``size`` rows following a cursor in a sort order (keyset paging).

    ``order`` lists ``(column, descending)``; ``after`` holds the cursor's
    values of those columns. The keyset predicate is pushed to the scan and
    only ``size`` rows per task survive the sort.
    """
    cond = None
    if after is not None:
        eq = F.lit(True)
        cond = F.lit(False)
        for (c, desc), v in zip(order, after):
            lit = literal_like(v, df.schema[c].dataType)
            beyond = F.col(c) < lit if desc else F.col(c) > lit
            cond = cond | (eq & beyond)
            eq = eq & (F.col(c) == lit)
    cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    rows = (df.filter(cond) if cond is not None else df).orderBy(*cols).limit(size)
    # at most ``size`` rows: number them in one sorted window
    return rows.withColumn(position, F.row_number().over(Window.orderBy(*cols)).cast("int"))
