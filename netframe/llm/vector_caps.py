"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; the vectors close to it lie in a cap around it. Vectors at
a small angle share caps. The directions form a product code: one random unit
vector for each half of the coordinates, in every combination. So the filters that
a vector exceeds are listed from its scores with the two half codes, without
looking at every combination. Vectors that share a filter are compared exactly.

Each vector's threshold lies a fixed margin below its best filter. With one
threshold for all, vectors that happen to be far from every direction would pass
none; measured on vectors at cosine 0.93, that needed three times as many filters
for the same recall.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netframe.llm import blocks
from netframe.operators.graph import connected_labels
from netframe.operators.iterate import Rounds

CODES = 64
TURNS = 2
MARGIN = 0.5


@lru_cache(maxsize=8)
def half_codes(length: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit codes for the two halves of a randomly rotated vector of this length."""
    random = np.random.default_rng([length, turn])
    rotation = np.linalg.qr(random.normal(size=(length, length)))[0]
    half = (length + 1) // 2
    codes = []
    for axes in (rotation[:, :half], rotation[:, half:]):
        code = random.normal(size=(axes.shape[1], CODES))
        code *= (axes.shape[1] / length) ** 0.5 / np.maximum(np.linalg.norm(code, axis=0), 1e-12)
        codes.append(axes @ code)
    return codes[0], codes[1]


def exceeded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every filter that each unit vector exceeds."""
    rows, filters = [], []
    slack = MARGIN / vectors.shape[1] ** 0.5
    for turn in range(TURNS):
        left, right = (vectors @ code for code in half_codes(vectors.shape[1], turn))
        best = right.max(axis=1, keepdims=True)
        least = left.max(axis=1, keepdims=True) + best - slack
        row, code = np.nonzero(left + best >= least)
        k, other = np.nonzero(left[row, code][:, None] + right[row] >= least[row])
        rows.append(row[k])
        filters.append((turn * CODES + code[k]) * CODES + other)
    row, number = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((number, row))
    return row[order], number[order]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _filters(column: pa.Array) -> pa.Array:
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    found: list = [None] * len(column)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for some in np.array_split(at, -(-len(at) // 1024)):
            row, number = exceeded(matrix(column.take(pa.array(some))))
            for i, part in zip(some, np.split(number, np.flatnonzero(np.diff(row)) + 1)):
                found[i] = part.astype(np.int32)
    return pa.array(found, pa.list_(pa.int32()))


def _linked(threshold: float):
    """Links of each cell: how many each vector has there that no earlier filter shows, and its set."""
    def compare(table: pa.Table) -> pa.Table:
        key, copies, cell = (table[c].to_numpy() for c in ("id", "copies", "cell"))
        part, within, here = (table[c].to_numpy() for c in ("part", "within", "filter"))
        filters = table["filters"].combine_chunks()
        filters = filters.chunk(0) if isinstance(filters, pa.ChunkedArray) else filters
        begin = np.append(0, np.cumsum(filters.value_lengths().to_numpy(zero_copy_only=False)))
        numbers = filters.flatten().to_numpy()
        found, label = np.zeros(len(key), dtype=np.int64), np.arange(len(key))
        edges = np.flatnonzero(np.diff(cell)) + 1
        for first, last in zip(np.append(0, edges), np.append(edges, len(cell))):
            n = last - first
            if n < 2:
                continue
            vectors = matrix(table["vector"].slice(first, n))
            linked = vectors @ vectors.T >= threshold
            own = part[first:last]
            linked &= within[first:last, None] | (own[:, None] != own[None])
            np.fill_diagonal(linked, False)
            i, j = np.nonzero(linked)
            if not len(i):
                continue
            label[first:last] = first + blocks.joined(np.arange(n), i, j)
            number = numbers[begin[first]:begin[last]]
            owner = np.repeat(np.arange(n), np.diff(begin[first:last + 1]))
            earlier = number < here[first]
            known, column = np.unique(number[earlier], return_inverse=True)
            passed = np.zeros((n, len(known)), dtype=np.float32)
            passed[owner[earlier], column] = 1
            found[first:last] = (linked & (passed @ passed.T == 0)) @ copies[first:last]
        some = (found > 0) | (label != np.arange(len(key)))
        return pa.table({"id": key[some], "links": found[some], "root": key[label[some]]})

    return compare


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 threshold: float = 0.93, block: int = 1024) -> DataFrame:
    """Links between vectors of one group: ``key, n_links, component_id, kept``.

    Two vectors are linked when they have the same non-null group and length and
    their cosine is at least ``threshold``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest key that links reach, and
    ``kept`` marks the vector that has it. Vectors that are null, empty or zero, or
    hold a null or non-finite component, are linked with nothing. Equal vectors are
    compared once and counted with their number.

    The filters find a pair at the threshold with a probability above 0.9999, and
    closer pairs more surely; nothing below the threshold is linked.
    """
    spark = vectors.sparkSession
    tables = Rounds(spark, 1, "near-vectors")
    rows = vectors.select(F.col(key).alias("id"), F.col(group).alias("group"), F.col(vector).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("id").isNotNull() & F.col("group").isNotNull() & (F.size("vector") > 0) & ~odd
              & F.exists("vector", lambda x: x != 0))
    distinct = (rows.filter(usable).groupBy("group", "vector")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    distinct = tables.cut(distinct.withColumn("filters", F.arrow_udf(_filters, "array<int>")("vector")))
    passed = distinct.select("id", "group", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
    meetings = blocks.cells(passed, ["group", "size", "filter"], "id", block).drop("group", "size")
    found = tables.cut(blocks.compared(meetings.join(distinct.drop("group"), "id"), _linked(threshold),
                                       "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = connected_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = (distinct.select("group", "vector", "copies", "id").join(links, "id", "left").join(labels, "id", "left")
             .select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    linked = rows.filter(usable).join(known, ["group", "vector"]).select("id", "n_links", "component")
    alone = rows.filter(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), F.col("id"))
    return linked.unionAll(alone).select(
        F.col("id").alias(key), "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
