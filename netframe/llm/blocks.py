"""Comparing the members of many groups without one task per group.

A group of any size is cut into blocks of bounded size, and every pair of blocks
becomes a cell that one task compares in memory. Small groups are one cell. The
pairs themselves never leave the task, only what it learned from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells(members: DataFrame, group: list[str], key: str | Column, block: int) -> DataFrame:
    """Rows of groups with two members or more, once for each cell that needs them.

    Adds ``cell`` (equal for rows to compare), ``part`` (the row's block) and
    ``within`` (true in the cells that compare a block with itself; in the others
    only rows of different blocks are compared).
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / block)
    dealt = (members.join(sizes, group)
             .withColumn("part", F.pmod(F.xxhash64(key), blocks))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    return (dealt.withColumn("cell", F.xxhash64(*group, F.least("part", "_other"), F.greatest("part", "_other")))
            .withColumn("within", F.col("part") == F.col("_other")).drop("_size", "_other"))


def whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that none is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        changes = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        if held and held[-1].column("cell")[-1].as_py() != cell[0]:
            changes = np.append(0, changes)
        if len(changes):
            last = int(changes[-1])
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def neighbours(table: pa.Table, most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, some at a time: rows one apart, two apart, and so on."""
    cell, part = table["cell"].to_numpy(), table["part"].to_numpy()
    within = table["within"].to_numpy()
    left, apart = np.arange(len(cell)), 0
    while len(left):
        apart += 1
        left = left[left + apart < len(cell)]
        left = left[cell[left] == cell[left + apart]]
        for at in range(0, len(left), most):
            i = left[at:at + most]
            i = i[within[i] | (part[i] != part[i + apart])]
            if len(i):
                yield i, i + apart


def joined(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of linked rows; a set's label is its smallest row number."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        up = np.arange(len(label))
        np.minimum.at(up, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up[up] != up).any():
            up = up[up]
        label = up[label]


def compared(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Bring each cell's rows together and run ``compare(table) -> table`` on whole cells."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            yield from compare(table).to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)
