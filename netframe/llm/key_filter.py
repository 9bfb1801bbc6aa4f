"""A small filter for the rows of a large table whose keys are in another table.

Joining texts to a list of keys would shuffle every text when the list is too long to
broadcast. A bit map of the keys' hashes goes to all tasks instead and keeps nearly only
the rows that the join needs; the join itself stays exact. The map has sixteen bits for each
key, up to 16 MB, beyond which it lets more rows pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEWEST, MOST = 16, 27


class KeyMap:
    """A set of 64-bit numbers as bits: it may hold more than the set, never less."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = (len(table) << 5) - 1

    def any(self) -> bool:
        return bool(self.table.any())

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        slot = numbers.astype(np.int64) & self.mask
        return (self.table[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 > 0


def key_map(numbers: DataFrame, column: str) -> KeyMap:
    """The distinct values of a long column as a bit map."""
    count = numbers.count()
    bits = min(max((16 * count).bit_length(), FEWEST), MOST)
    slot = F.pmod(F.col(column), F.lit(1 << bits))
    words = (numbers.select(F.shiftright(slot, 5).cast("int").alias("word"), F.expr(f"1L << int(pmod({column}, 32))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 5), dtype="<u4")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return KeyMap(table)


def among(numbers: DataFrame, column: str, tested: Column) -> Column:
    """Whether ``tested``, a long, may be one of the values of ``column``; never false for one that is."""
    found = key_map(numbers, column)
    return F.arrow_udf(lambda values: pa.array(found.holds(values.fill_null(0).to_numpy(zero_copy_only=False))), "boolean")(tested)
