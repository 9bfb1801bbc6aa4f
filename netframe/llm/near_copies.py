"""Near-duplicate documents through SetSketch registers.

A document is its set of word shingles. Each of its registers keeps the smallest
of many exponentially distributed hash values, on a scale of powers of a base
just above one. Registers of two sets can be merged by taking the larger value,
and they are equal about as often as the sets overlap. Documents that agree on
all registers of a band are candidates; a joint likelihood estimate from all
registers thins them out, and full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netframe.llm import blocks, key_filter
from netframe.llm import text_arrays as arrays
from netframe.operators.graph import connected_labels
from netframe.operators.iterate import Rounds

BASE, RATE, LARGEST = 1.001, 20.0, 65_535
REGISTERS, BAND = 64, 4
_FACTORS = np.random.default_rng(611).integers(1, 1 << 62, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_shingles(texts: arrays.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle set of each text (A-Z in lower case): hashes and text numbers, sorted by text."""
    value, owner = arrays.shingles(arrays.words(arrays.lowered(texts)), size)
    new = ~arrays.repeated(value, owner, "first")
    value, owner = value[new], owner[new]
    order = np.argsort(owner, kind="stable")
    return value[order], owner[order]


def registers(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers of the sets that begin at ``first`` in ``value``, one row of 16-bit numbers each."""
    found = np.zeros((len(first), REGISTERS), dtype="<u2")
    if len(first) == 0:
        return found
    for i, factor in enumerate(_FACTORS):
        lowest = np.minimum.reduceat(value * factor, first)
        exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
        found[:, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST)
    return found


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of paired sets, given their registers and sizes.

    The likelihood of seeing so many larger, smaller and equal registers has its
    maximum at the smaller root of a quadratic equation when the base is near one.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    half = u * u * (same + less) + v * v * (same + more)
    root = np.sqrt(np.maximum(half * half - 4 * a.shape[1] * same * u * u * v * v, 0))
    return (half - root) / (2 * a.shape[1] * u * v)


def sketch(text: Column, size: int) -> Column:
    """Struct of shingle count, two fingerprints of the whole set, and registers."""
    def run(column: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros((0, REGISTERS), "<u2"),)]
        for texts in arrays.chunks(column):
            value, owner = distinct_shingles(texts, size)
            count = arrays.count_per_text(texts, owner)
            first = (np.cumsum(count) - count)[count > 0]
            marks = [np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint64)]
            rows = np.zeros((len(count), REGISTERS), "<u2")
            if len(first):
                marks[0][count > 0] = np.add.reduceat(value, first)
                marks[1][count > 0] = np.add.reduceat(arrays.mix(value), first)
                rows[count > 0] = registers(value, first)
            parts.append((count, marks[0].view(np.int64), marks[1].view(np.int64), rows))
        count, one, two, rows = (np.concatenate(x) for x in zip(*parts))
        width = pa.binary(2 * REGISTERS)
        packed = pa.FixedSizeBinaryArray.from_buffers(width, len(rows), [None, pa.py_buffer(rows.tobytes())])
        return pa.StructArray.from_arrays([pa.array(count), pa.array(one), pa.array(two), packed.cast(pa.binary())],
                                          ["n", "one", "two", "registers"])

    return F.arrow_udf(run, "n long, one long, two long, registers binary")(text)


def _likely(threshold: float):
    """Join the rows of a cell that may be near copies: edges from each to the first of its set."""
    lowest = threshold - 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        key, size = table["id"].to_numpy(), table["n"].to_numpy()
        rows = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        label = np.arange(len(key))
        for i, j in blocks.neighbours(table):
            open_ = (label[i] != label[j]) & (np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j]))
            i, j = i[open_], j[open_]
            near = estimate(rows[i], rows[j], size[i], size[j]) >= lowest
            label = blocks.joined(label, i[near], j[near])
        return _stars(key, label)

    return compare


def _stars(key: np.ndarray, label: np.ndarray) -> pa.Table:
    below = label != np.arange(len(label))
    return pa.table({"src": key[below], "dst": key[label[below]]})


def _exact(size: int, percent: int):
    """Join the texts of a cell whose full shingle sets overlap enough."""
    def compare(table: pa.Table) -> pa.Table:
        key, cell = table["id"].to_numpy(), table["cell"].to_numpy()
        part, within = table["part"].to_numpy(), table["within"].to_numpy()
        text = table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"]
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        label = np.arange(len(key))
        edges = np.flatnonzero(np.diff(cell)) + 1
        for first, last in zip(np.append(0, edges), np.append(edges, len(cell))):
            if last - first < 2:
                continue
            sets = [distinct_shingles(t, size) + (t.first,) for t in arrays.chunks(text.slice(first, last - first))]
            value = np.concatenate([v for v, _, _ in sets])
            owner = np.concatenate([o + at for _, o, at in sets])
            shared = overlaps(value, owner, last - first)
            count = np.diag(shared)
            linked = 100 * shared >= percent * (count[:, None] + count[None] - shared)
            own = part[first:last]
            linked &= within[first:last, None] | (own[:, None] != own[None])
            i, j = np.nonzero(np.triu(linked, 1))
            label[first:last] = first + blocks.joined(np.arange(last - first), i, j)
        return _stars(key, label)

    return compare


def overlaps(value: np.ndarray, owner: np.ndarray, n: int, room: int = 1 << 22) -> np.ndarray:
    """Sizes of the intersections of all pairs of n sets, given as distinct (value, owner) pairs."""
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    column = np.cumsum(np.append(False, value[1:] != value[:-1])) if len(value) else value.astype(np.int64)
    total = np.zeros((n, n), dtype=np.int64)
    width = max(room // n, 1)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((n, min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        total += (present @ present.T).astype(np.int64)
    return total


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                percent: int = 80, block: int = 1024) -> DataFrame:
    """Groups of near-duplicate documents: ``key, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * |intersection| >= percent * |union|`` of
    their sets of ``shingle_words``-word shingles (words split at ASCII white space,
    A-Z in lower case). A document with fewer words is one shingle of them all;
    one without words, or null, is linked with nothing. ``component_id`` is the
    smallest key that links reach, and ``kept`` marks the one document of each group
    that has it. Rows with a null key are not linked and are kept. Equal sets are
    joined first and compared once, so copies cost no comparisons.
    """
    spark = docs.sparkSession
    tables = Rounds(spark, 1, "near-copies")
    ids = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = tables.cut(ids.select("id", sketch(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    sets = (sketches.filter("n > 0 and id is not null").groupBy("one", "two")
            .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")))
    sets = tables.cut(sets)
    bands = sets.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", 2 * BAND * i + 1, 2 * BAND)) for i in range(REGISTERS // BAND)
    ])).alias("band"))
    # Most bands are held by one document alone; those rows need not be moved again.
    shared = tables.cut(bands.groupBy("band").count().filter("count > 1").select("band"))
    bands = bands.filter(key_filter.among(shared, "band", F.col("band")))
    meetings = blocks.cells(bands, ["band"], "id", block).select("id", "cell", "part", "within")
    likely = blocks.compared(meetings.join(sets.select("id", "n", "registers"), "id"), _likely(percent / 100),
                             "src long, dst long")
    families = tables.cut(connected_labels(likely))
    members = tables.cut(blocks.cells(families, ["component"], "id", block // 2).select("id", "cell", "part", "within"))
    wanted = key_filter.among(families.select(F.xxhash64("id").alias("hash")), "hash", F.xxhash64("id"))
    links = blocks.compared(members.join(ids.filter(wanted), "id"), _exact(shingle_words, percent), "src long, dst long")
    labels = connected_labels(links)
    first = sets.select("one", "two", F.col("id").alias("first"))
    grouped = (sketches.join(first.join(labels, F.col("first") == F.col("id"), "left")
                             .select("one", "two", F.coalesce("component", "first").alias("component")),
                             ["one", "two"], "left"))
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return grouped.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                          F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
