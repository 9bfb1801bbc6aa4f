"""Hard negatives: rows of other labels that score almost as high as a true match.

The vectors are written once as blocks of neighbours on a Hilbert curve. Each block
carries the least and greatest value of every coordinate. Interval arithmetic on those
gives bounds for the score of any vector with any row of the block, so a search reads only
the blocks whose bounds meet its score window, and within a task leaves out those that
cannot improve on what it has found.

Anchors are searched some thousands at a time. Their vectors and windows are small enough
to go to every task, and the blocks never move. Every anchor reads all blocks that its
bounds can't rule out, so the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netframe.operators.iterate import Rounds
from netframe.session import work_dir

BLOCK_ROWS = 512
#: Anchors searched at once: their vectors, positives and windows are on the driver and in every task.
BATCH = 16_384
_TILE = 1024
_BLOCKS = "stripe long, ids array<long>, labels array<long>, vectors binary, low array<double>, high array<double>"


class Search(NamedTuple):
    """Score windows to fill: each belongs to one of the anchors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def hilbert_keys(levels: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of small whole numbers on a Hilbert curve, as bytes that sort like it (Skilling 2004)."""
    axes = levels.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    planes = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _curve(column: pa.Array) -> pa.Array:
    """Keys from two bits a coordinate: its sign, and whether it is larger than usual for a row of this length."""
    if not len(column):
        return pa.array([], pa.binary())
    values = _matrix(column)
    usual = 0.67 * np.sqrt((values * values).mean(axis=1, keepdims=True))
    return pa.array(hilbert_keys(np.digitize(values, [0]) * 2 + (values > np.where(values < 0, -usual, usual)), 2), pa.binary())


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK_ROWS consecutive rows, with the range of each coordinate."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            values = _matrix(rows["vector"])
            yield pa.RecordBatch.from_pylist([{
                "stripe": rows["stripe"][0].as_py(), "ids": rows["id"].to_pylist(), "labels": rows["label"].to_pylist(),
                "vectors": values.astype("<f8").tobytes(), "low": values.min(axis=0).tolist(),
                "high": values.max(axis=0).tolist()}], pa.schema([
                    ("stripe", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                    ("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))


def blocks(rows: DataFrame) -> DataFrame:
    """Write ``id, label, vector`` (of one length) as curve-ordered blocks, in stripes that can be read alone."""
    ordered = (rows.withColumn("curve", F.arrow_udf(_curve, "binary")("vector"))
               .repartitionByRange("curve", "id").sortWithinPartitions("curve", "id"))
    path = work_dir(rows.sparkSession, "vector-blocks")
    (ordered.select(F.spark_partition_id().cast("long").alias("stripe"), "id", "label", "vector")
     .mapInArrow(_packed, _BLOCKS).write.partitionBy("stripe").parquet(path))
    return rows.sparkSession.read.schema(_BLOCKS).parquet(path)


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each vector with any row between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _reach(search: Search):
    """Whether any window meets the bounds of each block."""
    def run(lows: pa.Array, highs: pa.Array) -> pa.Array:
        met = []
        for low, high in zip(lows, highs):
            least, most = _bounds(search.vectors, np.array(low.as_py()), np.array(high.as_py()))
            met.append(bool(((most[search.owner] >= search.low) & (least[search.owner] <= search.high)).any()))
        return pa.array(met, pa.bool_())

    return run


def _best(window: np.ndarray, score: np.ndarray, key: np.ndarray, most: int) -> np.ndarray:
    """Row numbers of the first ``most`` rows of each window: higher scores first, then smaller keys."""
    order = np.lexsort((key, -score, window))
    window = window[order]
    first = np.flatnonzero(np.diff(window, prepend=-1))
    place = np.arange(len(window)) - np.repeat(first, np.diff(np.append(first, len(window))))
    return order[place < most]


def _filled(search: Search, same: bool, most: int):
    """The first ``most`` rows of each window among a task's blocks: ``window, id, score``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        least = search.low.copy()
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.array(row["ids"]), np.array(row["labels"])
                values = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                lowest, highest = _bounds(search.vectors, np.array(row["low"]), np.array(row["high"]))
                wanted = np.flatnonzero((highest[search.owner] >= least) & (lowest[search.owner] <= search.high))
                for at in range(0, len(wanted), _TILE):
                    window = wanted[at:at + _TILE]
                    anchors, place = np.unique(search.owner[window], return_inverse=True)
                    fits = (search.labels[anchors, None] == labels) == same
                    fits &= search.ids[anchors, None] != ids
                    scores = np.where(fits, search.vectors[anchors] @ values.T, -np.inf)[place]
                    i, j = np.nonzero((scores >= least[window, None]) & (scores <= search.high[window, None])
                                      & (scores > -np.inf))
                    if not len(i):
                        continue
                    held = [np.concatenate(x) for x in zip(held, (window[i], scores[i, j], ids[j]))]
                    best = _best(*held, most)
                    held = [x[best] for x in held]
                    last = np.flatnonzero(np.diff(held[0], append=-1))
                    full = np.bincount(held[0], minlength=len(least))[held[0][last]] == most
                    least[held[0][last][full]] = held[1][last][full]
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[2]), pa.array(held[1].astype(np.int64))],
                                         ["window", "id", "score"])

    return run


def _searched(table: DataFrame, search: Search, same: bool, most: int) -> DataFrame:
    """The first ``most`` rows of each window over all blocks, ranked from 1: ``window, id, score, place``."""
    met = F.arrow_udf(_reach(search), "boolean")("low", "high")
    stripes = [r[0] for r in table.select("stripe", "low", "high").filter(met).select("stripe").distinct().collect()]
    found = (table.filter(F.col("stripe").isin(stripes)).select("ids", "labels", "vectors", "low", "high")
             .mapInArrow(_filled(search, same, most), "window long, id long, score long"))
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def _windows(anchors: pa.Table, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> Search:
    vectors = anchors["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    return Search(anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(vectors), owner,
                  low.astype(np.float64), high.astype(np.float64))


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a score window.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Anchors are the rows where ``anchor`` is true. A score is the inner product of the
    components, each taken as ``floor(256 * x)``; higher scores come first, then smaller
    keys. An anchor's positives are its first ``positives`` other rows of the same label.
    Negatives are the first ``negatives`` rows of other labels that score from ``least`` to
    ``most`` percent of the positive.

    Rows with a null key, label or vector, or with a null or non-finite component, take no
    part. Equal rows count once. Only vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    tables = Rounds(spark, 1, "hard-negatives")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & ~odd
    rows = (vectors.filter(usable).select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                                          F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
            .dropDuplicates(["id", "label", "vector"]).withColumn("vector", scaled(F.col("vector"))))
    anchors = tables.cut(rows.filter("anchor").select("id", "label", "vector", F.size("vector").alias("length")))
    result = None
    for length, count in anchors.groupBy("length").count().collect():
        table = blocks(rows.filter(F.size("vector") == length).select("id", "label", "vector"))
        parts = -(-count // BATCH)
        for part in range(parts):
            some = (anchors.filter((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
                    .select("id", "label", "vector").toArrow())
            everywhere = np.full(len(some), np.inf)
            search = _windows(some, np.arange(len(some)), -everywhere, everywhere)
            near = _searched(table, search, True, positives).select("window", "id", "score").toArrow()
            owner, score = near["window"].to_numpy(), near["score"].to_numpy()
            search = _windows(some, owner, -(-least * score // 100), most * score // 100)
            windows = spark.createDataFrame(pa.table({
                "window": np.arange(len(owner)), "anchor_id": search.ids[owner], "positive_id": near["id"],
                "positive_score": score}), "window long, anchor_id long, positive_id long, positive_score long")
            found = tables.cut(_searched(table, search, False, negatives).join(F.broadcast(windows), "window").select(
                "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")))
            result = found if result is None else result.unionAll(found)
    if result is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return result
