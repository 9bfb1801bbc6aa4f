"""Packing tokenized documents into training sequences: best-fit decreasing.

Documents are placed from the longest to the shortest, each into the open sequence
with the least room that still fits. That room is found in a segment tree over
remaining capacities. Placing depends on lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made for whole groups of equal
documents at once: the driver sees one count per length, however many documents
there are, and every document then looks up its place by its rank within its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from netframe.llm.text_arrays import small_batches
from netframe.llm.word_tokens import word_tokenizer
from netframe.operators.iterate import Rounds


class OpenRooms:
    """Runs of open sequences by remaining room; a segment tree finds the tightest room that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Sequences ``first`` to ``first + count - 1`` have this much room left."""
        if count and room:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``, in logarithmic time."""
        node = length + self.leaves
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length.

    A row (length, first rank, end rank, first sequence, documents in each, offset)
    places documents of consecutive ranks into consecutive sequences. The result is
    the one of placing them singly, longest first.
    """
    rooms, opened, rows = OpenRooms(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, count = opened, -(-left // each)
                opened += count
            else:
                each = room // length
                first, count = rooms.take(room)
            full = min(count, left // each)
            if full:
                rows.append((length, rank, rank + full * each, first, each, capacity - room))
                rooms.put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:
                rows.append((length, rank, rank + left, first + full, left, capacity - room))
                rooms.put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            rooms.put(room, first + full, count - full)
    return rows


def pieces(text: Column, tokenizer: bytes, capacity: int, end: int, keep_ids: bool = False) -> Column:
    """Array of pieces ``start, length, ids_crc32`` (and ``ids``) of each text's tokens plus the end token."""
    kind = "array<struct<piece:int,start:long,length:long,ids_crc32:long" + (",ids:array<int>>>" if keep_ids else ">>")

    def run(column: pa.Array) -> pa.Array:
        part, start, length, crc, parts, offsets = [], [], [], [], [np.zeros(0, np.int32)], [0]
        for ids in word_tokenizer(tokenizer).ids(column):
            ids = np.append(ids, end).astype("<u4")
            for i, at in enumerate(range(0, len(ids), capacity)):
                cut = ids[at:at + capacity]
                part.append(i)
                start.append(at)
                length.append(len(cut))
                crc.append(zlib.crc32(cut))
                if keep_ids:
                    parts.append(cut.view(np.int32))
            offsets.append(len(part))
        columns = [pa.array(part, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        names = ["piece", "start", "length", "ids_crc32"]
        if keep_ids:
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts))))
            names.append("ids")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names))

    return F.arrow_udf(run, kind)(text)


def pack(docs: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text", capacity: int = 4096,
         end: int = 1, keep_ids: bool = False, share: int = 50_000) -> DataFrame:
    """Place every document's tokens: ``key, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the content of a word-level JSON tokenizer file. Each document
    is its tokens and the ``end`` token; null and empty texts are the end token alone.
    Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    Offsets in a sequence run from 0 without gaps. Repeated rows are packed as often
    as they occur. ``keep_ids`` adds the token ids, which :func:`sequences` joins.
    """
    spark = docs.sparkSession
    cut = docs.select(F.col(key).alias("_key"),
                      F.explode(pieces(F.col(text), tokenizer, capacity, end, keep_ids)).alias("_p"))
    with small_batches(spark):
        cut = Rounds(spark, 1, "packing").cut(cut.select("_key", "_p.*").withColumn("_id", F.monotonically_increasing_id()))
    written, cut = cut, cut.drop("ids")
    counts = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    rows = plan(counts, capacity) or [(0, 0, 0, 0, 1, 0)]
    places = spark.createDataFrame(rows, "_length long, _from long, _to long, _first long, _each long, _offset long")
    # Ranks within a length: counted in shares of bounded size, so that a common length is not one task.
    shares = max(1, sum(counts.values()) // share)
    cut = cut.withColumn("_share", F.pmod(F.xxhash64("_key", "piece"), F.lit(shares)))
    before = (cut.groupBy("length", "_share").count()
              .withColumn("_before", F.sum("count").over(W.partitionBy("length").orderBy("_share")) - F.col("count"))
              .drop("count"))
    ranked = (cut.withColumn("_row", F.row_number().over(W.partitionBy("length", "_share").orderBy("_key", "piece")) - 1)
              .join(before, ["length", "_share"]).withColumn("_rank", F.col("_row") + F.col("_before")))
    # The plan's size depends on the capacity, not on the documents.
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    nth = F.col("_rank") - F.col("_from")
    placed = placed.select(
        F.col("_key").alias(key), "piece", "start", "length", "ids_crc32",
        (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"), "_id")
    if keep_ids:
        # Token ids are as large as the texts. They pass by the places without being ranked or sorted themselves.
        placed = placed.hint("shuffle_hash").join(written.select("_id", "ids"), "_id")
    return placed.drop("_id")


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of each sequence, ``sequence_id, ids``, from documents packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
