"""Word and line tables of whole texts as numpy arrays.

Tasks that need every word of a corpus read the UTF-8 bytes of an Arrow column
directly. A batch is handled in chunks of whole texts, so memory follows the
chunk size (or the longest single text), not the batch.

Words and lines are identified by 64-bit polynomial hashes. Two different words
share a hash with probability around 2**-64, far below any count reported here.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


_model: list = [None, None]
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Give freed memory back to the system; reused workers would hold on to their largest batch."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside hand their workers that many rows at a time, for results as large as the texts.

    The session's own setting is put back afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def worker_model(key: object, build: Callable[[], object]) -> object:
    """The large model that this worker process uses, built on first use.

    Workers serve many jobs. Each keeps one model with its caches, so what an earlier
    job needed doesn't stay in memory beside it."""
    if _model[0] != key:
        _model[:] = [None, None]
        _model[:] = [key, build()]
    return _model[1]


class Texts(NamedTuple):
    """Some consecutive texts of a column: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Runs of non-space bytes: byte range, number of the text, and hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Whole texts of a string column, about ``limit`` bytes at a time; null counts as empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
    return_memory()


def lowered(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case; other characters stay."""
    return texts._replace(data=_LOWER[texts.data])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of both bases; tables for a text longer than a chunk are not kept."""
    if len(_powers[0]) >= size:
        return _powers
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size <= CHUNK_BYTES + 1:
        _powers[:] = tables
    return tables


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the data."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def _runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; runs end where a text ends."""
    size = len(inside)
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:size]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:size]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(texts: Texts, between: np.ndarray = _SPACE) -> Words:
    """Every maximal run of bytes not marked in ``between`` (space, tab, newline, VT, FF and CR)."""
    if len(texts.data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    start, end = _runs(~between[texts.data], texts.bounds)
    text = np.searchsorted(texts.bounds, start, side="right") - 1
    return Words(start, end, text, span_hashes(texts.data, start, end))


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each newline-separated line; empty texts have one."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.concatenate([texts.bounds[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(texts.bounds) - 1),
                           np.searchsorted(texts.bounds, breaks, side="right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    last = np.append(text[1:] != text[:-1], True)
    end[last] = texts.bounds[text[last] + 1]
    return start, end, text


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` words within one text, in order."""
    n = len(found.hash)
    value = found.hash.copy()
    whole = np.ones(n, dtype=bool)
    for step in range(1, size):
        kept = max(n - step, 0)
        value[:kept] = mix(value[:kept] * np.uint64(3) + found.hash[step:])
        whole[:kept] &= found.text[step:] == found.text[:kept]
        whole[kept:] = False
    at = np.flatnonzero(whole)
    return value[at], at


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every window of ``size`` words.

    A text that has words but fewer than ``size`` gives one shingle of them all.
    """
    value, at = windows(found, size)
    owner = found.text[at]
    first = np.flatnonzero(np.diff(found.text, prepend=-1))
    count = np.diff(np.append(first, len(found.text)))
    few = count < size
    short = found.hash[first[few]].copy()
    for step in range(1, size - 1):
        more = count[few] > step
        short[more] = mix(short[more] * np.uint64(5) + found.hash[first[few][more] + step])
    return np.append(value, short), np.append(owner, found.text[first[few]])


def repeated(value: np.ndarray, owner: np.ndarray, keep: str | bool) -> np.ndarray:
    """Which values occur more than once in their text; keep="first" leaves the first unmarked."""
    import pandas as pd  # only here: workers that don't need it save its memory

    key = value ^ mix(owner.astype(np.uint64) + np.uint64(1))
    return pd.Series(key).duplicated(keep=keep).to_numpy()


def count_per_text(texts: Texts, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """How many items (or the sum of their weights) each text has."""
    return np.bincount(owner, weights, minlength=len(texts.bounds) - 1)


def sum_per_text(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    return total[texts.bounds[1:]] - total[texts.bounds[:-1]]
