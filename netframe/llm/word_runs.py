"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a maximal stretch of words that repeats a block of ``period`` words at
least three times. Periods up to :data:`DIRECT` are found by comparing each word with the
one a period later. Longer ones come from string synchronising sets: at each scale
``t`` = 4, 8, 16, ... a position is selected when the hashes of the ``t``-word
windows that begin at most ``t`` words later have their minimum at the first or last
of them. The choice depends only on the next ``2 * t`` words, so it repeats with the
text, and positions are never far apart unless the words there repeat with a period of
at most ``t / 3``. Such stretches are known from smaller scales and left out. Selected
positions with equal following words, next to each other in the text, propose their
distance as a period.

Why every run with a period p from 2t to 4t is found: a context of 3t words (for p up
to 3t) or 4t words (for p from 2.5t) is at least p long, so within the run it cannot
recur earlier than after p words; and the run holds three periods, so there is room for a
selected position whose context recurs. Each proposal is extended as far as the words
agree and then compared word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm import text_arrays as arrays

DIRECT = 8
LEAST = 3 * DIRECT
RUNS = "array<struct<start:long,length:long,period:long>>"
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class Runs(NamedTuple):
    """Repeating stretches: number of the text, first word within it, length and period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _Laid(NamedTuple):
    """Texts laid end to end, a word of its own after each: words, number, place and size of each text."""

    words: np.ndarray
    text: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _laid(words: np.ndarray, text: np.ndarray, size: np.ndarray) -> _Laid:
    first = np.cumsum(size + 1) - size - 1
    laid = arrays.mix(np.arange(1, int((size + 1).sum()) + 1, dtype=np.uint64))
    laid[np.arange(len(words)) + np.repeat(np.arange(len(size)), size)] = words
    return _Laid(laid, text, first, size)


def _longer(laid: _Laid, windows: np.ndarray, least: int) -> tuple[_Laid, np.ndarray]:
    """Only the texts of at least ``least`` words, with their window hashes."""
    keep = laid.size >= least
    if keep.all():
        return laid, windows
    inside = np.repeat(keep, laid.size + 1)
    size = laid.size[keep]
    return _Laid(laid.words[inside], laid.text[keep], np.cumsum(size + 1) - size - 1, size), windows[inside]


def _after(values: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` places later; past the end, the last one."""
    return values[np.minimum(np.arange(len(values)) + steps, len(values) - 1)]


def _joined(first: np.ndarray, second: np.ndarray, steps: int) -> np.ndarray:
    return arrays.mix(first * np.uint64(3) + _after(second, steps))


def _selected(windows: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions of the synchronising set; windows marked ``periodic`` take no part."""
    rank = np.where(periodic, _NEVER, windows)
    lowest, width = rank, 1
    while width < scale:
        lowest, width = np.minimum(lowest, _after(lowest, width)), 2 * width
    lowest = np.minimum(lowest, _after(lowest, 1))
    return np.flatnonzero((lowest != _NEVER) & ((lowest == rank) | (lowest == _after(rank, scale))))


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of at least three periods."""
    same = np.zeros(len(words) + 1, dtype=np.int8)
    same[1:len(words) - period + 1] = words[period:] == words[:-period]
    edges = np.diff(same)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long = end - start >= 3 * period
    return start[long], end[long]


class _Extender:
    """How far two places of the words agree, forwards and backwards."""

    def __init__(self, words: np.ndarray):
        self.words = words
        base = np.full(len(words) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
        base[0] = 1
        self.power = np.multiply.accumulate(base)
        self.total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.power[:-1], out=self.total[1:])

    def _equal(self, start: np.ndarray, end: np.ndarray, apart: np.ndarray) -> np.ndarray:
        here = (self.total[end] - self.total[start]) * self.power[apart]
        return here == self.total[end + apart] - self.total[start + apart]

    def _furthest(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, forwards: bool) -> np.ndarray:
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            agree = self._equal(at, at + middle, apart) if forwards else self._equal(at - middle, at, apart)
            low, high = np.where(agree, middle, low), np.where(agree, high, middle - 1)
        return low

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` with each period."""
        start = at - self._furthest(at, period, at, False)
        end = at + self._furthest(at, period, len(self.words) - at - period, True) + period
        return start, end

    def exact(self, at: int, start: int, end: int, period: int) -> tuple[int, int]:
        """The same stretch cut to where the words really agree; hashes may agree too often, never too rarely."""
        other = start + np.flatnonzero(self.words[start:end - period] != self.words[start + period:end])
        if not len(other):
            return start, end
        k = int(np.searchsorted(other, at))
        return int(other[k - 1]) + 1 if k else start, int(other[k]) + period if k < len(other) else end


def _proposed(chosen: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions whose context next recurs after two to four times the scale, and that distance."""
    order = np.lexsort((chosen, context[chosen]))
    place = chosen[order]
    apart = np.diff(place)
    near = (np.diff(context[place].view(np.int64)) == 0) & (apart >= 2 * scale) & (apart <= 4 * scale)
    return place[:-1][near], apart[near]


def runs(words: np.ndarray, size: np.ndarray, least: int = LEAST) -> Runs:
    """All runs of at least ``least`` words (24 or more) in texts of ``size`` words each, given their hashes.

    Runs are sorted by text, start and period.
    """
    if least < LEAST:
        raise ValueError(f"runs of less than {LEAST} words are not looked for")
    laid = _laid(words, np.arange(len(size)), size)
    found = np.zeros((0, 4), dtype=np.int64)

    def add(start: np.ndarray, end: np.ndarray, period: np.ndarray | int) -> None:
        nonlocal found
        text = np.searchsorted(laid.first, start, side="right") - 1
        rows = np.stack([laid.text[text], start - laid.first[text], end - start,
                         np.broadcast_to(period, start.shape)], axis=1)
        found = np.concatenate([found, rows])

    laid, windows = _longer(laid, laid.words, 3)
    for period in range(1, DIRECT + 1):
        if len(laid.words) > period:
            add(*_stretches(laid.words, period), period)
    scale = 1
    while True:
        windows = _joined(windows, windows, scale)
        scale *= 2
        if scale < 4:
            continue
        laid, windows = _longer(laid, windows, max(6 * scale, least))
        if not len(laid.size):
            break
        # Windows inside stretches with a period of at most a third of the scale.
        place = np.full(len(size), -1)
        place[laid.text] = laid.first
        known = found[(found[:, 3] * 3 <= scale) & (place[found[:, 0]] >= 0) & (found[:, 2] >= scale)]
        change = np.zeros(len(laid.words) + 1, dtype=np.int64)
        np.add.at(change, place[known[:, 0]] + known[:, 1], 1)
        np.add.at(change, place[known[:, 0]] + known[:, 1] + known[:, 2] - scale + 1, -1)
        chosen = _selected(windows, np.cumsum(change[:-1]) > 0, scale)
        double = _joined(windows, windows, scale)
        pairs = [_proposed(chosen, context, scale) for context in
                 (_joined(double, windows, 2 * scale), _joined(double, double, 2 * scale))]
        at, period = (np.concatenate(x) for x in zip(*pairs))
        if not len(at):
            continue
        extender = _Extender(laid.words)
        start, end = extender.stretch(at, period)
        long = np.flatnonzero(end - start >= np.maximum(3 * period, least))
        _, once = np.unique(np.stack([start, end, period], axis=1)[long], axis=0, return_index=True)
        checked = [(*extender.exact(at[i], start[i], end[i], period[i]), period[i]) for i in long[once]]
        if checked:
            begin, stop, repeat = np.array(checked, dtype=np.int64).T
            whole = stop - begin >= np.maximum(3 * repeat, least)
            add(begin[whole], stop[whole], repeat[whole])
    found = found[found[:, 2] >= least]
    # A stretch also repeats with multiples of its period; the smallest one counts.
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    again = np.zeros(len(found), dtype=bool)
    again[1:] = (found[1:, :3] == found[:-1, :3]).all(axis=1)
    found = found[~again]
    return Runs(*found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))].T)


def word_runs(text: Column) -> Column:
    """Struct ``runs`` and ``collapsed`` for each whole text.

    ``runs`` lists the repeating stretches of at least 24 words by start and period, with
    places counted in words. ``collapsed`` is the text with only the first period of
    each, its words joined by one space. Words are separated by spaces, tabs and line
    breaks. Null and empty texts have no runs and an empty ``collapsed``.
    """
    def run(column: pa.Array) -> pa.Array:
        lists, collapsed = [], []
        for texts in arrays.chunks(column):
            words = arrays.words(texts)
            size = np.bincount(words.text, minlength=len(texts.bounds) - 1)
            found = runs(words.hash, size)
            edge = np.searchsorted(found.text, np.arange(len(size) + 1))
            raw = texts.data.tobytes()
            for i in range(len(size)):
                kept = raw[texts.bounds[i]:texts.bounds[i + 1]].split()
                some = list(zip(*(x[edge[i]:edge[i + 1]].tolist() for x in found[1:])))
                if some:
                    keep = np.ones(len(kept), dtype=bool)
                    for start, length, period in some:
                        keep[start + period:start + length] = False
                    kept = [kept[k] for k in np.flatnonzero(keep)]
                lists.append([dict(zip(("start", "length", "period"), r)) for r in some])
                collapsed.append(b" ".join(kept))
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(lists, kind), pa.array(collapsed, pa.binary()).view(pa.string())],
                                          ["runs", "collapsed"])

    return F.arrow_udf(run, f"runs {RUNS}, collapsed string")(text)
