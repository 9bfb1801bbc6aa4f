"""Byte-level byte-pair encoding and decoding in numpy.

Text is split into pieces; the pieces that a worker has not seen before are
encoded together. Pieces of similar length are the rows of a padded matrix. In
each round every row merges its leftmost pair of lowest rank, found through a
hash table of pairs, and rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm import text_arrays as arrays

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the vocabularies, with white space written out.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
                        .replace(r"[^\s", "[^" + _SPACE).replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
#: Longer units, cheap to find, whose ends are always ends of matches of PATTERN too.
UNITS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NONE = np.int32(2 ** 31 - 1)
_PAD = 0xFFFFFF
LONG = 1024


class PairTable:
    """Ranks of mergeable token pairs in a hash table with open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(int(8 * len(rank)).bit_length(), 4)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, dtype=np.int32)
        self.probes = 0
        keys = left.astype(np.int64) << 24 | right
        while len(keys):
            slot = self._slot(keys, self.probes)
            free = np.flatnonzero(self.keys[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], rank[placed]
            keys, rank = np.delete(keys, placed), np.delete(rank, placed)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the largest 32-bit number when it does not merge."""
        keys = (left.astype(np.int64) << 24 | right).ravel()
        found, open_ = np.full(len(keys), _NONE, dtype=np.int32), np.arange(len(keys))
        for probe in range(self.probes):
            slot = self._slot(keys[open_], probe)
            held = self.keys[slot]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[slot[hit]]
            open_ = open_[~hit & (held >= 0)]
            if not len(open_):
                break
        return found.reshape(left.shape)


class BytePairs:
    """A vocabulary: token bytes by id, ids of single bytes, and merges with their results.

    ``closing`` holds the ids of a piece's last byte where the vocabulary marks word ends.
    """

    def __init__(self, tokens: dict[bytes, int], single: list[int], closing: list[int],
                 pairs: list[tuple[int, int, int]], made: np.ndarray):
        self.tokens, self.made = tokens, made
        self.single, self.closing = np.array(single, dtype=np.int64), np.array(closing, dtype=np.int64)
        left, right, rank = (np.array(x) for x in zip(*pairs))
        self.pairs = PairTable(left, right, rank.astype(np.int32))
        by_id = [b""] * (max(tokens.values(), default=0) + 1)
        for token, number in tokens.items():
            by_id[number] = token
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.begin = np.concatenate([[0], np.cumsum([len(t) for t in by_id])])

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty pieces by merging alone: all ids in order, and how many each piece has."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(size, kind="stable")
        ordered, at = size[order], 0
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while at < len(order):
            least = int(ordered[at])
            if least > LONG:
                ids.append(self._merge_long(pieces[order[at]]))
                counts.append(np.array([len(ids[-1])]))
                at += 1
                continue
            end = min(int(np.searchsorted(ordered, min(least + least // 8, LONG), side="right")),
                      at + max((1 << 18) // (least + 2), 1))
            found, count = self._merge_rows([pieces[i] for i in order[at:end]], ordered[at:end])
            ids.append(found)
            counts.append(count)
            at = end
        flat, count = np.concatenate(ids), np.concatenate(counts)
        begin, back = np.cumsum(count) - count, np.empty_like(order)
        back[order] = np.arange(len(order))
        return gathered(flat, begin[back], count[back]), count[back]

    def _merge_rows(self, pieces: list[bytes], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(pieces))
        tokens = np.full((len(pieces), int(size.max()) + 1), _PAD, dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        tokens[np.arange(tokens.shape[1]) < size[:, None]] = self.single[data]
        tokens[rows, size - 1] = self.closing[data[np.cumsum(size) - 1]]
        ranks = self.pairs.rank(tokens[:, :-1], tokens[:, 1:])
        merged = np.full(tokens.shape, _PAD, dtype=np.int64)
        while len(rows):
            at, line = ranks.argmin(axis=1), np.arange(len(rows))
            lowest = ranks[line, at]
            done = lowest == _NONE
            if done.any():
                merged[rows[done], :tokens.shape[1]] = tokens[done]
                rows, tokens, ranks, at, lowest = (x[~done] for x in (rows, tokens, ranks, at, lowest))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            tokens[line, at] = self.made[lowest]
            flat = line * tokens.shape[1] + at + 1
            tokens = np.delete(tokens.ravel(), flat).reshape(len(rows), -1)
            ranks = np.append(np.delete(ranks.ravel(), line * ranks.shape[1] + at).reshape(len(rows), -1),
                              np.full((len(rows), 1), _NONE, np.int32), axis=1)[:, :tokens.shape[1]]
            after = np.minimum(at + 1, tokens.shape[1] - 1)
            ranks[line, at] = np.where(after > at, self.pairs.rank(tokens[line, at], tokens[line, after]), _NONE)
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before] = self.pairs.rank(tokens[inner, before], tokens[inner, before + 1])
        real = merged != _PAD
        return merged[real], real.sum(axis=1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, through a heap of pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ids[-1] = self.closing[piece[-1]]
        ranks = self.pairs.rank(ids[:-1], ids[1:]).tolist()
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != _NONE]
        heapq.heapify(heap)
        ranks.append(int(_NONE))
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = int(self.made[rank]), -1, int(_NONE)
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    ranks[left] = int(self.pairs.rank(np.array([ids[left]]), np.array([ids[right]]))[0]) if right < n \
                        else int(_NONE)
                    if ranks[left] != _NONE:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens, one after the other."""
        return gathered(self.bytes, self.begin[ids], self.begin[ids + 1] - self.begin[ids])


def gathered(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[begin:begin + size]``."""
    ends = np.cumsum(size)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - ends + size, size)]


@lru_cache(maxsize=4)
def from_ranks(ranks: bytes) -> BytePairs:
    """Vocabulary of a rank file: lines of base64 token bytes and rank; any split of a token merges to it."""
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    pairs = [(tokens[t[:i]], tokens[t[i:]], n) for t, n in tokens.items() for i in range(1, len(t))
             if t[:i] in tokens and t[i:] in tokens]
    single = [tokens[bytes([b])] for b in range(256)]
    return BytePairs(tokens, single, single, pairs, np.arange(max(tokens.values()) + 1))


def byte_characters() -> dict[str, int]:
    """Characters that stand for bytes in JSON vocabularies: printable ones for themselves, the others from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def from_json(text: bytes) -> BytePairs:
    """The same as :func:`json_vocabulary`, kept for later calls."""
    return json_vocabulary(text)


def json_vocabulary(text: bytes) -> BytePairs:
    """Vocabulary and listed merges of a byte-level tokenizer file, with its mark for word ends if it has one."""
    model, byte = json.loads(text)["model"], byte_characters()
    ids, mark = model["vocab"], model.get("end_of_word_suffix") or ""
    tokens = {} if mark else {bytes(byte[c] for c in t): n for t, n in ids.items() if all(c in byte for c in t)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = [(ids[a], ids[b], rank) for rank, (a, b) in enumerate(merges)]
    letters = sorted(byte, key=byte.get)
    return BytePairs(tokens, [ids[c] for c in letters], [ids[c + mark] for c in letters], pairs,
                     np.array([ids[a + b] for a, b in merges]))


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class UnitCache:
    """Values of the text units that a worker met first, as slices of one array.

    ``encode`` gives the values of new units: all in order, and how many each has.
    Frequent units are met early, so once ``most`` are held, later ones are encoded
    when they occur and forgotten afterwards.
    """

    def __init__(self, encode, most: int = 300_000):
        self.encode, self.most = encode, most
        self.number = _Numbers()
        self.values, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def look_up(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all units in order, and how many each unit has."""
        known = len(self.number)
        number = np.fromiter(map(self.number.__getitem__, units), np.int64, len(units))
        values, size = self.values, self.size
        if len(self.number) > known:
            new = list(islice(reversed(self.number), len(self.number) - known))[::-1]
            flat, count = self.encode(new)
            values = np.concatenate([values, flat.astype(np.int32)])
            size = np.concatenate([size, count])
            if len(self.number) > self.most:
                for unit in new:
                    del self.number[unit]
            else:
                self.values, self.size = values, size
        begin = np.cumsum(size) - size
        return gathered(values, begin[number], size[number]), size[number]

    def per_text(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Concatenated values of the units of each text."""
        flat, size = self.look_up(list(chain.from_iterable(texts)))
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, texts)])].tolist()
        for first, last in zip(ends, ends[1:]):
            yield flat[first:last]


def of_pieces(rows: list[list[str]], vocabulary: BytePairs) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of units given as pieces: all in order, and how many each unit has."""
    number = _Numbers()
    piece = np.fromiter(map(number.__getitem__, chain.from_iterable(rows)), np.int64)
    distinct = [p.encode("utf-8", "replace") for p in number]
    whole = np.fromiter((vocabulary.tokens.get(p, -1) for p in distinct), np.int64, len(distinct))
    rest = np.flatnonzero(whole < 0)
    flat, count = vocabulary.merge([distinct[i] for i in rest])
    size, begin = np.ones(len(distinct), np.int64), np.arange(len(distinct)) + len(flat)
    size[rest], begin[rest] = count, np.cumsum(count) - count
    found = gathered(np.concatenate([flat, whole]), begin[piece], size[piece])
    total = np.concatenate([[0], np.cumsum(size[piece])])[np.cumsum([0, *map(len, rows)])]
    return found, np.diff(total)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tuple[BytePairs, UnitCache]:
    vocabulary = from_ranks(ranks)
    return vocabulary, UnitCache(lambda units: of_pieces([PATTERN.findall(u) for u in units], vocabulary))


def texts_in_parts(column: pa.Array, limit: int = 1 << 19) -> Iterator[list[str]]:
    """The texts of a column, some whole ones at a time; null counts as empty."""
    for part in arrays.chunks(column, limit):
        yield [t or "" for t in column.slice(part.first, len(part.bounds) - 1).to_pylist()]
    pa.default_memory_pool().release_unused()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each whole text, as ``array<int>``; null and empty texts have none.

    ``ranks`` is the content of a rank file. Special tokens are ordinary text.
    """
    def run(column: pa.Array) -> pa.Array:
        cache = _encoder(ranks)[1]
        rows = [ids for texts in texts_in_parts(column) for ids in cache.per_text([UNITS.findall(t) for t in texts])]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Bytes of each list of token ids; null for a null list."""
    def run(column: pa.Array) -> pa.Array:
        vocabulary = _encoder(ranks)[0]
        return pa.array([None if row is None else vocabulary.decode(np.asarray(row, np.int64)).tobytes()
                         for row in (x.values.to_numpy() if x.is_valid else None for x in column)], pa.binary())

    return F.arrow_udf(run, "binary")(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Struct ``n_tokens, ids_sha256, decoded_sha256`` of each text after encoding and decoding it.

    The ids are hashed as little-endian unsigned 32-bit integers. Both steps run in
    one pass, so neither the ids nor the decoded text leave the task.
    """
    def run(column: pa.Array) -> pa.Array:
        vocabulary, cache = _encoder(ranks)
        rows = [(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(),
                 hashlib.sha256(vocabulary.decode(ids)).hexdigest())
                for texts in texts_in_parts(column) for ids in cache.per_text([UNITS.findall(t) for t in texts])]
        counts, ids, decoded = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
