"""Language identification by cross-parsing.

For every language, a suffix automaton accepts exactly the substrings of some
labelled text. A new text is parsed from left to right into the longest phrases
that occur in that labelled text. The language that needs the fewest phrases,
each weighted by the bits that name a place in its labelled text, describes the
new text best.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm import text_arrays as arrays

UNKNOWN = "und"
_PAD, _GAP, _OTHER = 0, 1, 2
_LETTER = regex.compile(r"\p{L}")


class Parsers(NamedTuple):
    """Automata of all languages in one table of ``symbols`` columns.

    An entry holds the offset of the next state's row, doubled, plus one if a new
    phrase begins there.
    """

    languages: list[str]
    symbols: int
    symbol_of: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _lower_letters(text: str) -> bytes:
    """Lower-case text in which each run of ASCII non-letters is one space."""
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode("utf-8", "replace"))


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return following


def fit(examples: list[tuple[str, str]]) -> Parsers:
    """Build one automaton per language from all its labelled texts.

    The table takes some 400 bytes for each byte of text, so the number of examples bounds it.
    """
    parts: dict[str, list[bytes]] = {}
    for text, language in examples:
        parts.setdefault(language, []).append(_lower_letters(text))
    languages = sorted(parts)
    corpus = [b" ".join(parts[x]) for x in languages]
    used = sorted(set(b"".join(corpus)) - {32})
    symbol_of = np.full(256, _OTHER, dtype=np.int32)
    symbol_of[:128] = _GAP
    symbol_of[97:123] = _OTHER
    symbol_of[used] = np.arange(3, 3 + len(used))
    width = 3 + len(used)
    tables, roots, states = [], [], 0
    for text in corpus:
        machine = suffix_automaton(symbol_of[np.frombuffer(text, np.uint8)].astype(np.uint8).tobytes())
        base = states * width
        start = np.full(width, base * 2 + 1, dtype=np.int64)
        for symbol, to in machine[0].items():
            start[symbol] = (base + to * width) * 2 + 1
        table = np.tile(start, (len(machine), 1))
        for state, following in enumerate(machine):
            for symbol, to in following.items():
                table[state, symbol] = (base + to * width) * 2
        table[:, _PAD] = (base + np.arange(len(machine)) * width) * 2
        tables.append(table)
        roots.append(base)
        states += len(machine)
    table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int64)
    if len(table) >= 1 << 30:
        raise ValueError("too many languages or too much labelled text for one table")
    return Parsers(languages, width, symbol_of, table.astype(np.int32), np.array(roots, dtype=np.int32),
                   np.array([math.log2(max(len(text), 2)) for text in corpus]))


def phrases(parsers: Parsers, texts: arrays.Texts, segment: int = 512) -> np.ndarray:
    """Number of phrases of each text in each language.

    Texts are cut into segments that are parsed side by side, each as if a phrase began
    with it. Then every segment is parsed again from where the one before it really ended,
    until it comes to a state of its first parse; from there on both are the same. So the
    counts are those of parsing each text as a whole.
    """
    symbols = parsers.symbol_of[texts.data]
    gap = symbols == _GAP
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    keep[texts.bounds[:-1][texts.bounds[:-1] < len(symbols)]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
    symbols = symbols[keep]
    pieces = -(-np.diff(bounds) // segment)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = bounds[owner] + nth * segment
    size = np.minimum(bounds[owner + 1] - start, segment)
    order = np.argsort(-size, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    before = np.where(nth > 0, place[np.arange(len(order)) - 1], -1)[order]
    owner, start, size = owner[order], start[order], size[order]
    languages, n = len(parsers.languages), len(owner)
    state = np.repeat(parsers.roots[:, None], n, axis=1)
    count = np.zeros((languages, n), dtype=np.int32)
    steps = int(size[0]) if n else 0
    trace = np.zeros((steps, languages, n), dtype=np.int32)
    active = np.searchsorted(-size, -np.arange(1, segment + 1), side="right")
    for step in range(steps):
        k = active[step]
        entry = parsers.table[state[:, :k] + symbols[start[:k] + step]]
        trace[step, :, :k] = entry
        count[:, :k] += entry & 1
        state[:, :k] = entry >> 1
    begun = np.repeat(parsers.roots[:, None], n, axis=1)
    while n:
        real = np.where(before >= 0, state[:, before], parsers.roots[:, None])
        language, row = np.nonzero(real != begun)
        if not len(row):
            break
        begun = real
        at, step = real[language, row], 0
        while len(row):
            entry = parsers.table[at + symbols[start[row] + step]]
            old = trace[step, language, row]
            trace[step, language, row] = entry
            np.add.at(count, (language, row), (entry & 1) - (old & 1))
            at, step = entry >> 1, step + 1
            ended = (size[row] == step) & (at != old >> 1)
            state[language[ended], row[ended]] = at[ended]
            open_ = (at != old >> 1) & ~ended
            language, row, at = language[open_], row[open_], at[open_]
    return 1 + np.stack([np.bincount(owner, row, minlength=len(pieces)) for row in count], axis=1)


def has_letter(text: Column) -> Column:
    """Whether each text has a letter of any script; false for null."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()], pa.bool_())

    return F.arrow_udf(run, "boolean")(text)


def identify(text: Column, parsers: Parsers) -> Column:
    """Struct ``lang_pred string, score double`` for each whole text.

    The score is the share of bits saved against the second-best language, 0 for a
    tie (the alphabetically first language wins) and 1 when only one is known. Null
    texts and texts without a letter are ``und`` with score 0.
    """
    def predict(column: pa.Array) -> pa.Array:
        arrays.worker_model(("languages", *parsers.languages), lambda: None)
        names, scores = [], []
        for chunk in arrays.chunks(column, (1 << 21) // max(len(parsers.languages), 4)):
            lower = pa.array([t.lower() if t else "" for t in
                              column.slice(chunk.first, len(chunk.bounds) - 1).to_pylist()], pa.string())
            for texts in arrays.chunks(lower, 1 << 30):
                small = (texts.data >= 97) & (texts.data <= 122)
                lettered = arrays.sum_per_text(texts, small) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = bool(_LETTER.search(lower[texts.first + int(i)].as_py()))
                if not parsers.languages:
                    names += [UNKNOWN] * len(lettered)
                    scores.append(np.zeros(len(lettered)))
                    continue
                bits = phrases(parsers, texts) * parsers.bits
                best = bits.argmin(axis=1)
                ranked = np.sort(bits, axis=1)
                second = ranked[:, 1] if len(parsers.languages) > 1 else np.full(len(best), np.inf)
                score = np.where(lettered, 1 - ranked[:, 0] / np.maximum(second, 1e-9), 0.0)
                names += [parsers.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)
