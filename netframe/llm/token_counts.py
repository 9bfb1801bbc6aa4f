"""Token counts of whole texts, without encoding what is a single token anyway.

For most words of a text the vocabulary holds the whole word. Whether such a string
really encodes alone as one token depends on the merges, so it is proved once per
vocabulary: every string that is one match of the split pattern is merged, and those
that end as one token enter the table. Words in the table count as one; only the
rest is merged.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm.byte_pairs import PATTERN, UNITS, BytePairs, UnitCache, from_json, texts_in_parts


def whole_tokens(vocabulary: BytePairs) -> frozenset[str]:
    """Vocabulary strings that are one match of the split pattern and encode alone as one token."""
    strings = []
    for token in vocabulary.tokens:
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue
        if text and PATTERN.fullmatch(text) and PATTERN.match(text).end() == len(text):
            strings.append(text)
    count = vocabulary.merge([s.encode() for s in strings])[1]
    return frozenset(s for s, n in zip(strings, count) if n == 1)


@lru_cache(maxsize=2)
def _counter(tokenizer: bytes) -> tuple[UnitCache, re.Pattern | None]:
    vocabulary = from_json(tokenizer)
    single = whole_tokens(vocabulary)
    special = [t["content"] for t in json.loads(tokenizer).get("added_tokens", [])]

    def count(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[u] if u in single else PATTERN.findall(u) for u in units]
        rest = list(dict.fromkeys(p for row in pieces for p in row if p not in single))
        tokens = dict(zip(rest, vocabulary.merge([p.encode("utf-8", "replace") for p in rest])[1].tolist()))
        return np.array([sum(tokens.get(p, 1) for p in row) for row in pieces]), np.ones(len(units), np.int64)

    found = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
    return UnitCache(count), found


def count_tokens(text: Column, tokenizer: bytes) -> Column:
    """Struct ``n_bytes long, n_tokens long`` of each whole text; null counts as empty.

    ``tokenizer`` is the content of a byte-level JSON tokenizer file. As the library
    does by default, a special token's string inside a text is that one token; no
    tokens are added at the ends.
    """
    def run(column: pa.Array) -> pa.Array:
        cache, special = _counter(tokenizer)
        sizes, counts = [], []
        for texts in texts_in_parts(column):
            sizes += [len(t.encode("utf-8", "replace")) for t in texts]
            units, extra = [], []
            for t in texts:
                parts = special.split(t) if special else [t]
                units.append(UNITS.findall(t) if len(parts) == 1 else [u for p in parts for u in UNITS.findall(p)])
                extra.append(len(parts) - 1)
            total = np.concatenate([[0], np.cumsum(cache.look_up(list(chain.from_iterable(units)))[0], dtype=np.int64)])
            ends = np.cumsum([0, *map(len, units)])
            counts += (total[ends[1:]] - total[ends[:-1]] + np.array(extra)).tolist()
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                                          ["n_bytes", "n_tokens"])

    return F.arrow_udf(run, "n_bytes long, n_tokens long")(text)
