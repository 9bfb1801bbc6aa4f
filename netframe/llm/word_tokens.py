"""Token ids of lower-case, word-end-marking byte-pair vocabularies.

These tokenizers compose accents, lower-case the text and drop white space, so each
run of other characters can be encoded by itself and remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from netframe.llm.byte_pairs import _SPACE, UnitCache, json_vocabulary, of_pieces, texts_in_parts
from netframe.llm.text_arrays import worker_model

PATTERN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_CONTROL = re.compile("[\x1c-\x1f]")
_RUNS = re.compile(f"[^{_SPACE}]+")


class WordTokenizer:
    """Encodes texts as the library does by default: a special token's string is that token."""

    def __init__(self, tokenizer: bytes):
        vocabulary = json_vocabulary(tokenizer)
        specials = {t["content"]: t["id"] for t in json.loads(tokenizer).get("added_tokens", [])}
        # No unit holds a space, so a leading one marks special tokens.
        self.marked = {f" {text}": number for text, number in specials.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

        def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found, size = of_pieces([[] if u in self.marked else PATTERN.findall(u) for u in units], vocabulary)
            at = [i for i, u in enumerate(units) if u in self.marked]
            if at:
                found = np.insert(found, np.cumsum(size)[at], [self.marked[units[i]] for i in at])
                size[at] = 1
            return found, size

        self.cache = UnitCache(encode)

    def _units(self, text: str) -> list[str]:
        if not text.isascii():
            # Each character is lowered by itself, so a capital sigma has one form everywhere.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return _RUNS.findall(text) if _CONTROL.search(text) else text.split()

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text; null and empty texts have none."""
        for texts in texts_in_parts(column):
            rows = []
            for text in texts:
                if self.special and "<" in text and self.special.search(text):
                    parts = self.special.split(text)
                    rows.append([u for i, part in enumerate(parts)
                                 for u in ([f" {part}"] if i % 2 else self._units(part))])
                else:
                    rows.append(self._units(text))
            yield from self.cache.per_text(rows)


def word_tokenizer(tokenizer: bytes) -> WordTokenizer:
    """The tokenizer of this file, kept by the worker process until it needs another model."""
    return worker_model(("words", tokenizer), lambda: WordTokenizer(tokenizer))
