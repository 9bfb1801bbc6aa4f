"""Document quality from line labels: a linear-chain conditional random field.

Each line of a text is content or boilerplate. A line's features give a score
for either label, neighbouring labels influence each other, and Viterbi decoding
finds the best labelling of the whole text. A text is kept when enough of its
words lie in content lines and it passes the basic length and repetition rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm import text_arrays as arrays

BOILERPLATE, CONTENT = 0, 1
FEATURES = ("bias", "empty", "1-3 words", "4-8 words", "symbols > 3%", "symbols > 10%", "capitals > 40%",
            "digits > 30%", "exclaiming words > 20%", "words repeat the one before > 50%", "seen before in the text",
            "ends like a sentence", "mean word under 2.5 characters", "mean word over 15 characters")
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_lines long, n_content_lines long, content_share double")


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _marks("#*$%&|<>")
_ODD = _marks("#*$%&|<>{}[]=_~^\\/@+")
_CAPITAL, _SMALL, _DIGIT = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks("abcdefghijklmnopqrstuvwxyz"), _marks("0123456789")
_CLOSING, _BANG = _marks(".!?:;\"')"), _marks("!")


class LineModel(NamedTuple):
    """Weights of the field: features x labels, previous label x label, first label."""

    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray


class Lines(NamedTuple):
    """Lines of some texts: number of the text, words, features, and whether it repeats an earlier line."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray
    repeats: np.ndarray


def line_table(texts: arrays.Texts, found: arrays.Words) -> Lines:
    """Count what the features need per line, from running sums over the bytes."""
    start, end, text = arrays.lines(texts)
    data = texts.data

    def per_line(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[end] - total[start]

    line_of = np.searchsorted(start, found.start, side="right") - 1
    n = len(start)
    count = np.bincount(line_of, minlength=n)
    chars = per_line((data & 0xC0) != 0x80)
    again = np.zeros(len(found.hash), dtype=bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (line_of[1:] == line_of[:-1])
    exclaiming = _BANG[data[found.end - 1]] if len(data) else np.zeros(0, dtype=bool)
    capitals, smalls = per_line(_CAPITAL[data]), per_line(_SMALL[data])
    odd, size, some = per_line(_ODD[data]), np.maximum(chars, 1), np.maximum(count, 1)
    repeats = np.zeros(n, dtype=bool)
    full = np.flatnonzero(count > 0)
    repeats[full] = arrays.repeated(arrays.span_hashes(data, start[full], end[full]), text[full], "first")
    last = data[np.maximum(end - 1, 0)] if len(data) else np.zeros(n, dtype=np.uint8)
    features = np.column_stack([
        np.ones(n, dtype=bool), count == 0, (count > 0) & (count <= 3), (count > 3) & (count <= 8),
        odd > 0.03 * size, odd > 0.1 * size, capitals > 0.4 * np.maximum(capitals + smalls, 1),
        per_line(_DIGIT[data]) > 0.3 * size, np.bincount(line_of, exclaiming, n) > 0.2 * some,
        np.bincount(line_of, again, n) > 0.5 * some, repeats, (end > start) & _CLOSING[last],
        (count > 0) & (chars < 3.5 * count), (count > 0) & (chars > 16 * count)])
    return Lines(text, count, features, repeats)


def fit(examples: list[tuple[str, int]], rounds: int = 150, longest: int = 64, rate: float = 0.1,
        decay: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of labelled texts.

    Every line of an example carries its text's label. Long texts are cut into
    training sequences of ``longest`` lines. Without examples of both labels the
    model calls every line content.
    """
    k = len(FEATURES)
    model = LineModel(np.zeros((k, 2)), np.zeros((2, 2)), np.zeros(2))
    if len({label for _, label in examples}) < 2:
        model.emission[0, CONTENT] = 1.0
        return model
    sequences = []
    for chunk in arrays.chunks(pa.array([text for text, _ in examples], pa.string())):
        table = line_table(chunk, arrays.words(chunk))
        for at, rows in enumerate(np.split(table.features, np.flatnonzero(np.diff(table.text)) + 1)):
            label = examples[chunk.first + at][1]
            sequences += [(rows[i:i + longest], label) for i in range(0, len(rows), longest)]
    steps = max(len(rows) for rows, _ in sequences)
    x = np.zeros((len(sequences), steps, k))
    real = np.zeros((len(sequences), steps), dtype=bool)
    for i, (rows, _) in enumerate(sequences):
        x[i, :len(rows)], real[i, :len(rows)] = rows, True
    label = np.array([label for _, label in sequences])
    share = np.bincount(label, minlength=2) / len(label)
    weight = (0.5 / share[label])[:, None]
    seen = np.eye(2)[label][:, None, :] * real[:, :, None]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model]
    for step in range(1, rounds + 1):
        single, pair = _marginals(model, x, real)
        missing = (seen - single) * weight[:, :, None]
        moves = np.zeros((len(label), 2, 2))
        moves[np.arange(len(label)), label, label] = real[:, 1:].sum(1)
        gradient = (np.einsum("ntk,nty->ky", x, missing), ((moves - pair) * weight[:, :, None]).sum(0),
                    missing[:, 0].sum(0))
        for w, g, (m, v) in zip(model, gradient, moments):
            g = g / len(label) - decay * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _marginals(model: LineModel, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once: label and summed label-pair probabilities."""
    scores = x @ model.emission
    n, steps, _ = scores.shape
    forward, backward = np.zeros((n, steps, 2)), np.zeros((n, steps, 2))
    forward[:, 0] = scores[:, 0] + model.start
    for t in range(1, steps):
        onward = np.logaddexp.reduce(forward[:, t - 1, :, None] + model.transition, axis=1) + scores[:, t]
        forward[:, t] = np.where(real[:, t, None], onward, forward[:, t - 1])
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    pair = np.zeros((n, 2, 2))
    for t in range(steps - 2, -1, -1):
        after = (scores[:, t + 1] + backward[:, t + 1])[:, None, :] + model.transition
        backward[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(after, axis=2), 0)
        joint = np.exp(forward[:, t, :, None] + after - total[:, None, None])
        pair += np.where(real[:, t + 1, None, None], joint, 0)
    return np.exp(forward + backward - total[:, None, None]) * real[:, :, None], pair


def decode(model: LineModel, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Viterbi: the best label of every line, for lines sorted by text.

    Only the difference between the two labels' best scores matters, so the pass
    keeps one number per line and two back pointers. A tie goes to content.
    """
    margin = (features @ (model.emission[:, CONTENT] - model.emission[:, BOILERPLATE])).tolist()
    (stay_b, b_to_c), (c_to_b, stay_c) = model.transition.tolist()
    opening = float(model.start[CONTENT] - model.start[BOILERPLATE])
    first = np.diff(text, prepend=-1).astype(bool).tolist()
    back, lead, leads = [], 0.0, []
    for score, new in zip(margin, first):
        if new:
            back.append((BOILERPLATE, CONTENT))
            lead = opening + score
        else:
            to_b, to_c = lead + c_to_b >= stay_b, lead + stay_c >= b_to_c
            back.append((int(to_b), int(to_c)))
            lead = (lead + stay_c if to_c else b_to_c) - (lead + c_to_b if to_b else stay_b) + score
        leads.append(lead)
    labels = np.zeros(len(margin), dtype=np.int8)
    label, ended = CONTENT, True
    for i in range(len(margin) - 1, -1, -1):
        if ended:
            label = CONTENT if leads[i] >= 0 else BOILERPLATE
        labels[i] = label
        ended = first[i]
        label = back[i][label]
    return labels


def quality(text: Column, model: LineModel, min_share: float = 0.5, min_words: int = 50) -> Column:
    """Struct of line statistics and the verdict for each text (fields of ``VERDICT``).

    Words are runs of characters other than the six ASCII white-space characters.
    ``base_failed`` marks texts of under ``min_words`` words and texts in which more
    than half of the words lie in three-word windows that occur again. The others
    are kept if at least ``min_share`` of their words are in content lines. Null and
    empty texts have no words and fail.
    """
    def judge(column: pa.Array) -> pa.Array:
        parts = [_judge(chunk, model, min_share, min_words) for chunk in arrays.chunks(column)]
        names = [field.split()[0] for field in VERDICT.split(", ")]
        empty = [np.zeros(0, bool if " boolean" in f else float if " double" in f else np.int64)
                 for f in VERDICT.split(", ")]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else empty
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return F.arrow_udf(judge, VERDICT)(text)


def _judge(texts: arrays.Texts, model: LineModel, min_share: float, min_words: int) -> list[np.ndarray]:
    found = arrays.words(texts)
    table = line_table(texts, found)
    n_words = arrays.count_per_text(texts, found.text)
    size = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    chars = arrays.count_per_text(texts, found.text, size[found.end] - size[found.start]).astype(np.int64)
    value, at = arrays.windows(found, 3)
    at = at[arrays.repeated(value, found.text[at], False)]
    covered = np.zeros(len(found.hash), dtype=bool)
    for step in range(3):
        covered[at + step] = True
    n_repeat = arrays.count_per_text(texts, found.text[covered])
    content = decode(model, table.features, table.text) == CONTENT
    in_content = arrays.count_per_text(texts, table.text, table.words * content)
    share = in_content / np.maximum(n_words, 1)
    failed = (n_words < min_words) | (100 * n_repeat > 50 * n_words)
    return [n_words, chars, arrays.sum_per_text(texts, SYMBOLS[texts.data]),
            arrays.count_per_text(texts, table.text[table.repeats]), n_repeat, failed,
            ~failed & (share >= min_share), arrays.count_per_text(texts, table.text),
            arrays.count_per_text(texts, table.text[content]), share]
