"""Personal data in texts, and words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Removing them
is not enough when other words reveal them: a nickname that only ever appears next
to one address identifies its owner. How much a term reveals about a protected value
is measured by their pointwise mutual information over all documents, as a share of
the value's own information. A group of near copies counts as one document, so a page
that was copied often proves no more than one. Terms above a threshold are generalised,
and terms that reveal everything are removed, wherever they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netframe.llm import key_filter, near_copies
from netframe.llm import text_arrays as arrays
from netframe.operators.iterate import Rounds

KINDS = ("email", "ip", "card", "phone", "term", "clue")
EMAIL, IP, CARD, PHONE, TERM, CLUE = range(6)
_NAMES = ("start", "kind", "end")
SPANS = "array<struct<start:int,kind:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of each pattern match, leftmost first within a kind; failing matches are dropped."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, EMAIL, free
        at = text.find("@", max(at + 1, free))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), IP, m.end()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), CARD, m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield m.start(), PHONE, m.end()


def _texts(column: pa.Array) -> Iterator[str]:
    for value in column:
        yield value.as_py() or ""


def _terms(texts: arrays.Texts) -> arrays.Words:
    """Runs of letters and digits, A-Z in lower case."""
    return arrays.words(arrays.lowered(texts), _BETWEEN)


def _values(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the distinct protected values of each text."""
    for text in _texts(column):
        spans = {f"{kind}:{text[start:end].lower()}" for start, kind, end in pattern_spans(text)}
        raw = [s.encode() for s in spans]
        ends = np.cumsum([0, *map(len, raw)])
        yield arrays.span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends[:-1], ends[1:]).view(np.int64)


def _value_lists(column: pa.Array) -> pa.Array:
    return pa.array(list(_values(column)), pa.list_(pa.int64()))


def _copies(rows: DataFrame, repeats: DataFrame, tables: Rounds) -> tuple[DataFrame, int]:
    """The group of each row that has near copies or is repeated, ``row, group``, and the number of groups of all rows."""
    if not repeats.isEmpty():
        rows = (rows.join(repeats, "row", "left_anti")
                .unionAll(rows.join(repeats, "row", "left_semi").dropDuplicates(["row"])))
    groups = tables.cut(near_copies.near_copies(rows, "row").select("row", F.col("component_id").alias("group"), "kept"))
    others = groups.filter(~F.col("kept")).select("row", "group")
    copies = (others.unionAll(others.select(F.col("group").alias("row"), "group").distinct())
              .unionAll(groups.join(repeats, "row").select("row", "group")).distinct())
    return tables.cut(copies), groups.filter("kept").count()


def _documents(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many documents have each key; those of one ``group`` count once, those without a group singly.

    ``single`` counts only those without a group."""
    parts = rows.groupBy(*keys, "group").agg(F.count(F.lit(1)).alias("rows"))
    alone = F.when(F.col("group").isNull(), F.col("rows"))
    return parts.groupBy(*keys).agg(F.sum(F.coalesce(alone, F.lit(1))).alias(name), F.coalesce(F.sum(alone), F.lit(0)).alias("single"))


def _not_too_common(pairs: DataFrame, values_each: int, total: int, generalise: float) -> DataFrame:
    """Pairs ``value, term, n, single, n_value`` without the terms that are surely too frequent to reveal the value.

    A term reaches the threshold only in at most ``n * (total / n_value) ** (1 - generalise)`` documents.
    A document without a group counts for at most ``values_each`` pairs of a term, so the pairs
    themselves show in how many documents the term occurs at least.
    """
    least = pairs.groupBy("term").agg((F.sum("single") / values_each).alias("least"))
    most = F.col("n") * F.pow(F.lit(float(total)) / F.col("n_value"), F.lit(1 - generalise))
    return pairs.join(least, "term").filter(F.col("least") <= most * (1 + 1e-9)).drop("least", "single")


def _revealing(rows: DataFrame, tables: Rounds, generalise: float, remove: float, support: int) -> DataFrame | None:
    """Terms that disclose a protected value anywhere: ``hash, kind``; None when no value is frequent enough."""
    found_in = tables.cut(rows.select("row", F.arrow_udf(_value_lists, "array<long>")("text").alias("values")))
    holders = found_in.filter(F.size("values") > 0)
    if holders.isEmpty():
        return None
    repeats = tables.cut(found_in.groupBy("row").count().filter("count > 1").select("row"))
    copies, total = _copies(rows, repeats, tables)
    known = tables.cut(holders.dropDuplicates(["row"]).join(copies, "row", "left"))
    values = tables.cut(_documents(known.select("group", F.explode("values").alias("value")), ["value"], "n_value")
                        .filter(F.col("n_value") >= support).drop("single"))
    frequent = key_filter.key_map(values, "value")
    if not frequent.any():
        return None

    def beside(column: pa.Array) -> pa.Array:
        pairs = []
        values = list(_values(column))
        for texts in arrays.chunks(column):
            terms = _terms(texts)
            ends = np.searchsorted(terms.text, np.arange(len(texts.bounds)))
            for i in range(len(texts.bounds) - 1):
                own = values[texts.first + i]
                own = own[frequent.holds(own)]
                words = np.unique(terms.hash[ends[i]:ends[i + 1]]).view(np.int64).tolist() if len(own) else []
                pairs.append([{"value": v, "term": w} for v in own.tolist() for w in words])
        return pa.array(pairs, pa.list_(pa.struct([("value", pa.int64()), ("term", pa.int64())])))

    # Only texts that may have a group are looked up; the others stay where they are read.
    pairs = F.arrow_udf(beside, "array<struct<value:long,term:long>>")("text")
    holding = rows.filter(key_filter.among(known, "row", F.col("row"))).withColumn(
        "grouped", key_filter.among(copies, "row", F.col("row")))
    together = (holding.filter(~F.col("grouped")).select(F.lit(None).cast("long").alias("group"), F.inline(pairs))
                .unionAll(holding.filter("grouped").join(known.select("row", "group"), "row").select("group", F.inline(pairs))))
    together = tables.cut(_documents(together, ["value", "term"], "n").filter(F.col("n") >= support).join(values, "value"))
    values_each = known.agg(F.max(F.size("values"))).first()[0]
    together = tables.cut(_not_too_common(together, values_each, total, generalise))
    possible = key_filter.key_map(together.select("term").distinct(), "term")

    def present(column: pa.Array) -> pa.Array:
        lists = []
        for texts in arrays.chunks(column):
            terms = _terms(texts)
            terms = arrays.Words(*(x[possible.holds(terms.hash)] for x in terms))
            ends = np.searchsorted(terms.text, np.arange(len(texts.bounds)))
            lists += [np.unique(terms.hash[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])]
        return pa.array(lists, pa.list_(pa.int64()))

    # Only rows that may have a group are looked up; the terms of all others are counted where they are read.
    terms = F.arrow_udf(present, "array<long>")("text")
    marked = rows.withColumn("grouped", key_filter.among(copies, "row", F.col("row")))
    single = marked.filter(~F.col("grouped")).select(F.lit(None).cast("long").alias("group"), F.explode(terms).alias("term"))
    looked_up = (marked.filter("grouped").select("row", terms.alias("terms")).join(copies, "row", "left")
                 .select("group", F.explode("terms").alias("term")))
    counts = _documents(single.unionAll(looked_up), ["term"], "n_term").drop("single")
    information = F.log(F.lit(total) / F.col("n_value"))
    told = F.log(F.col("n") * total / (F.col("n_value") * F.col("n_term"))) / information
    return (together.join(counts, "term").filter(information > 0).groupBy(F.col("term").alias("hash"))
            .agg(F.max(told).alias("told")).filter(F.col("told") >= generalise)
            .select("hash", F.when(F.col("told") >= remove, TERM).otherwise(CLUE).alias("kind")))


def _places(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms occur: ``row, spans``."""
    wanted = key_filter.key_map(terms, "hash")

    def occurrences(column: pa.Array) -> pa.Array:
        lists = []
        for texts in arrays.chunks(column):
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            spots = _terms(texts)
            spots = arrays.Words(*(x[wanted.holds(spots.hash)] for x in spots))
            base = chars[texts.bounds[spots.text]]
            rows = np.stack([spots.hash.view(np.int64), chars[spots.start] - base, chars[spots.end] - base], axis=1)
            ends = np.searchsorted(spots.text, np.arange(len(texts.bounds)))
            lists += [[dict(zip(("hash", "start", "end"), r)) for r in rows[a:b].tolist()] for a, b in zip(ends, ends[1:])]
        return pa.array(lists, pa.list_(pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))

    spots = (rows.select("row", F.explode(F.arrow_udf(
        occurrences, "array<struct<hash:long,start:int,end:int>>")("text")).alias("o")).select("row", "o.*"))
    return (spots.join(terms, "hash").groupBy("row")
            .agg(F.collect_set(F.struct("start", "kind", "end")).alias("terms")))


def _located(docs: DataFrame, key: str, text: str, generalise: float, remove: float, support: int) -> DataFrame:
    """The rows as a struct ``doc``, and the revealing ``terms`` in each text, null for none."""
    tables = Rounds(docs.sparkSession, 1, "disclosure")
    row = F.xxhash64(F.col(key), F.col(text))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"))
    terms = _revealing(rows, tables, generalise, remove, support)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), row.alias("row"))
    if terms is None:
        return whole.withColumn("terms", F.lit(None).cast(SPANS))
    places = tables.cut(_places(rows, tables.cut(terms)))
    return whole.join(places, "row", "left")


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise: float = 0.9,
                   remove: float = 0.999, support: int = 3) -> DataFrame:
    """All columns of ``docs`` and the spans to protect: ``_base`` from patterns, ``_spans`` with revealing terms.

    A span has ``start``, ``kind`` (a position in ``KINDS``) and ``end``, in code
    points. A term reveals a value when their mutual information is at least
    ``generalise`` (kind ``clue``) or ``remove`` (kind ``term``) of the value's own
    information, and they occur together in at least ``support`` documents, where a
    group of near copies (see :mod:`near_copies`) counts once. Terms inside a pattern match are not listed again.
    Null and empty texts have no spans. Columns of these two names in ``docs`` are replaced.
    """
    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [_spans(value, terms) for value, terms in zip(_texts(texts), lists)]
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in _NAMES]))
        return pa.StructArray.from_arrays([pa.array([[dict(zip(_NAMES, s)) for s in r[i]] for r in rows], kind) for i in (0, 1)],
                                          ["_base", "_spans"])

    located = _located(docs, key, text, generalise, remove, support)
    spans = F.arrow_udf(run, f"_base {SPANS}, _spans {SPANS}")(F.col("doc").getField(text), F.col("terms"))
    return located.select("doc", spans.alias("s")).select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("_base", "_spans")], "s.*")


def without_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise: float = 0.9,
                          remove: float = 0.999, support: int = 3) -> DataFrame:
    """The same rows with each span that :func:`personal_spans` lists replaced inside the text.

    Values become their kind, clues a general word, and revealing terms nothing.
    """
    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([None if value is None else replaced(value, _spans(value, terms)[1])
                         for value, terms in zip((t.as_py() for t in texts), lists)], pa.string())

    located = _located(docs, key, text, generalise, remove, support)
    clean = F.arrow_udf(run, "string")(F.col("doc").getField(text), F.col("terms"))
    return located.select("doc", clean.alias("clean")).select(
        *[F.col("clean").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns])


def _spans(text: str, terms: pa.Scalar) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern matches, and the same with the terms outside them, each as start, kind and end, sorted."""
    base = sorted(pattern_spans(text))
    if not terms.is_valid:
        return base, base
    # Matches of different kinds may overlap; the furthest end so far tells whether a later place is free.
    starts, ends, furthest = [s[0] for s in base], [], 0
    for span in base:
        furthest = max(furthest, span[2])
        ends.append(furthest)
    free = []
    for term in terms.as_py():
        before = bisect_left(starts, term["end"])
        if not before or ends[before - 1] <= term["start"]:
            free.append((term["start"], term["kind"], term["end"]))
    return base, sorted(base + free)


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def replaced(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced: values by their kind, clues by a general word, revealing terms by nothing."""
    parts, free = [], 0
    for start, kind, end in spans:
        if start >= free:
            general = "[number]" if text[start:end].isdigit() else "[word]"
            parts += [text[free:start], "" if kind == TERM else general if kind == CLUE else f"[{KINDS[kind]}]"]
        free = max(free, end)
    return "".join(parts) + text[free:]
