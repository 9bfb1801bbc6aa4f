"""Word tables, line labels, quality scores, languages and personal data on small and odd texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netframe.llm import disclosure, language_parsing, line_labels, queries, samples, subword_classifier
from netframe.llm import text_arrays as arrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = ("The committee met on a grey morning to discuss the harbour works.\n"
        "Several members asked how long the repairs would take this year.\n") * 2
JUNK = "Home | Login ### | $$$ %%%\n&&& CLICK!! HERE!! NOW!! ***\n||| <<< >>>\n" * 4
SCHEMA = "doc_id long, text string, kept string, row string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty and blank texts, repeated rows, a long text, and columns named like results."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c a b c a b c"), (4, "a b c a b c a b c"), (5, "é ü\x0bß\nx\n\nx\nx"),
            (6, "long words here " * 20_000), (None, "no key"), (7, GOOD), (8, JUNK)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_line_statistics_match_a_plain_count(odd):
    model = line_labels.fit([(GOOD, 1), (JUNK, 0)] * 20)
    rows = odd.select("doc_id", "text", line_labels.quality(F.col("text"), model).alias("q")).collect()
    for row in rows:
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w in set(windows) if len(windows) < 100 and windows.count(w) > 1 or len(windows) >= 100}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.q.n_words, row.q.word_chars) == (len(words), sum(map(len, words)))
        assert row.q.n_repeat_words == len(covered)
        assert row.q.n_dup_lines == len(lines) - len(set(lines))
        assert row.q.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.q.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_viterbi_finds_the_best_labelling():
    """Against all labellings of short texts, with random weights."""
    import itertools

    import numpy as np
    random = np.random.default_rng(3)
    for _ in range(50):
        model = line_labels.LineModel(random.normal(size=(4, 2)), random.normal(size=(2, 2)), random.normal(size=2))
        x = random.normal(size=(6, 4))
        score = x @ model.emission

        def total(labels):
            return (model.start[labels[0]] + sum(score[i, k] for i, k in enumerate(labels))
                    + sum(model.transition[a, b] for a, b in zip(labels, labels[1:])))

        best = max(itertools.product((0, 1), repeat=6), key=total)
        assert tuple(line_labels.decode(model, x, np.zeros(6, dtype=int))) == best


def test_content_lines_decide(spark):
    model = line_labels.fit([(GOOD, 1), (JUNK, 0)] * 20)
    news = "\n".join(f"Reporter {i} saw bridge{i} and the river{i} near town{i} today." for i in range(12))
    rows = spark.createDataFrame([(news,), ("\n".join(f"### {i} | $$ %% {i} && ** LOGIN!! {i}" for i in range(20)),)], "text string")
    assert [r.q.kept for r in rows.select(line_labels.quality(F.col("text"), model).alias("q")).collect()] == [True, False]


def test_classifier_separates_and_scores_odd_texts(odd):
    model = subword_classifier.fit([(GOOD, 1), (JUNK, 0)] * 30)
    scores = {r.doc_id: r.s for r in odd.select("doc_id", subword_classifier.probability(F.col("text"), model).alias("s")).collect()}
    assert scores[7] > 0.5 > scores[8]
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2]


def test_automaton_accepts_exactly_the_substrings():
    text = b"abacabadabb"
    states = language_parsing.suffix_automaton(text)

    def accepts(part):
        state = 0
        for symbol in part:
            if symbol not in states[state]:
                return False
            state = states[state][symbol]
        return True

    draw = random.Random(5)
    for _ in range(2000):
        part = bytes(draw.choice(b"abcd") for _ in range(draw.randint(1, 6)))
        assert accepts(part) == (part in text)


def test_phrases_of_long_texts_equal_parsing_symbol_by_symbol():
    """Made-up words; segments are far shorter than the texts."""
    draw = random.Random(6)
    examples = [(" ".join("".join(draw.choice(letters) for _ in range(4)) for _ in range(60)), letters) for letters in ("abcd", "cdé")]
    model = language_parsing.fit(examples)
    texts = ["".join(draw.choice("abcdé 1") for _ in range(draw.choice([0, 1, 30, 900]))) for _ in range(40)] + [examples[0][0] * 3]
    chunk, = arrays.chunks(pa.array(texts), 1 << 30)
    counts = language_parsing.phrases(model, chunk, segment=16)
    for k, text in enumerate(texts):
        symbols = model.symbol_of[np.frombuffer(text.encode(), np.uint8)]
        for language, root in enumerate(model.roots):
            state, phrases = int(root), 1
            for i, symbol in enumerate(symbols):
                if not (i and symbol == symbols[i - 1] == language_parsing._GAP):
                    entry = int(model.table[state + symbol])
                    state, phrases = entry >> 1, phrases + (entry & 1)
            assert counts[k, language] == phrases


def test_languages(spark, odd):
    english = "the quick brown fox jumps over the lazy dog and runs through the woods with the others"
    german = "der schnelle braune fuchs springt über den faulen hund und läuft mit den anderen durch den wald"
    model = language_parsing.fit([(english, "en"), (german, "de")])
    rows = spark.createDataFrame([("The others jump OVER the woods",), ("Der Hund läuft durch den Wald",), ("123 ?!",), (None,)],
                                 "text string")
    assert [r.a.lang_pred for r in rows.select(language_parsing.identify(F.col("text"), model).alias("a")).collect()] == \
        ["en", "de", "und", "und"]
    assert odd.select(language_parsing.identify(F.col("text"), model).alias("a")).count() == odd.count()


def test_samples_are_bounded_and_repeatable(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(100)] + [(200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(200, 1), (3, None)], "doc_id long, label int")
    first = samples.labelled_texts(texts, labels, "doc_id", "label", 20)
    assert len(first) <= 20 and {label for _, label in first} == {0, 1}
    assert first == samples.labelled_texts(texts.repartition(7), labels, "doc_id", "label", 20)
    assert samples.labelled_texts(texts, labels.limit(0), "doc_id", "label", 20) == []


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and disclosure.luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
]


def test_patterns_match_plain_regular_expressions():
    """Random strings of made-up fragments of addresses and numbers."""
    draw = random.Random(1)
    parts = ["a@", "b", ".", "c-", "@", "1", "23", "4.5", ".6", "+1", " ", "(9)", "-", "4111 1111 1111 1111", "255.", "é"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        want = sorted((m.start(), kind, m.end()) for kind, (_, pattern, good) in enumerate(KINDS)
                      for m in re.finditer(pattern, text) if good(m[0], re.sub(r"\D", "", m[0])))
        assert sorted(disclosure.pattern_spans(text)) == want


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers, with several kinds in one text and in any order."""
    texts = ["10.0.0.1 a@b.example 10.0.0.2 c@d.example", "4111 1111 1111 1111", "+1 234 567 8901 e@f.example", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(0, 2, 2, 0, 0), (1, 0, 0, 1, 0), (2, 1, 0, 0, 1), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_terms_that_reveal_an_address_are_hidden(spark, odd):
    """Made-up texts: the nickname occurs only beside one address, in otherwise different documents."""
    draw = random.Random(2)
    words = [f"w{draw.randrange(10 ** 9)}" for _ in range(3000)]
    rows = [(i, " ".join(draw.sample(words, 30)) + (" Zorblax max.zorn@example.org" if i < 8 else " mail")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.without_personal_data(docs).collect()}
    assert all("Zorblax" not in clean[i] and "max.zorn" not in clean[i] and "[email]" in clean[i] for i in range(8))
    assert all(clean[i] == dict(rows)[i] for i in range(8, 400))
    assert disclosure.personal_spans(odd).count() == odd.count()
    assert disclosure.personal_spans(odd.limit(0)).count() == 0


def test_terms_inside_matches_are_not_listed_again():
    """Made-up spans: terms before, inside, across and after overlapping matches."""
    text, terms = "x a@b.example +1 234 567 8901 y", [(0, 1), (2, 3), (4, 13), (13, 16), (14, 15), (29, 30)]
    listed = pa.scalar([{"start": a, "kind": 4, "end": b} for a, b in terms], pa.list_(pa.struct(
        [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))
    base, spans = disclosure._spans(text, listed)
    free = [(a, 4, b) for a, b in terms if not any(a < end and start < b for start, _, end in base)]
    assert len(base) == 2 and spans == sorted(base + free) and free == [(0, 4, 1), (29, 4, 30)]


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example", 5, 6)], "doc_id long, text string, row int, terms int")
    assert [tuple(r) for r in disclosure.without_personal_data(docs).collect()] == [(1, "mail [email]", 5, 6)]


def test_revealing_terms_are_found_in_common_words_and_among_copies(spark, monkeypatch):
    """Made-up texts of few different words; some addresses occur in many of them, some mostly or only in copies."""
    draw = random.Random(3)
    words = [f"common{i}" for i in range(40)]

    def page(end="mail"):
        return " ".join([*draw.sample(words, 30), end])

    copied, template = page("Quixby q.b@example.org"), [*page().split(), *page().split()]
    texts = [page() for _ in range(400)] + [page("Zorblax max.zorn@example.org") for _ in range(60)]
    texts += [copied] * 20 + [page("Quixby q.b@example.org") for _ in range(3)]
    texts += [" ".join([f"edit{i}", *template, "Plimsy p.l@example.org"]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionAll(spark.createDataFrame([(900, page("Vandry v.a@example.org"))] * 5, docs.schema))
    clean = " ".join(r.text for r in disclosure.without_personal_data(docs).collect())
    assert [name in clean for name in ("Zorblax", "Quixby", "Plimsy", "Vandry")] == [False, False, True, True]
    assert "@" not in clean and all(word in clean for word in words)
    # Leaving out frequent terms early must not change what is found.
    found = sorted(map(str, disclosure.personal_spans(docs).select("doc_id", "_spans").collect()))
    monkeypatch.setattr(disclosure, "_not_too_common", lambda pairs, *_: pairs.drop("single"))
    assert sorted(map(str, disclosure.personal_spans(docs).select("doc_id", "_spans").collect())) == found
