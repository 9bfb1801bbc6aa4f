"""Web addresses judged by rules and terms; all addresses are made up for the tests."""

import re

from hypothesis import given
from hypothesis import strategies as st

from netframe.llm import queries, url_terms


def verdicts(spark, urls, rules=queries.SITE_RULES, **options):
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id long, url string")
    rows = table.select("id", url_terms.judge(table["url"], rules, **options).alias("v")).select("id", "v.*").collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    got = verdicts(spark, ["https://WWW.Example.net/en/1?x#y", "http://example.net/EN/1", "http://notexample.net/en/",
                           "http://example.com/de/a", "http://xexample.com/de/a", "http://a.org/fr/", "http://a.org/fr",
                           "http://a.net", "http://a.net/"])
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/1", "net/", "block"),
        ("notexample.net", "/en/", "net/", "block"), ("example.com", "/de/a", "example.com/de/", "block"),
        ("xexample.com", "/de/a", None, "allow"), ("a.org", "/fr/", "org/fr/", "allow"), ("a.org", "/fr", None, "allow"),
        ("a.net", "", None, "allow"), ("a.net", "/", "net/", "block")]


def test_terms_count_once_and_only_between_boundaries(spark):
    got = verdicts(spark, ["http://x.com/casino", "http://casinos.com/", "http://x.com/free", "http://x.com/free/free",
                           "http://x.com/free?a=PILLS", "http://x.com/freepills", "http://essex.com/", "ädult://x.com/sexé",
                           None, "", "casino free pills", "http://"])
    assert [(r[3], r[4], r[5]) for r in got] == [
        ("block", 1, 0), ("allow", 0, 0), ("allow", 0, 1), ("allow", 0, 1), ("block", 0, 2), ("allow", 0, 0),
        ("allow", 0, 0), ("allow", 0, 0), ("allow", 0, 0), ("allow", 0, 0), ("allow", 0, 0), ("allow", 0, 0)]
    assert got[8][:3] == ("", "", None)


def test_lists_may_be_empty(spark):
    assert verdicts(spark, ["http://casino.com/free/pills"], {}, strict=(), soft=())[0][2:] == (None, "allow", 0, 0)
    assert verdicts(spark, ["http://a.com/free"], {}, several=1)[0][3] == "block"


@given(st.text("abx-. ", max_size=30))
def test_terms_equal_a_pattern_search(address):
    machine = url_terms.automaton(("ab", "x"), ("a", "b-a", "ab"))
    strict, soft = url_terms.terms(address, machine)

    def held(term):
        return re.search(f"(?<![^\\W_]){re.escape(term)}(?![^\\W_])", address) is not None

    assert strict == {t for t in ("ab", "x") if held(t)}
    assert soft == {t for t in ("a", "b-a") if held(t)}
