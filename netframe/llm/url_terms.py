"""Allowing and blocking web addresses by rules and by the words they contain.

A rule names a host and the beginning of a path, and fits the host and its
subdomains; the longest rule that fits decides. An address without a rule is judged by
a vocabulary: one strict term, or several different soft terms, block it. An
Aho-Corasick automaton finds all terms in one pass over the address. A term counts only
where no letter or digit touches it, so ``bet`` is not found in ``alphabet``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that block an address alone.
STRICT = ("adult", "casino", "escort", "hentai", "malware", "phishing", "poker", "porn", "porno", "sex", "spam",
          "viagra", "warez", "xxx")
#: Terms that block an address when several different ones occur.
SOFT = ("ad", "ads", "bet", "bets", "betting", "bonus", "cam", "cams", "cheap", "click", "clicks", "crack", "credit",
        "dating", "deal", "deals", "diet", "discount", "download", "farm", "free", "hot", "jackpot", "keygen", "loan",
        "loans", "lottery", "money", "offer", "offers", "pharmacy", "pill", "pills", "popup", "prize", "promo", "rich",
        "serial", "slot", "slots", "torrent", "track", "tracker", "tracking", "win", "winner")

_LOWER = {c: c + 32 for c in range(65, 91)}
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)(.*)", re.DOTALL)


@lru_cache(maxsize=8)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """One automaton over both lists; a term in both is strict."""
    machine = ahocorasick.Automaton()
    for weight, terms in ((0, soft), (1, strict)):
        for term in terms:
            if term:
                machine.add_word(term.translate(_LOWER), (term.translate(_LOWER), weight))
    machine.make_automaton()
    return machine


def terms(address: str, machine: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """Different strict and soft terms of a lower-case address that stand alone between other characters."""
    found: tuple[set[str], set[str]] = (set(), set())
    if len(machine):
        for last, (term, weight) in machine.iter(address):
            first = last - len(term)
            if not (address[last + 1:last + 2].isalnum() or (first >= 0 and address[first].isalnum())):
                found[weight].add(term)
    return found[1], found[0]


def longest_rule(host: str, path: str, rules: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule, as host and path, that fits; ``rules`` lists the paths of each host."""
    best, at = None, 0
    while True:
        name = host[at:]
        for start in rules.get(name, ()):
            if path.startswith(start) and (best is None or len(name) + len(start) > len(best)):
                best = name + start
        at = host.find(".", at) + 1
        if not at:
            return best


def judge(url: Column, rules: Mapping[str, bool], strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT,
          several: int = 2) -> Column:
    """Struct ``host, path, rule, verdict, n_strict, n_soft`` for each address.

    ``rules`` maps a host with the beginning of a path, such as ``example.net/en/``, to
    whether it is allowed. The verdict is ``allow`` or ``block``. The host ends at the
    first ``/``, ``?`` or ``#`` after ``://`` and has A-Z in lower case; the path ends at
    ``?`` or ``#``. Terms are looked for in everything after ``://``. Null, and text
    without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    strict, soft = tuple(strict), tuple(soft)
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host.translate(_LOWER), []).append(slash + path)
    allowed = {host.translate(_LOWER) + slash + path: "allow" if good else "block"
               for rule, good in rules.items() for host, slash, path in [rule.partition("/")]}

    def run(column: pa.Array) -> pa.Array:
        machine = automaton(strict, soft)
        rows = []
        for value in column.to_pylist():
            parts = _PARTS.search(value) if value else None
            if not parts:
                rows.append(("", "", None, "allow", 0, 0))
                continue
            host, path = parts[1].translate(_LOWER), parts[2]
            rule = longest_rule(host, path, by_host)
            hard, light = terms(host + (path + parts[3]).translate(_LOWER), machine)
            verdict = allowed[rule] if rule is not None else "block" if hard or len(light) >= several else "allow"
            rows.append((host, path, rule, verdict, len(hard), len(light)))
        kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32())
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["host", "path", "rule", "verdict", "n_strict", "n_soft"])

    return F.arrow_udf(run, "host string, path string, rule string, verdict string, n_strict int, n_soft int")(url)
