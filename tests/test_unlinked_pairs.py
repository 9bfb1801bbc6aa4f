"""Pairs of accounts that share a partner without being partners themselves."""

import random
from itertools import combinations
from math import isclose, log

import pytest
from netframe.operators.graph import unlinked_pairs


def test_unlinked_pairs_equal_a_direct_search_and_are_not_shuffled(spark):
    rng = random.Random(5)
    ties = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(90)} | {(0, i) for i in range(1, 30)}
    later = [(b, a) for a, b in combinations(range(40), 2) if (a + b) % 3 == 0]
    near = {v: {b if a == v else a for a, b in ties if v in (a, b)} for v in range(40)}
    want = {}
    for a, b in combinations(range(40), 2):
        shared = [m for m in near[a] & near[b] if len(near[m]) <= 12]
        if shared and b not in near[a]:
            want[a, b] = (len(near[a]), len(near[b]), len(shared), (b, a) in later, sum(1 / log(len(near[m])) for m in shared))
    adj = spark.createDataFrame([*ties, *[(b, a) for a, b in ties]], "src long, dst long")
    found = unlinked_pairs(adj, 12, spark.createDataFrame(later, "src long, dst long"))
    got = {(r.a, r.b): (r.da, r.db, r.shared, r.marked, r.aa) for r in found.collect()}
    assert len(near[0]) > 12 and got.keys() == want.keys() and found.count() == len(want)
    assert all(got[p][:4] == want[p][:4] and isclose(got[p][4], want[p][4]) for p in want)
    above = found._jdf.queryExecution().executedPlan().toString().split("inline(")[0]
    assert "Exchange" not in above and "Join" not in above
