"""Paths, money trails, spreading in time, interval joins and delay percentiles against plain Python."""

import datetime as dt
import heapq
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from netframe.operators.intervals import overlapping, within
from netframe.plans import network, oversight, tracing
from tests import brute
from tests.helpers import data_dir, duck

PAYMENTS = """
WITH cur AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1)
SELECT s, d, moment FROM (
  SELECT src_account_id AS s, dst_account_id AS d, created_at AS moment FROM cur WHERE status = 'completed'
  UNION ALL SELECT src_account_id, dst_account_id, settled_at FROM (SELECT DISTINCT * FROM instant_payments))
WHERE s <> d
"""


@pytest.fixture(scope="module")
def payments():
    con = duck(data_dir())
    fraud = dict(con.sql("SELECT account_id, min(opened_at) FROM case_reviews WHERE outcome = 'fraud' GROUP BY 1").fetchall())
    return con.sql(PAYMENTS).fetchall(), fraud


def test_fraud_money_trails(spark, payments):
    rows, fraud = payments
    sent = defaultdict(lambda: defaultdict(int))
    for a, b, _ in rows:
        sent[a][b] += 1
    total = {a: sum(n.values()) for a, n in sent.items()}
    best, heap = {}, [(0.0, f) for f in fraud]
    while heap:
        cost, v = heapq.heappop(heap)
        if v not in best:
            best[v] = cost
            for u, n in sent[v].items():
                heapq.heappush(heap, (cost - math.log(n / total[v]), u))
    got = {r[0]: (r[1], r[2]) for r in tracing.fraud_money_trails(spark, data_dir()).collect()}
    assert set(got) == set(best) - set(fraud)
    for v, (likelihood, path) in got.items():
        assert likelihood == pytest.approx(math.exp(-best[v]), rel=1e-9)
        assert path[0] in fraud and path[-1] == v and len(set(path)) == len(path)
        assert math.prod(sent[a][b] / total[a] for a, b in zip(path, path[1:])) == pytest.approx(likelihood, rel=1e-9)


def test_tie_strength_paths_add_up(spark):
    _, edges, _ = brute.load_graph(data_dir())
    rows = network.tie_strength_paths(spark, data_dir(), paths=True).collect()
    assert rows
    for source, account, distance, hops, path in rows:
        assert path[0] == source and path[-1] == account and len(path) == hops + 1
        assert float(sum(Fraction(1, edges[step]) for step in zip(path, path[1:]))) == pytest.approx(distance, rel=1e-12)


def test_tainted_funds_timeline(spark, payments):
    rows, fraud = payments
    reached, via = dict(fraud), {}
    sent = defaultdict(list)
    for a, b, at in rows:
        sent[a].append((at, b))
    heap = [(at, v) for v, at in fraud.items()]
    heapq.heapify(heap)
    while heap:
        since, v = heapq.heappop(heap)
        if since == reached[v]:
            for at, u in sent[v]:
                if at > since and (u not in reached or at < reached[u]):
                    reached[u] = at
                    heapq.heappush(heap, (at, u))
    for a, b, at in rows:
        if a in reached and at > reached[a] and at == reached[b] and fraud.get(b) != at:
            via[b] = min(a, via.get(b, a))
    want = sorted((v, at, via.get(v)) for v, at in reached.items())
    assert sorted(map(tuple, tracing.tainted_funds_timeline(spark, data_dir()).collect())) == want


def test_interval_joins_equal_comparing_all(spark):
    draw = random.Random(4)
    zero = dt.datetime(2025, 1, 1)

    def moment():
        return None if draw.random() < 0.1 else zero + dt.timedelta(seconds=int(10 ** draw.uniform(0, 7.5)), microseconds=draw.randrange(3))

    left = [(i, draw.randrange(3), moment() or zero, moment()) for i in range(60)]
    right = [(i, draw.choice([0, 1, None]), moment(), moment()) for i in range(60)]
    a = spark.createDataFrame(left, "l int, k int, a0 timestamp_ntz, a1 timestamp_ntz")
    b = spark.createDataFrame(right, "r int, k int, b0 timestamp_ntz, b1 timestamp_ntz")
    early, late = dt.datetime.min, dt.datetime.max
    points = {(x[0], y[0]) for x in left for y in right if x[1] == y[1] and (y[2] or early) <= x[2] < (y[3] or late)}
    assert sorted(map(tuple, within(a.drop("a1"), b, ["k"], "a0", "b0", "b1").select("l", "r").collect())) == sorted(points)
    both = {(x[0], y[0]) for x in left for y in right if x[1] == y[1]
            and max(x[2], y[2] or early) < min(x[3] or late, y[3] or late)}
    got = overlapping(a, b, ["k"], ("a0", "a1"), ("b0", "b1")).select("l", "r").collect()
    assert sorted(map(tuple, got)) == sorted(both)


def test_delay_percentiles_stay_within_their_rank(spark):
    first = duck(data_dir()).sql(
        "SELECT lower(trim(channel)), created_at::DATE, epoch_us(ingested_at) / 1e6 - epoch_us(created_at) / 1e6 FROM transfers "
        "QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at) = 1").fetchall()
    delays = defaultdict(list)
    for channel, day, delay in first:
        delays[channel, day].append(delay)
    days = sorted({d for _, d in delays})
    got = {tuple(r[:3]): tuple(r[3:]) for r in oversight.delay_service_levels(spark, data_dir()).collect()}
    want = 0
    for channel in {c for c, _ in delays}:
        for n in range((days[-1] - days[0]).days + 1):
            day = days[0] + dt.timedelta(days=n)
            held = [x for back in range(28) for x in delays.get((channel, day - dt.timedelta(days=back)), [])]
            for p in (0.5, 0.95, 0.99) if held else ():
                count, value = got[channel, day, p]
                want += 1
                assert count == len(held)
                assert sum(x < value - 1e-6 for x in held) <= (p + 0.01) * count
                assert sum(x <= value + 1e-6 for x in held) >= (p - 0.01) * count
    assert len(got) == want
