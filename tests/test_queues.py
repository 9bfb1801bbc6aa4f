"""First in, first out against queues in plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest

from netframe.operators.queues import first_in_first_out
from netframe.plans import tracing
from tests.helpers import data_root, duck

PAYMENTS = """
WITH cur AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1)
SELECT * FROM (
  SELECT 'T' || transfer_id AS name, src_account_id AS s, dst_account_id AS d, upper(trim(currency)) AS c, amount, created_at
  FROM cur WHERE status = 'completed'
  UNION ALL SELECT 'I' || payment_id, src_account_id, dst_account_id, 'USD', amount, settled_at
  FROM (SELECT DISTINCT * FROM instant_payments))
WHERE c IS NOT NULL AND amount > 0 AND s IS DISTINCT FROM d
"""


def _queues(moves):
    """``moves``: (key, at, outgoing, name, amount)."""
    waiting, shared = defaultdict(deque), []
    for key, _, outgoing, name, amount in sorted(moves, key=lambda m: m[1:4]):
        queue = waiting[key]
        if not outgoing:
            queue.append([name, amount])
            continue
        while amount and queue:
            part = min(amount, queue[0][1])
            shared.append((*key, queue[0][0], name, part))
            amount -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
    return Counter(shared)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fifo_fund_tracing(spark, folder):
    path = os.path.join(data_root(), folder)
    moves = []
    for name, s, d, c, amount, at in duck(path).sql(PAYMENTS).fetchall():
        moves += [((account, c), at, outgoing, name, amount) for account, outgoing in ((d, False), (s, True)) if account is not None]
    want = _queues(moves)
    assert want and Counter(map(tuple, tracing.fifo_fund_tracing(spark, path).collect())) == want


def test_small_shares_and_equal_times(spark):
    """Made-up moves with few distinct times and amounts, cut into shares of a few moves each."""
    draw = random.Random(11)
    moves = [((draw.randrange(3),), dt.datetime(2025, 1, 1 + draw.randrange(9), draw.randrange(3)), draw.random() < 0.5, f"m{i}",
              Decimal(draw.choice(["0.01", "1.00", "2.50", "40.00"]))) for i in range(400)]
    table = spark.createDataFrame([(k[0], *rest) for k, *rest in moves],
                                  "k int, at timestamp_ntz, outgoing boolean, name string, amount decimal(18,2)")
    for share in (3, 50_000):
        assert Counter(map(tuple, first_in_first_out(table, ["k"], "at", share).collect())) == _queues(moves)
    assert first_in_first_out(table.limit(0), ["k"], "at").count() == 0


def test_long_and_short_queues_together(spark):
    """Made-up moves: one key has most of them, and some lack a key or a time."""
    draw = random.Random(5)
    moves = [((0 if draw.random() < 0.6 else draw.randrange(1, 9),), dt.datetime(2025, 1, 1 + draw.randrange(9), draw.randrange(24)),
              draw.random() < 0.5, f"m{i}", Decimal(draw.choice(["0.01", "1.00", "2.50", "40.00"]))) for i in range(400)]
    moves += [((9,), dt.datetime(2025, 1, 1), False, "m400", Decimal("5.00")), ((9,), dt.datetime(2025, 1, 2), True, "m401", Decimal("5.00"))]
    odd = [(None, dt.datetime(2025, 1, 1), False, "no key", Decimal("9.00")), (1, None, False, "no time", Decimal("9.00")),
           (None, dt.datetime(2025, 1, 2), True, "no key either", Decimal("9.00"))]
    table = spark.createDataFrame([*((k[0], *rest) for k, *rest in moves), *odd],
                                  "k int, at timestamp_ntz, outgoing boolean, name string, amount decimal(18,2)")
    assert Counter(map(tuple, first_in_first_out(table, ["k"], "at", 100).collect())) == _queues(moves)


def test_short_queues_are_shuffled_once(spark):
    table = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), False, "a", Decimal("3.00")), (1, dt.datetime(2025, 1, 2), True, "b", Decimal("2.00"))],
                                  "k int, at timestamp_ntz, outgoing boolean, name string, amount decimal(18,2)")
    plan = first_in_first_out(table, ["k"], "at")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
