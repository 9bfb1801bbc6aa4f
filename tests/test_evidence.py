"""What reviews knew about an account, against a direct search in plain Python."""

import datetime as dt
import random
from decimal import Decimal

from netframe.plans import ledger
from tests.helpers import data_dir

MONTH = dt.timedelta(days=30)


def _evidence(reviews, transfers):
    fraud = {}
    for _, account, _, closed, outcome in reviews:
        if outcome == "fraud" and closed is not None:
            fraud[account] = min(closed, fraud.get(account, closed))
    for review, account, opened, _, _ in reviews:
        known = {}
        for t in sorted((t for t in transfers if t[2] < opened), key=lambda t: t[2]):
            known[t[0]] = t
        seen = [t for t in known.values() if t[5] == "completed" and None not in t[3:5] and t[3] != t[4]
                and account in t[3:5] and opened - MONTH <= t[1] < opened]
        usd = [sum((t[6] for t in seen if t[side] == account and t[6] is not None and t[7] and t[7].strip().upper() == "USD"), Decimal(0))
               for side in (4, 3)]
        others = {t[3] if t[4] == account else t[4] for t in seen}
        yield (review, account, sum(t[4] == account for t in seen), sum(t[3] == account for t in seen), *usd, len(others),
               sum(o in fraud and fraud[o] < opened for o in others),
               sum(r[0] != review and r[1] == account and r[3] is not None and r[3] < opened for r in reviews))


def test_many_reviews_of_busy_accounts(spark, tmp_path):
    """Made-up transfers among few accounts at few moments, with corrections, copies and missing values."""
    draw = random.Random(3)

    def moment(days=90):
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=12 * draw.randrange(2 * days))

    accounts = [1, 2, 3, 4, 5, None]
    transfers = []
    for i in range(300):
        created = moment()
        for late in sorted(draw.sample(range(80), draw.choice([1, 1, 2, 3]))):
            transfers.append((i, created, created + dt.timedelta(hours=12 * late), draw.choice(accounts), draw.choice(accounts),
                              draw.choice(["completed", "completed", "pending"]), draw.choice([None, Decimal("1.50"), Decimal("20.00")]),
                              draw.choice(["USD", " usd", "EUR", None])))
    transfers += transfers[::7]
    reviews = []
    for i in range(60):
        opened = moment(130)
        reviews.append((i, draw.choice([1, 1, 1, 2, 3, 9]), opened, draw.choice([None, opened + dt.timedelta(days=draw.randrange(20))]),
                        draw.choice(["fraud", "cleared", None])))
    spark.createDataFrame(transfers, "transfer_id long, created_at timestamp_ntz, ingested_at timestamp_ntz, src_account_id long, "
                          "dst_account_id long, status string, amount decimal(18,2), currency string").write.parquet(
        str(tmp_path / "transfers.parquet"))
    spark.createDataFrame(reviews, "review_id long, account_id long, opened_at timestamp_ntz, closed_at timestamp_ntz, outcome string"
                          ).write.parquet(str(tmp_path / "case_reviews.parquet"))
    got = sorted(map(tuple, ledger.case_evidence_snapshot(spark, str(tmp_path)).collect()))
    assert got == sorted(_evidence(reviews, transfers))


def test_reviews_are_not_paired_with_transfers(spark):
    """Pairs of reviews and transfers would grow with the square of what a busy account has."""
    plan = ledger.case_evidence_snapshot(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan, plan
