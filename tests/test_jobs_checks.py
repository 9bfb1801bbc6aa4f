"""Jobs without a plain SQL statement: brute-force, bound and quality checks."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from netframe.plans import approx, network, reports
from netframe.streaming import jobs as streams
from tests import brute
from tests.helpers import data_dir, duck

CURRENT = """
WITH cur AS (SELECT * FROM transfers
             QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1)
"""


def _auc(scored):
    scored = sorted(scored)
    pos = sum(y for _, y in scored)
    neg = len(scored) - pos
    total, i = 0.0, 0
    while i < len(scored):
        j = i
        while j < len(scored) and scored[j][0] == scored[i][0]:
            j += 1
        total += (i + j + 1) / 2.0 * sum(y for _, y in scored[i:j])
        i = j
    return (total - pos * (pos + 1) / 2) / (pos * neg)


def _py_payload(text):
    """Parse one payload with the json module, for comparison."""
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    amount = obj.get("amount")
    dec = None
    if isinstance(amount, (int, float)) and not isinstance(amount, bool):
        dec = Decimal(repr(amount))
    elif isinstance(amount, str):
        try:
            dec = Decimal(amount.strip())
        except ArithmeticError:
            dec = None
        if dec is not None and not dec.is_finite():
            dec = None
    if dec is not None:
        dec = dec.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    meta = obj.get("meta")
    device = meta.get("device") if isinstance(meta, dict) else None
    return (integer(obj.get("tx")), integer(obj.get("from")), integer(obj.get("to")), dec,
            obj.get("ccy") if isinstance(obj.get("ccy"), str) else None,
            None if device is None else str(device))


def test_normalize_memos(spark):
    rows = reports.normalize_memos(spark, data_dir()).collect()
    memos = dict(duck(data_dir()).sql(CURRENT + "SELECT transfer_id, memo FROM cur WHERE memo IS NOT NULL").fetchall())
    assert len(rows) == len(memos)
    for r in rows:
        clean = " ".join(memos[r.transfer_id].split()).lower()
        assert r.memo_clean == clean and r.n_chars == len(clean)
        assert r.words == [w for w in re.split(r"[\W_]+", clean) if w]
        m = re.search(r"inv-", clean)
        digits = re.match(r"[0-9]*", clean[m.end():]).group(0) if m else ""
        assert r.invoice_no == (int(digits) if digits and int(digits) < 2**63 else None)


def test_approx_bounds(spark):
    con = duck(data_dir())
    est = {r.day: (r.senders_est, r.n_transfers) for r in approx.approx_daily_active_senders(spark, data_dir()).collect()}
    exact = {d: (s, n) for d, s, n in con.sql(CURRENT + """
        SELECT created_at::DATE, count(DISTINCT src_account_id), count(*) FROM cur
        WHERE status = 'completed' AND src_account_id IS NOT NULL GROUP BY 1""").fetchall()}
    assert set(est) == set(exact)
    assert all(abs(est[d][0] - exact[d][0]) <= 0.05 * exact[d][0] and est[d][1] == exact[d][1] for d in exact)

    amounts = {}
    for c, a in con.sql(CURRENT + """SELECT upper(trim(currency)), amount::DOUBLE FROM cur
                                     WHERE amount IS NOT NULL AND currency IS NOT NULL""").fetchall():
        amounts.setdefault(c, []).append(a)
    for r in approx.approx_amount_quantiles(spark, data_dir()).collect():
        xs = amounts[r.currency]
        n = len(xs)
        below = sum(x < r.value for x in xs)
        at_or_below = sum(x <= r.value for x in xs)
        assert r.n == n and below <= r.p * n + 0.01 * n and at_or_below >= r.p * n - 0.01 * n

    counts = dict(con.sql(CURRENT + """SELECT dst_account_id, count(*) FROM cur
        WHERE status = 'completed' AND dst_account_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r.account_id: r.count_est for r in approx.approx_heavy_receivers(spark, data_dir()).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.005 * total and abs(got[a] - counts[a]) <= 0.005 * total for a in got)


def test_stratified_sample(spark):
    first = approx.stratified_transfer_sample(spark, data_dir())
    rows = first.collect()
    again = approx.stratified_transfer_sample(spark, data_dir()).collect()
    assert sorted(r.transfer_id for r in rows) == sorted(r.transfer_id for r in again)
    assert len({r.transfer_id for r in rows}) == len(rows)
    sizes = dict(duck(data_dir()).sql(CURRENT + "SELECT lower(trim(channel)), count(*) FROM cur GROUP BY 1").fetchall())
    got = {}
    for r in rows:
        got[r.channel] = got.get(r.channel, 0) + 1
    for ch, n in sizes.items():
        assert abs(got.get(ch, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_fraud_ring_report(spark):
    con = duck(data_dir())
    rows = con.sql(CURRENT + """SELECT src_account_id, dst_account_id FROM cur WHERE status = 'completed'
        AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL AND src_account_id <> dst_account_id
        AND amount >= 3000""").fetchall()
    edges = {(a, b): 1 for a, b in rows}
    verts = sorted({a for a, _ in rows} | {b for _, b in rows})
    comp = brute.scc(verts, edges)
    want = {v: (c, s) for v, (c, s) in comp.items() if s >= 3}
    got = {r.account_id: (r.ring_id, r.ring_size, r.ring_transfers) for r in
           network.fraud_ring_report(spark, data_dir()).collect()}
    assert {v: g[:2] for v, g in got.items()} == want
    for v, (ring, _, n) in got.items():
        assert n == sum(1 for a, b in rows if comp[a][0] == ring and comp[b][0] == ring)


def test_feed_inflow_counts_each_tx_once(spark):
    rows = streams.stream_feed_institution_inflow(spark, data_dir()).collect()
    keys = [(r.institution_id, r.day) for r in rows]
    assert len(keys) == len(set(keys)) and all(r.n_transfers >= r.n_senders >= 1 for r in rows)


@pytest.mark.parametrize("job", [network.strong_components, network.weak_components])
def test_components_cover_every_account(spark, job):
    rows = job(spark, data_dir()).collect()
    n_accounts = duck(data_dir()).sql("SELECT count(*) FROM accounts").fetchall()[0][0]
    assert len(rows) >= n_accounts and all(r.component <= r.account_id for r in rows)
