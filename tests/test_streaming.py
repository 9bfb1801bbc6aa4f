"""Streaming jobs fed in several arrival batches, stopped and restarted.

The tests cut the real tables into arrival-ordered files (input made up for
the test from the given tables) and drop them into a source folder in two
rounds, restarting the stream in between; the final tables must equal the
same result stated in SQL over the whole input.
"""

import os
import tempfile
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netframe.streaming import jobs, positions
from netframe.streaming.state import KeyedTable
from tests.helpers import assert_same_rows, data_dir, duck

CUTS = {
    "transfers": ("ingested_at", ["2025-05-01", "2025-09-01", "2026-01-01", "2026-04-01"]),
    "account_updates": ("recorded_at", ["2025-06-01", "2025-12-01", "2026-03-01"]),
    "feed_messages": ("received_at", ["2025-06-01", "2025-12-01", "2026-03-01"]),
    "instant_payments": ("settled_at", ["2025-07-01", "2026-02-01"]),
}


def _pieces(name):
    col, cuts = CUTS[name]
    table = pq.read_table(os.path.join(data_dir(), f"{name}.parquet"))
    ts = table[col]
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = None
        for op, b in ((pc.greater_equal, lo), (pc.less, hi)):
            if b is None:
                continue
            m = op(ts, pc.strptime(b, format="%Y-%m-%d", unit="us"))
            mask = m if mask is None else pc.and_(mask, m)
        out.append(table.filter(mask))
    return out


def _run_in_two_rounds(names, run):
    root = tempfile.mkdtemp(prefix="netframe-stream-")
    tables = {name: _pieces(name) for name in names.split()}
    for name in tables:
        os.makedirs(os.path.join(root, "src", name))
    for second in (False, True):
        for name, pieces in tables.items():
            half = len(pieces) // 2
            for i, piece in enumerate(pieces):
                if (i >= half) == second:
                    pq.write_table(piece, os.path.join(root, "src", name, f"part-{i:03d}.parquet"))
        run(os.path.join(root, "src"), os.path.join(root, "out"))
    # a restart with nothing new changes nothing
    return run(os.path.join(root, "src"), os.path.join(root, "out"))


@pytest.mark.parametrize("name,source,run,sql", [
    ("dedupe", "transfers", jobs.run_dedupe_transfers, jobs.STREAM_DEDUPE_TRANSFERS_SQL),
    ("velocity", "transfers", jobs.run_velocity_alerts, jobs.STREAM_VELOCITY_ALERTS_SQL.replace(">= 5", ">= 2")),
    ("hourly", "transfers", jobs.run_hourly_channel_volume, jobs.STREAM_HOURLY_CHANNEL_VOLUME_SQL),
    ("state", "account_updates", jobs.run_account_state, jobs.STREAM_ACCOUNT_STATE_SQL),
    ("sessions", "transfers", jobs.run_sender_sessions, jobs.STREAM_SENDER_SESSIONS_SQL),
    ("positions", "transfers instant_payments", positions.run_account_positions, positions.STREAM_ACCOUNT_POSITIONS_SQL),
])
def test_stream_matches_batch_result(spark, name, source, run, sql):
    if name == "velocity":
        def go(s, o):
            return jobs.run_velocity_alerts(spark, s, o, threshold=2)
    else:
        def go(s, o):
            return run(spark, s, o)
    got = _run_in_two_rounds(source, go).collect()
    want = duck(data_dir()).sql(sql).fetchall()
    assert len(want) > 0
    assert_same_rows(got, want)


def test_ingest_feed_counts_each_tx_once(spark):
    got = _run_in_two_rounds("feed_messages", lambda s, o: jobs.run_ingest_feed(spark, s, o))
    rows = got.collect()
    ids = [r.transfer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(r.amount is not None and r.amount > 0 and len(r.currency) == 3 for r in rows)


@pytest.mark.parametrize("job, table, key", [
    (jobs.run_dedupe_transfers, "transfers", "transfer_id"), (jobs.run_hourly_channel_volume, "transfers", "window_start"),
    (jobs.run_sender_sessions, "transfers", "src_account_id"), (jobs.run_account_state, "account_updates", "account_id"),
    (jobs.run_ingest_feed, "feed_messages", "transfer_id")])
def test_tables_without_files_give_empty_results(spark, tmp_path, job, table, key):
    (tmp_path / "in" / table).mkdir(parents=True)
    result = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert key in result.columns and result.count() == 0


@pytest.mark.parametrize("run, table, log", [
    (jobs.run_ingest_feed, "feed_messages", "offsets"),
    (jobs.run_hourly_channel_volume, "transfers", "versions"),
    (jobs.run_sender_sessions, "transfers", "sessions"),
    (partial(jobs.run_velocity_alerts, threshold=1), "transfers", "alerts"),
    (jobs.run_dedupe_transfers, "transfers", "transfers"),
    (jobs.run_account_state, "account_updates", "state"),
    (lambda spark, source, out: jobs.run_feed_institution_inflow(spark, source, out, jobs.feed_accounts(spark, data_dir())),
     "feed_messages", "daily"),
])
def test_a_backlog_of_files_is_one_batch(spark, tmp_path, run, table, log):
    source = tmp_path / "in" / table
    source.mkdir(parents=True)
    rows = pq.read_table(os.path.join(data_dir(), f"{table}.parquet")).slice(0, 60)
    for i in range(6):
        pq.write_table(rows.slice(10 * i, 10), source / f"part-{i}.parquet")
    assert run(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() > 0
    assert [p.name for p in (tmp_path / "out" / log).glob("**/batch=*")] == ["batch=0"]


def test_keyed_table_reads_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, v long", F.floor(F.col("id") / 100))

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id long, v long")

    def update(new, batch_id):
        old = table.near(new, batch_id)
        read = len(old.inputFiles())
        table.replace(old.join(new.select("id"), "id", "left_anti").unionByName(new), batch_id)
        return read

    assert table.rows().count() == 0
    update(rows(*[(i, 0) for i in range(0, 1000, 50)]), 0)
    for batch_id in range(1, 5):
        assert update(rows((900 + batch_id, batch_id)), batch_id) == 1
    update(rows((0, 7), (904, 8)), 5)
    update(rows((0, 7), (904, 9)), 5)
    update(rows(), 6)
    want = {i: 0 for i in range(0, 1000, 50)} | {900 + i: i for i in range(1, 5)} | {0: 7, 904: 9}
    assert {r.id: r.v for r in table.rows().collect()} == want and table.rows().count() == len(want)
