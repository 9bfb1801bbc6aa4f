"""Physical plans: no Cartesian products or Python UDFs, and narrow scans."""

import re

import pytest

from netframe.plans import approx, behaviour, network, reports, visuals
from tests.helpers import data_dir

JOBS = [
    reports.cross_border_corridors, reports.channel_status_counts, reports.describe_amounts,
    reports.volume_rollup, reports.rank_receivers_by_country, reports.rolling_sender_velocity,
    reports.daily_flow_report, reports.transfers_with_parties, reports.convert_to_usd,
    visuals.amount_box_by_channel, visuals.transfer_facets, visuals.sender_treemap,
    visuals.transfer_page, network.account_degrees, network.clustering_triangles,
    network.round_trip_triangles, network.shared_payee_projection, behaviour.sender_amount_outliers,
    behaviour.pass_through_days, approx.approx_amount_quantiles,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python(spark, job):
    plan = _plan(job(spark, data_dir()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.channel_status_counts(spark, data_dir()))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    needed = {"transfer_id", "channel", "status", "ingested_at"}
    read = [{c.split(":")[0] for c in s.split(",")} for s in schemas]
    assert all(cols <= needed for cols in read) and needed in read


def test_quote_filter_reaches_the_scan(spark):
    plan = _plan(reports.convert_to_usd(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(usd_per_unit)" in plan
