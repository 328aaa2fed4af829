"""Plan shape of the main jobs: no Python UDFs, no nested-loop or cartesian joins,
and pruned, filtered scans with per-key group limits before the dedup shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartwright.plans import jobs

JOBS = [
    jobs.order_fact_job,
    jobs.order_fact_booked_job,
    jobs.daily_revenue_booked_job,
    jobs.revenue_reconciliation_job,
    jobs.refund_fact_job,
    jobs.order_reconciliation_job,
    jobs.product_revenue_job,
    jobs.merchant_monthly_revenue_job,
    jobs.order_merchant_at_order_time_job,
    jobs.repeated_row_report_job,
    jobs.foreign_key_check_job,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan
    assert "ReadSchema" in plan


def test_dedup_pushes_filters_and_prunes_columns(spark, data_dir):
    plan = _plan(jobs.daily_revenue_booked_job(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [IsNotNull(line_item_id)]" in plan
    lines_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "line_item_id" in line]
    assert lines_schema and all("product_id" not in line for line in lines_schema)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [jobs.daily_revenue_booked_job, jobs.daily_revenue_job, jobs.revenue_reconciliation_job])
def test_reports_without_merchant_columns_never_read_merchants(spark, data_dir, job):
    assert "merchant_name" not in _plan(job(spark, str(data_dir / "sf0.001")))


def test_foreign_keys_are_checked_without_joins_or_sorts(spark, data_dir):
    plan = _plan(jobs.foreign_key_check_job(spark, str(data_dir / "sf0.001")))
    assert "Join" not in plan and "Sort" not in plan
