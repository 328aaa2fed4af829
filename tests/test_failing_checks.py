"""A run stops on failed data tests and goes on after warnings."""

from __future__ import annotations

import pytest

from cartwright.operators.quality import FailedChecksError, require_passing

SCHEMA = "check_name string, severity string, failures long, status string"


def test_errors_stop_the_run_and_warnings_pass(spark):
    good = [("unique_order_fact_order_id", "error", 0, "pass"), ("revenue_reconciliation", "warn", 1, "warn")]
    require_passing(spark.createDataFrame(good, SCHEMA))
    bad = [("not_null_stg_orders_order_id", "error", 3, "error"), ("unique_stg_orders_order_id", "error", 2, "error")]
    with pytest.raises(FailedChecksError, match=r"not_null_stg_orders_order_id \(3\), unique_stg_orders_order_id \(2\)"):
        require_passing(spark.createDataFrame(good + bad, SCHEMA))
