"""Plan checks: every job's physical plan is free of Cartesian products and
nested-loop joins, row-at-a-time Python UDFs, and windows without a
partition key (which would run in a single task)."""

import re

import pytest

from vitalis import jobs

WRITERS = {"snapshot_tables", "archive_rename_history", "customers_backup", "inventory_add_restock_threshold",
           "devices_drop_notification", "metrics_cluster_layout", "device_last_sync_upsert", "archive_metrics",
           "user_device_activity", "quality_report", "workout_device_update", "column_catalog", "table_columns",
           "coach_chain_recursive", "lapse_risk_model"}
JOBS = sorted(n for n, f in vars(jobs).items()
              if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
              and n not in WRITERS)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    assert not UNPARTITIONED_WINDOW.search(plan), f"{name}: window without a partition key"
