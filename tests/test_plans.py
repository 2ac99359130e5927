"""Check that every plan has reference SQL, except those covered by dedicated tests."""

from __future__ import annotations

import pytest

from farebox.plans import discover_plans
from tests.comparing import get_reference_sql

PLANS = {
    name: plan for name, plan in discover_plans().items() if get_reference_sql(plan)
}
MAX_CONCURRENT_RUNS = 6


def test_only_plans_with_dedicated_tests_lack_reference_sql():
    assert discover_plans().keys() - PLANS.keys() == {
        "approx_distinct_counts",
        "publish_green_messages",
        "publish_ride_messages",
        "repartition_file_report",
        "scan_cost_comparison",
        "tip_model_predict",
        "tip_model_train",
    }
