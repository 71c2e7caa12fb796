"""Plan shape: pushdown and pruning reach the scans, no Python in the hot paths, few shuffles."""

from __future__ import annotations

import pytest

from staffgrid.operators import directory, listing, lookups, sessions, traffic
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    base = data_dir("sf0.001")
    plan = _plan(listing.run_count_total(spark, base))
    assert "GreaterThanOrEqual(work_date,2024-01-01)" in plan
    assert "LessThanOrEqual(work_date," in plan
    users_scan = [line for line in plan.splitlines() if "users.parquet" in line]
    assert users_scan and all("password_hash" not in line for line in users_scan)


def test_rate_limit_ranking_shuffles_rows_once(spark):
    df = traffic.run_rate_limit_verdicts(spark, data_dir("sf0.001"))
    exchanges = [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line]
    # Raw rows move only on (client, window, slice); the other exchange carries per-slice counts.
    assert all("request_id" not in line for line in exchanges)
    assert any("slice" in line and "REPARTITION_BY_COL" in line for line in exchanges)


@pytest.mark.parametrize("job", [
    directory.run_user_details_with_roles, lookups.run_identity_conflicts, sessions.run_audit_local_tokens,
    sessions.run_valid_refresh_tokens, traffic.run_latency_quantiles, traffic.run_approx_distinct_clients,
])
def test_no_python_or_nested_loops(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan


def test_natural_key_lookups_are_equi_joins(spark):
    plan = _plan(lookups.run_users_by_email_or_username(spark, data_dir("sf0.001")))
    assert "collationkey" in plan
    assert "NestedLoop" not in plan


def test_tokens_are_decoded_without_a_character_map(spark):
    plan = _plan(sessions.run_audit_local_tokens(spark, data_dir("sf0.001")))
    assert "unbase64(" in plan and "translate(" not in plan
