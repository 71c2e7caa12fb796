"""The history of grants: odd snapshots, and how often their rows are shuffled."""

from __future__ import annotations

import datetime as dt

from staffgrid.operators import access


def test_history_of_odd_snapshots(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    taken = spark.createDataFrame([(day(n),) for n in (1, 2, 4, 5, 5)], "taken_at timestamp")
    held = [(day(n), "steady", "u", "r") for n in (1, 2, 2, 4, 5)]  # copied within a snapshot
    held += [(day(n), "back", "u", "r") for n in (1, 4, 4, 4)]
    held += [(day(n), None, None, "r") for n in (2, 4)]
    held += [(day(3), "steady", "u", "r"), (None, "never", "u", "r")]  # of no snapshot that was taken
    snapshots = spark.createDataFrame(held, "taken_at timestamp, user_roles_id string, users_id string, roles_id string")
    history = access.grant_history(snapshots, taken)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "user_roles_id" in x]) == 1
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        ("steady", "u", "r", day(1), None), ("back", "u", "r", day(1), day(2)), ("back", "u", "r", day(4), day(5)),
        (None, None, "r", day(2), day(5))], key=str)
    assert access.grant_history(snapshots.limit(0), taken).isEmpty()
