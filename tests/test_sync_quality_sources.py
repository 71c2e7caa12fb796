"""Directory sync, quality jobs and sources: reruns, brute-force walks, round trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffgrid.operators import quality, sync
from staffgrid.schemas import TABLE_DDL, USER_COLUMNS
from staffgrid.sources import export
from staffgrid.sources.tables import Tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 5, 9, 0, tzinfo=dt.timezone.utc)


def _user(users_id, email, username, employee_id=None, department="Eng"):
    return (users_id, email, username, "F", "L", None, department, employee_id, None, None, "Employee",
            True, None, None, "h", None, T0, T0)


def _feed_row(user, grants=()):
    return user + (T0, list(grants))


def test_sync_classifies_each_key_and_conflict(spark):
    users = spark.createDataFrame([
        _user("t1", "a@x.io", "alpha", "E1"),
        _user("t2", "b@x.io", "beta", "E2"),
        _user("t3", "c@x.io", "gamma", None),
        _user("t4", "d@x.io", "delta", None),
    ], TABLE_DDL["users"])
    feed = spark.createDataFrame([
        _feed_row(_user("s1", "A@X.io ", "alpha-new", None)),           # matches t1 by email: update
        _feed_row(_user("t2", "b@x.io", "beta", "E2")),                  # same row: unchanged
        _feed_row(_user("s3", "zz@x.io", "GAMMA", None, None)),          # t3 by username, null dept
        _feed_row(_user("s4", "d@x.io", "other", "E2")),                 # t4 by email and t2 by employee id
        _feed_row(_user("s5", "new@x.io", "newbie", None)),              # insert
        _feed_row(_user("s5", "new@x.io", "newbie", None)),              # repeated row counts once
    ], TABLE_DDL["directory_feed"])
    got = {r.users_id: (r.target_users_id, r.action) for r in sync.upsert_users(feed, users).collect()}
    assert got["s1"] == ("t1", "update")
    assert got["s3"] == ("t3", "update")
    assert got["s4"] == (None, "conflict")
    assert got["s5"] == (None, "insert")
    # t2 is claimed by the unchanged copy and by s4's employee id: both conflict.
    assert got["t2"] == (None, "conflict")
    diff = {r.users_id: (r.changed, r.nulled) for r in sync.sync_column_diff(feed, users).collect()}
    assert diff["s3"][1] == ["department"]
    assert "department" in diff["s3"][0] and "email" in diff["s3"][0]


def test_second_sync_changes_nothing(spark, base):
    t = Tables(spark, base)
    summary, run = sync.directory_sync(spark, t.directory_feed, t.users, t.user_roles, t.roles, remap_ids=True)
    first = {r.table: r for r in summary.collect()}
    assert set(first) == {"users", "roles", "user_roles"}
    nu = spark.read.parquet(run.table_path("users"))
    nr = spark.read.parquet(run.table_path("roles"))
    ng = spark.read.parquet(run.table_path("user_roles"))
    again, _ = sync.directory_sync(spark, t.directory_feed, nu, ng, nr, remap_ids=True)
    for r in again.collect():
        assert (r.inserted, r.updated, r.rows_affected) == (0, 0, 0)
    dry = {r.table: r for r in sync.sync_summary(t.directory_feed, t.users, t.user_roles, t.roles).collect()}
    assert dry["users"].inserted == first["users"].inserted
    assert dry["users"].rows_affected == dry["users"].inserted + 2 * dry["users"].updated


def test_unmapped_application_is_refused(spark, base):
    with pytest.raises(sync.UnmappedApplication, match="expense"):
        sync.route_by_app(Tables(spark, base).directory_feed, "expense")


def test_role_permissions_canonical_form(spark):
    rows = [("r1", '{"b": true, "a": false}'), ("r2", "{}"), ("r3", '{"a": 1}'), ("r4", None),
            ("r5", '{"a": tru'), ("r6", '{"a": true, "a": false}'), ("r7", "[true]"), ("r8", '{"a": "true"}')]
    roles = spark.createDataFrame([(i, i, None, p, True, T0, T0) for i, p in rows], TABLE_DDL["roles"])
    got = {r.roles_id: (r.valid, r.canonical, r.n_true, r.n_false)
           for r in sync.role_permissions(roles).collect()}
    assert got == {"r1": (True, '{"a":false,"b":true}', 1, 1), "r2": (True, "{}", 0, 0),
                   "r3": (False, None, None, None), "r4": (False, None, None, None),
                   "r5": (False, None, None, None), "r6": (True, '{"a":false}', 0, 1),
                   "r7": (False, None, None, None), "r8": (False, None, None, None)}


def _walk(managers: dict, u: str):
    seen, cur, depth = {u}, u, 0
    while True:
        m = managers[cur]
        if m is None:
            return depth, cur, False, False
        if m not in managers:
            return depth, cur, False, True
        if m in seen:
            return depth, cur, True, False
        seen.add(m)
        cur, depth = m, depth + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_manager_chains_match_a_walk(spark, scale):
    base = data_dir(scale)
    users = spark.read.parquet(f"{base}/users.parquet")
    managers = {r["users_id"]: r["manager_id"] for r in pq.read_table(f"{base}/users.parquet").to_pylist()}
    got = {r.users_id: (r.depth, r.top_users_id, r.in_cycle, r.dangling)
           for r in quality.manager_chains(spark, users).collect()}
    assert got == {u: _walk(managers, u) for u in managers}


def test_quality_audit_counts_agree_with_checks(spark, base):
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in quality.AUDIT_TABLES}
    counts = {(r.table, r.check): r.violations
              for r in quality.quality_counts(quality.quality_report(tables)).collect()}
    orphans = quality.orphan_rows(tables).groupBy("table").agg(F.countDistinct("row_id").alias("n")).collect()
    for r in orphans:
        assert counts[(r.table, "orphan")] == r.n
    uniq = (quality.unique_violations({n: tables[n] for n in quality.UNIQUE_KEYS}).filter("NOT survivor")
            .groupBy("table").agg(F.countDistinct("row_id").alias("n")).collect())
    for r in uniq:
        assert counts[(r.table, "unique")] == r.n


def test_cascade_leaves_no_new_orphans(spark, base):
    names = ("users", "user_roles", "projects", "project_assignments", "refresh_tokens", "timesheet_entries")
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in names}
    removed, nxt = quality.cascade_delete(tables)
    before = quality.orphan_rows({**{n: spark.read.parquet(f"{base}/{n}.parquet") for n in quality.AUDIT_TABLES}})
    after = quality.orphan_rows({**{n: spark.read.parquet(f"{base}/{n}.parquet") for n in quality.AUDIT_TABLES},
                                 **nxt})
    assert after.select("table", "row_id").subtract(before.select("table", "row_id")).count() == 0
    assert removed.count() == removed.distinct().count()


def test_export_restore_is_exact(spark):
    out = {r.table: r for r in export.export_restore(spark, data_dir("odd")).collect()}
    assert len(out) == 12
    for r in out.values():
        assert r.identical and r.rows_exported == r.rows_restored


def test_restored_rows_are_compared_whole_but_moved_as_digests(spark):
    kind = "id int, text string, at timestamp, amount decimal(5,2), grants array<struct<a: string, b: string>>"
    row = (1, "a", T0, Decimal("1.00"), [(None, "x")])
    table = lambda *rows: spark.createDataFrame(list(rows), kind)
    changed = lambda place, value: (*row[:place], value, *row[place + 1:])
    other = [changed(1, v) for v in (None, "", "a ", "A", "null")] + [
        changed(2, T0 + dt.timedelta(microseconds=1)), changed(3, Decimal("1.01")), changed(3, None)] + [
        changed(4, v) for v in (None, [], [None], [("x", None)], [(None, "x"), None], [("", "x")])]
    assert export.compared(table(row, row, *other), table(*other, row, row)) == (16, 16, True)
    assert export.compared(table(), table()) == (0, 0, True)
    assert export.compared(table(row, row, other[0]), table(row, other[0], other[0])) == (3, 3, False)
    met = export.copies(table(row, *other), table(row, *other)).collect()
    assert len(met) == 15 and all((r.a, r.b) == (1, 1) for r in met)
    # Bytes that are no text, made up for the test, differ from the sign that would be shown for them.
    broken = spark.sql("select cast(x'ff' as string) text")
    assert export.compared(broken, spark.sql("select '\ufffd' text")) == (1, 1, False)
    wide = spark.range(20).selectExpr("repeat(cast(id as string), 5000) text")
    assert {len(r.row) for r in export.copies(wide, wide).collect()} == {32}


def test_table_scan_binds_parameters(spark):
    from staffgrid.sources.tables import table_scan
    base = data_dir("sf0.001")
    assert table_scan(spark, base, "x' OR '1'='1").count() == 0
    assert table_scan(spark, base).columns == list(USER_COLUMNS)


def test_manager_chains_long_lines_and_loops(spark):
    managers = {f"c{i:02d}": (f"c{i + 1:02d}" if i < 39 else None) for i in range(40)}   # line of 40
    managers.update({"t0": "t1", "t1": "t2", "t2": "r0"})                                 # tail into a loop
    managers.update({"r0": "r1", "r1": "r2", "r2": "r0"})                                 # loop of 3
    managers.update({"s": "s", "x": "ghost", "y": "x"})                                   # self, dangling
    users = spark.createDataFrame([_user(u, f"{u}@x.io", u) for u in managers], TABLE_DDL["users"])
    users = users.join(spark.createDataFrame(list(managers.items()), "users_id string, m string"), "users_id") \
        .withColumn("manager_id", F.col("m")).drop("m").select(*USER_COLUMNS)
    got = {r.users_id: (r.depth, r.top_users_id, r.in_cycle, r.dangling)
           for r in quality.manager_chains(spark, users).collect()}
    assert got == {u: _walk(managers, u) for u in managers}


def test_declared_schema_rejects_other_types(spark, tmp_path):
    from staffgrid.sources.tables import read_table
    folder = tmp_path / "bad"
    folder.mkdir()
    spark.createDataFrame([(1, "a")], "users_id int, email string").write.parquet(str(folder / "users.parquet"))
    with pytest.raises(Exception):
        read_table(spark, str(folder), "users").collect()


def test_listing_summaries(spark):
    from staffgrid.operators import listing
    t = Tables(spark, data_dir("sf0.01"))
    page = listing.list_time_entries(t.timesheet_entries, t.users, t.projects, page=2, page_size=7).collect()
    summary = listing.time_entries_summary(t.timesheet_entries, t.users, t.projects, page=2, page_size=7).first()
    assert [r.position for r in page] == list(range(8, 15))
    assert all(r.total == summary.total for r in page)
    assert summary.total_pages == -(-summary.total // 7)
    with pytest.raises(listing.PagingError):
        listing.list_users(t.users, page=0)
    with pytest.raises(listing.PagingError):
        listing.user_search_summary(t.users, page_size=101)
    assert listing.paginate(t.users, page_size=500).count() == 100
    past = listing.list_users(t.users, page=1000)
    assert past.count() == 0


def test_clean_sync_publishes_and_conflicting_sync_does_not(spark):
    from staffgrid.plans.lake import latest_published
    role = ("r1", "Employee", None, "{}", True, T0, T0)
    grant = ("g1", T0, True, dict(zip(("roles_id", "name", "description", "permissions", "is_active",
                                       "created_at", "updated_at"), role)))
    users = spark.createDataFrame([_user("t1", "a@x.io", "alpha")], TABLE_DDL["users"])
    roles = spark.createDataFrame([role], TABLE_DDL["roles"])
    grants = spark.createDataFrame([], TABLE_DDL["user_roles"])
    feed = spark.createDataFrame([_feed_row(_user("s1", "new@x.io", "newbie"), [grant])], TABLE_DDL["directory_feed"])
    summary, run = sync.directory_sync(spark, feed, users, grants, roles, app_name="organization_setup")
    got = {r.table: (r.inserted, r.updated, r.unchanged, r.conflicts, r.published) for r in summary.collect()}
    assert got == {"users": (1, 0, 0, 0, True), "roles": (0, 0, 1, 0, True), "user_roles": (1, 0, 0, 0, True)}
    assert latest_published(spark, "directory_sync/organization_setup_database") == run.path
    clash = spark.createDataFrame([_feed_row(_user("s1", "a@x.io", "x1")), _feed_row(_user("s2", "A@x.io", "x2"))],
                                  TABLE_DDL["directory_feed"])
    summary2, run2 = sync.directory_sync(spark, clash, users, grants, roles, app_name="organization_setup")
    assert {r.published for r in summary2.collect()} == {False}
    assert latest_published(spark, "directory_sync/organization_setup_database") == run.path


def test_new_shared_keys_and_new_orphans_forbid_publication(spark):
    def records(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))
    users = "users_id email username employee_id action"
    one = ("s1", "new@x.io", "x1", None, "insert")
    roles = records("roles_id name action", ("r1", "Employee", "unchanged"))
    held = records("users_id", ("s1",)), records("roles_id", ("r1",))

    def ok(new_users, grant):
        grants = records("user_roles_id users_id roles_id action", grant)
        return sync.publishable(records(users, *new_users), roles, grants, *held).first()["ok"]
    assert ok([one], ("g1", "s1", "r1", "insert"))
    assert not ok([one, ("s2", "NEW@x.io ", "x2", None, "insert")], ("g1", "s1", "r1", "insert"))
    assert not ok([one], ("g1", "nobody", "r1", "insert"))
    assert ok([one], ("g1", "nobody", "r1", "unchanged"))


def test_routed_rows_land_under_their_database_folder(spark, tmp_path):
    import os
    from staffgrid.plans.lake import latest_published
    out = sync.run_route_by_app(spark, data_dir("sf0.001"), app_name="organization_setup")
    assert {r.target_db for r in out.select("target_db").distinct().collect()} == {"organization_setup_database"}
    path = latest_published(spark, "route_by_app")
    assert os.path.isdir(os.path.join(path, "routed", "target_db=organization_setup_database"))
