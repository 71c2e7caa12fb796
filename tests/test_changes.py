"""Change batches on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from staffgrid.operators import changes, lookups
from staffgrid.schemas import TABLE_DDL

T0 = dt.datetime(2024, 1, 5, 9, 0, tzinfo=dt.timezone.utc)

ADMIN_ROLE = "r-admin"
EMP_ROLE = "r-emp"


def _users(spark, rows):
    full = []
    for users_id, email, username, active in rows:
        full.append((users_id, email, username, "F", "L", None, None, None, None, None, "Employee", active,
                     None, None, "h", None, T0, T0))
    return spark.createDataFrame(full, TABLE_DDL["users"])


def _roles(spark, with_employee=True):
    rows = [(ADMIN_ROLE, "Admin", None, "{}", True, T0, T0)]
    if with_employee:
        rows.append((EMP_ROLE, "Employee", None, "{}", True, T0, T0))
    rows.append(("r-emp-lower", "employee ", None, "{}", True, T0, T0))
    return spark.createDataFrame(rows, TABLE_DDL["roles"])


def _grants(spark):
    return spark.createDataFrame([("g1", "admin", ADMIN_ROLE, T0, True),
                                  ("g2", "lazy-admin", ADMIN_ROLE, T0, False)], TABLE_DDL["user_roles"])


def _change(seq, actor, action, target=None, email=None, username=None, password=None,
            first="Ann", last="Lee", group=None, is_active=None, is_admin=None, new_hash=None, ok=None):
    return (seq, T0 + dt.timedelta(minutes=seq), actor, action, target, email, username, password,
            first, last, group, is_active, is_admin, new_hash, ok)


@pytest.fixture()
def world(spark):
    users = _users(spark, [("admin", "boss@example.com", "boss", True),
                           ("lazy-admin", "lazy@example.com", "lazy", True),
                           ("u1", "José@Example.com ", "jose", True),
                           ("u2", "old@example.com", "old", False)])
    return users, _grants(spark), _roles(spark)


def test_validation_codes_in_order(spark):
    rows = [_change(1, None, "register", email=None, username="ab", password="short"),
            _change(2, None, "register", email="a b@x.io", username="x" * 101, password="p" * 101,
                    first="f" * 101),
            _change(3, "u1", "update", email="fine@x.io"),
            _change(4, "u1", "update", username="ab"),
            _change(5, None, "create", email="ok@x.io", username="abc", password="12345678")]
    df = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    got = {r.seq: (r.valid, r.errors) for r in changes.validate_user_records(df).collect()}
    assert got[1] == (False, ["email_missing", "username_length", "password_length"])
    assert got[2] == (False, ["email_invalid", "username_length", "password_length", "first_name_length"])
    assert got[3] == (True, [])
    assert got[4] == (False, ["username_length"])
    assert got[5] == (True, [])


def test_authorization_rules(spark, world):
    users, grants, roles = world
    rows = [_change(1, None, "register"), _change(2, None, "view", target="u1"),
            _change(3, "admin", "delete", target="admin"), _change(4, "admin", "delete", target="u1"),
            _change(5, "u1", "delete", target="u2"), _change(6, "u1", "view", target="u1"),
            _change(7, "u1", "view", target="admin"), _change(8, "lazy-admin", "create"),
            _change(9, "u1", "change_password", target="u1"), _change(10, "u2", "list"),
            _change(11, "admin", "change_password", target="u1"), _change(12, "u1", "list")]
    df = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    got = {r.seq: r.verdict for r in changes.authorize_actions(df, users, grants, roles).collect()}
    assert got == {1: "allowed", 2: "unauthenticated", 3: "self_delete", 4: "allowed", 5: "forbidden",
                   6: "allowed", 7: "forbidden", 8: "forbidden", 9: "allowed", 10: "unauthenticated",
                   11: "forbidden", 12: "allowed"}


def test_registrations_and_default_role(spark, world):
    users, grants, roles = world
    rows = [_change(1, None, "register", email="new@x.io", username="newbie", password="12345678"),
            _change(2, None, "register", email="NEW@x.io", username="other", password="12345678"),
            _change(3, None, "register", email="jose@example.com", username="zzz", password="12345678"),
            _change(4, None, "register", email="third@x.io", username="third", password="12345678",
                    last=None),
            _change(5, "u1", "create", email="c@x.io", username="ccc", password="12345678"),
            _change(6, "admin", "create", email="c2@x.io", username="OLD", password="12345678"),
            _change(7, "admin", "create", email="c3@x.io", username="c3c", password="12345678", group="Ops")]
    df = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    got = {r.seq: r.verdict for r in changes.register_users(df, users, grants, roles).collect()}
    assert got == {1: "created", 2: "duplicate_in_batch", 3: "duplicate_existing", 4: "missing_name",
                   5: "forbidden", 6: "duplicate_existing", 7: "created"}
    grants_out = changes.assign_default_role(df, users, grants, roles).collect()
    assert [(g.roles_id, g.is_active) for g in grants_out] == [(EMP_ROLE, True)]
    none = changes.assign_default_role(df, users, grants, _roles(spark, with_employee=False))
    assert none.count() == 0


def test_patches_fold_in_seq_order(spark, world):
    users, grants, roles = world
    rows = [_change(1, "u1", "update", target="u1", first="A", last=None),
            _change(2, "u1", "update", target="u1", first=None, last="B", is_admin=True),
            _change(3, "u1", "update", target="u1", first=None, last=None, email="boss@example.com"),
            _change(4, "admin", "update", target="u2", first=None, last=None, is_active=True),
            _change(5, "admin", "update", target="ghost", first="G", last=None),
            _change(6, "u1", "update", target="u1", first=None, last=None)]
    df = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    verdicts = {r.seq: r.verdict for r in changes.patch_verdicts(df, users, grants, roles).collect()}
    assert verdicts == {1: "applied", 2: "applied", 3: "rejected", 4: "applied", 5: "unknown", 6: "applied"}
    patched = {r.users_id: r for r in changes.patch_users(df, users, grants, roles).collect()}
    assert set(patched) == {"u1", "u2"}
    assert (patched["u1"].first_name, patched["u1"].last_name, patched["u1"].is_admin) == ("A", "B", None)
    assert patched["u1"].updated_at == T0.replace(tzinfo=None) + dt.timedelta(minutes=2)
    assert patched["u2"].is_active is True


def test_every_change_gets_one_verdict(spark, base):
    ch = spark.read.parquet(f"{base}/user_changes.parquet")
    users = spark.read.parquet(f"{base}/users.parquet")
    ur = spark.read.parquet(f"{base}/user_roles.parquet")
    roles = spark.read.parquet(f"{base}/roles.parquet")
    out = changes.user_admin_batch(ch, users, ur, roles)
    rows = out.collect()
    assert len(rows) == ch.count()
    assert len({r.seq for r in rows}) == len(rows)
    assert all(r.verdict is not None for r in rows)


def test_surrogate_ids_are_stable(spark):
    df = spark.createDataFrame([_change(1, None, "register", email=" A@x.io "),
                                _change(2, None, "create", email="a@x.io")], TABLE_DDL["user_changes"])
    rows = changes.surrogate_keys(df).collect()
    assert len(rows) == 1 and rows[0].email_key == "a@x.io" and len(rows[0].users_id) == 36


def test_lookup_ignores_case_accents_and_trailing_spaces(spark, world):
    users, _, _ = world
    df = spark.createDataFrame([_change(1, None, "register", email="jose@example.COM", username=" jose"),
                                _change(2, None, "register", email=None, username="JOSE  ")],
                               TABLE_DDL["user_changes"])
    got = {(r.seq, r.users_id, r.matched_email, r.matched_username)
           for r in lookups.users_by_email_or_username(df, users).collect()}
    assert got == {(1, "u1", True, False), (2, "u1", False, True)}


def test_rotation_updates_hash_and_revokes_tokens(spark, world):
    users, grants, roles = world
    # u1 needs a grant to an existing role to be eligible.
    grants = grants.unionByName(spark.createDataFrame([("g3", "u1", EMP_ROLE, T0, False)], TABLE_DDL["user_roles"]))
    rows = [_change(1, "u1", "change_password", target="u1", new_hash="h-1", ok=True),
            _change(2, "u1", "change_password", target="u1", new_hash="h-2", ok=True),
            _change(3, "u1", "change_password", target="u1", new_hash="h-3", ok=False),
            _change(4, "admin", "change_password", target="u1", new_hash="h-4", ok=True),
            _change(5, "u2", "change_password", target="u2", new_hash="h-5", ok=True)]
    df = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    verdicts = {r.seq: r.verdict for r in changes.rotate_credentials(df, users, grants, roles).collect()}
    assert verdicts == {1: "changed", 2: "changed", 3: "wrong_password", 4: "forbidden", 5: "not_found"}
    judged = changes.password_change_verdicts(df, users, grants, roles)
    rotated = changes.rotated_users(judged)
    nxt = {r.users_id: r for r in changes.next_users_snapshot(users, rotated=rotated).collect()}
    assert nxt["u1"].password_hash == "h-2"
    assert nxt["u1"].updated_at == T0.replace(tzinfo=None) + dt.timedelta(minutes=2)
    assert nxt["u2"].password_hash == "h"
    later = T0 + dt.timedelta(days=30)
    tokens = spark.createDataFrame([(1, "u1", "a" * 64, later, False, T0), (2, "u1", "b" * 64, T0, None, T0),
                                    (3, "u1", "c" * 64, later, True, T0), (4, "u2", "d" * 64, later, False, T0)],
                                   TABLE_DDL["refresh_tokens"])
    next_tokens, changed = changes.revoke_for_users(tokens, rotated)
    assert sorted(r.id for r in changed.collect()) == [1, 2]
    assert {r.id: r.is_revoked for r in next_tokens.collect()} == {1: True, 2: True, 3: True, 4: False}


def test_published_runs_are_found_by_readers(spark, base):
    from staffgrid.plans.lake import latest_published
    verdicts = changes.run_register_users(spark, base)
    path = latest_published(spark, "register_users")
    assert path is not None
    users = spark.read.parquet(f"{path}/users")
    created = verdicts.filter("verdict = 'created'").count()
    assert users.count() == spark.read.parquet(f"{base}/users.parquet").count() + created
    assert users.select("users_id").distinct().count() == users.count()


def test_changes_of_one_batch_never_share_an_email_or_username(spark, world):
    users, grants, roles = world
    rows = [_change(1, "u1", "update", "u1", email="same@x.io", username="shared"),
            _change(2, "admin", "update", "admin", email="SAME@x.io", username="boss2"),
            _change(3, "admin", "update", "u2", username="Shared", email="fresh@x.io"),
            _change(4, None, "register", email="fresh@x.io", username="newcomer", password="12345678")]
    log = spark.createDataFrame(rows, TABLE_DDL["user_changes"])
    reg = changes._registration_verdicts(log, users, grants, roles)
    pat = changes._patch_verdicts(log, users, grants, roles)
    assert {r.verdict for r in pat.collect()} == {"applied"}
    got = {r.users_id: (r.email, r.username) for r in changes.patched_users(pat, users, changes.lost_identities(pat, reg)).collect()}
    assert got == {"u1": ("same@x.io", "shared"), "admin": ("boss@example.com", "boss2"), "u2": ("old@example.com", "old")}
