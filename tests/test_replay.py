"""Session replay: the whole timeline against DuckDB, cut timelines, and one session's life."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffgrid.operators import replay, sessions
from staffgrid.plans.lake import latest_published, new_run_id
from staffgrid.schemas import TABLE_DDL
from staffgrid.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

KEY = "made-up key for this test"
DAY = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_timeline(spark, folder):
    assert_same_rows(replay.run_session_replay(spark, data_dir(folder)), duck(data_dir(folder)), replay.SESSION_REPLAY_SQL)


def test_a_cut_timeline_gives_the_same_rows(spark):
    tables, name, rows = Tables(spark, data_dir("odd")), f"cut/{new_run_id()}", []
    for until in (DAY - dt.timedelta(days=12), DAY + dt.timedelta(days=20), None):
        part = rows_of_spark(replay.replay(tables, name, sessions.SAMPLE_SIGNING_KEY, until))
        if until:
            state = latest_published(spark, name)
            assert rows_of_spark(replay.replay(tables, name, sessions.SAMPLE_SIGNING_KEY, until)) == part
            assert latest_published(spark, name) == state
        rows += part
    assert sorted(rows, key=repr) == rows_of_spark(replay.run_session_replay(spark, data_dir("odd")))
    with pytest.raises(ValueError):
        replay.replay(tables, name, sessions.SAMPLE_SIGNING_KEY, DAY)


class Given(Tables):
    """Tables made up by a test; columns that are left out are null."""

    def __init__(self, spark, **rows):
        super().__init__(spark, "")
        for name in ("users", "roles", "user_roles", "refresh_tokens", "login_attempts", "request_log", "user_changes"):
            empty = spark.createDataFrame([], TABLE_DDL[name])
            given = [{c: r.get(c) for c in empty.columns} for r in rows.get(name, [])]
            self._cache[name] = spark.createDataFrame([tuple(g.values()) for g in given], empty.schema) if given else empty


def test_issued_token_refreshes_until_its_user_logs_out(spark):
    hour = lambda n: DAY + dt.timedelta(hours=n)
    people = dict(users=[{"users_id": "u1", "username": "ann", "email": "ann@example.test", "is_active": True}],
                  roles=[{"roles_id": "r1", "name": "Employee", "is_active": True}],
                  user_roles=[{"user_roles_id": "g1", "users_id": "u1", "roles_id": "r1", "is_active": True}])
    login = lambda n, t: {"attempt_id": n, "ts": t, "channel": "password", "identifier": "ANN ", "password_ok": True}
    name = f"life/{new_run_id()}"
    first = replay.replay(Given(spark, **people, login_attempts=[login(1, hour(0)), login(2, hour(1))]), name, KEY, hour(2)).collect()
    assert {r.verdict for r in first} == {"ok"}
    issued = spark.createDataFrame([(1, "u1", hour(0)), (2, "u1", hour(1))], "attempt_id long, users_id string, ts timestamp")
    one, two = (r.token for r in issued.select(sessions.refresh_token(KEY).alias("token"), "attempt_id").orderBy("attempt_id").collect())
    ask = lambda n, path, token, t: {"request_id": n, "ts": t, "path": path, "refresh_token": token}
    log = [ask(1, sessions.REFRESH_PATH, one, hour(3)), ask(2, sessions.LOGOUT_PATH, one, hour(4)), ask(3, sessions.REFRESH_PATH, one, hour(5)),
           ask(4, sessions.REFRESH_PATH, two, hour(5)), ask(5, sessions.REFRESH_PATH, two, hour(7)), ask(6, sessions.LOGOUT_PATH, two, hour(8)),
           ask(7, sessions.REFRESH_PATH, one[:-2] + "xx", hour(3))]
    change = {"seq": 1, "ts": hour(6), "action": "change_password", "actor_id": "u1", "target_id": "u1", "current_password_ok": True, "new_password_hash": "h2"}
    later = Given(spark, **people, request_log=log + log[:2], user_changes=[change])
    got = {(r.kind, r.event_id): (r.verdict, r.users_id, r.revoked) for r in replay.replay(later, name, KEY).collect()}
    assert got == {("refresh", 1): ("valid", "u1", 0), ("logout", 2): ("revoked", None, 1), ("refresh", 3): ("invalid", None, 0),
                   ("refresh", 4): ("valid", "u1", 0), ("refresh", 5): ("invalid", None, 0), ("logout", 6): ("no_change", None, 0),
                   ("refresh", 7): ("invalid", None, 0), ("password_change", 1): ("changed", "u1", 1)}
    state = latest_published(spark, name)
    user = spark.read.parquet(f"{state}/users").first()
    assert (user.password_hash, user.last_login.hour) == ("h2", 13)
    for table in ("users", "refresh_tokens", "timeline", "lives"):
        text = spark.read.parquet(f"{state}/{table}").select(F.to_json(F.struct("*"))).collect()
        assert not any(one in r[0] or two in r[0] for r in text)


def test_a_signing_key_is_required(spark, monkeypatch):
    monkeypatch.delenv(sessions.SIGNING_KEY_ENV)
    with pytest.raises(ValueError):
        sessions.signing_key(spark)
