"""Replay of logins, refreshes, logouts and password changes against the stored tokens.

Events are not stepped through one by one. A token's life is bounded by two facts: when it
was stored, and the first later logout with its hash or password change of its user. With
these ends known, every event is judged on its own.

A replay can stop at any instant. It publishes the users and tokens as they are then, and
the next stretch goes on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.operators import sessions
from staffgrid.operators.changes import ROTATE_CREDENTIALS_SQL, next_users_snapshot, password_change_verdicts, rotated_users
from staffgrid.operators.directory import is_true
from staffgrid.plans.lake import Run, latest_published, new_run_id
from staffgrid.sources.tables import Tables

# Events of one instant are ordered by the table they come from, then by id.
FROM_LOGINS, FROM_REQUESTS, FROM_CHANGES = range(3)
COLUMNS = ("kind", "event_id", "verdict", "users_id", "revoked")


def moment(source: int, event_id: str) -> Column:
    return F.struct("ts", F.lit(source).alias("source"), F.col(event_id).alias("event_id")).alias("at")


def stored_at(ts: str) -> Column:
    """A token is there for all events of the instant in which it was stored."""
    return F.struct(F.col(ts).alias("ts"), F.lit(-1).alias("source"), F.lit(0).cast("long").alias("event_id"))


def timeline(attempts: DataFrame, log: DataFrame, changes: DataFrame, users: DataFrame, user_roles: DataFrame,
             roles: DataFrame, key: str) -> DataFrame:
    """All events: kind, at, verdict and users_id as far as tokens don't matter, token_hash, new_password_hash.

    A refresh is 'valid' here if its claims hold and its user is active. Tokens are hashed
    before rows are moved.
    """
    text = lambda name: F.lit(None).cast("string").alias(name)
    ok = F.col("users_id").isNotNull() & is_true("password_ok")
    logins = sessions.resolve_identifiers(attempts, users).select(
        F.lit("login").alias("kind"), moment(FROM_LOGINS, "attempt_id"), F.when(ok, "ok").otherwise("bad_credentials").alias("verdict"),
        F.when(ok, F.col("users_id")).alias("users_id"), text("token_hash"), text("new_password_hash"))
    logouts = sessions.logouts(log).select(
        F.lit("logout").alias("kind"), moment(FROM_REQUESTS, "request_id"), F.lit("no_change").alias("verdict"),
        text("users_id"), "token_hash", text("new_password_hash"))
    active = users.filter(is_true("is_active")).select(F.col("users_id").alias("sub"), F.lit(True).alias("active"))
    claimed = sessions.refresh_requests(log, key).withColumn("sub", F.when(
        sessions.refresh_claims_ok(F.col("t"), F.col("ts")), F.col("t.sub")).otherwise(F.concat(F.lit("\0"), F.col("request_id").cast("string"))))
    refreshes = claimed.join(active, "sub", "left").select(
        F.lit("refresh").alias("kind"), moment(FROM_REQUESTS, "request_id"), F.when(is_true("active"), "valid").otherwise("invalid").alias("verdict"),
        F.when(is_true("active"), F.col("sub")).alias("users_id"), "token_hash", text("new_password_hash"))
    changed = F.col("verdict") == "changed"
    rotations = password_change_verdicts(changes, users, user_roles, roles).select(
        F.lit("password_change").alias("kind"), moment(FROM_CHANGES, "seq"), "verdict",
        F.when(changed, F.col("target_id")).alias("users_id"), text("token_hash"), F.when(changed, F.col("new_password_hash")).alias("new_password_hash"))
    return logins.unionByName(logouts).unionByName(refreshes).unionByName(rotations)


def ended(events: DataFrame, tokens: DataFrame) -> DataFrame:
    """``tokens`` (with ``born``) and ``ended``: the event that revokes an open one, if any does.

    Each token meets one row per key, which lists the events that may end it.
    """
    logouts = events.filter("kind = 'logout'").groupBy("token_hash").agg(F.collect_set("at").alias("logouts"))
    changes = events.filter("kind = 'password_change' and users_id is not null").groupBy(
        F.col("users_id").alias("user_id")).agg(F.collect_set("at").alias("changes"))
    after = lambda ends: F.array_min(F.filter(ends, lambda at: at > F.col("born")))
    return (tokens.join(logouts, "token_hash", "left").join(changes, "user_id", "left")
            .withColumn("ended", F.when(~is_true("is_revoked"), F.least(after(F.col("logouts")), after(F.col("changes")))))
            .drop("logouts", "changes"))


def judged(events: DataFrame, lives: DataFrame) -> DataFrame:
    """Final verdicts, given the tokens' lives."""
    revoked = lives.filter(F.col("ended").isNotNull()).groupBy(F.col("ended").alias("at")).agg(F.count(F.lit(1)).alias("revoked"))
    live = lives.filter(F.col("is_revoked") == F.lit(False)).select(
        F.col("token_hash").alias("h"), F.col("user_id").alias("u"), F.col("expires_at").alias("x"), "born", "ended")
    claimed = events.filter("kind = 'refresh' and verdict = 'valid'").select("at", "token_hash", "users_id")
    good = claimed.join(live, (claimed["token_hash"] == live["h"]) & (claimed["users_id"] == live["u"]) & (live["x"] > claimed["at.ts"])
                        & (live["born"] < claimed["at"]) & (live["ended"].isNull() | (live["ended"] > claimed["at"])), "left_semi")
    found = events.join(revoked, "at", "left").join(good.select("at", F.lit(True).alias("good")), "at", "left")
    failed = (F.col("kind") == "refresh") & ~is_true("good")
    verdict = (F.when(failed, "invalid").when((F.col("kind") == "logout") & (F.col("revoked") > 0), "revoked").otherwise(F.col("verdict")))
    return found.select("kind", F.col("at.event_id").alias("event_id"), verdict.alias("verdict"),
                        F.when(~failed, F.col("users_id")).alias("users_id"), F.coalesce("revoked", F.lit(0)).cast("long").alias("revoked"))


def replay(tables: Tables, name: str, key: str, until: dt.datetime | None = None) -> DataFrame:
    """Replay the events of ``tables`` before ``until`` (all by default) that ``name`` has not replayed yet.

    The first stretch starts from the given users and refresh_tokens, later ones from what
    the last one published. Asked again for the instant it has reached, it does nothing and
    returns that stretch's rows again. Events that arrive late for a finished stretch are
    not replayed.
    """
    spark = tables.spark
    past = latest_published(spark, name)
    since = spark.read.parquet(f"{past}/reached").first().until if past else None
    if since is not None and until is not None and until <= since.astimezone(until.tzinfo):
        if until < since.astimezone(until.tzinfo):
            raise ValueError(f"{name} has been replayed beyond {until} already")
        return spark.read.parquet(f"{past}/events").select(*COLUMNS)
    users, tokens = (spark.read.parquet(f"{past}/{t}") if past else getattr(tables, t) for t in ("users", "refresh_tokens"))

    def stretch(events: DataFrame) -> DataFrame:
        for bound, keep in ((since, F.col("ts") >= F.lit(since)), (until, F.col("ts") < F.lit(until))):
            events = events.filter(keep) if bound is not None else events
        return events

    run = Run(spark, name)
    events = run.write("timeline", timeline(*map(stretch, (tables.login_attempts, tables.request_log, tables.user_changes)),
                                            users, tables.user_roles, tables.roles, key))
    logins = events.filter("kind = 'login' and verdict = 'ok'").select(F.col("at.event_id").alias("attempt_id"), "users_id", "at.ts", "at")
    issued = sessions.issued_refresh_tokens(logins.drop("at"), tokens, key).join(logins.select("attempt_id", F.col("at").alias("born")), "attempt_id")
    lives = run.write("lives", ended(events, tokens.withColumn("born", stored_at("created_at")).unionByName(issued.drop("attempt_id"))))
    changes = events.filter("kind = 'password_change'").select(F.col("at.event_id").alias("seq"), "at.ts", F.col("users_id").alias("target_id"), "verdict", "new_password_hash")
    end = F.lit(until).cast("timestamp") if until is not None else F.coalesce(F.max("at.ts") + F.expr("interval 1 microsecond"), F.lit(since).cast("timestamp"))
    out = run.write_all({
        "events": judged(events, lives),
        "users": next_users_snapshot(users, patched=sessions.last_logins(logins, users), rotated=rotated_users(changes)),
        "refresh_tokens": lives.withColumn("is_revoked", F.when(F.col("ended").isNotNull(), True).otherwise(F.col("is_revoked"))).select(*tokens.columns),
        "reached": events.agg(end.alias("until"))})
    run.publish()
    return out["events"].select(*COLUMNS)


def run_session_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """One replay of a folder's whole timeline, from its users and tokens as given."""
    return replay(Tables(spark, base_dir), f"session_replay/{new_run_id()}", sessions.signing_key(spark))


# DuckDB: the same rows by comparing every token with every event that could end it.
SESSION_REPLAY_SQL = f"""
WITH refreshes AS ({sessions.decoded_tokens_sql(
    f"SELECT DISTINCT request_id, ts, refresh_token FROM request_log WHERE path = '{sessions.REFRESH_PATH}' AND refresh_token IS NOT NULL",
    "refresh_token", sessions.SAMPLE_SIGNING_KEY)}
), events AS (
    SELECT 'login' AS kind, a.ts, 0 AS source, l.attempt_id AS event_id, l.verdict, l.users_id, NULL AS hash
    FROM ({sessions.LOGIN_SESSIONS_SQL}) l JOIN login_attempts a ON a.attempt_id = l.attempt_id
    UNION ALL
    SELECT DISTINCT 'logout', ts, 1, request_id, 'no_change', NULL, sha256(refresh_token)
    FROM request_log WHERE path = '{sessions.LOGOUT_PATH}' AND refresh_token IS NOT NULL
    UNION ALL
    SELECT 'refresh', ts, 1, request_id,
           CASE WHEN well_signed AND typ = 'refresh' AND exp >= epoch_us(ts) / 1000000.0
                     AND sub IN (SELECT users_id FROM users WHERE is_active) THEN 'valid' ELSE 'invalid' END, sub, sha256(tok)
    FROM refreshes
    UNION ALL
    SELECT 'password_change', c.ts, 2, c.seq, r.verdict, CASE WHEN r.verdict = 'changed' THEN r.target_id END, NULL
    FROM ({ROTATE_CREDENTIALS_SQL}) r JOIN user_changes c ON c.seq = r.seq
), tokens AS (
    SELECT 's' || id AS token, user_id, token_hash, expires_at, is_revoked, row(created_at, -1, 0) AS born FROM refresh_tokens
    UNION ALL
    SELECT 'l' || event_id, users_id, NULL, ts + INTERVAL 7 DAY, false, row(ts, 0, event_id) FROM events WHERE verdict = 'ok'
), ends AS (
    SELECT t.token, t.born, row(e.ts, e.source, e.event_id) AS ended FROM tokens t JOIN events e ON e.hash = t.token_hash AND e.kind = 'logout'
    WHERE NOT coalesce(t.is_revoked, false)
    UNION ALL
    SELECT t.token, t.born, row(e.ts, e.source, e.event_id) FROM tokens t JOIN events e ON e.users_id = t.user_id AND e.verdict = 'changed'
    WHERE NOT coalesce(t.is_revoked, false)
), lives AS (
    SELECT t.*, e.ended FROM tokens t LEFT JOIN (SELECT token, min(ended) AS ended FROM ends WHERE ended > born GROUP BY token) e ON e.token = t.token
), counts AS (SELECT ended, count(*) AS revoked FROM lives WHERE ended IS NOT NULL GROUP BY ended
), good AS (
    SELECT DISTINCT e.event_id FROM events e JOIN lives t ON t.token_hash = e.hash AND t.user_id = e.users_id
    WHERE e.kind = 'refresh' AND e.verdict = 'valid' AND t.is_revoked = false AND t.expires_at > e.ts
      AND t.born < row(e.ts, e.source, e.event_id) AND (t.ended IS NULL OR t.ended > row(e.ts, e.source, e.event_id))
)
SELECT kind, event_id,
       CASE WHEN kind = 'refresh' AND event_id NOT IN (SELECT event_id FROM good) THEN 'invalid'
            WHEN kind = 'logout' AND revoked > 0 THEN 'revoked' ELSE verdict END AS verdict,
       CASE WHEN kind <> 'refresh' OR event_id IN (SELECT event_id FROM good) THEN users_id END AS users_id,
       coalesce(revoked, 0) AS revoked
FROM events LEFT JOIN counts ON ended = row(ts, source, event_id)
"""
