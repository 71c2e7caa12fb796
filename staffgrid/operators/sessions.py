"""Logins, session claims, refresh tokens and bearer-token audits as table jobs.

A login log flows through identifier resolution, last-login updates, claim
records and stored refresh tokens; presented tokens are fingerprinted and
checked against the stored table with semi-joins (duplicate hashes never
multiply rows); logouts become a revocation list applied by hash.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.functions.text import folded, sha256_hex, utc_date
from staffgrid.functions.tokens import hmac_key_blocks, signed_token, with_decoded_token
from staffgrid.operators.changes import next_users_snapshot
from staffgrid.operators.directory import is_true, role_names_per_user, user_with_role
from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

ACCESS_DAYS = 1
REFRESH_DAYS = 7
REFRESH_PATH = "/api/v1/auth/refresh"
LOGOUT_PATH = "/api/v1/auth/logout"

# Signing key of the bundled sample request logs, for checks against them. It is a made-up
# test key, not a secret of any system, and never used unless a setting names it.
SAMPLE_SIGNING_KEY = "tk-fixture-signing-key-3e91c7"
SIGNING_KEY_CONF = "spark.staffgrid.tokenSigningKey"
SIGNING_KEY_ENV = "STAFFGRID_TOKEN_SIGNING_KEY"


def signing_key(spark: SparkSession) -> str:
    """Key of locally signed tokens, from the session's setting or else the environment."""
    key = spark.conf.get(SIGNING_KEY_CONF, None) or os.environ.get(SIGNING_KEY_ENV)
    if not key:
        raise ValueError(f"set {SIGNING_KEY_CONF} or {SIGNING_KEY_ENV} to the key that signs tokens")
    return key


def plus_days(ts: Column | str, days: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + F.make_dt_interval(F.lit(days))


def epoch_seconds(ts: Column | str) -> Column:
    """Instant as (fractional) epoch seconds, for comparison with token ``exp`` claims."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id: repeated deliveries are identical copies."""
    return log.dropDuplicates(["request_id"])


# Logins ---------------------------------------------------------------------------------

def login_index(users: DataFrame) -> DataFrame:
    """(k, users_id): for each folded username or email of an active user, the smallest id."""
    active = users.filter(is_true("is_active"))
    keys = active.select(folded("username").alias("k"), "users_id") \
        .unionByName(active.select(folded("email").alias("k"), "users_id"))
    return keys.filter(F.col("k").isNotNull()).groupBy("k").agg(F.min("users_id").alias("users_id"))


def resolve_identifiers(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Password attempts with ``users_id`` of the matched active user (null when none)."""
    pw = attempts.filter(F.col("channel") == "password")
    idx = login_index(users)
    return pw.join(idx, folded(pw["identifier"]) == idx["k"], "left").drop("k")


def resolve_logins(attempts, users, user_roles, roles) -> DataFrame:
    """Each password attempt with its user, active role names and admin flag."""
    resolved = resolve_identifiers(attempts, users)
    per_user = role_names_per_user(user_roles, roles)
    return (resolved.join(per_user, "users_id", "left")
            .select("attempt_id", "users_id", "roles",
                    F.when(F.col("users_id").isNotNull(), is_true("is_admin_any_case")).alias("is_admin")))


def successful_logins(attempts, users) -> DataFrame:
    """Password attempts with password_ok true and a resolved user."""
    return resolve_identifiers(attempts, users) \
        .filter(is_true("password_ok") & F.col("users_id").isNotNull())


def session_claims(attempts, users, user_roles, roles, access_days: int = ACCESS_DAYS,
                   refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """An access and a refresh claim record per successful login (unsigned)."""
    ok = successful_logins(attempts, users).select("attempt_id", "users_id", "ts")
    return claim_records(ok, users, user_roles, roles, access_days, refresh_days)


def claim_records(ok: DataFrame, users, user_roles, roles, access_days: int = ACCESS_DAYS,
                  refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """Claim records for (attempt_id, users_id, ts) rows."""
    per_user = role_names_per_user(user_roles, roles).select("users_id", "roles", "is_admin_any_case")
    who = users.select("users_id", "username", "email")
    rows = ok.join(who, "users_id", "left").join(per_user, "users_id", "left")
    access = F.struct(
        F.lit("access").alias("kind"), F.col("username").alias("username"), F.col("email").alias("email"),
        F.col("roles").alias("roles"), is_true("is_admin_any_case").alias("is_admin"),
        plus_days("ts", access_days).alias("expires_at"))
    refresh = F.struct(
        F.lit("refresh").alias("kind"), F.lit(None).cast("string").alias("username"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("roles"),
        F.lit(None).cast("boolean").alias("is_admin"), plus_days("ts", refresh_days).alias("expires_at"))
    return (rows.select("attempt_id", F.col("users_id").alias("sub"), F.col("ts").alias("issued_at"),
                        F.explode(F.array(access, refresh)).alias("c"))
            .select("attempt_id", "c.kind", "sub", "c.username", "c.email", "c.roles", "c.is_admin",
                    "issued_at", "c.expires_at"))


def last_logins(ok: DataFrame, users: DataFrame) -> DataFrame:
    """(users_id, last_login, updated_at) for users with at least one successful login."""
    latest = ok.groupBy("users_id").agg(F.max("ts").alias("t"))
    new = F.greatest(F.col("last_login"), F.col("t"))
    return users.join(latest, "users_id").select(
        "users_id", new.alias("last_login"),
        F.when(new.eqNullSafe(F.col("last_login")), F.col("updated_at")).otherwise(new).alias("updated_at"))


def update_last_login(attempts, users) -> DataFrame:
    return last_logins(successful_logins(attempts, users), users)


def refresh_token(key: str, refresh_days: int = REFRESH_DAYS, issuer: str = "login") -> Column:
    """The signed refresh token that a login (attempt_id, users_id, ts) receives.

    It follows from the login and the key alone, so it can be handed out again after a
    failure. It is a credential: it goes to its user and is never stored.
    """
    claims = F.struct(F.unix_seconds(plus_days("ts", refresh_days)).alias("exp"),
                      F.concat(F.lit(f"{issuer}-"), F.col("attempt_id").cast("string")).alias("jti"),
                      F.col("users_id").alias("sub"), F.lit("refresh").alias("type"))
    return signed_token(claims, key)


def issued_refresh_tokens(ok: DataFrame, tokens: DataFrame, key: str, refresh_days: int = REFRESH_DAYS,
                          issuer: str = "login") -> DataFrame:
    """New refresh_tokens rows for (attempt_id, users_id, ts) logins; of the tokens only the SHA-256 is kept.

    Ids continue after the largest stored id, offset by the attempt id, so no
    global numbering pass is needed, and a rerun issues the same tokens.
    """
    bounds = tokens.agg(F.coalesce(F.max("id"), F.lit(0)).alias("max_id")) \
        .crossJoin(ok.agg(F.min("attempt_id").alias("min_attempt")))
    # One-row side: the cross join adds two constants to every login.
    return ok.crossJoin(bounds).select(
        "attempt_id",
        (F.col("max_id") + 1 + F.col("attempt_id") - F.col("min_attempt")).alias("id"),
        F.col("users_id").alias("user_id"),
        sha256_hex(refresh_token(key, refresh_days, issuer)).alias("token_hash"),
        plus_days("ts", refresh_days).alias("expires_at"),
        F.lit(False).alias("is_revoked"),
        F.col("ts").alias("created_at"),
    )


def store_refresh_tokens(attempts, users, tokens, key: str) -> DataFrame:
    ok = successful_logins(attempts, users).select("attempt_id", "users_id", "ts")
    return issued_refresh_tokens(ok, tokens, key)


def login_sessions(attempts, users) -> DataFrame:
    """Verdict and session expiries per password attempt."""
    res = resolve_identifiers(attempts, users)
    ok = F.col("users_id").isNotNull() & is_true("password_ok")
    return res.select(
        "attempt_id", F.when(ok, F.col("users_id")).alias("users_id"),
        F.when(ok, "ok").otherwise("bad_credentials").alias("verdict"),
        F.when(ok, plus_days("ts", ACCESS_DAYS)).alias("access_expires_at"),
        F.when(ok, plus_days("ts", REFRESH_DAYS)).alias("refresh_expires_at"))


def stale_sessions(users: DataFrame, tokens: DataFrame, as_of: dt.datetime, max_idle_days: int = 30) -> DataFrame:
    """Live refresh tokens (not revoked, expiring after ``as_of``) that a clean-up should revoke.

    reason, first that applies: 'unknown_user' (no users row), 'inactive_user'
    (is_active not true), 'never_logged_in' (no last login), 'idle' (last login
    more than ``max_idle_days`` days before ``as_of``). Other live tokens are kept
    and not returned.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    live = tokens.filter(~is_true("is_revoked") & (F.col("expires_at") > as_of_ts))
    who = users.select(F.col("users_id").alias("user_id"), "is_active", "last_login", F.lit(True).alias("known"))
    j = live.join(who, "user_id", "left")
    reason = (F.when(~is_true("known"), "unknown_user")
              .when(~is_true("is_active"), "inactive_user")
              .when(F.col("last_login").isNull(), "never_logged_in")
              .when(F.col("last_login") < as_of_ts - F.make_dt_interval(F.lit(max_idle_days)), "idle"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("id", "user_id", "expires_at", "last_login", "reason"))


# Presented tokens ----------------------------------------------------------------------------

def token_fingerprints(log: DataFrame) -> DataFrame:
    """request_id and SHA-256 of the raw refresh token; the token itself is dropped."""
    return distinct_requests(log.filter(F.col("refresh_token").isNotNull())
                             .select("request_id", sha256_hex("refresh_token").alias("token_hash")))


def token_verdict(tok: Column, ts: Column) -> Column:
    return (F.when(~tok["well_formed"], "malformed")
            .when(~tok["well_signed"], "bad_signature")
            .when(~is_true(tok["type"] == "access"), "wrong_type")
            .when(tok["exp"].isNull(), "no_exp")
            .when(epoch_seconds(ts) > tok["exp"], "expired")
            .otherwise("valid"))


def with_token_audit(reqs: DataFrame, key: str) -> DataFrame:
    """Add ``token_verdict`` ('none' without a token) and ``subject`` (valid tokens only).

    The token is decoded once per row; verdict and subject read the same struct.
    """
    tok = with_decoded_token(reqs, "bearer_token", key, "__t")
    verdict = F.when(F.col("bearer_token").isNull(), "none").otherwise(token_verdict(F.col("__t"), F.col("ts")))
    return (tok.withColumn("token_verdict", verdict)
            .withColumn("subject", F.when(F.col("token_verdict") == "valid", F.col("__t.sub_text")))
            .drop("__t"))


def audited_requests(log: DataFrame, key: str, *columns: str) -> DataFrame:
    """Distinct requests with the verdict and subject of their bearer token.

    Tokens are judged where they are read; only the narrow verdicts are shuffled to drop
    repeated deliveries.
    """
    reqs = log.select(*dict.fromkeys((*columns, "ts", "bearer_token")))
    return distinct_requests(with_token_audit(reqs, key).select(*columns, "token_verdict", "subject"))


def audit_local_tokens(log: DataFrame, key: str) -> DataFrame:
    """Verdict and subject of every presented bearer token."""
    return audited_requests(log.filter(F.col("bearer_token").isNotNull()), key, "request_id") \
        .select("request_id", F.col("token_verdict").alias("verdict"), "subject")


def with_principals(audited: DataFrame, users, user_roles, roles) -> DataFrame:
    """Add ``principal_verdict`` and ``users_id`` to rows carrying token_verdict and subject."""
    known = user_with_role(users, user_roles, roles).select(F.col("users_id").alias("__user"),
                                                            F.lit(True).alias("__known"))
    # Requests without a valid token get keys of their own, so that they don't meet in one task.
    subject = F.coalesce("subject", F.concat(F.lit("\0"), F.col("request_id").cast("string")))
    j = audited.join(known, subject == F.col("__user"), "left").drop("__user")
    verdict = (F.when(F.col("token_verdict") == "none", "anonymous")
               .when(F.col("token_verdict") != "valid", "invalid_token")
               .when(~is_true("__known"), "unknown_user").otherwise("ok"))
    return (j.withColumn("principal_verdict", verdict)
            .withColumn("users_id", F.when(F.col("principal_verdict") == "ok", F.col("subject")))
            .drop("__known"))


def resolve_principals(log, users, user_roles, roles, key: str) -> DataFrame:
    """Requests with a valid local token map to the token's user when that user is known."""
    audited = audited_requests(log.filter(F.col("bearer_token").isNotNull()), key, "request_id")
    return (with_principals(audited, users, user_roles, roles)
            .select("request_id", "users_id", F.col("principal_verdict").alias("verdict")))


def request_auth_audit(log, users, user_roles, roles, key: str) -> DataFrame:
    """Token verdict and resolved user of every request; no token material is kept."""
    audited = audited_requests(log, key, "request_id", "ts", "client_addr", "path")
    return (with_principals(audited, users, user_roles, roles)
            .select("request_id", "ts", "client_addr", "path", "token_verdict", "principal_verdict", "users_id"))


def refresh_requests(log: DataFrame, key: str) -> DataFrame:
    """(request_id, ts, token_hash, t) of every refresh, t being the decoded token."""
    reqs = log.filter((F.col("path") == REFRESH_PATH) & F.col("refresh_token").isNotNull())
    hashed = reqs.select("request_id", "ts", "refresh_token", sha256_hex("refresh_token").alias("token_hash"))
    return distinct_requests(with_decoded_token(hashed, "refresh_token", key, "t").drop("refresh_token"))


def refresh_claims_ok(t: Column, ts: Column) -> Column:
    return (t["well_signed"] & is_true(t["type"] == "refresh") & t["sub"].isNotNull()
            & is_true(t["exp"] >= epoch_seconds(ts)))


def _stored_match(reqs: DataFrame, tokens: DataFrame, users: DataFrame) -> DataFrame:
    """reqs rows whose token is stored for its subject, unrevoked, unexpired, with an active user."""
    live = tokens.filter(F.col("is_revoked") == F.lit(False)).select(
        F.col("token_hash").alias("h"), F.col("user_id").alias("u"), F.col("expires_at").alias("x"))
    cond = (reqs["token_hash"] == live["h"]) & (reqs["sub"] == live["u"]) & (live["x"] > reqs["ts"])
    active = users.filter(is_true("is_active")).select(F.col("users_id").alias("sub"))
    return reqs.join(live, cond, "left_semi").join(active, "sub", "left_semi")


def _with_roles(judged: DataFrame, user_roles, roles) -> DataFrame:
    per_user = role_names_per_user(user_roles, roles).select(
        F.col("users_id").alias("sub"), "roles", "is_admin_any_case")
    j = judged.join(per_user, "sub", "left")
    return j.select("request_id", "valid", F.when(F.col("valid"), F.col("sub")).alias("users_id"),
                    F.when(F.col("valid"), F.col("roles")).alias("roles"),
                    F.when(F.col("valid"), is_true("is_admin_any_case")).alias("is_admin"))


def valid_refresh_tokens(log, tokens, users, user_roles, roles, key: str) -> DataFrame:
    """Judge each refresh request's token and return the user with roles when valid."""
    reqs = refresh_requests(log, key)
    claimed = reqs.filter(refresh_claims_ok(F.col("t"), F.col("ts"))) \
        .select("request_id", "ts", "token_hash", F.col("t.sub").alias("sub"))
    good = _stored_match(claimed, tokens, users).select("request_id", "sub", F.lit(True).alias("ok"))
    judged = reqs.select("request_id").join(good, "request_id", "left") \
        .select("request_id", "sub", is_true("ok").alias("valid"))
    return _with_roles(judged, user_roles, roles)


def logouts(log: DataFrame) -> DataFrame:
    reqs = log.filter((F.col("path") == LOGOUT_PATH) & F.col("refresh_token").isNotNull())
    return distinct_requests(reqs.select("request_id", "ts", sha256_hex("refresh_token").alias("token_hash")))


def _first_logout_per_hash(signed_out: DataFrame) -> DataFrame:
    return signed_out.groupBy("token_hash").agg(
        F.min(F.struct("ts", "request_id")).alias("first"))


def revoke_tokens(log: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per logout: the token's hash and whether it revoked something not revoked before."""
    signed_out = logouts(log)
    first = _first_logout_per_hash(signed_out)
    unrevoked = tokens.filter(~is_true("is_revoked")).select("token_hash").distinct() \
        .withColumn("open", F.lit(True))
    j = signed_out.join(first, "token_hash").join(unrevoked, "token_hash", "left")
    changed = is_true("open") & (F.col("first.request_id") == F.col("request_id"))
    return j.select("request_id", "token_hash", changed.alias("changed"))


def tokens_after_logouts(log: DataFrame, tokens: DataFrame) -> DataFrame:
    """Next refresh_tokens: every row whose hash was logged out becomes revoked."""
    hashes = logouts(log).select("token_hash").distinct().withColumn("hit", F.lit(True))
    j = tokens.join(hashes, "token_hash", "left")
    return j.select("id", "user_id", "token_hash", "expires_at",
                    F.when(is_true("hit"), F.lit(True)).otherwise(F.col("is_revoked")).alias("is_revoked"),
                    "created_at")


def revoke_user_tokens(users: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Revoke unrevoked tokens of inactive users: (changed ids, next tokens)."""
    inactive = users.filter(F.col("is_active") == F.lit(False)).select(F.col("users_id").alias("user_id")) \
        .withColumn("hit", F.lit(True))
    j = tokens.join(inactive, "user_id", "left")
    change = is_true("hit") & ~is_true("is_revoked")
    nxt = j.select("id", "user_id", "token_hash", "expires_at",
                   F.when(change, F.lit(True)).otherwise(F.col("is_revoked")).alias("is_revoked"), "created_at")
    return j.filter(change).select("id", "user_id"), nxt


def refresh_and_logout(log, tokens, users, user_roles, roles, key: str) -> DataFrame:
    """Replay refreshes and logouts in (ts, request_id) order against the stored tokens.

    A logout revokes its hash for every later request, so a refresh is valid
    when the ordinary rule holds and no earlier logout carried the same hash.
    """
    signed_out = logouts(log)
    first = _first_logout_per_hash(signed_out)
    reqs = refresh_requests(log, key)
    claimed = reqs.filter(refresh_claims_ok(F.col("t"), F.col("ts"))) \
        .select("request_id", "ts", "token_hash", F.col("t.sub").alias("sub"))
    stored = _stored_match(claimed, tokens, users)
    not_revoked_yet = stored.join(first, "token_hash", "left").filter(
        F.col("first").isNull() | (F.col("first") > F.struct("ts", "request_id")))
    good = not_revoked_yet.select("request_id", "sub", F.lit(True).alias("ok"))
    refreshes = reqs.select("request_id").join(good, "request_id", "left") \
        .select("request_id", F.lit("refresh").alias("kind"),
                F.when(is_true("ok"), "valid").otherwise("invalid").alias("verdict"),
                F.when(is_true("ok"), F.col("sub")).alias("users_id"))
    outs = revoke_tokens(log, tokens).select(
        "request_id", F.lit("logout").alias("kind"),
        F.when(F.col("changed"), "revoked").otherwise("no_change").alias("verdict"),
        F.lit(None).cast("string").alias("users_id"))
    return refreshes.unionByName(outs)


# Jobs over a folder of tables -------------------------------------------------------------

def run_resolve_logins(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return resolve_logins(t.login_attempts, t.users, t.user_roles, t.roles)


def run_session_claims(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return session_claims(t.login_attempts, t.users, t.user_roles, t.roles)


def run_update_last_login(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "update_last_login")
    changed = run.write("last_logins", update_last_login(t.login_attempts, t.users))
    run.write("users", next_users_snapshot(t.users, patched=changed))
    run.publish()
    return changed


def run_store_refresh_tokens(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "store_refresh_tokens")
    new = run.write("issued", store_refresh_tokens(t.login_attempts, t.users, t.refresh_tokens, signing_key(spark)))
    run.write("refresh_tokens", t.refresh_tokens.unionByName(new.drop("attempt_id")))
    run.publish()
    return new


def run_login_sessions(spark, base_dir: str) -> DataFrame:
    """Batch login: verdicts, last logins, claims and stored tokens, published together."""
    t = Tables(spark, base_dir)
    run = Run(spark, "login_sessions")
    verdicts = run.write("verdicts", login_sessions(t.login_attempts, t.users))
    ok = verdicts.filter(F.col("verdict") == "ok").join(
        t.login_attempts.select("attempt_id", "ts"), "attempt_id")
    issued = issued_refresh_tokens(ok.select("attempt_id", "users_id", "ts"), t.refresh_tokens, signing_key(spark))
    run.write_all({
        "claims": claim_records(ok.select("attempt_id", "users_id", "ts"), t.users, t.user_roles, t.roles),
        "users": next_users_snapshot(t.users, patched=last_logins(ok, t.users)),
        "refresh_tokens": t.refresh_tokens.unionByName(issued.drop("attempt_id"))})
    run.publish()
    return verdicts


def run_stale_sessions(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stale_sessions(t.users, t.refresh_tokens, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))


def run_token_fingerprints(spark, base_dir: str) -> DataFrame:
    return token_fingerprints(Tables(spark, base_dir).request_log)


def run_audit_local_tokens(spark, base_dir: str) -> DataFrame:
    return audit_local_tokens(Tables(spark, base_dir).request_log, signing_key(spark))


def run_resolve_principals(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return resolve_principals(t.request_log, t.users, t.user_roles, t.roles, signing_key(spark))


def run_request_auth_audit(spark, base_dir: str) -> DataFrame:
    """Write the audit table partitioned by UTC date and return it."""
    t = Tables(spark, base_dir)
    run = Run(spark, "request_auth_audit")
    audit = request_auth_audit(t.request_log, t.users, t.user_roles, t.roles, signing_key(spark)) \
        .withColumn("event_date", utc_date("ts"))
    written = run.write("audit", audit, partition_by=["event_date"])
    run.publish()
    return written.drop("event_date")


def run_valid_refresh_tokens(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return valid_refresh_tokens(t.request_log, t.refresh_tokens, t.users, t.user_roles, t.roles,
                                signing_key(spark))


def run_revoke_tokens(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "revoke_tokens")
    out = run.write_all({"logouts": revoke_tokens(t.request_log, t.refresh_tokens),
                         "refresh_tokens": tokens_after_logouts(t.request_log, t.refresh_tokens)})["logouts"]
    run.publish()
    return out


def run_revoke_user_tokens(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    changed, nxt = revoke_user_tokens(t.users, t.refresh_tokens)
    run = Run(spark, "revoke_user_tokens")
    out = run.write("changed", changed)
    run.write("refresh_tokens", nxt)
    run.publish()
    return out


def run_refresh_and_logout(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "refresh_and_logout")
    out = run.write_all({
        "verdicts": refresh_and_logout(t.request_log, t.refresh_tokens, t.users, t.user_roles, t.roles,
                                       signing_key(spark)),
        "refresh_tokens": tokens_after_logouts(t.request_log, t.refresh_tokens)})["verdicts"]
    run.publish()
    return out


# DuckDB statements over the same tables, used by the tests as independent oracles.

TOKEN_FINGERPRINTS_SQL = """
SELECT DISTINCT request_id, sha256(refresh_token) AS token_hash
FROM request_log WHERE refresh_token IS NOT NULL
"""

RESOLVE_LOGINS_SQL = """
WITH idx AS (
    SELECT k, min(users_id) AS users_id FROM (
        SELECT lower(strip_accents(rtrim(username))) AS k, users_id FROM users WHERE is_active
        UNION ALL
        SELECT lower(strip_accents(rtrim(email))) AS k, users_id FROM users WHERE is_active
    ) GROUP BY k
), r AS (
    SELECT ur.users_id, string_agg(r.name, ',' ORDER BY r.name) AS roles,
           bool_or(lower(r.name) LIKE '%admin%') AS adm
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active GROUP BY ur.users_id
)
SELECT a.attempt_id, idx.users_id, r.roles,
       CASE WHEN idx.users_id IS NOT NULL THEN coalesce(r.adm, false) END AS is_admin
FROM login_attempts a
LEFT JOIN idx ON idx.k = lower(strip_accents(rtrim(a.identifier)))
LEFT JOIN r ON r.users_id = idx.users_id
WHERE a.channel = 'password'
"""

UPDATE_LAST_LOGIN_SQL = """
WITH idx AS (
    SELECT k, min(users_id) AS users_id FROM (
        SELECT lower(strip_accents(rtrim(username))) AS k, users_id FROM users WHERE is_active
        UNION ALL
        SELECT lower(strip_accents(rtrim(email))) AS k, users_id FROM users WHERE is_active
    ) GROUP BY k
), ok AS (
    SELECT idx.users_id, max(a.ts) AS t
    FROM login_attempts a JOIN idx ON idx.k = lower(strip_accents(rtrim(a.identifier)))
    WHERE a.channel = 'password' AND a.password_ok
    GROUP BY idx.users_id
)
SELECT u.users_id, greatest(coalesce(u.last_login, ok.t), ok.t) AS last_login,
       CASE WHEN u.last_login IS NOT DISTINCT FROM greatest(coalesce(u.last_login, ok.t), ok.t)
            THEN u.updated_at ELSE greatest(coalesce(u.last_login, ok.t), ok.t) END AS updated_at
FROM users u JOIN ok ON ok.users_id = u.users_id
"""

REVOKE_USER_TOKENS_SQL = """
SELECT t.id, t.user_id FROM refresh_tokens t
WHERE t.user_id IN (SELECT users_id FROM users WHERE is_active = false)
  AND NOT coalesce(t.is_revoked, false)
"""

REVOKE_TOKENS_SQL = """
WITH l AS (
    SELECT DISTINCT request_id, ts, sha256(refresh_token) AS h FROM request_log
    WHERE path = '/api/v1/auth/logout' AND refresh_token IS NOT NULL
), f AS (SELECT h, arg_min(request_id, (ts, request_id)) AS first_id FROM l GROUP BY h)
SELECT l.request_id, l.h AS token_hash,
       (l.request_id = f.first_id AND l.h IN (SELECT token_hash FROM refresh_tokens
                                              WHERE NOT coalesce(is_revoked, false))) AS changed
FROM l JOIN f ON f.h = l.h
"""

LOGIN_SESSIONS_SQL = """
WITH idx AS (
    SELECT k, min(users_id) AS users_id FROM (
        SELECT lower(strip_accents(rtrim(username))) AS k, users_id FROM users WHERE is_active
        UNION ALL
        SELECT lower(strip_accents(rtrim(email))) AS k, users_id FROM users WHERE is_active
    ) GROUP BY k
)
SELECT a.attempt_id,
       CASE WHEN idx.users_id IS NOT NULL AND a.password_ok THEN idx.users_id END AS users_id,
       CASE WHEN idx.users_id IS NOT NULL AND a.password_ok THEN 'ok' ELSE 'bad_credentials' END AS verdict,
       CASE WHEN idx.users_id IS NOT NULL AND a.password_ok THEN a.ts + INTERVAL 1 DAY END AS access_expires_at,
       CASE WHEN idx.users_id IS NOT NULL AND a.password_ok THEN a.ts + INTERVAL 7 DAY END AS refresh_expires_at
FROM login_attempts a
LEFT JOIN idx ON idx.k = lower(strip_accents(rtrim(a.identifier)))
WHERE a.channel = 'password'
"""


def run_bulk_append(spark, base_dir: str) -> DataFrame:
    """Append the refresh tokens issued for successful logins to a stored token table, once.

    The stored table starts as a copy of the given tokens and is named after their
    content, so changed tokens start a new one; each batch is identified by its
    content too, so rerunning the job appends nothing more.
    """
    import hashlib

    from staffgrid.schemas import TABLE_DDL
    from staffgrid.session import lake_root
    from staffgrid.sources.append import append_batch, batch_fingerprint, read_appended

    t = Tables(spark, base_dir)
    source = f"{base_dir}|{batch_fingerprint(t.refresh_tokens)}"
    key = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    table_dir = f"{lake_root(spark)}/bulk_append/{key}/refresh_tokens"
    append_batch(spark, table_dir, t.refresh_tokens, batch_id="initial")
    batch = store_refresh_tokens(t.login_attempts, t.users, t.refresh_tokens, signing_key(spark)).drop("attempt_id")
    append_batch(spark, table_dir, batch)
    return read_appended(spark, table_dir, TABLE_DDL["refresh_tokens"])

_SUCCESSFUL_LOGINS_SQL = """
WITH idx AS (
    SELECT k, min(users_id) AS users_id FROM (
        SELECT lower(strip_accents(rtrim(username))) AS k, users_id FROM users WHERE is_active
        UNION ALL
        SELECT lower(strip_accents(rtrim(email))) AS k, users_id FROM users WHERE is_active
    ) GROUP BY k
), ok AS (
    SELECT a.attempt_id, a.ts, idx.users_id
    FROM login_attempts a JOIN idx ON idx.k = lower(strip_accents(rtrim(a.identifier)))
    WHERE a.channel = 'password' AND a.password_ok
)
"""

SESSION_CLAIMS_SQL = _SUCCESSFUL_LOGINS_SQL + """, r AS (
    SELECT ur.users_id, string_agg(r.name, ',' ORDER BY r.name) AS roles,
           bool_or(lower(r.name) LIKE '%admin%') AS adm
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active GROUP BY ur.users_id
)
SELECT ok.attempt_id, 'access' AS kind, ok.users_id AS sub, u.username, u.email, r.roles,
       coalesce(r.adm, false) AS is_admin, ok.ts AS issued_at, ok.ts + INTERVAL 1 DAY AS expires_at
FROM ok LEFT JOIN users u ON u.users_id = ok.users_id LEFT JOIN r ON r.users_id = ok.users_id
UNION ALL
SELECT ok.attempt_id, 'refresh', ok.users_id, NULL, NULL, NULL, NULL, ok.ts, ok.ts + INTERVAL 7 DAY
FROM ok
"""

def _base64url_sql(data: str) -> str:
    return f"rtrim(replace(replace(to_base64({data}), '+', '-'), '/', '_'), '=')"


def _store_refresh_tokens_sql(key: str) -> str:
    """DuckDB: the rows stored for successful logins, with tokens signed under ``key``."""
    inner, outer = (block.hex() for block in hmac_key_blocks(key))
    header = _base64url_sql("""CAST('{"alg":"HS256","typ":"JWT"}' AS BLOB)""")
    claims = ("""'{"exp":' || CAST(epoch_us(ts + INTERVAL 7 DAY) // 1000000 AS VARCHAR) || ',"jti":"login-' """
              """|| CAST(attempt_id AS VARCHAR) || '","sub":"' || users_id || '","type":"refresh"}'""")
    mac = f"unhex(sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || CAST(signed AS BLOB)))))"
    return _SUCCESSFUL_LOGINS_SQL + f""", s AS (
    SELECT *, {header} || '.' || {_base64url_sql(f"CAST({claims} AS BLOB)")} AS signed FROM ok
)
SELECT attempt_id, (SELECT coalesce(max(id), 0) FROM refresh_tokens) + 1 + attempt_id - (SELECT min(attempt_id) FROM ok) AS id,
       users_id AS user_id, sha256(signed || '.' || {_base64url_sql(mac)}) AS token_hash,
       ts + INTERVAL 7 DAY AS expires_at, false AS is_revoked, ts AS created_at
FROM s
"""


STORE_REFRESH_TOKENS_SQL = _store_refresh_tokens_sql(SAMPLE_SIGNING_KEY)


def _b64_sql(seg: str) -> str:
    """DuckDB: bytes of a base64url segment without padding, else null."""
    std = f"replace(replace({seg}, '-', '+'), '_', '/')"
    return (f"CASE WHEN regexp_full_match({seg}, '[A-Za-z0-9_-]*') AND length({seg}) % 4 <> 1 "
            f"THEN try(from_base64(rpad({std}, CAST(ceil(length({seg}) / 4.0) * 4 AS INTEGER), '='))) END")


def decoded_tokens_sql(requests_sql: str, token: str, key: str) -> str:
    """DuckDB: request_id, ts plus token fields (well_formed, well_signed, typ, sub, sub_text, exp)."""
    inner, outer = hmac_key_blocks(key)
    return f"""
    SELECT request_id, ts, tok,
           coalesce(three AND hj IS NOT NULL AND pj IS NOT NULL AND sb IS NOT NULL, false) AS well_formed,
           coalesce(three AND hj IS NOT NULL AND pj IS NOT NULL AND sb IS NOT NULL
                    AND lower(hex(sb)) = sha256(unhex('{outer.hex()}') || unhex(sha256(
                        unhex('{inner.hex()}') || CAST(h64 || '.' || p64 AS BLOB)))), false) AS well_signed,
           CASE WHEN json_type(pj, '$.type') = 'VARCHAR' THEN pj ->> '$.type' END AS typ,
           CASE WHEN json_type(pj, '$.sub') = 'VARCHAR' THEN pj ->> '$.sub' END AS sub,
           pj ->> '$.sub' AS sub_text,
           CASE WHEN json_type(pj, '$.exp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(pj ->> '$.exp' AS DOUBLE) END AS exp
    FROM (
        SELECT *,
               CASE WHEN try(json_type(ht)) = 'OBJECT' THEN try(CAST(ht AS JSON)) END AS hj,
               CASE WHEN try(json_type(pt)) = 'OBJECT' THEN try(CAST(pt AS JSON)) END AS pj
        FROM (SELECT *, try(decode(hb)) AS ht, try(decode(pb)) AS pt FROM (
            SELECT *, {_b64_sql('h64')} AS hb, {_b64_sql('p64')} AS pb, {_b64_sql('s64')} AS sb
            FROM (
                SELECT request_id, ts, {token} AS tok, len(string_split({token}, '.')) = 3 AS three,
                       string_split({token}, '.')[1] AS h64, string_split({token}, '.')[2] AS p64,
                       string_split({token}, '.')[3] AS s64
                FROM ({requests_sql})
            )
        ))
    )"""


def _local_verdicts_sql(key: str) -> str:
    decoded = decoded_tokens_sql(
        "SELECT DISTINCT request_id, ts, bearer_token FROM request_log WHERE bearer_token IS NOT NULL",
        "bearer_token", key)
    return f"""
    SELECT request_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN NOT well_signed THEN 'bad_signature'
                WHEN typ IS DISTINCT FROM 'access' THEN 'wrong_type'
                WHEN exp IS NULL THEN 'no_exp'
                WHEN epoch_us(ts) / 1000000.0 > exp THEN 'expired'
                ELSE 'valid' END AS verdict,
           sub_text
    FROM ({decoded})"""


AUDIT_LOCAL_TOKENS_SQL = f"""
SELECT request_id, verdict, CASE WHEN verdict = 'valid' THEN sub_text END AS subject
FROM ({_local_verdicts_sql(SAMPLE_SIGNING_KEY)})
"""

_USERS_WITH_ROLE_SQL = """
    SELECT DISTINCT u.users_id FROM users u JOIN user_roles ur ON ur.users_id = u.users_id
    JOIN roles r ON r.roles_id = ur.roles_id WHERE u.is_active"""

RESOLVE_PRINCIPALS_SQL = f"""
SELECT request_id,
       CASE WHEN verdict = 'valid' AND sub_text IN ({_USERS_WITH_ROLE_SQL}) THEN sub_text END AS users_id,
       CASE WHEN verdict <> 'valid' THEN 'invalid_token'
            WHEN sub_text IN ({_USERS_WITH_ROLE_SQL}) THEN 'ok' ELSE 'unknown_user' END AS verdict
FROM ({_local_verdicts_sql(SAMPLE_SIGNING_KEY)})
"""

REQUEST_AUTH_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, ts, client_addr, path FROM request_log),
p AS ({RESOLVE_PRINCIPALS_SQL}),
a AS ({AUDIT_LOCAL_TOKENS_SQL})
SELECT r.request_id, r.ts, r.client_addr, r.path, coalesce(a.verdict, 'none') AS token_verdict,
       coalesce(p.verdict, 'anonymous') AS principal_verdict, p.users_id
FROM r LEFT JOIN a USING (request_id) LEFT JOIN p USING (request_id)
"""

_REFRESH_DECODED_SQL = decoded_tokens_sql(
    "SELECT DISTINCT request_id, ts, refresh_token FROM request_log "
    "WHERE path = '/api/v1/auth/refresh' AND refresh_token IS NOT NULL", "refresh_token", SAMPLE_SIGNING_KEY)

_ROLES_SQL = """
    SELECT ur.users_id, string_agg(r.name, ',' ORDER BY r.name) AS roles,
           bool_or(lower(r.name) LIKE '%admin%') AS adm
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active GROUP BY ur.users_id"""


def _refresh_valid_sql(extra: str = "") -> str:
    return f"""
    SELECT d.request_id, d.ts, sha256(d.tok) AS h,
           coalesce(d.well_signed AND d.typ = 'refresh' AND d.sub IS NOT NULL AND d.exp >= epoch_us(d.ts) / 1000000.0
               AND EXISTS (SELECT 1 FROM refresh_tokens t WHERE t.token_hash = sha256(d.tok) AND t.user_id = d.sub
                           AND t.is_revoked = false AND t.expires_at > d.ts)
               AND d.sub IN (SELECT users_id FROM users WHERE is_active) {extra}, false) AS valid,
           d.sub
    FROM ({_REFRESH_DECODED_SQL}) d"""


VALID_REFRESH_TOKENS_SQL = f"""
SELECT v.request_id, v.valid, CASE WHEN v.valid THEN v.sub END AS users_id,
       CASE WHEN v.valid THEN g.roles END AS roles,
       CASE WHEN v.valid THEN coalesce(g.adm, false) END AS is_admin
FROM ({_refresh_valid_sql()}) v LEFT JOIN ({_ROLES_SQL}) g ON g.users_id = v.sub
"""

REFRESH_AND_LOGOUT_SQL = f"""
WITH lo AS (
    SELECT DISTINCT request_id, ts, sha256(refresh_token) AS h FROM request_log
    WHERE path = '/api/v1/auth/logout' AND refresh_token IS NOT NULL
), first_lo AS (SELECT h, min((ts, request_id)) AS f FROM lo GROUP BY h),
rv AS ({_refresh_valid_sql()})
SELECT rv.request_id, 'refresh' AS kind,
       CASE WHEN rv.valid AND NOT EXISTS (SELECT 1 FROM first_lo WHERE first_lo.h = rv.h
                                          AND first_lo.f < (rv.ts, rv.request_id)) THEN 'valid' ELSE 'invalid' END
           AS verdict,
       CASE WHEN rv.valid AND NOT EXISTS (SELECT 1 FROM first_lo WHERE first_lo.h = rv.h
                                          AND first_lo.f < (rv.ts, rv.request_id)) THEN rv.sub END AS users_id
FROM rv
UNION ALL
SELECT lo.request_id, 'logout',
       CASE WHEN (lo.ts, lo.request_id) = f.f AND lo.h IN (SELECT token_hash FROM refresh_tokens
                                                          WHERE NOT coalesce(is_revoked, false))
            THEN 'revoked' ELSE 'no_change' END, NULL
FROM lo JOIN first_lo f USING (h)
"""

STALE_SESSIONS_SQL = """
SELECT t.id, t.user_id, t.expires_at, u.last_login,
       CASE WHEN u.users_id IS NULL THEN 'unknown_user'
            WHEN NOT coalesce(u.is_active, false) THEN 'inactive_user'
            WHEN u.last_login IS NULL THEN 'never_logged_in'
            ELSE 'idle' END AS reason
FROM refresh_tokens t LEFT JOIN users u ON u.users_id = t.user_id
WHERE NOT coalesce(t.is_revoked, false) AND t.expires_at > TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND (u.users_id IS NULL OR NOT coalesce(u.is_active, false) OR u.last_login IS NULL
       OR u.last_login < TIMESTAMPTZ '2024-03-01 00:00:00+00' - INTERVAL 30 DAY)
"""
