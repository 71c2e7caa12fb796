"""Single sign-on logins: claim checks, identity extraction and user provisioning.

Identity-provider tokens arrive already decoded as JSON text (``id_claims``).
Claims are read through variants; the signing-key table is a literal list of
key ids, so the check is a plain ``isin``. Signatures are not judged here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.text import folded, user_id_for_email
from staffgrid.functions.tokens import variant_number, variant_string, with_json_object
from staffgrid.operators.changes import DEFAULT_GROUP, default_role_grants, next_users_snapshot
from staffgrid.operators.directory import is_true
from staffgrid.operators.sessions import ACCESS_DAYS, REFRESH_DAYS, claim_records, epoch_seconds, issued_refresh_tokens, last_logins, plus_days, signing_key
from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

SSO_CHANNELS = ("sso_id_token", "sso_code")

# Expected claims of the sample identity provider used by the bundled data (made-up values).
SAMPLE_KNOWN_KIDS = ("kid-7Qm2", "kid-Pz81", "kid-Zx00")
SAMPLE_AUDIENCE = "api://fixture-app-0193"
SAMPLE_ISSUER = "https://login.example.net/tenant-5a1e/v2.0"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def claim_email(claims: Column) -> Column:
    """email claim when non-empty, else preferred_username when non-empty, else null."""
    return F.coalesce(_nonempty(variant_string(claims, "$.email")),
                      _nonempty(variant_string(claims, "$.preferred_username")))


def id_token_identity(claims: Column) -> tuple[Column, Column, Column]:
    """(email, first_name, last_name) with the front-end rule.

    The first name is empty whenever the name claim is missing or empty, even if
    given_name is present; otherwise given_name, else the name up to its first space.
    """
    name = variant_string(claims, "$.name")
    given = _nonempty(variant_string(claims, "$.given_name"))
    first = F.when(name.isNull() | (name == ""), F.lit("")) \
        .otherwise(F.coalesce(given, F.split_part(name, F.lit(" "), F.lit(1))))
    last = F.coalesce(variant_string(claims, "$.family_name"), F.lit(""))
    return claim_email(claims), first, last


def auth_code_identity(claims: Column) -> tuple[Column, Column, Column]:
    """(email, first_name, last_name) with the code-exchange rule (last name = word 2)."""
    name = F.coalesce(variant_string(claims, "$.name"), F.lit(""))
    given = _nonempty(variant_string(claims, "$.given_name"))
    family = _nonempty(variant_string(claims, "$.family_name"))
    first = F.coalesce(given, F.when(name != "", F.split_part(name, F.lit(" "), F.lit(1))), F.lit(""))
    last = F.coalesce(family, F.when(name.contains(" "), F.split_part(name, F.lit(" "), F.lit(2))), F.lit(""))
    return claim_email(claims), first, last


def extracted_identity(attempts: DataFrame) -> DataFrame:
    """SSO attempts with email, first_name, last_name by their channel's rule."""
    rows = with_json_object(attempts.filter(F.col("channel").isin(*SSO_CHANNELS)), "id_claims", "claims")
    e1, f1, l1 = id_token_identity(F.col("claims"))
    e2, f2, l2 = auth_code_identity(F.col("claims"))
    by_code = F.col("channel") == "sso_code"
    ok = F.col("claims").isNotNull()
    return rows.select(
        "*",
        F.when(ok, F.when(by_code, e2).otherwise(e1)).alias("email"),
        F.when(ok, F.when(by_code, f2).otherwise(f1)).otherwise(F.lit("")).alias("first_name"),
        F.when(ok, F.when(by_code, l2).otherwise(l1)).otherwise(F.lit("")).alias("last_name"),
    )


def identity_from_id_token(attempts: DataFrame) -> DataFrame:
    rows = extracted_identity(attempts.filter(F.col("channel") == "sso_id_token"))
    return rows.select("attempt_id", "email", "first_name", "last_name",
                       F.col("email").isNotNull().alias("usable"))


def identity_from_auth_code(attempts: DataFrame) -> DataFrame:
    rows = extracted_identity(attempts.filter(F.col("channel") == "sso_code"))
    return rows.select("attempt_id", "email", "first_name", "last_name",
                       F.col("email").isNotNull().alias("usable"))


def claims_verdict(claims: Column, ts: Column, known_kids, audience: str, issuer: str) -> Column:
    exp = variant_number(claims, "$.exp")
    return (F.when(claims.isNull(), "bad_header")
            .when(~is_true(variant_string(claims, "$.kid").isin(*known_kids)), "unknown_kid")
            .when(exp.isNotNull() & (epoch_seconds(ts) > exp), "expired")
            .when(~is_true(variant_string(claims, "$.aud") == audience), "wrong_audience")
            .when(~is_true(variant_string(claims, "$.iss") == issuer), "wrong_issuer")
            .otherwise("claims_ok"))


def audit_sso_claims(attempts: DataFrame, known_kids=SAMPLE_KNOWN_KIDS, audience: str = SAMPLE_AUDIENCE,
                     issuer: str = SAMPLE_ISSUER) -> DataFrame:
    rows = with_json_object(attempts.filter(F.col("channel").isin(*SSO_CHANNELS)), "id_claims", "claims")
    return rows.select("attempt_id", claims_verdict(F.col("claims"), F.col("ts"), known_kids, audience, issuer)
                       .alias("verdict"))


def _judged_attempts(attempts: DataFrame, known_kids, audience, issuer) -> DataFrame:
    rows = extracted_identity(attempts)
    return rows.withColumn("claims_verdict",
                           claims_verdict(F.col("claims"), F.col("ts"), known_kids, audience, issuer))


def provision(judged: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted attempts (claims_ok, email present) with provisioning verdict and users_id.

    Users are indexed once by folded email and username: the smallest active id and
    whether any user matches at all. Unmatched emails are grouped so that only the
    first attempt (by ts, attempt_id) creates the account.
    """
    accepted = judged.filter((F.col("claims_verdict") == "claims_ok") & F.col("email").isNotNull())
    keys = users.select(folded("email").alias("k"), "users_id", "is_active") \
        .unionByName(users.select(folded("username").alias("k"), "users_id", "is_active")) \
        .filter(F.col("k").isNotNull())
    idx = keys.groupBy("k").agg(F.min(F.when(is_true("is_active"), F.col("users_id"))).alias("active_id"))
    j = accepted.join(idx, folded(accepted["email"]) == idx["k"], "left")
    unmatched = j.filter(F.col("k").isNull())
    firsts = unmatched.groupBy(folded("email").alias("fk")).agg(
        F.min(F.struct("ts", "attempt_id", "email")).alias("first"))
    created = unmatched.join(firsts, folded(unmatched["email"]) == firsts["fk"]).select(
        "attempt_id", "ts", "first_name", "last_name", "email",
        F.when(F.col("first.attempt_id") == F.col("attempt_id"), "created").otherwise("existing").alias("verdict"),
        user_id_for_email(F.col("first.email")).alias("users_id"))
    matched = j.filter(F.col("k").isNotNull()).select(
        "attempt_id", "ts", "first_name", "last_name", "email",
        F.when(F.col("active_id").isNotNull(), "existing").otherwise("blocked_inactive").alias("verdict"),
        F.col("active_id").alias("users_id"))
    return matched.unionByName(created)


def provisioned_user_rows(prov: DataFrame) -> DataFrame:
    created = prov.filter(F.col("verdict") == "created")
    return created.select(
        "users_id", "email", F.col("email").alias("username"), "first_name", "last_name",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("string").alias("employee_id"), F.lit(None).cast("date").alias("hire_date"),
        F.lit(None).cast("decimal(10,2)").alias("hourly_rate"), F.lit("Employee").alias("group"),
        F.lit(True).alias("is_active"), F.lit(None).cast("boolean").alias("is_admin"),
        F.lit(None).cast("string").alias("manager_id"), F.lit(None).cast("string").alias("password_hash"),
        F.lit(None).cast("timestamp").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def provision_sso_users(attempts, users, known_kids=SAMPLE_KNOWN_KIDS, audience=SAMPLE_AUDIENCE,
                        issuer=SAMPLE_ISSUER) -> DataFrame:
    prov = provision(_judged_attempts(attempts, known_kids, audience, issuer), users)
    return prov.select("attempt_id", "verdict", "users_id")


def sso_login_batch(attempts, users, known_kids=SAMPLE_KNOWN_KIDS, audience=SAMPLE_AUDIENCE,
                    issuer=SAMPLE_ISSUER) -> DataFrame:
    judged = _judged_attempts(attempts, known_kids, audience, issuer)
    return batch_verdicts(judged, provision(judged, users))


def batch_verdicts(judged: DataFrame, provisioned: DataFrame) -> DataFrame:
    """Verdict and session expiries of every attempt, from what ``provision`` returned."""
    prov = provisioned.select("attempt_id", F.col("verdict").alias("pverdict"), F.col("users_id").alias("pid"))
    j = judged.join(prov, "attempt_id", "left")
    verdict = (F.when(F.col("claims_verdict") != "claims_ok", F.col("claims_verdict"))
               .when(F.col("email").isNull(), "no_email").otherwise(F.col("pverdict")))
    session = verdict.isin("existing", "created")
    return j.select("attempt_id", "claims_verdict", verdict.alias("verdict"),
                    F.when(session, F.col("pid")).alias("users_id"),
                    F.when(session, plus_days("ts", ACCESS_DAYS)).alias("access_expires_at"),
                    F.when(session, plus_days("ts", REFRESH_DAYS)).alias("refresh_expires_at"))


def first_grants(prov: DataFrame, roles: DataFrame) -> DataFrame:
    """The default role for every account that a login opened, as for self-registered ones."""
    return default_role_grants(prov.withColumn("action", F.lit("register")), roles)


def onboarded_accounts(prov: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per account that a login opened, with its role and its logins so far."""
    opened = prov.filter(F.col("verdict") == "created").select(
        "users_id", "email", F.col("email").alias("username"), "first_name", "last_name",
        F.lit(DEFAULT_GROUP).alias("group"), F.col("ts").alias("created_at"))
    logins = (prov.filter(F.col("users_id").isNotNull()).groupBy("users_id")
              .agg(F.max("ts").alias("last_login"), F.count("*").alias("logins")))
    return (opened.join(logins, "users_id").join(grants.select("users_id", "roles_id"), "users_id", "left")
            .select("users_id", "email", "username", "first_name", "last_name", "group", "roles_id", "created_at", "last_login", "logins"))


# Jobs over a folder of tables -------------------------------------------------------------

def run_identity_from_id_token(spark, base_dir: str) -> DataFrame:
    return identity_from_id_token(Tables(spark, base_dir).login_attempts)


def run_identity_from_auth_code(spark, base_dir: str) -> DataFrame:
    return identity_from_auth_code(Tables(spark, base_dir).login_attempts)


def run_audit_sso_claims(spark, base_dir: str) -> DataFrame:
    return audit_sso_claims(Tables(spark, base_dir).login_attempts)


def run_provision_sso_users(spark, base_dir: str) -> DataFrame:
    """Provision users, append created ones and record last logins in the next snapshot."""
    t = Tables(spark, base_dir)
    run = Run(spark, "provision_sso_users")
    prov = run.write("provisioned", provision(_judged_attempts(t.login_attempts, SAMPLE_KNOWN_KIDS,
                                                               SAMPLE_AUDIENCE, SAMPLE_ISSUER), t.users))
    resolved = prov.filter(F.col("users_id").isNotNull())
    grown = next_users_snapshot(t.users, appended=provisioned_user_rows(prov))
    run.write("users", next_users_snapshot(grown, patched=last_logins(resolved, grown)))
    run.publish()
    return prov.select("attempt_id", "verdict", "users_id")


def run_sso_login_batch(spark, base_dir: str) -> DataFrame:
    """Single sign-on batch: verdicts, new users, last logins and sessions, published together."""
    t = Tables(spark, base_dir)
    run = Run(spark, "sso_login_batch")
    # Claims are parsed once; everything after reads the stored result.
    judged = run.write("judged", _judged_attempts(t.login_attempts, SAMPLE_KNOWN_KIDS, SAMPLE_AUDIENCE, SAMPLE_ISSUER)
                       .select("attempt_id", "ts", "email", "first_name", "last_name", "claims_verdict"))
    prov = run.write("provisioned", provision(judged, t.users))
    verdicts = run.write("verdicts", batch_verdicts(judged, prov))
    sessions = verdicts.filter(F.col("users_id").isNotNull()) \
        .join(t.login_attempts.select("attempt_id", "ts"), "attempt_id").select("attempt_id", "users_id", "ts")
    grown = next_users_snapshot(t.users, appended=provisioned_user_rows(prov))
    issued = issued_refresh_tokens(sessions, t.refresh_tokens, signing_key(spark), issuer="sso")
    run.write_all({
        "users": next_users_snapshot(grown, patched=last_logins(sessions, grown)),
        "user_roles": t.user_roles.unionByName(first_grants(prov, t.roles)),
        "claims": claim_records(sessions, grown, t.user_roles, t.roles),
        "refresh_tokens": t.refresh_tokens.unionByName(issued.drop("attempt_id"))})
    run.publish()
    return verdicts


def run_sso_onboarding(spark, base_dir: str) -> DataFrame:
    """Open accounts for first-time arrivals, with role and tokens, and publish them together."""
    t = Tables(spark, base_dir)
    run = Run(spark, "sso_onboarding")
    # Claims are parsed once; everything after reads the stored result.
    judged = run.write("judged", _judged_attempts(t.joiner_logins, SAMPLE_KNOWN_KIDS, SAMPLE_AUDIENCE, SAMPLE_ISSUER)
                       .select("attempt_id", "ts", "email", "first_name", "last_name", "claims_verdict"))
    prov = run.write("provisioned", provision(judged, t.users))
    grants = first_grants(prov, t.roles)
    sessions = prov.filter(F.col("users_id").isNotNull()).select("attempt_id", "users_id", "ts")
    grown = next_users_snapshot(t.users, appended=provisioned_user_rows(prov))
    issued = issued_refresh_tokens(sessions, t.refresh_tokens, signing_key(spark), issuer="sso")
    out = run.write_all({
        "users": next_users_snapshot(grown, patched=last_logins(sessions, grown)),
        "user_roles": t.user_roles.unionByName(grants),
        "refresh_tokens": t.refresh_tokens.unionByName(issued.drop("attempt_id")),
        "accounts": onboarded_accounts(prov, grants)})
    run.publish()
    return out["accounts"]


# DuckDB statements over the same tables, used by the tests as independent oracles.

AUDIT_SSO_CLAIMS_SQL = """
WITH a AS (
    SELECT attempt_id, ts, TRY_CAST(id_claims AS JSON) AS j FROM login_attempts
    WHERE channel IN ('sso_id_token', 'sso_code')
)
SELECT attempt_id,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_header'
       WHEN json_type(j, '$.kid') IS DISTINCT FROM 'VARCHAR'
         OR (j ->> '$.kid') NOT IN ('kid-7Qm2', 'kid-Pz81', 'kid-Zx00') THEN 'unknown_kid'
       WHEN json_type(j, '$.exp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND epoch_us(ts) / 1000000.0 > CAST(j ->> '$.exp' AS DOUBLE) THEN 'expired'
       WHEN json_type(j, '$.aud') IS DISTINCT FROM 'VARCHAR'
         OR (j ->> '$.aud') <> 'api://fixture-app-0193' THEN 'wrong_audience'
       WHEN json_type(j, '$.iss') IS DISTINCT FROM 'VARCHAR'
         OR (j ->> '$.iss') <> 'https://login.example.net/tenant-5a1e/v2.0' THEN 'wrong_issuer'
       ELSE 'claims_ok' END AS verdict
FROM a
"""


def _identity_sql(channel: str) -> str:
    def s(path):
        return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j ->> '{path}' END"

    email = f"coalesce(nullif({s('$.email')}, ''), nullif({s('$.preferred_username')}, ''))"
    if channel == "sso_id_token":
        first = (f"CASE WHEN coalesce({s('$.name')}, '') = '' THEN '' "
                 f"ELSE coalesce(nullif({s('$.given_name')}, ''), split_part({s('$.name')}, ' ', 1)) END")
        last = f"coalesce({s('$.family_name')}, '')"
    else:
        name = f"coalesce({s('$.name')}, '')"
        first = (f"coalesce(nullif({s('$.given_name')}, ''), "
                 f"CASE WHEN {name} <> '' THEN split_part({name}, ' ', 1) END, '')")
        last = (f"coalesce(nullif({s('$.family_name')}, ''), "
                f"CASE WHEN contains({name}, ' ') THEN split_part({name}, ' ', 2) END, '')")
    return f"""
WITH a AS (
    SELECT attempt_id,
           CASE WHEN json_valid(id_claims) AND json_type(id_claims) = 'OBJECT' THEN CAST(id_claims AS JSON) END AS j
    FROM login_attempts WHERE channel = '{channel}'
)
SELECT attempt_id,
       CASE WHEN j IS NOT NULL THEN {email} END AS email,
       CASE WHEN j IS NOT NULL THEN {first} ELSE '' END AS first_name,
       CASE WHEN j IS NOT NULL THEN {last} ELSE '' END AS last_name,
       (j IS NOT NULL AND {email} IS NOT NULL) AS usable
FROM a
"""


IDENTITY_FROM_ID_TOKEN_SQL = _identity_sql("sso_id_token")
IDENTITY_FROM_AUTH_CODE_SQL = _identity_sql("sso_code")

_FOLD_SQL = "lower(strip_accents(rtrim({})))"

PROVISION_SSO_USERS_SQL = """
WITH cv AS (""" + AUDIT_SSO_CLAIMS_SQL + """),
ident AS (SELECT * FROM (""" + IDENTITY_FROM_ID_TOKEN_SQL + """) UNION ALL
           SELECT * FROM (""" + IDENTITY_FROM_AUTH_CODE_SQL + """)),
acc AS (
    SELECT a.attempt_id, a.ts, i.email
    FROM login_attempts a JOIN cv USING (attempt_id) JOIN ident i USING (attempt_id)
    WHERE cv.verdict = 'claims_ok' AND i.email IS NOT NULL
),
idx AS (
    SELECT """ + _FOLD_SQL.format("email") + """ AS k, users_id, is_active FROM users
    UNION ALL SELECT """ + _FOLD_SQL.format("username") + """, users_id, is_active FROM users
),
m AS (
    SELECT acc.attempt_id, min(idx.users_id) FILTER (WHERE idx.is_active) AS active_id, count(*) AS n
    FROM acc JOIN idx ON idx.k = """ + _FOLD_SQL.format("acc.email") + """
    GROUP BY acc.attempt_id
),
f AS (
    SELECT """ + _FOLD_SQL.format("email") + """ AS k, min((ts, attempt_id)) AS first,
           arg_min(email, (ts, attempt_id)) AS first_email
    FROM acc WHERE attempt_id NOT IN (SELECT attempt_id FROM m) GROUP BY 1
),
v AS (
    SELECT acc.attempt_id,
           CASE WHEN m.active_id IS NOT NULL THEN 'existing'
                WHEN m.n IS NOT NULL THEN 'blocked_inactive'
                WHEN (acc.ts, acc.attempt_id) = f.first THEN 'created' ELSE 'existing' END AS verdict,
           CASE WHEN m.active_id IS NOT NULL THEN m.active_id
                WHEN m.n IS NOT NULL THEN NULL
                ELSE sha256('users|' || lower(trim(f.first_email))) END AS id_or_hash,
           m.active_id IS NULL AND m.n IS NULL AS fresh
    FROM acc LEFT JOIN m USING (attempt_id) LEFT JOIN f ON f.k = """ + _FOLD_SQL.format("acc.email") + """
)
SELECT attempt_id, verdict,
       CASE WHEN fresh THEN substr(id_or_hash, 1, 8) || '-' || substr(id_or_hash, 9, 4) || '-' ||
                            substr(id_or_hash, 13, 4) || '-' || substr(id_or_hash, 17, 4) || '-' ||
                            substr(id_or_hash, 21, 12)
            ELSE id_or_hash END AS users_id
FROM v
"""

SSO_LOGIN_BATCH_SQL = """
WITH cv AS (""" + AUDIT_SSO_CLAIMS_SQL + """),
ident AS (SELECT * FROM (""" + IDENTITY_FROM_ID_TOKEN_SQL + """) UNION ALL
           SELECT * FROM (""" + IDENTITY_FROM_AUTH_CODE_SQL + """)),
prov AS (""" + PROVISION_SSO_USERS_SQL + """),
j AS (
    SELECT a.attempt_id, a.ts, cv.verdict AS claims_verdict,
           CASE WHEN cv.verdict <> 'claims_ok' THEN cv.verdict
                WHEN i.email IS NULL THEN 'no_email' ELSE p.verdict END AS verdict,
           p.users_id
    FROM login_attempts a JOIN cv USING (attempt_id) JOIN ident i USING (attempt_id)
    LEFT JOIN prov p USING (attempt_id)
)
SELECT attempt_id, claims_verdict, verdict,
       CASE WHEN verdict IN ('existing', 'created') THEN users_id END AS users_id,
       CASE WHEN verdict IN ('existing', 'created') THEN ts + INTERVAL 1 DAY END AS access_expires_at,
       CASE WHEN verdict IN ('existing', 'created') THEN ts + INTERVAL 7 DAY END AS refresh_expires_at
FROM j
"""

_JOINERS_SQL = PROVISION_SSO_USERS_SQL.replace("login_attempts", "joiner_logins")

SSO_ONBOARDING_SQL = """
WITH p AS (SELECT * FROM (""" + _JOINERS_SQL + """) JOIN joiner_logins USING (attempt_id) WHERE verdict IN ('created', 'existing')),
ident AS (SELECT * FROM (""" + IDENTITY_FROM_ID_TOKEN_SQL.replace("login_attempts", "joiner_logins") + """) UNION ALL
          SELECT * FROM (""" + IDENTITY_FROM_AUTH_CODE_SQL.replace("login_attempts", "joiner_logins") + """))
SELECT c.users_id, i.email, i.email AS username, i.first_name, i.last_name, 'Employee' AS "group",
       (SELECT min(roles_id) FROM roles WHERE name = 'Employee' AND is_active) AS roles_id, c.ts AS created_at,
       (SELECT max(ts) FROM p WHERE p.users_id = c.users_id) AS last_login,
       (SELECT count(*) FROM p WHERE p.users_id = c.users_id) AS logins
FROM p c JOIN ident i USING (attempt_id) WHERE c.verdict = 'created'
"""
