"""Batches of directory change requests: validation, access rules and user changes.

The change log (``user_changes``) is a table of requests. Every rule is a column
expression or a join against the starting snapshot, so a whole batch is judged
in one pass, and each request gets exactly one verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.text import email_is_valid, folded, sha256_hex, user_email_key, user_id_for_email, uuid_from_text
from staffgrid.operators import lookups
from staffgrid.operators.directory import admin_actors, is_true, user_with_role
from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

DEFAULT_GROUP = "Employee"
DEFAULT_ROLE = "Employee"
PATCH_FIELDS = ("email", "username", "first_name", "last_name", "is_active", "is_admin")


def _between(c: Column, lo: int, hi: int) -> Column:
    n = F.char_length(c)
    return (n >= lo) & (n <= hi)


def validate_user_records(changes: DataFrame) -> DataFrame:
    """Field rules of creation and update requests; ``errors`` lists broken rules in order."""
    rows = changes.filter(F.col("action").isin("register", "create", "update"))
    creating = F.col("action") != "update"
    email, username, password = F.col("email"), F.col("username"), F.col("password")

    def missing(c: Column) -> Column:
        return creating & c.isNull()

    checks = [
        F.when(missing(email), "email_missing"),
        F.when(email.isNotNull() & ~email_is_valid(email), "email_invalid"),
        F.when(missing(username), "username_missing"),
        F.when(username.isNotNull() & ~_between(username, 3, 100), "username_length"),
        F.when(missing(password), "password_missing"),
        F.when(password.isNotNull() & ~_between(password, 8, 100), "password_length"),
        F.when(F.char_length("first_name") > 100, "first_name_length"),
        F.when(F.char_length("last_name") > 100, "last_name_length"),
    ]
    errors = F.array_compact(F.array(*checks))
    return rows.select("seq", "action", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def _actor_flags(changes: DataFrame, users: DataFrame, user_roles: DataFrame,
                 roles: DataFrame) -> DataFrame:
    """changes + ``actor_known`` (active user) and ``actor_admin``."""
    known = users.filter(is_true("is_active")).select(F.col("users_id").alias("actor_id"),
                                                      F.lit(True).alias("actor_known"))
    admins = admin_actors(users, user_roles, roles).select(F.col("users_id").alias("actor_id"),
                                                          F.lit(True).alias("actor_admin"))
    return (changes.join(known, "actor_id", "left").join(admins, "actor_id", "left")
            .withColumn("actor_known", is_true("actor_known"))
            .withColumn("actor_admin", is_true("actor_admin")))


def authorization_verdict() -> Column:
    action, admin = F.col("action"), F.col("actor_admin")
    self_target = is_true(F.col("target_id") == F.col("actor_id"))
    return (
        F.when(action == "register", "allowed")
        .when(F.col("actor_id").isNull() | ~F.col("actor_known"), "unauthenticated")
        .when((action == "delete") & self_target, "self_delete")
        .when(action.isin("create", "delete"), F.when(admin, "allowed").otherwise("forbidden"))
        .when(action.isin("view", "update"), F.when(self_target | admin, "allowed").otherwise("forbidden"))
        .when(action == "change_password", F.when(self_target, "allowed").otherwise("forbidden"))
        .when(action == "list", "allowed")
        .otherwise("forbidden")
    )


def authorize(changes: DataFrame, users: DataFrame, user_roles: DataFrame,
              roles: DataFrame) -> DataFrame:
    """All change columns plus ``actor_admin`` and the authorization ``verdict``."""
    return _actor_flags(changes, users, user_roles, roles) \
        .withColumn("auth_verdict", authorization_verdict())


def authorize_actions(changes, users, user_roles, roles) -> DataFrame:
    return authorize(changes, users, user_roles, roles) \
        .select("seq", "action", F.col("auth_verdict").alias("verdict"))


def mask_privileged_fields(changes, users, user_roles, roles) -> DataFrame:
    """Update requests with is_active / is_admin dropped unless the actor is an admin."""
    ups = _actor_flags(changes.filter(F.col("action") == "update"), users, user_roles, roles)
    admin = F.col("actor_admin")
    return ups.select(
        "seq",
        F.when(admin, F.col("is_active")).alias("is_active"),
        F.when(admin, F.col("is_admin")).alias("is_admin"),
        (~admin & (F.col("is_active").isNotNull() | F.col("is_admin").isNotNull())).alias("masked"),
    )


def apply_defaults(changes: DataFrame) -> DataFrame:
    """Stored record of each creation request, table defaults filling omitted columns."""
    return lookups.creation_requests(changes).select(
        "seq", "email", "username", "first_name", "last_name",
        F.coalesce("group", F.lit(DEFAULT_GROUP)).alias("group"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "is_admin",
        F.lit(None).cast("timestamp").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def surrogate_keys(changes: DataFrame) -> DataFrame:
    """Stable ids of new accounts, derived from the normalised email only."""
    return (lookups.creation_requests(changes).filter(F.col("email").isNotNull())
            .select(user_email_key(F.col("email")).alias("email_key")).distinct()
            .select("email_key", user_id_for_email(F.col("email_key")).alias("users_id")))


def password_digest(users_id: Column, password: Column) -> Column:
    """Salted digest stored in place of a password; the plain text is never kept."""
    return F.concat(F.lit("sha256$"), sha256_hex(F.concat_ws("|", F.lit("pw"), users_id, password)))


def _authorized(changes, users, user_roles, roles, auth: DataFrame | None) -> DataFrame:
    """The authorised change log: ``auth`` when the caller computed it once for a batch."""
    return auth if auth is not None else authorize(changes, users, user_roles, roles)


def without_passwords(requests: DataFrame) -> DataFrame:
    """Requests with the digest that a new account would store in place of the password."""
    if "password" not in requests.columns:
        return requests
    digest = password_digest(user_id_for_email(F.col("email")), F.col("password"))
    return requests.withColumn("password_hash", digest).drop("password")


def _registration_verdicts(changes, users, user_roles, roles, auth: DataFrame | None = None) -> DataFrame:
    reqs = without_passwords(lookups.creation_requests(_authorized(changes, users, user_roles, roles, auth)))
    valid = validate_user_records(changes).select("seq", "valid")
    unseen = lookups.unseen_registrations(changes, users).select("seq", F.lit(True).alias("unseen"))
    judged = (reqs.join(valid, "seq", "left").join(unseen, "seq", "left")
              .withColumn("pre", F.when(F.col("auth_verdict") != "allowed", "forbidden")
                          .when(~is_true("valid"), "invalid")
                          .when(F.col("first_name").isNull() | F.col("last_name").isNull(), "missing_name")
                          .when(~is_true("unseen"), "duplicate_existing")))
    remaining = judged.filter(F.col("pre").isNull())

    def first_seq(key: str) -> DataFrame:
        return (remaining.filter(F.col(key).isNotNull())
                .groupBy(folded(key).alias("k")).agg(F.min("seq").alias(f"first_{key}")))

    fe, fu = first_seq("email"), first_seq("username")
    remaining = (remaining
                 .join(fe, folded(remaining["email"]) == fe["k"], "left").drop("k")
                 .join(fu, folded(remaining["username"]) == fu["k"], "left").drop("k"))
    dup = is_true(F.col("first_email") < F.col("seq")) | is_true(F.col("first_username") < F.col("seq"))
    decided = remaining.withColumn("verdict", F.when(dup, "duplicate_in_batch").otherwise("created"))
    cols = ["seq", "ts", "action", "email", "username", "password_hash", "first_name", "last_name", "group"]
    return (judged.filter(F.col("pre").isNotNull()).select(*cols, F.col("pre").alias("verdict"))
            .unionByName(decided.select(*cols, "verdict"))
            .withColumn("users_id", F.when(F.col("verdict") == "created",
                                           user_id_for_email(F.col("email")))))


def new_user_rows(judged: DataFrame) -> DataFrame:
    """users rows for the created requests (all 18 columns)."""
    created = judged.filter(F.col("verdict") == "created")
    group = F.when(F.col("action") == "register", F.lit(DEFAULT_GROUP)) \
        .otherwise(F.coalesce("group", F.lit(DEFAULT_GROUP)))
    return created.select(
        "users_id", "email", "username", "first_name", "last_name",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("string").alias("employee_id"), F.lit(None).cast("date").alias("hire_date"),
        F.lit(None).cast("decimal(10,2)").alias("hourly_rate"), group.alias("group"),
        F.lit(True).alias("is_active"), F.lit(None).cast("boolean").alias("is_admin"),
        F.lit(None).cast("string").alias("manager_id"),
        "password_hash",
        F.lit(None).cast("timestamp").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def register_users(changes, users, user_roles, roles) -> DataFrame:
    """One verdict per creation request, with the new id of created accounts."""
    return _registration_verdicts(changes, users, user_roles, roles).select("seq", "verdict", "users_id")


def default_role_grants(judged: DataFrame, roles: DataFrame, user_roles: DataFrame | None = None) -> DataFrame:
    """Grants of the active role named exactly 'Employee' to self-registered new users."""
    role = (roles.filter((F.col("name") == DEFAULT_ROLE) & is_true("is_active"))
            .agg(F.min("roles_id").alias("roles_id")).filter(F.col("roles_id").isNotNull()))
    fresh = judged.filter((F.col("verdict") == "created") & (F.col("action") == "register"))
    # The role frame has at most one row, so this cross join never multiplies rows.
    return fresh.crossJoin(role).select(
        uuid_from_text(F.concat_ws("|", F.lit("user_roles"), "users_id", "roles_id")).alias("user_roles_id"),
        "users_id", "roles_id", F.col("ts").alias("assigned_at"), F.lit(True).alias("is_active"))


def assign_default_role(changes, users, user_roles, roles) -> DataFrame:
    judged = _registration_verdicts(changes, users, user_roles, roles)
    return default_role_grants(judged, roles, user_roles)


def _patch_verdicts(changes, users, user_roles, roles, auth: DataFrame | None = None) -> DataFrame:
    """Update requests with masked fields and a verdict; accepted ones are 'applied'."""
    ups = _authorized(changes, users, user_roles, roles, auth).filter(F.col("action") == "update")
    admin = F.col("actor_admin")
    ups = (ups.withColumn("is_active", F.when(admin, F.col("is_active")))
           .withColumn("is_admin", F.when(admin, F.col("is_admin"))))
    exists = users.select(F.col("users_id").alias("target_id"), F.lit(True).alias("target_exists"))
    valid = validate_user_records(changes).select("seq", "valid")
    conflicts = lookups.identity_conflicts(changes, users) \
        .select("seq", (F.col("email_taken") | F.col("username_taken")).alias("taken"))
    judged = ups.join(exists, "target_id", "left").join(valid, "seq", "left").join(conflicts, "seq", "left")
    verdict = (F.when(F.col("auth_verdict") != "allowed", F.col("auth_verdict"))
               .when(~is_true("target_exists"), "unknown")
               .when(~is_true("valid") | is_true("taken"), "rejected")
               .otherwise("applied"))
    return judged.withColumn("verdict", verdict)


def lost_identities(judged: DataFrame, registrations: DataFrame) -> DataFrame:
    """Patched users whose new email or username goes to somebody else in the same batch.

    A created account keeps its values. Between patches the request with the lowest seq
    gets the value. Returns users_id, lost_email and lost_username (true or null).
    """
    def lost(field: str) -> DataFrame:
        asked = (judged.filter((F.col("verdict") == "applied") & F.col(field).isNotNull())
                 .groupBy(F.col("target_id").alias("users_id")).agg(F.max("seq").alias("seq"), F.max_by(field, "seq").alias("value")))
        created = registrations.filter(F.col("verdict") == "created")
        claims = asked.select(folded("value").alias("k"), "users_id", "seq").unionByName(
            created.select(folded(field).alias("k"), "users_id", F.lit(-1 << 63).alias("seq")))
        first = claims.groupBy("k").agg(F.min("seq").alias("first"))
        return claims.join(first, "k").filter("seq > first").select("users_id", F.lit(True).alias(f"lost_{field}"))
    return lost("email").join(lost("username"), "users_id", "full")


def patched_users(judged: DataFrame, users: DataFrame, lost: DataFrame | None = None) -> DataFrame:
    """Rows of users changed by applied, non-empty patches (six fields and updated_at).

    Users in ``lost`` (see ``lost_identities``) keep the old value of the fields it marks.
    """
    applied = judged.filter(F.col("verdict") == "applied")
    any_field = F.greatest(*[F.col(c).isNotNull() for c in PATCH_FIELDS])
    applied = applied.filter(any_field)
    folded_fields = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
                     for c in PATCH_FIELDS]
    per_user = applied.groupBy(F.col("target_id").alias("users_id")).agg(
        *folded_fields, F.max_by("ts", "seq").alias("patched_at"))
    if lost is not None:
        per_user = per_user.join(lost, "users_id", "left")
        for c in ("email", "username"):
            per_user = per_user.withColumn(c, F.when(F.col(f"lost_{c}").isNull(), F.col(c)))
    base = users.alias("b")
    p = per_user.alias("p")
    return base.join(p, "users_id").select(
        "users_id", *[F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c) for c in PATCH_FIELDS],
        F.col("p.patched_at").alias("updated_at"))


def patch_users(changes, users, user_roles, roles) -> DataFrame:
    return patched_users(_patch_verdicts(changes, users, user_roles, roles), users)


def patch_verdicts(changes, users, user_roles, roles) -> DataFrame:
    return _patch_verdicts(changes, users, user_roles, roles).select("seq", "target_id", "verdict")


def _delete_verdicts(changes, users, user_roles, roles, auth: DataFrame | None = None) -> DataFrame:
    dels = _authorized(changes, users, user_roles, roles, auth).filter(F.col("action") == "delete")
    exists = users.select(F.col("users_id").alias("target_id"), F.lit(True).alias("target_exists"))
    return (dels.join(exists, "target_id", "left")
            .withColumn("verdict", F.when(F.col("auth_verdict") != "allowed", F.col("auth_verdict"))
                        .when(is_true("target_exists"), "deleted").otherwise("unknown")))


def soft_delete_users(changes, users, user_roles, roles) -> DataFrame:
    """Authorised delete requests: 'deleted' or 'unknown' per request."""
    return (_delete_verdicts(changes, users, user_roles, roles)
            .filter(F.col("auth_verdict") == "allowed").select("seq", "target_id", "verdict"))


def deleted_users(judged: DataFrame, users: DataFrame) -> DataFrame:
    """(users_id, is_active=false, updated_at) for users deactivated by the batch."""
    first = (judged.filter(F.col("verdict") == "deleted")
             .groupBy(F.col("target_id").alias("users_id")).agg(F.min("ts").alias("deleted_at")))
    return users.join(first, "users_id").select(
        "users_id", F.lit(False).alias("is_active"),
        F.when(F.col("is_active") == F.lit(False), F.col("updated_at"))
        .otherwise(F.col("deleted_at")).alias("updated_at"))


def password_change_verdicts(changes, users, user_roles, roles) -> DataFrame:
    rot = changes.filter(F.col("action") == "change_password")
    eligible = user_with_role(users, user_roles, roles).select(
        F.col("users_id").alias("target_id"), F.lit(True).alias("eligible"))
    verdict = (F.when(~is_true(F.col("target_id") == F.col("actor_id")), "forbidden")
               .when(~is_true("eligible"), "not_found")
               .when(~is_true("current_password_ok"), "wrong_password")
               .otherwise("changed"))
    return rot.join(eligible, "target_id", "left").withColumn("verdict", verdict)


def rotate_credentials(changes, users, user_roles, roles) -> DataFrame:
    return password_change_verdicts(changes, users, user_roles, roles).select("seq", "target_id", "verdict")


def rotated_users(judged: DataFrame) -> DataFrame:
    """(users_id, password_hash, updated_at) from the last changed request per user."""
    return (judged.filter(F.col("verdict") == "changed")
            .groupBy(F.col("target_id").alias("users_id"))
            .agg(F.max_by("new_password_hash", "seq").alias("password_hash"),
                 F.max_by("ts", "seq").alias("updated_at")))


def revoke_for_users(tokens: DataFrame, user_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Revoke every unrevoked token of ``user_ids``; returns (next tokens, changed ids)."""
    hit = user_ids.select(F.col("users_id").alias("user_id")).distinct() \
        .withColumn("hit", F.lit(True))
    marked = tokens.join(hit, "user_id", "left")
    change = is_true("hit") & ~is_true("is_revoked")
    next_tokens = marked.select("id", "user_id", "token_hash", "expires_at",
                                F.when(change, F.lit(True)).otherwise(F.col("is_revoked")).alias("is_revoked"),
                                "created_at")
    return next_tokens, marked.filter(change).select("id", "user_id")


def next_users_snapshot(users: DataFrame, patched: DataFrame | None = None,
                        deleted: DataFrame | None = None, rotated: DataFrame | None = None,
                        appended: DataFrame | None = None) -> DataFrame:
    """Apply patches, then deletions, then password rotations, then append new users.

    Each change frame holds ``users_id`` and the columns it sets. When several
    steps touch one user, ``updated_at`` is the latest time they set.
    """
    cols = list(users.columns)
    out = users.withColumn("__touched", F.lit(False))
    for change in (patched, deleted, rotated):
        if change is None:
            continue
        set_cols = [c for c in change.columns if c != "users_id"]
        ch = change.select("users_id", *[F.col(c).alias(f"__{c}") for c in set_cols],
                           F.lit(True).alias("__hit"))
        out = out.join(ch, "users_id", "left")
        hit = is_true("__hit")
        for c in set_cols:
            new = F.col(f"__{c}")
            if c == "updated_at":
                new = F.when(F.col("__touched"), F.greatest(new, F.col(c))).otherwise(new)
            out = out.withColumn(c, F.when(hit, new).otherwise(F.col(c)))
        out = out.withColumn("__touched", F.col("__touched") | hit).select(*cols, "__touched")
    out = out.select(*cols)
    if appended is not None:
        out = out.unionByName(appended.select(*cols))
    return out


# Jobs over a folder of tables -------------------------------------------------------------

def run_validate_user_records(spark, base_dir: str) -> DataFrame:
    return validate_user_records(Tables(spark, base_dir).user_changes)


def run_authorize_actions(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return authorize_actions(t.user_changes, t.users, t.user_roles, t.roles)


def run_mask_privileged_fields(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return mask_privileged_fields(t.user_changes, t.users, t.user_roles, t.roles)


def run_apply_defaults(spark, base_dir: str) -> DataFrame:
    return apply_defaults(Tables(spark, base_dir).user_changes)


def run_surrogate_keys(spark, base_dir: str) -> DataFrame:
    return surrogate_keys(Tables(spark, base_dir).user_changes)


def run_register_users(spark, base_dir: str) -> DataFrame:
    """Judge creation requests, append new users and default grants, publish the run."""
    t = Tables(spark, base_dir)
    run = Run(spark, "register_users")
    judged = run.write("judged", _registration_verdicts(t.user_changes, t.users, t.user_roles, t.roles))
    run.write_all({"users": next_users_snapshot(t.users, appended=new_user_rows(judged)),
                   "user_roles": t.user_roles.unionByName(default_role_grants(judged, t.roles))})
    run.publish()
    return judged.select("seq", "verdict", "users_id")


def run_assign_default_role(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assign_default_role(t.user_changes, t.users, t.user_roles, t.roles)


def run_patch_users(spark, base_dir: str) -> DataFrame:
    """Apply authorised patches, write the next users snapshot and every update's verdict."""
    t = Tables(spark, base_dir)
    run = Run(spark, "patch_users")
    judged = run.write("verdicts", _patch_verdicts(t.user_changes, t.users, t.user_roles, t.roles)
                       .select("seq", "ts", "target_id", "verdict", *PATCH_FIELDS))
    patched = run.write("patched", patched_users(judged, t.users))
    run.write("users", next_users_snapshot(t.users, patched=patched))
    run.publish()
    return patched


def run_soft_delete_users(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "soft_delete_users")
    judged = run.write("verdicts", soft_delete_users(t.user_changes, t.users, t.user_roles, t.roles)
                       .join(t.user_changes.select("seq", "ts"), "seq"))
    run.write("users", next_users_snapshot(t.users, deleted=deleted_users(judged, t.users)))
    run.publish()
    return judged.select("seq", "target_id", "verdict")


def run_rotate_credentials(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "rotate_credentials")
    judged = run.write("verdicts", password_change_verdicts(t.user_changes, t.users, t.user_roles, t.roles)
                       .select("seq", "ts", "target_id", "verdict", "new_password_hash"))
    rotated = rotated_users(judged)
    run.write("users", next_users_snapshot(t.users, rotated=rotated))
    next_tokens, _ = revoke_for_users(t.refresh_tokens, rotated)
    run.write("refresh_tokens", next_tokens)
    run.publish()
    return judged.select("seq", "target_id", "verdict")


def user_admin_batch(changes, users, user_roles, roles) -> DataFrame:
    """One verdict per change of every kind, judged against the starting snapshot."""
    auth = authorize(changes, users, user_roles, roles)
    return combine_verdicts(changes, users, user_roles, roles,
                            _registration_verdicts(changes, users, user_roles, roles, auth),
                            _patch_verdicts(changes, users, user_roles, roles, auth),
                            _delete_verdicts(changes, users, user_roles, roles, auth),
                            password_change_verdicts(changes, users, user_roles, roles), auth)


def combine_verdicts(changes, users, user_roles, roles, reg, upd, dele, rot,
                     auth: DataFrame | None = None) -> DataFrame:
    """Verdicts of the four change kinds plus view/list verdicts, one row per change."""
    reg, upd, dele, rot = (f.select("seq", "verdict") for f in (reg, upd, dele, rot))
    others = _authorized(changes, users, user_roles, roles, auth).filter(F.col("action").isin("view", "list"))
    exists = users.select(F.col("users_id").alias("target_id"), F.lit(True).alias("target_exists"))
    others = others.join(exists, "target_id", "left").select(
        "seq", F.when((F.col("action") == "view") & (F.col("auth_verdict") == "allowed")
                      & ~is_true("target_exists"), "unknown").otherwise(F.col("auth_verdict")).alias("verdict"))
    verdicts = reg.unionByName(upd).unionByName(dele).unionByName(rot).unionByName(others)
    other_actions = changes.filter(~F.col("action").isin(
        "register", "create", "update", "delete", "change_password", "view", "list")) \
        .select("seq", F.lit("unsupported").alias("verdict"))
    return changes.select("seq", "action").join(verdicts.unionByName(other_actions), "seq", "left") \
        .select("seq", "action", "verdict")


def run_user_admin_batch(spark, base_dir: str) -> DataFrame:
    """Process a whole change batch and publish next users, grants and tokens together."""
    t = Tables(spark, base_dir)
    changes, users, user_roles, roles = t.user_changes, t.users, t.user_roles, t.roles
    run = Run(spark, "user_admin_batch")
    # Actor checks join the whole change log to the directory once; every kind of
    # change then reads the stored result.
    auth = run.write("authorized", without_passwords(authorize(changes, users, user_roles, roles)))
    v = run.write_all({
        "registrations": _registration_verdicts(changes, users, user_roles, roles, auth),
        "patches": _patch_verdicts(changes, users, user_roles, roles, auth)
        .select("seq", "ts", "target_id", "verdict", *PATCH_FIELDS),
        "deletions": _delete_verdicts(changes, users, user_roles, roles, auth)
        .select("seq", "ts", "target_id", "verdict"),
        "rotations": password_change_verdicts(changes, users, user_roles, roles)
        .select("seq", "ts", "target_id", "verdict", "new_password_hash")})
    reg, pat, dele, rot = v["registrations"], v["patches"], v["deletions"], v["rotations"]
    rotated = rotated_users(rot)
    next_tokens, _ = revoke_for_users(t.refresh_tokens, rotated)
    out = run.write_all({
        "users": next_users_snapshot(users, patched=patched_users(pat, users, lost_identities(pat, reg)),
                                     deleted=deleted_users(dele, users), rotated=rotated, appended=new_user_rows(reg)),
        "user_roles": user_roles.unionByName(default_role_grants(reg, roles)),
        "refresh_tokens": next_tokens,
        "verdicts": combine_verdicts(changes, users, user_roles, roles, reg, pat, dele, rot, auth)})
    verdicts = out["verdicts"]
    run.publish()
    return verdicts


# DuckDB statements over the same tables, used by the tests as independent oracles.

_ACTORS_SQL = """
WITH admins AS (
    SELECT DISTINCT u.users_id FROM users u
    JOIN user_roles ur ON ur.users_id = u.users_id AND ur.is_active
    JOIN roles r ON r.roles_id = ur.roles_id AND r.is_active AND r.name = 'Admin'
    WHERE u.is_active
), known AS (SELECT users_id FROM users WHERE is_active)
"""

AUTHORIZE_ACTIONS_SQL = _ACTORS_SQL + """
SELECT c.seq, c.action,
  CASE WHEN c.action = 'register' THEN 'allowed'
       WHEN c.actor_id IS NULL OR c.actor_id NOT IN (SELECT users_id FROM known) THEN 'unauthenticated'
       WHEN c.action = 'delete' AND c.target_id = c.actor_id THEN 'self_delete'
       WHEN c.action IN ('create', 'delete') THEN
            CASE WHEN c.actor_id IN (SELECT users_id FROM admins) THEN 'allowed' ELSE 'forbidden' END
       WHEN c.action IN ('view', 'update') THEN
            CASE WHEN coalesce(c.target_id = c.actor_id, false) OR c.actor_id IN (SELECT users_id FROM admins)
                 THEN 'allowed' ELSE 'forbidden' END
       WHEN c.action = 'change_password' THEN
            CASE WHEN coalesce(c.target_id = c.actor_id, false) THEN 'allowed' ELSE 'forbidden' END
       WHEN c.action = 'list' THEN 'allowed'
       ELSE 'forbidden' END AS verdict
FROM user_changes c
"""

MASK_PRIVILEGED_FIELDS_SQL = _ACTORS_SQL + """
SELECT c.seq,
       CASE WHEN a.users_id IS NOT NULL THEN c.is_active END AS is_active,
       CASE WHEN a.users_id IS NOT NULL THEN c.is_admin END AS is_admin,
       (a.users_id IS NULL AND (c.is_active IS NOT NULL OR c.is_admin IS NOT NULL)) AS masked
FROM user_changes c LEFT JOIN admins a ON a.users_id = c.actor_id
WHERE c.action = 'update'
"""

APPLY_DEFAULTS_SQL = """
SELECT seq, email, username, first_name, last_name, coalesce("group", 'Employee') AS "group",
       coalesce(is_active, true) AS is_active, is_admin, CAST(NULL AS TIMESTAMPTZ) AS last_login,
       ts AS created_at, ts AS updated_at
FROM user_changes WHERE action IN ('register', 'create')
"""

SURROGATE_KEYS_SQL = """
SELECT k AS email_key,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
       substr(h, 17, 4) || '-' || substr(h, 21, 12) AS users_id
FROM (SELECT DISTINCT lower(trim(email)) AS k, sha256('users|' || lower(trim(email))) AS h
      FROM user_changes WHERE action IN ('register', 'create') AND email IS NOT NULL)
"""

ROTATE_CREDENTIALS_SQL = """
WITH eligible AS (
    SELECT DISTINCT u.users_id FROM users u
    JOIN user_roles ur ON ur.users_id = u.users_id
    JOIN roles r ON r.roles_id = ur.roles_id
    WHERE u.is_active
)
SELECT c.seq, c.target_id,
  CASE WHEN NOT coalesce(c.target_id = c.actor_id, false) THEN 'forbidden'
       WHEN c.target_id NOT IN (SELECT users_id FROM eligible) THEN 'not_found'
       WHEN NOT coalesce(c.current_password_ok, false) THEN 'wrong_password'
       ELSE 'changed' END AS verdict
FROM user_changes c WHERE c.action = 'change_password'
"""

VALIDATE_USER_RECORDS_SQL = """
WITH c AS (
    SELECT seq, action, action <> 'update' AS creating, email, username, password, first_name, last_name
    FROM user_changes WHERE action IN ('register', 'create', 'update')
), e AS (
    SELECT seq, action, list_filter([
        CASE WHEN creating AND email IS NULL THEN 'email_missing' END,
        CASE WHEN email IS NOT NULL AND NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')
             THEN 'email_invalid' END,
        CASE WHEN creating AND username IS NULL THEN 'username_missing' END,
        CASE WHEN username IS NOT NULL AND NOT (length(username) BETWEEN 3 AND 100) THEN 'username_length' END,
        CASE WHEN creating AND password IS NULL THEN 'password_missing' END,
        CASE WHEN password IS NOT NULL AND NOT (length(password) BETWEEN 8 AND 100) THEN 'password_length' END,
        CASE WHEN length(first_name) > 100 THEN 'first_name_length' END,
        CASE WHEN length(last_name) > 100 THEN 'last_name_length' END
    ], lambda x: x IS NOT NULL) AS errors
    FROM c
)
SELECT seq, action, len(errors) = 0 AS valid, errors FROM e
"""

SOFT_DELETE_USERS_SQL = _ACTORS_SQL + """
SELECT c.seq, c.target_id,
       CASE WHEN c.target_id IN (SELECT users_id FROM users) THEN 'deleted' ELSE 'unknown' END AS verdict
FROM user_changes c
WHERE c.action = 'delete' AND c.actor_id IN (SELECT users_id FROM known)
  AND NOT coalesce(c.target_id = c.actor_id, false) AND c.actor_id IN (SELECT users_id FROM admins)
"""

_FOLD = "lower(strip_accents(rtrim({})))"

REGISTER_USERS_SQL = """
WITH auth AS (""" + AUTHORIZE_ACTIONS_SQL + """),
valid AS (""" + VALIDATE_USER_RECORDS_SQL + """),
j AS (
    SELECT c.seq, c.email, c.username,
           CASE WHEN a.verdict <> 'allowed' THEN 'forbidden'
                WHEN NOT v.valid THEN 'invalid'
                WHEN c.first_name IS NULL OR c.last_name IS NULL THEN 'missing_name'
                WHEN EXISTS (SELECT 1 FROM users u
                             WHERE """ + _FOLD.format("u.email") + " = " + _FOLD.format("c.email") + """
                                OR """ + _FOLD.format("u.username") + " = " + _FOLD.format("c.username") + """)
                     THEN 'duplicate_existing' END AS pre
    FROM user_changes c JOIN auth a USING (seq) JOIN valid v USING (seq)
    WHERE c.action IN ('register', 'create')
), d AS (
    SELECT j.seq, j.email,
           coalesce(j.pre, CASE WHEN EXISTS (
               SELECT 1 FROM j j2 WHERE j2.pre IS NULL AND j2.seq < j.seq
                 AND (""" + _FOLD.format("j2.email") + " = " + _FOLD.format("j.email") + """
                      OR """ + _FOLD.format("j2.username") + " = " + _FOLD.format("j.username") + """))
               THEN 'duplicate_in_batch' ELSE 'created' END) AS verdict
    FROM j
)
SELECT seq, verdict,
       CASE WHEN verdict = 'created' THEN
           substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
           substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS users_id
FROM (SELECT *, sha256('users|' || lower(trim(email))) AS h FROM d)
"""

PATCH_USERS_SQL = """
WITH auth AS (""" + AUTHORIZE_ACTIONS_SQL + """),
adm AS (""" + _ACTORS_SQL + """ SELECT users_id FROM admins),
valid AS (""" + VALIDATE_USER_RECORDS_SQL + """),
conf AS (""" + lookups.IDENTITY_CONFLICTS_SQL + """),
p AS (
    SELECT c.seq, c.ts, c.target_id AS users_id, c.email, c.username, c.first_name, c.last_name,
           CASE WHEN c.actor_id IN (SELECT users_id FROM adm) THEN c.is_active END AS is_active,
           CASE WHEN c.actor_id IN (SELECT users_id FROM adm) THEN c.is_admin END AS is_admin
    FROM user_changes c JOIN auth a USING (seq) JOIN valid v USING (seq) LEFT JOIN conf f USING (seq)
    WHERE c.action = 'update' AND a.verdict = 'allowed' AND c.target_id IN (SELECT users_id FROM users)
      AND v.valid AND NOT coalesce(f.email_taken OR f.username_taken, false)
), ne AS (
    SELECT * FROM p
    WHERE coalesce(email, username, first_name, last_name) IS NOT NULL
       OR is_active IS NOT NULL OR is_admin IS NOT NULL
)
SELECT ne.users_id,
       coalesce(arg_max(ne.email, ne.seq) FILTER (WHERE ne.email IS NOT NULL), any_value(u.email)) AS email,
       coalesce(arg_max(ne.username, ne.seq) FILTER (WHERE ne.username IS NOT NULL), any_value(u.username))
           AS username,
       coalesce(arg_max(ne.first_name, ne.seq) FILTER (WHERE ne.first_name IS NOT NULL), any_value(u.first_name))
           AS first_name,
       coalesce(arg_max(ne.last_name, ne.seq) FILTER (WHERE ne.last_name IS NOT NULL), any_value(u.last_name))
           AS last_name,
       coalesce(arg_max(ne.is_active, ne.seq) FILTER (WHERE ne.is_active IS NOT NULL), any_value(u.is_active))
           AS is_active,
       coalesce(arg_max(ne.is_admin, ne.seq) FILTER (WHERE ne.is_admin IS NOT NULL), any_value(u.is_admin))
           AS is_admin,
       arg_max(ne.ts, ne.seq) AS updated_at
FROM ne JOIN users u ON u.users_id = ne.users_id
GROUP BY ne.users_id
"""

USER_ADMIN_BATCH_SQL = """
WITH auth AS (""" + AUTHORIZE_ACTIONS_SQL + """),
valid AS (""" + VALIDATE_USER_RECORDS_SQL + """),
conf AS (""" + lookups.IDENTITY_CONFLICTS_SQL + """),
reg AS (""" + REGISTER_USERS_SQL + """),
rot AS (""" + ROTATE_CREDENTIALS_SQL + """)
SELECT c.seq, c.action,
  CASE WHEN c.action IN ('register', 'create') THEN (SELECT verdict FROM reg WHERE reg.seq = c.seq)
       WHEN c.action = 'change_password' THEN (SELECT verdict FROM rot WHERE rot.seq = c.seq)
       WHEN a.verdict <> 'allowed' THEN a.verdict
       WHEN c.action = 'update' THEN
            CASE WHEN c.target_id IS NULL OR c.target_id NOT IN (SELECT users_id FROM users) THEN 'unknown'
                 WHEN NOT v.valid OR coalesce(f.email_taken OR f.username_taken, false) THEN 'rejected'
                 ELSE 'applied' END
       WHEN c.action = 'delete' THEN
            CASE WHEN c.target_id IN (SELECT users_id FROM users) THEN 'deleted' ELSE 'unknown' END
       WHEN c.action = 'view' AND (c.target_id IS NULL OR c.target_id NOT IN (SELECT users_id FROM users))
            THEN 'unknown'
       ELSE a.verdict END AS verdict
FROM user_changes c JOIN auth a USING (seq) LEFT JOIN valid v USING (seq) LEFT JOIN conf f USING (seq)
"""
