"""Lookups of users by id or natural key, as joins over tables of requests.

Natural keys (email, username, role name) compare under the folded collation
(trailing spaces, case and accents ignored). Each key gets its own equi-join:
an ``OR`` across two keys would plan as a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.text import folded
from staffgrid.operators.directory import is_true
from staffgrid.sources.tables import Tables

CREATION_ACTIONS = ("register", "create")


def creation_requests(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("action").isin(*CREATION_ACTIONS))


def users_by_id(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Users named by profile-view requests, inactive ones included."""
    ids = (changes.filter((F.col("action") == "view") & F.col("target_id").isNotNull())
           .select(F.col("target_id").alias("users_id")).distinct())
    return (users.join(ids, "users_id", "left_semi")
            .select("users_id", "email", "username", "first_name", "last_name",
                    "is_active", "created_at", "updated_at"))


def _key_matches(requests: DataFrame, users: DataFrame, key: str, flag: str) -> DataFrame:
    left = requests.select("seq", folded(key).alias("k")).filter(F.col("k").isNotNull())
    right = users.select("users_id", folded(key).alias("k")).filter(F.col("k").isNotNull())
    return left.join(right, "k").select("seq", "users_id", F.lit(True).alias(flag))


def users_by_email_or_username(changes: DataFrame, users: DataFrame,
                               active_only: bool = False) -> DataFrame:
    """(seq, users_id, matched_email, matched_username) for each creation request match."""
    requests = creation_requests(changes)
    if active_only:
        users = users.filter(is_true("is_active"))
    by_email = _key_matches(requests, users, "email", "matched_email") \
        .withColumn("matched_username", F.lit(False))
    by_username = _key_matches(requests, users, "username", "matched_username") \
        .withColumn("matched_email", F.lit(False))
    return (by_email.unionByName(by_username)
            .groupBy("seq", "users_id")
            .agg(F.bool_or("matched_email").alias("matched_email"),
                 F.bool_or("matched_username").alias("matched_username")))


def smallest_id_per_key(users: DataFrame, key: str) -> DataFrame:
    """(k, users_id): the smallest users_id for each folded value of ``key``."""
    return (users.select(folded(key).alias("k"), "users_id").filter(F.col("k").isNotNull())
            .groupBy("k").agg(F.min("users_id").alias("users_id")))


def first_match(changes: DataFrame, users: DataFrame) -> DataFrame:
    """For each creation request with a match, the matched user with the smallest id.

    Users are reduced to one row per folded email and per folded username before
    the joins, so a value shared by many users never multiplies request rows.
    """
    requests = creation_requests(changes).select("seq", "email", "username")
    by_email = smallest_id_per_key(users, "email").withColumnsRenamed({"k": "ke", "users_id": "ide"})
    by_name = smallest_id_per_key(users, "username").withColumnsRenamed({"k": "ku", "users_id": "idu"})
    j = (requests.join(by_email, folded(requests["email"]) == by_email["ke"], "left")
         .join(by_name, folded(requests["username"]) == by_name["ku"], "left"))
    return (j.select("seq", F.least("ide", "idu").alias("users_id"))
            .filter(F.col("users_id").isNotNull()))


def unseen_registrations(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Creation requests whose email and username both match no user, active or not."""
    requests = creation_requests(changes).select("seq", "email", "username")
    # Distinct keys first: the anti-joins then see each value once, however many users share it.
    emails = users.select(folded("email").alias("k")).filter(F.col("k").isNotNull()).distinct()
    names = users.select(folded("username").alias("k")).filter(F.col("k").isNotNull()).distinct()
    return (requests
            .join(emails, folded(requests["email"]) == emails["k"], "left_anti")
            .join(names, folded(requests["username"]) == names["k"], "left_anti")
            .select("seq", "email", "username"))


def identity_conflicts(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Updates whose new email or username belongs to a different user."""
    updates = changes.filter(
        (F.col("action") == "update") & F.col("target_id").isNotNull()
        & (F.col("email").isNotNull() | F.col("username").isNotNull())
    ).select("seq", "target_id", "email", "username")

    def taken(key: str) -> DataFrame:
        # Per folded value: the smallest and largest owner id. Some owner differs
        # from the target exactly when one of the two does, so one row per value
        # is enough, however many users share it.
        owners = (users.select(folded(key).alias("k"), "users_id").filter(F.col("k").isNotNull())
                  .groupBy("k").agg(F.min("users_id").alias("lo"), F.max("users_id").alias("hi")))
        asked = updates.select("seq", "target_id", folded(key).alias("k")).filter(F.col("k").isNotNull())
        j = asked.join(owners, "k")
        other = (F.col("lo") != F.col("target_id")) | (F.col("hi") != F.col("target_id"))
        return j.filter(other).select("seq", F.lit(True).alias(f"{key}_taken"))

    return (updates.select("seq", "target_id")
            .join(taken("email"), "seq", "left")
            .join(taken("username"), "seq", "left")
            .select("seq", "target_id", is_true("email_taken").alias("email_taken"),
                    is_true("username_taken").alias("username_taken")))


def link_by_natural_key(feed: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Resolve (email, role name) pairs from the export to target user and role ids."""
    pairs = (feed.select("email", F.explode("grants").alias("g"))
             .select("email", F.col("g.role.name").alias("role_name")).distinct())
    user_keys = (users.groupBy(folded("email").alias("uk"))
                 .agg(F.count("*").alias("n_users"), F.min("users_id").alias("one_user"))
                 .filter(F.col("uk").isNotNull()))
    role_keys = (roles.groupBy(folded("name").alias("rk"))
                 .agg(F.count("*").alias("n_roles"), F.min("roles_id").alias("one_role"))
                 .filter(F.col("rk").isNotNull()))
    joined = (pairs
              .join(user_keys, folded(pairs["email"]) == user_keys["uk"], "left")
              .join(role_keys, folded(pairs["role_name"]) == role_keys["rk"], "left"))
    n_users = F.coalesce("n_users", F.lit(0))
    n_roles = F.coalesce("n_roles", F.lit(0))
    verdict = (F.when(n_users == 0, "unknown_user").when(n_users > 1, "ambiguous_user")
               .when(n_roles == 0, "unknown_role").when(n_roles > 1, "ambiguous_role")
               .otherwise("linked"))
    return joined.select(
        "email", "role_name",
        F.when(n_users == 1, F.col("one_user")).alias("users_id"),
        F.when(n_roles == 1, F.col("one_role")).alias("roles_id"),
        verdict.alias("verdict"),
    )


# Jobs over a folder of tables -------------------------------------------------------------

def run_users_by_id(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return users_by_id(t.user_changes, t.users)


def run_users_by_email_or_username(spark, base_dir: str, active_only: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    return users_by_email_or_username(t.user_changes, t.users, active_only)


def run_first_match(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return first_match(t.user_changes, t.users)


def run_unseen_registrations(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unseen_registrations(t.user_changes, t.users)


def run_identity_conflicts(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return identity_conflicts(t.user_changes, t.users)


def run_link_by_natural_key(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return link_by_natural_key(t.directory_feed, t.users, t.roles)


# DuckDB statements over the same tables, used by the tests as independent oracles.
# fold(x) there is lower(strip_accents(rtrim(x))).

USERS_BY_ID_SQL = """
SELECT users_id, email, username, first_name, last_name, is_active, created_at, updated_at
FROM users
WHERE users_id IN (SELECT target_id FROM user_changes WHERE action = 'view' AND target_id IS NOT NULL)
"""

USERS_BY_EMAIL_OR_USERNAME_SQL = """
SELECT c.seq, u.users_id,
       coalesce(lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(c.email))), false) AS matched_email,
       coalesce(lower(strip_accents(rtrim(u.username))) = lower(strip_accents(rtrim(c.username))), false) AS matched_username
FROM user_changes c JOIN users u
  ON lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(c.email)))
  OR lower(strip_accents(rtrim(u.username))) = lower(strip_accents(rtrim(c.username)))
WHERE c.action IN ('register', 'create')
"""

FIRST_MATCH_SQL = """
SELECT c.seq, min(u.users_id) AS users_id
FROM user_changes c JOIN users u
  ON lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(c.email)))
  OR lower(strip_accents(rtrim(u.username))) = lower(strip_accents(rtrim(c.username)))
WHERE c.action IN ('register', 'create')
GROUP BY c.seq
"""

UNSEEN_REGISTRATIONS_SQL = """
SELECT c.seq, c.email, c.username
FROM user_changes c
WHERE c.action IN ('register', 'create')
  AND NOT EXISTS (SELECT 1 FROM users u
                  WHERE lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(c.email)))
                     OR lower(strip_accents(rtrim(u.username))) = lower(strip_accents(rtrim(c.username))))
"""

IDENTITY_CONFLICTS_SQL = """
SELECT c.seq, c.target_id,
       EXISTS (SELECT 1 FROM users u WHERE u.users_id <> c.target_id
               AND lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(c.email)))) AS email_taken,
       EXISTS (SELECT 1 FROM users u WHERE u.users_id <> c.target_id
               AND lower(strip_accents(rtrim(u.username))) = lower(strip_accents(rtrim(c.username)))) AS username_taken
FROM user_changes c
WHERE c.action = 'update' AND c.target_id IS NOT NULL
  AND (c.email IS NOT NULL OR c.username IS NOT NULL)
"""

LINK_BY_NATURAL_KEY_SQL = """
WITH pairs AS (
    SELECT DISTINCT email, g.role.name AS role_name
    FROM (SELECT email, unnest(grants) AS g FROM directory_feed)
),
uk AS (SELECT lower(strip_accents(rtrim(email))) AS k, count(*) AS n, min(users_id) AS one FROM users GROUP BY 1),
rk AS (SELECT lower(strip_accents(rtrim(name))) AS k, count(*) AS n, min(roles_id) AS one FROM roles GROUP BY 1)
SELECT p.email, p.role_name,
       CASE WHEN coalesce(uk.n, 0) = 1 THEN uk.one END AS users_id,
       CASE WHEN coalesce(rk.n, 0) = 1 THEN rk.one END AS roles_id,
       CASE WHEN coalesce(uk.n, 0) = 0 THEN 'unknown_user'
            WHEN uk.n > 1 THEN 'ambiguous_user'
            WHEN coalesce(rk.n, 0) = 0 THEN 'unknown_role'
            WHEN rk.n > 1 THEN 'ambiguous_role'
            ELSE 'linked' END AS verdict
FROM pairs p
LEFT JOIN uk ON uk.k = lower(strip_accents(rtrim(p.email)))
LEFT JOIN rk ON rk.k = lower(strip_accents(rtrim(p.role_name)))
"""
