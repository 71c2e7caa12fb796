"""Directory views: users with their active role names, admin flags, profiles.

Grants are joined to roles first (a small catalogue), aggregated per user with
partial aggregation, and only then joined to the users table, so the large join
sees at most one row per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.sources.tables import Tables

ADMIN_ROLE = "Admin"


def is_true(c: Column | str) -> Column:
    """True only for true; false and null both count as not set."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def active_grant_names(user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """(users_id, name): one row per active grant to an active role."""
    grants = user_roles.filter(is_true("is_active")).select("users_id", "roles_id")
    active = roles.filter(is_true("is_active")).select("roles_id", "name")
    return grants.join(active, "roles_id").select("users_id", "name")


def role_names_per_user(user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """(users_id, roles, is_admin_any_case, is_admin_exact) over active grants and roles.

    ``roles`` joins the names in binary order with ','; a role granted twice is
    listed twice.
    """
    # Grants are first counted per (user, role name), so a user's group holds at
    # most one entry per distinct role name however many grants the user has;
    # repeated grants are expanded again only when the text is built.
    counted = active_grant_names(user_roles, roles).groupBy("users_id", "name").agg(
        F.count("*").cast("int").alias("n"))
    per_user = counted.groupBy("users_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "n"))).alias("pairs"),
        F.bool_or(F.lower("name").contains("admin")).alias("is_admin_any_case"),
        F.bool_or(F.col("name") == ADMIN_ROLE).alias("is_admin_exact"),
    )
    names = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["name"], p["n"])))
    return per_user.select("users_id", F.array_join(names, ",").alias("roles"),
                           "is_admin_any_case", "is_admin_exact")


def user_details_with_roles(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per active user with the names of their active roles (null when none)."""
    per_user = role_names_per_user(user_roles, roles).select("users_id", "roles")
    return (
        users.filter(is_true("is_active"))
        .select("users_id", "email", "username", "first_name", "last_name",
                "department", "employee_id", "is_active", "created_at")
        .join(per_user, "users_id", "left")
        .select("users_id", "email", "username", "first_name", "last_name", "department",
                "employee_id", "is_active", "roles", "created_at")
    )


def admin_flag(users: DataFrame, user_roles: DataFrame, roles: DataFrame,
               exact: bool = False) -> DataFrame:
    """Per active user: administrator when an active role name contains 'admin'.

    With ``exact`` only a role named exactly 'Admin' counts. ``users.is_admin``
    is not consulted.
    """
    flag = "is_admin_exact" if exact else "is_admin_any_case"
    per_user = role_names_per_user(user_roles, roles).select("users_id", F.col(flag).alias("flag"))
    return (
        users.filter(is_true("is_active")).select("users_id")
        .join(per_user, "users_id", "left")
        .select("users_id", is_true("flag").alias("is_admin"))
    )


def admin_actors(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """users_id of active users holding an active grant to the active role named 'Admin'."""
    admin_roles = roles.filter(is_true("is_active") & (F.col("name") == ADMIN_ROLE)).select("roles_id")
    grants = user_roles.filter(is_true("is_active")).select("users_id", "roles_id") \
        .join(admin_roles, "roles_id", "left_semi").select("users_id").distinct()
    return users.filter(is_true("is_active")).select("users_id").join(grants, "users_id", "left_semi")


def user_with_role(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Active users with a grant to an existing role, carrying the smallest role name.

    Grant and role flags are ignored, as in the current-user lookup.
    """
    smallest = (
        user_roles.select("users_id", "roles_id")
        .join(roles.select("roles_id", "name"), "roles_id")
        .groupBy("users_id").agg(F.min("name").alias("role"))
    )
    return (
        users.filter(is_true("is_active"))
        .select("users_id", "email", "username", "first_name", "last_name", "phone",
                "department", "employee_id", "is_active", "created_at", "updated_at")
        .join(smallest, "users_id")
    )


def public_profile(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Every user's public profile; the password hash never leaves the scan."""
    per_user = role_names_per_user(user_roles, roles).select("users_id", "roles")
    return (
        users.select("users_id", "email", "username", "first_name", "last_name",
                     "is_active", "is_admin", "created_at", "updated_at")
        .join(per_user, "users_id", "left")
        .select("users_id", "email", "username", "roles", "first_name", "last_name",
                "is_active", is_true("is_admin").alias("is_admin"), "created_at", "updated_at")
    )


# Jobs over a folder of tables -------------------------------------------------------------

def run_user_details_with_roles(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_details_with_roles(t.users, t.user_roles, t.roles)


def run_admin_flag(spark, base_dir: str, exact: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    return admin_flag(t.users, t.user_roles, t.roles, exact=exact)


def run_user_with_role(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_with_role(t.users, t.user_roles, t.roles)


def run_public_profile(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return public_profile(t.users, t.user_roles, t.roles)


# DuckDB statements over the same tables, used by the tests as independent oracles.

USER_DETAILS_WITH_ROLES_SQL = """
SELECT u.users_id, u.email, u.username, u.first_name, u.last_name, u.department,
       u.employee_id, u.is_active, g.roles, u.created_at
FROM users u
LEFT JOIN (
    SELECT ur.users_id, string_agg(r.name, ',' ORDER BY r.name) AS roles
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active
    GROUP BY ur.users_id
) g ON g.users_id = u.users_id
WHERE u.is_active
"""

ADMIN_FLAG_SQL = """
SELECT u.users_id, coalesce(g.any_admin, false) AS is_admin
FROM users u
LEFT JOIN (
    SELECT ur.users_id, bool_or(lower(r.name) LIKE '%admin%') AS any_admin
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active
    GROUP BY ur.users_id
) g ON g.users_id = u.users_id
WHERE u.is_active
"""

USER_WITH_ROLE_SQL = """
SELECT u.users_id, u.email, u.username, u.first_name, u.last_name, u.phone, u.department,
       u.employee_id, u.is_active, u.created_at, u.updated_at, m.role
FROM users u
JOIN (
    SELECT ur.users_id, min(r.name) AS role
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    GROUP BY ur.users_id
) m ON m.users_id = u.users_id
WHERE u.is_active
"""

PUBLIC_PROFILE_SQL = """
SELECT u.users_id, u.email, u.username, g.roles, u.first_name, u.last_name, u.is_active,
       coalesce(u.is_admin, false) AS is_admin, u.created_at, u.updated_at
FROM users u
LEFT JOIN (
    SELECT ur.users_id, string_agg(r.name, ',' ORDER BY r.name) AS roles
    FROM user_roles ur JOIN roles r ON r.roles_id = ur.roles_id
    WHERE ur.is_active AND r.is_active
    GROUP BY ur.users_id
) g ON g.users_id = u.users_id
"""
