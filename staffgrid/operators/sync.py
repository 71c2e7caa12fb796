"""Directory sync: match an export of the central directory to the target tables.

Each source record is matched to target rows on every unique key by separate
equi-joins (never one ``OR`` join), the distinct matched target ids are counted
per source record and the distinct sources per target id, and the action
follows: insert (no match), conflict (several targets, or a target claimed by
several sources), unchanged, or update. Source NULLs overwrite target values, so
the winning side is chosen by the action, never by ``coalesce``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.functions.text import folded
from staffgrid.functions.tokens import with_json_object
from staffgrid.operators.directory import is_true
from staffgrid.plans.lake import Run
from staffgrid.schemas import USER_COLUMNS, USER_VALUE_COLUMNS
from staffgrid.sources.tables import Tables

ROLE_COLUMNS = ("roles_id", "name", "description", "permissions", "is_active", "created_at", "updated_at")
ROLE_VALUE_COLUMNS = ROLE_COLUMNS[1:]
GRANT_COLUMNS = ("user_roles_id", "users_id", "roles_id", "assigned_at", "is_active")

# Target database of each application name that may request a sync. The central
# directory's own application is configured by the two settings below.
APP_DATABASES = {
    "organization_setup": "organization_setup_database",
    "timesheet": "timesheet_database",
}
DIRECTORY_APP_CONF = "spark.staffgrid.directoryApp"
DIRECTORY_DB_CONF = "spark.staffgrid.directoryDatabase"
DEFAULT_APP = "timesheet"


class UnmappedApplication(ValueError):
    """An application name with no target database."""


def app_databases(spark: SparkSession | None = None) -> dict[str, str]:
    mapping = dict(APP_DATABASES)
    if spark is not None:
        app = spark.conf.get(DIRECTORY_APP_CONF, None)
        db = spark.conf.get(DIRECTORY_DB_CONF, None)
        if app and db:
            mapping[app] = db
    return mapping


def target_database(app_name: str, spark: SparkSession | None = None) -> str:
    mapping = app_databases(spark)
    if app_name not in mapping:
        raise UnmappedApplication(f"no target database is mapped for application {app_name!r}")
    return mapping[app_name]


def row_key(cols) -> Column:
    """Content hash identifying one distinct source record."""
    text = F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(text, 256)


def stacked_keys(rows: DataFrame, group: list[Column], *columns: Column) -> DataFrame:
    """``columns`` with the number ``ki`` and the value ``k`` of each key that a row has."""
    return reduce(DataFrame.unionByName, [rows.select(*columns, F.lit(i).alias("ki"), key.alias("k"))
                                          for i, key in enumerate(group)]).filter(F.col("k").isNotNull())


def classify(sources: DataFrame, targets: DataFrame, target_id: str, key_groups, value_cols) -> DataFrame:
    """Attach ``target_id`` and ``action`` to every source record (keyed by ``src_key``).

    ``key_groups`` lists groups of unique keys whose values share one type (exact
    text, folded text, ...); each key is an expression over either side's
    columns. The keys of a group are stacked into one (key, value)
    column pair and aggregated together on both sides, so a key value shared by a
    huge number of rows never expands into pairs:

    * a value held by one source and one target yields one (source, target) pair;
    * a value held by several sources or several targets is *hot*: every source
      carrying it is in conflict (several targets, or a target also claimed by
      another source), and every target carrying it is contested.

    A source is then in conflict when it carries a hot value, matches several
    targets through its pairs, or matches a target claimed by another source or
    contested. With no pair and no hot value it is an insert; otherwise its single
    target decides between unchanged and update.
    """
    pairs, hot_sources, contested = [], [], []
    for group in key_groups:
        s = stacked_keys(sources, group, F.col("src_key"))
        t = stacked_keys(targets, group, F.col(target_id).alias("tid"))
        sk = s.groupBy("ki", "k").agg(F.count("*").alias("ns"), F.min("src_key").alias("one_src"))
        tk = t.groupBy("ki", "k").agg(F.count("*").alias("nt"), F.min("tid").alias("one_tid"))
        both = sk.join(tk, ["ki", "k"])
        pairs.append(both.filter((F.col("ns") == 1) & (F.col("nt") == 1))
                     .select(F.col("one_src").alias("src_key"), F.col("one_tid").alias("tid")))
        hot = both.filter((F.col("ns") > 1) | (F.col("nt") > 1)).select("ki", "k")
        hot_sources.append(s.join(hot, ["ki", "k"], "left_semi").select("src_key"))
        contested.append(t.join(hot, ["ki", "k"], "left_semi").select("tid"))
    m = reduce(lambda a, b: a.unionByName(b), pairs).distinct()
    hot_src = reduce(lambda a, b: a.unionByName(b), hot_sources).distinct().withColumn("hot", F.lit(True))
    hot_tid = reduce(lambda a, b: a.unionByName(b), contested).distinct().withColumn("contested", F.lit(True))
    claims = m.groupBy("tid").agg(F.count("*").alias("n_src")).join(hot_tid, "tid", "left")
    per_src = (m.join(claims, "tid")
               .groupBy("src_key").agg(F.count("*").alias("n_tid"), F.max("n_src").alias("max_src"),
                                      F.bool_or(is_true("contested")).alias("any_contested"),
                                      F.min("tid").alias("one_tid")))
    j = sources.join(per_src, "src_key", "left").join(hot_src, "src_key", "left")
    conflict = (is_true("hot") | is_true(F.col("n_tid") > 1) | is_true(F.col("max_src") > 1)
                | is_true("any_contested"))
    pre = (j.withColumn("single", F.when(F.col("n_tid").isNotNull() & ~conflict, F.col("one_tid")))
           .withColumn("pre_action", F.when(conflict, "conflict").when(F.col("n_tid").isNull(), "insert")))
    t = targets.select(F.col(target_id).alias("single"), *[F.col(c).alias(f"t_{c}") for c in value_cols])
    k = pre.join(t, "single", "left")
    # One struct comparison instead of a chain of column tests keeps the plan small;
    # struct equality treats two null fields as equal.
    same = F.struct(*[F.col(c) for c in value_cols]).eqNullSafe(
        F.struct(*[F.col(f"t_{c}").alias(c) for c in value_cols]))
    action = F.coalesce(F.col("pre_action"), F.when(same, "unchanged").otherwise("update"))
    return (k.withColumn("action", action).withColumnRenamed("single", "target_id")
            .drop("pre_action", "n_tid", "max_src", "one_tid", "any_contested", "hot",
                  *[f"t_{c}" for c in value_cols]))


def source_users(feed: DataFrame) -> DataFrame:
    return feed.select(*USER_COLUMNS).distinct().withColumn("src_key", row_key(USER_COLUMNS))


def user_keys() -> list[list[Column]]:
    return [[F.col("users_id")], [folded(c) for c in ("email", "username", "employee_id")]]


def role_keys() -> list[list[Column]]:
    return [[F.col("roles_id")], [folded("name")]]


def grant_keys() -> list[list[Column]]:
    # The (user, role) pair is written as JSON text so that it stacks with the id key.
    both = F.col("users_id").isNotNull() & F.col("roles_id").isNotNull()
    return [[F.col("user_roles_id"), F.when(both, F.to_json(F.array("users_id", "roles_id")))]]


def classify_users(feed: DataFrame, users: DataFrame) -> DataFrame:
    return classify(source_users(feed), users, "users_id", user_keys(), USER_VALUE_COLUMNS)


def upsert_users(feed: DataFrame, users: DataFrame) -> DataFrame:
    return classify_users(feed, users).select("users_id", F.col("target_id").alias("target_users_id"), "action")


def source_roles(feed: DataFrame) -> DataFrame:
    return (feed.select(F.explode("grants").alias("g")).select("g.role.*")
            .select(*ROLE_COLUMNS).distinct().withColumn("src_key", row_key(ROLE_COLUMNS)))


def classify_roles(feed: DataFrame, roles: DataFrame) -> DataFrame:
    return classify(source_roles(feed), roles, "roles_id", role_keys(), ROLE_VALUE_COLUMNS)


def upsert_roles(feed: DataFrame, roles: DataFrame) -> DataFrame:
    return classify_roles(feed, roles).select(
        "roles_id", "name", "description", "permissions", "is_active",
        F.col("target_id").alias("target_roles_id"), "action")


def source_grants(feed: DataFrame) -> DataFrame:
    return (feed.select("users_id", F.explode("grants").alias("g"))
            .select(F.col("g.user_roles_id").alias("user_roles_id"), "users_id",
                    F.col("g.role.roles_id").alias("roles_id"), F.col("g.assigned_at").alias("assigned_at"),
                    F.col("g.is_active").alias("is_active"))
            .distinct().withColumn("src_key", row_key(GRANT_COLUMNS)))


def classify_grants(grants_src: DataFrame, user_roles: DataFrame) -> DataFrame:
    return classify(grants_src, user_roles, "user_roles_id", grant_keys(), ("assigned_at", "is_active"))


def upsert_user_roles(feed: DataFrame, user_roles: DataFrame) -> DataFrame:
    return classify_grants(source_grants(feed), user_roles).select(
        *GRANT_COLUMNS, F.col("target_id").alias("target_user_roles_id"), "action")


def action_counts(actions: DataFrame, table: str) -> DataFrame:
    a = F.col("action")
    return actions.agg(
        F.count_if(a == "insert").alias("inserted"), F.count_if(a == "update").alias("updated"),
        F.count_if(a == "unchanged").alias("unchanged"), F.count_if(a == "conflict").alias("conflicts"),
    ).select(F.lit(table).alias("table"), "*") \
        .withColumn("rows_affected", F.col("inserted") + 2 * F.col("updated"))


def sync_summary(feed, users, user_roles, roles) -> DataFrame:
    """Dry run: per table, source records by action and rows affected (1 insert, 2 update)."""
    return (action_counts(classify_users(feed, users), "users")
            .unionByName(action_counts(classify_roles(feed, roles), "roles"))
            .unionByName(action_counts(classify_grants(source_grants(feed), user_roles), "user_roles")))


def _merge(target: DataFrame, classified: DataFrame, key: str, cols, value_cols) -> DataFrame:
    """Next snapshot: updates overwrite value columns of their target, inserts are appended."""
    upd = classified.filter(F.col("action") == "update").select(
        F.col("target_id").alias(key), *[F.col(c).alias(f"n_{c}") for c in value_cols], F.lit(True).alias("hit"))
    merged = target.join(upd, key, "left").select(
        *[F.when(is_true("hit"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) if c in value_cols
          else F.col(c) for c in cols])
    ins = classified.filter(F.col("action") == "insert").select(*cols)
    return merged.select(*cols).unionByName(ins)


def classify_all(feed, users, user_roles, roles, remap_ids: bool = False):
    """(classified users, roles, grants) of one export against the target tables."""
    cu = classify_users(feed, users)
    cr = classify_roles(feed, roles)
    grants = source_grants(feed)
    if remap_ids:
        umap = cu.filter(F.col("target_id").isNotNull()).select(
            F.col("users_id").alias("u_src"), F.col("target_id").alias("u_tgt")).distinct()
        rmap = cr.filter(F.col("target_id").isNotNull()).select(
            F.col("roles_id").alias("r_src"), F.col("target_id").alias("r_tgt")).distinct()
        grants = (grants.join(umap, grants["users_id"] == umap["u_src"], "left")
                  .join(rmap, grants["roles_id"] == rmap["r_src"], "left")
                  .select("user_roles_id", F.coalesce("u_tgt", "users_id").alias("users_id"),
                          F.coalesce("r_tgt", "roles_id").alias("roles_id"), "assigned_at", "is_active")
                  .distinct().withColumn("src_key", row_key(GRANT_COLUMNS)))
    return cu, cr, classify_grants(grants, user_roles)


def merge_snapshots(users, user_roles, roles, cu, cr, cg):
    """(next users, next roles, next user_roles) from classified source records."""
    return (_merge(users, cu, "users_id", USER_COLUMNS, USER_VALUE_COLUMNS),
            _merge(roles, cr, "roles_id", ROLE_COLUMNS, ROLE_VALUE_COLUMNS),
            _merge(user_roles, cg, "user_roles_id", GRANT_COLUMNS, ("assigned_at", "is_active")))


def publishable(cu, cr, cg, next_users, next_roles) -> DataFrame:
    """One-row frame: ``ok`` when the source records leave the target consistent.

    None may be in conflict, no two of a table may share an id or unique key, and every
    inserted grant needs its user and role. Faults that the target already has don't count.
    """
    faults = [c.filter(F.col("action") == "conflict") for c in (cu, cr, cg)]
    for records, groups in ((cu, user_keys()), (cr, role_keys()), (cg, grant_keys())):
        faults += [stacked_keys(records, group).groupBy("ki", "k").count().filter("count > 1") for group in groups]
    inserted = cg.filter(F.col("action") == "insert")
    faults += [inserted.join(next_users, "users_id", "left_anti"), inserted.join(next_roles, "roles_id", "left_anti")]
    return (reduce(DataFrame.unionByName, [f.select(F.lit(1).alias("fault")) for f in faults])
            .agg((F.count("*") == 0).alias("ok")))


def touch_updated_at(users: DataFrame, feed: DataFrame,
                     as_of: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Users paired with their exported copy: changed flag and the resulting updated_at."""
    compared = [c for c in USER_VALUE_COLUMNS if c != "updated_at"]
    src = feed.select(*USER_COLUMNS).distinct()
    single = src.groupBy("users_id").agg(F.count("*").alias("n")).filter(F.col("n") == 1).select("users_id")
    s = src.join(single, "users_id", "left_semi").alias("s")
    t = users.alias("t")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    return t.join(s, F.col("t.users_id") == F.col("s.users_id")).select(
        F.col("t.users_id").alias("users_id"), (~same).alias("changed"),
        F.when(~same, F.lit(as_of).cast("timestamp")).otherwise(F.col("t.updated_at")).alias("updated_at"))


def sync_column_diff(feed: DataFrame, users: DataFrame) -> DataFrame:
    """For export users classified as updates: which columns change, which become null."""
    cu = classify_users(feed, users).filter(F.col("action") == "update")
    s = cu.alias("s")
    t = users.alias("t")
    j = s.join(t, F.col("s.target_id") == F.col("t.users_id"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in USER_VALUE_COLUMNS]))
    nulled = F.array_compact(F.array(*[
        F.when(F.col(f"s.{c}").isNull() & F.col(f"t.{c}").isNotNull(), F.lit(c)) for c in USER_VALUE_COLUMNS]))
    return j.select(F.col("s.users_id").alias("users_id"), F.col("s.target_id").alias("target_users_id"),
                    changed.alias("changed"), nulled.alias("nulled"))


def route_by_app(feed: DataFrame, app_name: str, spark: SparkSession | None = None) -> DataFrame:
    """Export user ids tagged with the target database of ``app_name``; unmapped names fail."""
    db = target_database(app_name, spark)
    return feed.select("users_id").distinct().withColumn("target_db", F.lit(db))


def role_permissions(roles: DataFrame) -> DataFrame:
    """Validate each role's permission object and rebuild it as canonical compact JSON.

    A valid object is flat and holds booleans only; of repeated keys the last one counts.
    """
    parsed = with_json_object(roles.select("roles_id", "permissions"), "permissions", "object")
    values = parsed.withColumn("values", F.try_variant_get("object", "$", "map<string,variant>"))
    flags = F.transform_values("values", lambda _, v: F.when(
        F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean")))
    checked = values.withColumn("flags", flags)
    valid = F.coalesce(F.forall(F.map_values("flags"), lambda v: v.isNotNull()), F.lit(False))
    held = F.map_values("flags")
    return checked.withColumn("valid", valid).select(
        "roles_id", "valid",
        F.when(F.col("valid"), F.to_json(F.map_from_entries(F.array_sort(F.map_entries("flags"))))).alias("canonical"),
        F.when(F.col("valid"), F.size(F.filter(held, lambda v: v))).alias("n_true"),
        F.when(F.col("valid"), F.size(F.filter(held, lambda v: ~v))).alias("n_false"))


# Jobs over a folder of tables -------------------------------------------------------------

def run_upsert_users(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upsert_users(t.directory_feed, t.users)


def run_upsert_roles(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upsert_roles(t.directory_feed, t.roles)


def run_upsert_user_roles(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upsert_user_roles(t.directory_feed, t.user_roles)


def run_sync_summary(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sync_summary(t.directory_feed, t.users, t.user_roles, t.roles)


def directory_sync(spark, feed, users, user_roles, roles, app_name: str = DEFAULT_APP,
                   remap_ids: bool = False) -> tuple[DataFrame, Run]:
    """Upsert users, roles and grants all or nothing into a new run of the target.

    Writes the three next snapshots to a fresh run folder, checks them, and
    publishes the run only when ``publishable`` finds no fault.
    Returns the per-table summary (with ``published``) and the run.
    """
    db = target_database(app_name, spark)
    run = Run(spark, f"directory_sync/{db}")
    cu, cr, cg = classify_all(feed, users, user_roles, roles, remap_ids)
    # Classified records are written first; the snapshots are built from the stored
    # copies, which keeps each plan short and never recomputes the matching.
    c = run.write_all({"classified_users": cu.drop("src_key"), "classified_roles": cr.drop("src_key"),
                       "classified_user_roles": cg.drop("src_key")})
    cu, cr, cg = c["classified_users"], c["classified_roles"], c["classified_user_roles"]
    nu, nr, ng = merge_snapshots(users, user_roles, roles, cu, cr, cg)
    n = run.write_all({"users": nu, "roles": nr, "user_roles": ng})
    nu, nr = n["users"], n["roles"]
    ok = publishable(cu, cr, cg, nu, nr).first()["ok"]
    summary = (action_counts(cu, "users").unionByName(action_counts(cr, "roles"))
               .unionByName(action_counts(cg, "user_roles")).withColumn("published", F.lit(bool(ok))))
    summary = run.write("summary", summary)
    if ok:
        run.publish()
    return summary, run


def run_directory_sync(spark, base_dir: str, app_name: str = DEFAULT_APP, remap_ids: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    summary, _ = directory_sync(spark, t.directory_feed, t.users, t.user_roles, t.roles, app_name, remap_ids)
    return summary


def run_touch_updated_at(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return touch_updated_at(t.users, t.directory_feed)


def run_sync_column_diff(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sync_column_diff(t.directory_feed, t.users)


def run_route_by_app(spark, base_dir: str, app_name: str = DEFAULT_APP) -> DataFrame:
    """Tag export rows with the target database and write them under a folder per database."""
    t = Tables(spark, base_dir)
    routed = route_by_app(t.directory_feed, app_name, spark)
    run = Run(spark, "route_by_app")
    out = run.write("routed", routed, partition_by=["target_db"])
    run.publish()
    return out.select("users_id", "target_db")


def run_role_permissions(spark, base_dir: str) -> DataFrame:
    return role_permissions(Tables(spark, base_dir).roles)


# DuckDB statements over the same tables, used by the tests as independent oracles.

TOUCH_UPDATED_AT_SQL = """
WITH s AS (
    SELECT DISTINCT users_id, email, username, first_name, last_name, phone, department, employee_id,
           hire_date, hourly_rate, "group", is_active, is_admin, manager_id, password_hash, last_login,
           created_at, updated_at
    FROM directory_feed
), single AS (SELECT users_id FROM s GROUP BY users_id HAVING count(*) = 1)
SELECT t.users_id,
       NOT (s.email IS NOT DISTINCT FROM t.email AND s.username IS NOT DISTINCT FROM t.username
        AND s.first_name IS NOT DISTINCT FROM t.first_name AND s.last_name IS NOT DISTINCT FROM t.last_name
        AND s.phone IS NOT DISTINCT FROM t.phone AND s.department IS NOT DISTINCT FROM t.department
        AND s.employee_id IS NOT DISTINCT FROM t.employee_id AND s.hire_date IS NOT DISTINCT FROM t.hire_date
        AND s.hourly_rate IS NOT DISTINCT FROM t.hourly_rate AND s."group" IS NOT DISTINCT FROM t."group"
        AND s.is_active IS NOT DISTINCT FROM t.is_active AND s.is_admin IS NOT DISTINCT FROM t.is_admin
        AND s.manager_id IS NOT DISTINCT FROM t.manager_id AND s.password_hash IS NOT DISTINCT FROM t.password_hash
        AND s.last_login IS NOT DISTINCT FROM t.last_login AND s.created_at IS NOT DISTINCT FROM t.created_at)
       AS changed,
       CASE WHEN NOT (s.email IS NOT DISTINCT FROM t.email AND s.username IS NOT DISTINCT FROM t.username
        AND s.first_name IS NOT DISTINCT FROM t.first_name AND s.last_name IS NOT DISTINCT FROM t.last_name
        AND s.phone IS NOT DISTINCT FROM t.phone AND s.department IS NOT DISTINCT FROM t.department
        AND s.employee_id IS NOT DISTINCT FROM t.employee_id AND s.hire_date IS NOT DISTINCT FROM t.hire_date
        AND s.hourly_rate IS NOT DISTINCT FROM t.hourly_rate AND s."group" IS NOT DISTINCT FROM t."group"
        AND s.is_active IS NOT DISTINCT FROM t.is_active AND s.is_admin IS NOT DISTINCT FROM t.is_admin
        AND s.manager_id IS NOT DISTINCT FROM t.manager_id AND s.password_hash IS NOT DISTINCT FROM t.password_hash
        AND s.last_login IS NOT DISTINCT FROM t.last_login AND s.created_at IS NOT DISTINCT FROM t.created_at)
            THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE t.updated_at END AS updated_at
FROM users t JOIN s ON s.users_id = t.users_id
WHERE t.users_id IN (SELECT users_id FROM single)
"""


def _fold_sql(x: str) -> str:
    return f"lower(strip_accents(rtrim({x})))"


def _q(c: str) -> str:
    return f'"{c}"' if c == "group" else c


def _upsert_sql(source_select: str, cols, target: str, tid: str, key_conds, value_cols, out_select: str) -> str:
    """Pairwise statement of the upsert rule: every (source, target) match, then counts."""
    col_list = ", ".join(_q(c) for c in cols)
    same = " AND ".join(f"s.{_q(c)} IS NOT DISTINCT FROM t.{_q(c)}" for c in value_cols)
    unions = "\n    UNION ".join(
        f"SELECT s.sk, t.{tid} AS tid FROM s JOIN {target} t ON {cond}" for cond in key_conds)
    return f"""
WITH s AS (
    SELECT *, row_number() OVER (ORDER BY {col_list}) AS sk
    FROM (SELECT DISTINCT {col_list} FROM ({source_select}))
), m AS (
    {unions}
), claims AS (SELECT tid, count(*) AS n_src FROM m GROUP BY tid),
per AS (
    SELECT m.sk, count(*) AS n_tid, max(n_src) AS max_src, min(m.tid) AS one
    FROM m JOIN claims USING (tid) GROUP BY m.sk
), c AS (
    SELECT s.*,
           CASE WHEN per.sk IS NULL OR n_tid > 1 OR max_src > 1 THEN NULL ELSE per.one END AS target_id,
           CASE WHEN per.sk IS NULL THEN 'insert'
                WHEN n_tid > 1 OR max_src > 1 THEN 'conflict'
                WHEN {same} THEN 'unchanged'
                ELSE 'update' END AS action
    FROM s LEFT JOIN per USING (sk) LEFT JOIN {target} t ON t.{tid} = per.one
)
SELECT {out_select} FROM c
"""


UPSERT_USERS_SQL = _upsert_sql(
    "SELECT * FROM directory_feed", USER_COLUMNS, "users", "users_id",
    ["t.users_id = s.users_id"] + [f"{_fold_sql('t.' + c)} = {_fold_sql('s.' + c)}"
                                   for c in ("email", "username", "employee_id")],
    USER_VALUE_COLUMNS, "users_id, target_id AS target_users_id, action")

UPSERT_ROLES_SQL = _upsert_sql(
    "SELECT " + ", ".join(f"g.role.{c} AS {c}" for c in ROLE_COLUMNS)
    + " FROM (SELECT unnest(grants) AS g FROM directory_feed)", ROLE_COLUMNS, "roles", "roles_id",
    ["t.roles_id = s.roles_id", f"{_fold_sql('t.name')} = {_fold_sql('s.name')}"],
    ROLE_VALUE_COLUMNS,
    "roles_id, name, description, permissions, is_active, target_id AS target_roles_id, action")

UPSERT_USER_ROLES_SQL = _upsert_sql(
    "SELECT g.user_roles_id, users_id, g.role.roles_id AS roles_id, g.assigned_at, g.is_active "
    "FROM (SELECT users_id, unnest(grants) AS g FROM directory_feed)",
    GRANT_COLUMNS, "user_roles", "user_roles_id",
    ["t.user_roles_id = s.user_roles_id", "t.users_id = s.users_id AND t.roles_id = s.roles_id"],
    ("assigned_at", "is_active"),
    "user_roles_id, users_id, roles_id, assigned_at, is_active, target_id AS target_user_roles_id, action")

SYNC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "table", count(*) FILTER (WHERE action = 'insert') AS inserted,
           count(*) FILTER (WHERE action = 'update') AS updated,
           count(*) FILTER (WHERE action = 'unchanged') AS unchanged,
           count(*) FILTER (WHERE action = 'conflict') AS conflicts,
           count(*) FILTER (WHERE action = 'insert') + 2 * count(*) FILTER (WHERE action = 'update')
               AS rows_affected
    FROM ({sql})"""
    for name, sql in (("users", UPSERT_USERS_SQL), ("roles", UPSERT_ROLES_SQL),
                      ("user_roles", UPSERT_USER_ROLES_SQL)))

_CLASSIFIED_USERS_SQL = _upsert_sql(
    "SELECT * FROM directory_feed", USER_COLUMNS, "users", "users_id",
    ["t.users_id = s.users_id"] + [f"{_fold_sql('t.' + c)} = {_fold_sql('s.' + c)}"
                                   for c in ("email", "username", "employee_id")],
    USER_VALUE_COLUMNS, "*")

SYNC_COLUMN_DIFF_SQL = f"""
SELECT x.users_id, x.target_id AS target_users_id,
       list_filter([{", ".join(f"CASE WHEN x.{_q(c)} IS DISTINCT FROM t.{_q(c)} THEN '{c}' END"
                               for c in USER_VALUE_COLUMNS)}], lambda v: v IS NOT NULL) AS changed,
       list_filter([{", ".join(f"CASE WHEN x.{_q(c)} IS NULL AND t.{_q(c)} IS NOT NULL THEN '{c}' END"
                               for c in USER_VALUE_COLUMNS)}], lambda v: v IS NOT NULL) AS nulled
FROM ({_CLASSIFIED_USERS_SQL}) x JOIN users t ON t.users_id = x.target_id
WHERE x.action = 'update'
"""

ROUTE_BY_APP_SQL = "SELECT DISTINCT users_id, 'timesheet_database' AS target_db FROM directory_feed"


def _unshared_sql(*keys: str) -> str:
    """True when no value of any key occurs in two source records."""
    return " AND ".join(f"count({k}) = count(DISTINCT {k})" for k in keys)


DIRECTORY_SYNC_SQL = f"""
WITH su AS ({_CLASSIFIED_USERS_SQL}), cr AS ({UPSERT_ROLES_SQL}), cg AS ({UPSERT_USER_ROLES_SQL}),
summary AS ({SYNC_SUMMARY_SQL}),
next_users AS (SELECT users_id FROM users UNION SELECT users_id FROM su WHERE action = 'insert'),
next_roles AS (SELECT roles_id FROM roles UNION SELECT roles_id FROM cr WHERE action = 'insert'),
ok AS (
    SELECT (SELECT sum(conflicts) FROM summary) = 0
       AND (SELECT {_unshared_sql("users_id", *map(_fold_sql, ("email", "username", "employee_id")))} FROM su)
       AND (SELECT {_unshared_sql("roles_id", _fold_sql("name"))} FROM cr)
       AND (SELECT {_unshared_sql("user_roles_id", "users_id || ' ' || roles_id")} FROM cg)
       AND NOT EXISTS (SELECT 1 FROM cg WHERE action = 'insert'
                       AND (users_id NOT IN (SELECT users_id FROM next_users)
                            OR roles_id NOT IN (SELECT roles_id FROM next_roles))) AS published
)
SELECT summary.*, ok.published FROM summary, ok
"""
