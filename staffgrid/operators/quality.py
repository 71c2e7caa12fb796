"""Data-quality jobs: declared column rules, unique and foreign keys, deletes, reporting lines.

MySQL enforced these constraints on write; Parquet tables do not, so each
constraint is an explicit job. Every check runs as one scan per table plus
aggregations and anti-joins, never as a per-row loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffgrid.functions.text import folded
from staffgrid.operators.directory import is_true
from staffgrid.plans.lake import Run
from staffgrid.schemas import COLUMN_RULES, FOREIGN_KEYS, ID_MAX_LENGTH, JSON_COLUMNS, PRIMARY_KEY, UNIQUE_KEYS
from staffgrid.functions.tokens import strict_json
from staffgrid.sources.tables import Tables
from staffgrid.session import checkpoint_dir

RULE_TABLES = ("users", "roles", "projects", "project_assignments", "project_bill_code",
               "timesheet_entries", "refresh_tokens")
AUDIT_TABLES = ("users", "roles", "user_roles", "projects", "project_assignments", "project_bill_code",
                "timesheet_entries", "refresh_tokens")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_id(table: str) -> Column:
    return F.col(PRIMARY_KEY[table]).cast("string")


def column_rules(df: DataFrame, table: str) -> list[tuple[str, int | None, bool, bool]]:
    """(column, max length or None, required, json) for each checked column of ``table``."""
    rules = []
    for field in df.schema.fields:
        c = field.name
        is_text = isinstance(field.dataType, T.StringType)
        if (table, c) in COLUMN_RULES:
            max_len, required = COLUMN_RULES[(table, c)]
        elif is_text and c.endswith("_id"):
            max_len, required = ID_MAX_LENGTH, False
        else:
            max_len, required = None, False
        is_json = (table, c) in JSON_COLUMNS
        if max_len is not None or required or is_json:
            rules.append((c, max_len, required, is_json))
    return rules


def _json_ok(c: Column) -> Column:
    return strict_json(c).isNotNull()


def column_violations_of(df: DataFrame, table: str) -> DataFrame:
    """(table, row_id, column, rule) for one table, in a single scan."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # such text is valid JSON
    checks = []
    for c, max_len, required, is_json in column_rules(df, table):
        col = F.col(c)
        if required:
            checks.append(F.when(col.isNull(), F.struct(F.lit(c).alias("column"), F.lit("not_null").alias("rule"))))
        if max_len is not None:
            checks.append(F.when(F.char_length(col) > max_len,
                                 F.struct(F.lit(c).alias("column"), F.lit("max_length").alias("rule"))))
        if is_json:
            checks.append(F.when(col.isNotNull() & ~_json_ok(col),
                                 F.struct(F.lit(c).alias("column"), F.lit("json").alias("rule"))))
    found = F.explode(F.array_compact(F.array(*checks)))
    return (df.select(row_id(table).alias("row_id"), found.alias("v"))
            .select(F.lit(table).alias("table"), "row_id", "v.column", "v.rule").distinct())


def column_violations(tables: dict[str, DataFrame], names=RULE_TABLES) -> DataFrame:
    return _union_all([column_violations_of(tables[n], n) for n in names])


def _key_value(df: DataFrame, c: str) -> Column:
    return folded(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)


def unique_violations_of(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Rows sharing a folded key value: group size and survivor (smallest row_id).

    Groups are aggregated first and joined back, so a hot key value is a single
    aggregated row on one side of the join rather than one huge window partition.
    """
    names = [f"k{i}" for i in range(len(key))]
    keyed = df.select(row_id(table).alias("row_id"),
                      *[_key_value(df, c).alias(n) for c, n in zip(key, names)])
    for n in names:
        keyed = keyed.filter(F.col(n).isNotNull())
    groups = (keyed.groupBy(*names).agg(F.count("*").alias("group_size"), F.min("row_id").alias("first_id"))
              .filter(F.col("group_size") >= 2))
    return (keyed.join(groups, names).select("row_id", "group_size", "first_id").distinct()
            .select(F.lit(table).alias("table"), F.lit(",".join(key)).alias("key"), "row_id",
                    "group_size", (F.col("row_id") == F.col("first_id")).alias("survivor")))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([unique_violations_of(tables[t], t, key)
                       for t, keys in UNIQUE_KEYS.items() for key in keys])


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key names no parent, for every declared reference."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col))
        kids = tables[child].filter(F.col(col).isNotNull()).select(
            row_id(child).alias("row_id"), F.col(col))
        frames.append(kids.join(parents, col, "left_anti").select(
            F.lit(child).alias("table"), F.lit(col).alias("column"), "row_id",
            F.col(col).alias("missing_value")))
    return _union_all(frames).distinct()


# Deletes ------------------------------------------------------------------------------------

CASCADES = (
    ("users", "user_roles", "users_id"),
    ("users", "project_assignments", "pa_users_id"),
    ("users", "refresh_tokens", "user_id"),
    ("users", "timesheet_entries", "user_id"),
    ("projects", "project_assignments", "projects_id"),
    ("projects", "timesheet_entries", "project_id"),
)


def cascade_delete(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Removed (table, row_id) rows and the next snapshots of the six tables.

    Parents: inactive users (is_active false) and projects with status exactly
    'completed'. Children are found with semi-joins on the parent keys; the next
    snapshot of each table is an anti-join, so no new orphan can appear.
    """
    gone_users = tables["users"].filter(F.col("is_active") == F.lit(False)).select("users_id")
    gone_projects = tables["projects"].filter(F.col("status") == "completed").select("projects_id")
    parents = {"users": gone_users, "projects": gone_projects}
    removed = [gone_users.select(F.lit("users").alias("table"), F.col("users_id").alias("row_id")),
               gone_projects.select(F.lit("projects").alias("table"), F.col("projects_id").alias("row_id"))]
    next_tables = {
        "users": tables["users"].join(gone_users, "users_id", "left_anti"),
        "projects": tables["projects"].join(gone_projects, "projects_id", "left_anti"),
    }
    for child in ("user_roles", "project_assignments", "refresh_tokens", "timesheet_entries"):
        links = [(p, c) for p, t, c in CASCADES if t == child]
        hits = [tables[child].join(parents[p].select(F.col(PRIMARY_KEY[p]).alias(c)), c, "left_semi")
                for p, c in links]
        removed.append(_union_all(hits).select(F.lit(child).alias("table"), row_id(child).alias("row_id")))
        kept = tables[child]
        for p, c in links:
            kept = kept.join(parents[p].select(F.col(PRIMARY_KEY[p]).alias(c)), c, "left_anti") \
                .select(*tables[child].columns)
        # A null key matches no parent, so the anti-joins keep rows with null keys.
        next_tables[child] = kept
    return _union_all(removed).distinct(), next_tables


def restrict_delete(bill_codes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Inactive bill codes with their reference count: blocked when referenced, else deleted."""
    refs = assignments.groupBy(F.col("bill_code").alias("project_billable_id")).agg(
        F.count("*").alias("references"))
    cands = bill_codes.filter(F.col("active") == F.lit(False))
    j = cands.join(refs, "project_billable_id", "left")
    n = F.coalesce("references", F.lit(0)).cast("bigint")
    return j.select("project_billable_id", "project_bill_codes", n.alias("references"),
                    F.when(n > 0, "blocked").otherwise("deleted").alias("verdict"))


# Reporting lines ----------------------------------------------------------------------------

def _jump_once(state: DataFrame) -> DataFrame:
    """One pointer-jumping round: unfinished rows take their partner's pointer and distance."""
    open_rows = state.filter(~F.col("done"))
    partner = state.select(F.col("u").alias("pu"), F.col("p").alias("pp"), F.col("d").alias("pd"),
                           F.col("done").alias("pdone"))
    moved = open_rows.join(partner, open_rows["p"] == partner["pu"]).select(
        "u", F.col("pp").alias("p"), (F.col("d") + F.col("pd")).alias("d"), F.col("pdone").alias("done"))
    return state.filter(F.col("done")).unionByName(moved).checkpoint(eager=True)


def _first_step(nodes: DataFrame) -> DataFrame:
    """(u, p, d, done) after one step along (u, nxt, stop); stopping nodes stay put."""
    return nodes.alias("a").join(nodes.alias("b"), F.col("a.nxt") == F.col("b.u"), "left").select(
        F.col("a.u").alias("u"),
        F.when(F.col("a.stop"), F.col("a.u")).otherwise(F.col("a.nxt")).alias("p"),
        F.when(F.col("a.stop"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        (F.col("a.stop") | is_true("b.stop")).alias("done")).checkpoint(eager=True)


def _is_union_of_loops(candidates: DataFrame, edges: DataFrame) -> bool:
    """True when ``candidates`` (column u) is closed under the edges and each member has
    a predecessor inside it; in a functional graph that makes it a union of loops."""
    inside = edges.join(candidates, "u").select("u", "nxt")
    leaves = inside.join(candidates.select(F.col("u").alias("nxt")), "nxt", "left_anti")
    orphans = candidates.join(inside.select(F.col("nxt").alias("u")), "u", "left_anti")
    return leaves.isEmpty() and orphans.isEmpty()


def manager_chains(spark, users: DataFrame) -> DataFrame:
    """Walk each user's manager links to the top of the reporting line, detecting loops.

    The walk from u stops at a user without a manager, at a manager id naming
    nobody (dangling), or when the next manager was already visited (a loop).
    It is computed by pointer jumping (each round doubles every unfinished jump
    with one self-join), so rounds grow with the log of the longest line and no
    row carries a list of visited ids:

    1. Terminals are users whose manager is null or names nobody. Jumping towards
       terminals leaves every other walk's pointer on a loop after enough rounds;
       the rounds stop as soon as those pointers form a set closed under the
       manager link in which every member has a predecessor, i.e. whole loops.
    2. A loop's length is the number of its users sharing the smallest id found by
       jumping around it; each loop user's predecessor on the loop is the loop
       user that points to it.
    3. Jumping again with terminals and loop users as stops gives, per user, the
       first stop e and the distance d. A terminal e ends the walk there (depth d).
       A loop entry e makes the walk go round once more: depth d + len - 1,
       ending on e's predecessor on the loop.
    """
    checkpoint_dir(spark)
    base = users.select("users_id", "manager_id")
    ids = users.select(F.col("users_id").alias("m"), F.lit(True).alias("m_exists"))
    edges = (base.join(ids, base["manager_id"] == ids["m"], "left")
             .select(F.col("users_id").alias("u"), F.col("manager_id").alias("nxt"),
                     (~is_true("m_exists")).alias("terminal"))).checkpoint(eager=True)
    state = _first_step(edges.select("u", "nxt", F.col("terminal").alias("stop")))
    on_loop = edges.limit(0).select("u")
    while True:
        pending = state.filter(~F.col("done"))
        if pending.isEmpty():
            break
        candidates = pending.select(F.col("p").alias("u")).distinct().checkpoint(eager=True)
        if _is_union_of_loops(candidates, edges):
            on_loop = candidates
            break
        state = _jump_once(state)
    on_loop = on_loop.withColumn("loop", F.lit(True))
    loop_edges = edges.join(on_loop, "u").select("u", "nxt")
    # Smallest id on each loop: jump around it carrying the smallest id seen.
    label = loop_edges.select("u", F.col("nxt").alias("p"), F.least("u", "nxt").alias("m")).checkpoint(eager=True)
    while True:
        partner = label.select(F.col("u").alias("pu"), F.col("p").alias("pp"), F.col("m").alias("pm"))
        stepped = label.join(partner, label["p"] == partner["pu"]).select(
            "u", F.col("pp").alias("p"), F.least("m", "pm").alias("m"),
            (F.col("pm") < F.col("m")).alias("changed")).checkpoint(eager=True)
        label = stepped.drop("changed")
        if stepped.filter("changed").isEmpty():
            break
    sizes = label.groupBy("m").agg(F.count("*").alias("loop_len"))
    loop_info = (label.join(sizes, "m")
                 .join(loop_edges.select(F.col("u").alias("pred"), F.col("nxt").alias("u")), "u")
                 .select(F.col("u").alias("e"), "loop_len", "pred"))
    stops = edges.join(on_loop, "u", "left").select(
        "u", "nxt", (F.col("terminal") | is_true("loop")).alias("stop"))
    reach = _first_step(stops)
    while not reach.filter(~F.col("done")).isEmpty():
        reach = _jump_once(reach)
    tails = edges.select(F.col("u").alias("e"), F.col("nxt").alias("e_next"))
    j = reach.select("u", F.col("p").alias("e"), "d").join(tails, "e").join(loop_info, "e", "left")
    loop_end = F.col("loop_len").isNotNull()
    return j.select(
        F.col("u").alias("users_id"),
        F.when(loop_end, F.col("d") + F.col("loop_len") - 1).otherwise(F.col("d")).cast("int").alias("depth"),
        F.when(loop_end, F.col("pred")).otherwise(F.col("e")).alias("top_users_id"),
        loop_end.alias("in_cycle"),
        (~loop_end & F.col("e_next").isNotNull()).alias("dangling"))


# Jobs over a folder of tables -------------------------------------------------------------

def _tables(spark, base_dir: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {n: getattr(t, n) for n in names}


def run_column_violations(spark, base_dir: str) -> DataFrame:
    return column_violations(_tables(spark, base_dir, RULE_TABLES))


def run_unique_violations(spark, base_dir: str) -> DataFrame:
    return unique_violations(_tables(spark, base_dir, UNIQUE_KEYS))


def run_orphan_rows(spark, base_dir: str) -> DataFrame:
    return orphan_rows(_tables(spark, base_dir, AUDIT_TABLES))


def run_cascade_delete(spark, base_dir: str) -> DataFrame:
    """Purge inactive users and completed projects; publish the six next snapshots."""
    tables = _tables(spark, base_dir, ("users", "user_roles", "projects", "project_assignments",
                                       "refresh_tokens", "timesheet_entries"))
    removed, nxt = cascade_delete(tables)
    run = Run(spark, "cascade_delete")
    out = run.write_all({"removed": removed, **nxt})["removed"]
    run.publish()
    return out


def run_restrict_delete(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = Run(spark, "restrict_delete")
    verdicts = run.write("verdicts", restrict_delete(t.project_bill_code, t.project_assignments))
    deleted = verdicts.filter(F.col("verdict") == "deleted").select("project_billable_id")
    run.write("project_bill_code", t.project_bill_code.join(deleted, "project_billable_id", "left_anti"))
    run.publish()
    return verdicts


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row_id, check) for every failing row of the audited tables."""
    cols = column_violations(tables, [n for n in AUDIT_TABLES]).select(
        "table", "row_id", F.col("rule").alias("check"))
    uniq = unique_violations({n: tables[n] for n in UNIQUE_KEYS}).filter(~F.col("survivor")).select(
        "table", "row_id", F.lit("unique").alias("check"))
    orph = orphan_rows(tables).select("table", "row_id", F.lit("orphan").alias("check"))
    return cols.unionByName(uniq).unionByName(orph).distinct()


def quality_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("table", "check").agg(F.count("*").alias("violations"))


def run_quality_audit(spark, base_dir: str) -> DataFrame:
    """Nightly audit: report, quarantine failing rows, publish clean copies."""
    tables = _tables(spark, base_dir, AUDIT_TABLES)
    run = Run(spark, "quality_audit")
    failures = run.write("failures", quality_report(tables))
    outputs = {"report": quality_counts(failures).withColumn("run_at", F.current_timestamp())}
    for name in AUDIT_TABLES:
        bad = failures.filter(F.col("table") == name).groupBy("row_id").agg(
            F.array_sort(F.collect_set("check")).alias("checks"))
        keyed = tables[name].withColumn("__row_id", row_id(name))
        outputs[f"quarantine/{name}"] = keyed.join(bad, keyed["__row_id"] == bad["row_id"]) \
            .drop("row_id", "__row_id")
        outputs[f"clean/{name}"] = keyed.join(bad, keyed["__row_id"] == bad["row_id"], "left_anti") \
            .drop("__row_id")
    report = run.write_all(outputs)["report"]
    run.publish()
    return report.select("table", "check", "violations")


def run_manager_chains(spark, base_dir: str) -> DataFrame:
    return manager_chains(spark, Tables(spark, base_dir).users)


# DuckDB statements over the same tables, used by the tests as independent oracles.

ORPHAN_ROWS_SQL = " UNION ".join(
    f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", CAST({PRIMARY_KEY[child]} AS VARCHAR) AS row_id, "
    f"{col} AS missing_value FROM {child} WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in FOREIGN_KEYS)

RESTRICT_DELETE_SQL = """
SELECT b.project_billable_id, b.project_bill_codes,
       (SELECT count(*) FROM project_assignments a WHERE a.bill_code = b.project_billable_id) AS "references",
       CASE WHEN (SELECT count(*) FROM project_assignments a WHERE a.bill_code = b.project_billable_id) > 0
            THEN 'blocked' ELSE 'deleted' END AS verdict
FROM project_bill_code b WHERE b.active = false
"""

CASCADE_DELETE_SQL = """
WITH gu AS (SELECT users_id FROM users WHERE is_active = false),
     gp AS (SELECT projects_id FROM projects WHERE status = 'completed')
SELECT 'users' AS "table", users_id AS row_id FROM gu
UNION SELECT 'projects', projects_id FROM gp
UNION SELECT 'user_roles', user_roles_id FROM user_roles WHERE users_id IN (SELECT users_id FROM gu)
UNION SELECT 'project_assignments', project_assignments_id FROM project_assignments
      WHERE pa_users_id IN (SELECT users_id FROM gu) OR projects_id IN (SELECT projects_id FROM gp)
UNION SELECT 'refresh_tokens', CAST(id AS VARCHAR) FROM refresh_tokens WHERE user_id IN (SELECT users_id FROM gu)
UNION SELECT 'timesheet_entries', id FROM timesheet_entries
      WHERE user_id IN (SELECT users_id FROM gu) OR project_id IN (SELECT projects_id FROM gp)
"""


def _ddl_columns(table: str) -> list[tuple[str, str]]:
    from staffgrid.schemas import TABLE_DDL
    out = []
    for part in TABLE_DDL[table].split(", "):
        name, typ = part.rsplit(" ", 1)
        out.append((name.strip("`"), typ))
    return out


def _q(c: str) -> str:
    return f'"{c}"'


def _column_violations_sql(tables) -> str:
    parts = []
    for table in tables:
        pk = f"CAST({_q(PRIMARY_KEY[table])} AS VARCHAR)"
        for c, typ in _ddl_columns(table):
            if (table, c) in COLUMN_RULES:
                max_len, required = COLUMN_RULES[(table, c)]
            elif typ == "string" and c.endswith("_id"):
                max_len, required = ID_MAX_LENGTH, False
            else:
                max_len, required = None, False
            head = f"SELECT '{table}' AS \"table\", {pk} AS row_id, '{c}' AS \"column\""
            if required:
                parts.append(f"{head}, 'not_null' AS rule FROM {table} WHERE {_q(c)} IS NULL")
            if max_len is not None:
                parts.append(f"{head}, 'max_length' AS rule FROM {table} WHERE length({_q(c)}) > {max_len}")
            if (table, c) in JSON_COLUMNS:
                parts.append(f"{head}, 'json' AS rule FROM {table} WHERE {_q(c)} IS NOT NULL AND NOT json_valid({_q(c)})")
    return " UNION ".join(parts)


def _unique_violations_sql() -> str:
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        types = dict(_ddl_columns(table))
        for key in keys:
            vals = ", ".join(
                (f"lower(strip_accents(rtrim({_q(c)})))" if types[c] == "string" else _q(c)) + f" AS k{i}"
                for i, c in enumerate(key))
            nn = " AND ".join(f"{_q(c)} IS NOT NULL" for c in key)
            names = ", ".join(f"k{i}" for i in range(len(key)))
            parts.append(
                f"SELECT * FROM (WITH k AS (SELECT CAST({_q(PRIMARY_KEY[table])} AS VARCHAR) AS row_id, {vals} "
                f"FROM {table} WHERE {nn}), g AS (SELECT {names}, count(*) AS group_size, min(row_id) AS f "
                f"FROM k GROUP BY {names} HAVING count(*) >= 2) "
                f"SELECT DISTINCT '{table}' AS \"table\", '{','.join(key)}' AS key, row_id, group_size, "
                f"row_id = f AS survivor FROM k JOIN g USING ({names}))")
    return " UNION ALL ".join(parts)


COLUMN_VIOLATIONS_SQL = _column_violations_sql(RULE_TABLES)
UNIQUE_VIOLATIONS_SQL = _unique_violations_sql()


MANAGER_CHAINS_SQL = """
WITH RECURSIVE w(start, cur, depth, seen) AS (
    SELECT users_id, users_id, 0, [users_id] FROM users
    UNION ALL
    SELECT w.start, u.manager_id, w.depth + 1, list_append(w.seen, u.manager_id)
    FROM w JOIN users u ON u.users_id = w.cur
    WHERE u.manager_id IN (SELECT users_id FROM users) AND NOT list_contains(w.seen, u.manager_id)
), last AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM w GROUP BY start
)
SELECT l.start AS users_id, CAST(l.depth AS INTEGER) AS depth, l.cur AS top_users_id,
       coalesce(u.manager_id IN (SELECT users_id FROM users), false) AS in_cycle,
       (u.manager_id IS NOT NULL AND u.manager_id NOT IN (SELECT users_id FROM users)) AS dangling
FROM last l JOIN users u ON u.users_id = l.cur
"""

QUALITY_AUDIT_SQL = """
WITH f AS (
    SELECT "table", row_id, rule AS "check" FROM (""" + _column_violations_sql(AUDIT_TABLES) + """)
    UNION SELECT "table", row_id, 'unique' FROM (""" + _unique_violations_sql() + """) WHERE NOT survivor
    UNION SELECT "table", row_id, 'orphan' FROM (""" + ORPHAN_ROWS_SQL + """)
)
SELECT "table", "check", count(DISTINCT row_id) AS violations FROM f GROUP BY ALL
"""
