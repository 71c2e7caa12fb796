"""Filtered, counted and paginated listings of users and time entries.

A page is planned as a distributed top-k (``orderBy(...).offset(n).limit(k)``
becomes ``TakeOrderedAndProject``): each task keeps only ``offset + size`` rows,
so no window runs over the whole table. The total comes from the same filtered
DataFrame as a one-row aggregate, so page and count always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.functions.text import utc_date
from staffgrid.operators.directory import is_true
from staffgrid.schemas import USER_COLUMNS
from staffgrid.sources.tables import Tables

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
LISTING_COLUMNS = ("users_id", "email", "username", "first_name", "last_name",
                   "is_active", "created_at", "updated_at")
DEFAULT_TERM = "ka"
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 1, 31)


class PagingError(ValueError):
    """Raised for a page below 1 or a page size outside 1-100."""


def check_paging(page: int, page_size: int) -> None:
    if page < 1:
        raise PagingError(f"page must be at least 1, got {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise PagingError(f"page_size must be between 1 and {MAX_PAGE_SIZE}, got {page_size}")


def like_pattern(term: str) -> str:
    """LIKE pattern for 'contains term', keeping '%' and '_' of the term as wildcards."""
    return "%" + term.replace("\\", "\\\\") + "%"


def user_search(users: DataFrame, term: str | None = DEFAULT_TERM,
                is_active: bool | None = None) -> DataFrame:
    """Users whose username, email, first or last name contains ``term`` (any case)."""
    out = users
    if term:
        pattern = like_pattern(term)
        out = out.filter(F.col("username").ilike(pattern) | F.col("email").ilike(pattern)
                         | F.col("first_name").ilike(pattern) | F.col("last_name").ilike(pattern))
    if is_active is not None:
        out = out.filter(F.col("is_active") == F.lit(is_active))
    return out.select(*LISTING_COLUMNS)


def take_page(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size of ``order``, with ``position``.

    ``order`` must be a total order. The window that numbers the rows runs over
    the page only (at most ``page_size`` rows).
    """
    offset = (page - 1) * page_size
    page_rows = df.orderBy(*order).offset(offset).limit(page_size)
    return page_rows.withColumn(
        "position", (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))


def paginate(users: DataFrame, order_by: str = "created_at", direction: str = "ASC",
             page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of users sorted by any column, ties broken by users_id."""
    if order_by not in USER_COLUMNS:
        raise ValueError(f"unknown users column {order_by!r}")
    page_size = min(page_size, MAX_PAGE_SIZE)
    if page < 1 or page_size < 1:
        raise PagingError("page and page_size must be at least 1")
    descending = (direction or "").upper() == "DESC"
    key = F.col(order_by).desc_nulls_last() if descending else F.col(order_by).asc_nulls_first()
    page_rows = take_page(users.select(*LISTING_COLUMNS, *([] if order_by in LISTING_COLUMNS else [order_by])),
                          [key, F.col("users_id").asc()], page, page_size)
    return page_rows.select("position", *LISTING_COLUMNS)


def page_summary(total: DataFrame, page: int, page_size: int) -> DataFrame:
    """(total, page, page_size, total_pages) from a one-row ``total`` frame."""
    check_paging(page, page_size)
    return total.select(
        F.col("total").cast("bigint").alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.ceil(F.col("total") / F.lit(page_size)).cast("bigint").alias("total_pages"),
    )


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def user_search_summary(users: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE,
                        term: str | None = DEFAULT_TERM, is_active: bool | None = None) -> DataFrame:
    check_paging(page, page_size)
    return page_summary(count_rows(user_search(users, term, is_active)), page, page_size)


def list_users(users: DataFrame, term: str | None = DEFAULT_TERM, is_active: bool | None = None,
               page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of matching users, newest first, with the total on every row."""
    check_paging(page, page_size)
    matches = user_search(users, term, is_active)
    order = [F.col("created_at").desc_nulls_last(), F.col("users_id").asc()]
    page_rows = take_page(matches, order, page, page_size)
    return (page_rows.crossJoin(count_rows(matches))
            .select("position", *LISTING_COLUMNS, "total"))


def time_entry_filter(entries: DataFrame, user_id: str | None = None, project_id: str | None = None,
                      start_date: dt.date | None = DEFAULT_START,
                      end_date: dt.date | None = DEFAULT_END) -> DataFrame:
    """Entries passing every given filter; bounds are inclusive and skipped when None."""
    out = entries
    if user_id is not None:
        out = out.filter(F.col("user_id") == F.lit(user_id))
    if project_id is not None:
        out = out.filter(F.col("project_id") == F.lit(project_id))
    if start_date is not None:
        out = out.filter(F.col("work_date") >= F.lit(start_date))
    if end_date is not None:
        out = out.filter(F.col("work_date") <= F.lit(end_date))
    return out


DETAILED_ENTRY_COLUMNS = (
    "id", "work_date", "hours_worked", "description", "status", "submitted_at", "approved_at",
    "created_at", "updated_at", "username", "first_name", "last_name", "project_name",
    "project_status", "approved_by_username",
)


def entry_order() -> list[Column]:
    """Latest work first. Copies of an entry are equal, so their order doesn't matter."""
    return [F.col("work_date").desc_nulls_last(), F.col("id").asc()]


def time_entries_detailed(entries: DataFrame, users: DataFrame, projects: DataFrame, *extra: str) -> DataFrame:
    """Entries with owner (required), project (required) and approver (optional)."""
    owners = users.select(F.col("users_id").alias("user_id"), "username", "first_name", "last_name")
    approvers = users.select(F.col("users_id").alias("__approver"),
                             F.col("username").alias("approved_by_username"))
    projs = projects.select(F.col("projects_id").alias("project_id"),
                            F.col("name").alias("project_name"), F.col("status").alias("project_status"))
    return (entries
            .join(owners, "user_id")
            .join(projs, "project_id")
            # Entries without an approver get keys of their own, so that they don't meet in one task.
            .join(approvers, F.coalesce("approved_by", F.concat(F.lit("\0"), "id")) == F.col("__approver"), "left")
            .select(*extra, *DETAILED_ENTRY_COLUMNS))


def _listed(entries, users, projects, user_id, project_id, start_date, end_date):
    """The filtered entries that the listing shows: those with an owner and a project."""
    # Filters on entry columns run before the joins so they reach the scan.
    return (time_entry_filter(entries, user_id, project_id, start_date, end_date)
            .join(users.select(F.col("users_id").alias("user_id")), "user_id", "left_semi")
            .join(projects.select(F.col("projects_id").alias("project_id")), "project_id", "left_semi"))


def count_total(entries: DataFrame, users: DataFrame, projects: DataFrame,
                user_id: str | None = None, project_id: str | None = None,
                start_date: dt.date | None = DEFAULT_START,
                end_date: dt.date | None = DEFAULT_END) -> DataFrame:
    """Row count of the filtered, joined time-entry listing."""
    return count_rows(_listed(entries, users, projects, user_id, project_id,
                              start_date, end_date))


def list_time_entries(entries: DataFrame, users: DataFrame, projects: DataFrame,
                      user_id: str | None = None, project_id: str | None = None,
                      start_date: dt.date | None = DEFAULT_START,
                      end_date: dt.date | None = DEFAULT_END,
                      page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of detailed entries, latest work date first, with the total on every row."""
    page_size = min(page_size, MAX_PAGE_SIZE)
    check_paging(page, page_size)
    rows = _listed(entries, users, projects, user_id, project_id, start_date, end_date)
    # Names are looked up for the rows of the page only.
    page_rows = take_page(rows, entry_order(), page, page_size)
    # Looking them up may have changed the order of the rows.
    return (time_entries_detailed(page_rows, users, projects, "position").crossJoin(count_rows(rows))
            .select("position", *DETAILED_ENTRY_COLUMNS, "total").orderBy("position"))


def time_entries_summary(entries: DataFrame, users: DataFrame, projects: DataFrame,
                         user_id: str | None = None, project_id: str | None = None,
                         start_date: dt.date | None = DEFAULT_START, end_date: dt.date | None = DEFAULT_END,
                         page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One-row summary (total, page, page_size, total_pages) of a time-entry listing."""
    page_size = min(page_size, MAX_PAGE_SIZE)
    rows = _listed(entries, users, projects, user_id, project_id, start_date, end_date)
    return page_summary(count_rows(rows), page, page_size)


def project_assignments_detailed(assignments: DataFrame, users: DataFrame, projects: DataFrame,
                                 bill_codes: DataFrame) -> DataFrame:
    """Active assignments with their user, project and bill code (all required)."""
    u = users.select(F.col("users_id").alias("pa_users_id"), "first_name", "last_name", "email")
    p = projects.select("projects_id", F.col("name").alias("project_name"), "client_name",
                        F.col("status").alias("project_status"))
    b = bill_codes.select(F.col("project_billable_id").alias("bill_code"),
                          "project_bill_codes", "project_description")
    return (assignments.filter(is_true("is_active"))
            .join(u, "pa_users_id").join(p, "projects_id").join(b, "bill_code")
            .select("project_assignments_id", "pa_users_id", "projects_id", "role_in_project",
                    "start_date", "end_date", "is_active", "first_name", "last_name", "email",
                    "project_name", "client_name", "project_status", "project_bill_codes",
                    "project_description"))


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekly_timesheet_rollup(entries: DataFrame) -> DataFrame:
    """Daily entries folded into Monday-to-Sunday rows per user and project.

    Repeated deliveries of an entry share its id and are counted once.
    """
    hours = F.col("hours_worked").cast("decimal(15,2)")
    day_index = (F.dayofweek("work_date") + 5) % 7  # Monday 0 .. Sunday 6
    daily = (entries.dropDuplicates(["id"]).filter(F.col("work_date").isNotNull())
             .select("user_id", "project_id", hours.alias("h"), day_index.alias("d"),
                     F.date_sub("work_date", day_index).alias("start_date")))
    sums = [F.sum(F.when(F.col("d") == i, F.col("h"))).cast("decimal(15,2)").alias(name)
            for i, name in enumerate(WEEKDAYS)]
    return (daily.groupBy("user_id", "project_id", "start_date")
            .agg(*sums, F.sum("h").cast("decimal(15,2)").alias("total_hours_worked"))
            .select("user_id", "project_id", "start_date",
                    F.date_add("start_date", 6).alias("end_date"), *WEEKDAYS, "total_hours_worked"))


def project_weekly_hours(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Hours per project and Monday-to-Sunday week, split by approval state, for billing review.

    Repeated deliveries of an entry (same id) count once; entries without a work
    date or hours are left out. Statuses are compared after trimming and lower-
    casing ('Approved ' is approved); anything but approved or rejected is pending.
    Entries of projects missing from the project table keep a null name.
    """
    status = F.lower(F.trim(F.col("status")))
    hours = F.col("hours_worked").cast("decimal(15,2)")
    day_index = (F.dayofweek("work_date") + 5) % 7
    rows = (entries.dropDuplicates(["id"])
            .filter(F.col("work_date").isNotNull() & F.col("hours_worked").isNotNull())
            .select("project_id", "user_id", hours.alias("h"), status.alias("s"),
                    F.date_sub("work_date", day_index).alias("week_start")))
    weekly = rows.groupBy("project_id", "week_start").agg(
        F.count("*").alias("entries"),
        F.countDistinct("user_id").alias("users"),
        F.sum("h").cast("decimal(15,2)").alias("hours_total"),
        F.coalesce(F.sum(F.when(F.col("s") == "approved", F.col("h"))), F.lit(0)).cast("decimal(15,2)")
        .alias("hours_approved"),
        F.coalesce(F.sum(F.when(F.col("s") == "rejected", F.col("h"))), F.lit(0)).cast("decimal(15,2)")
        .alias("hours_rejected"))
    names = projects.select(F.col("projects_id").alias("project_id"), F.col("name").alias("project_name"))
    return (weekly.join(names, "project_id", "left")
            .select("project_id", "project_name", "week_start", "entries", "users", "hours_total",
                    "hours_approved", "hours_rejected",
                    (F.col("hours_total") - F.col("hours_approved") - F.col("hours_rejected"))
                    .cast("decimal(15,2)").alias("hours_pending")))


def approval_latency(entries: DataFrame) -> DataFrame:
    """Per approver and week of approval: how fast approved entries were approved.

    Entries count once per id; only approved entries (status compared trimmed and
    lower-cased) with an approver, a submission and an approval time are used.
    Latency is approved_at - submitted_at in hours; approvals stamped before the
    submission are counted as ``early_approvals`` and left out of the latency
    figures.
    """
    approved = (entries.dropDuplicates(["id"])
                .filter((F.lower(F.trim("status")) == "approved") & F.col("approved_by").isNotNull()
                        & F.col("submitted_at").isNotNull() & F.col("approved_at").isNotNull()))
    hours = (F.unix_micros("approved_at") - F.unix_micros("submitted_at")) / F.lit(3_600_000_000.0)
    day = utc_date("approved_at")
    rows = approved.select("approved_by", F.date_sub(day, (F.dayofweek(day) + 5) % 7).alias("week_start"),
                           hours.alias("h"))
    on_time = F.col("h") >= 0
    return rows.groupBy("approved_by", "week_start").agg(
        F.count("*").alias("approvals"),
        F.count_if(~on_time).alias("early_approvals"),
        F.avg(F.when(on_time, F.col("h"))).alias("avg_hours"),
        F.max(F.when(on_time, F.col("h"))).alias("max_hours"))


def assignment_hours_mismatch(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Time entries booked without an active assignment of the user to the project on that day.

    An assignment covers an entry when user and project match, its flag is true
    and the work date lies within its start and end dates (a missing date leaves
    that side open). reason: 'no_assignment' when the user has no assignment to
    the project at all, 'inactive_assignment' when none of them is active,
    otherwise 'outside_dates'. Entries count once per id; entries without a work
    date are left out.
    """
    rows = entries.dropDuplicates(["id"]).filter(F.col("work_date").isNotNull()).select(
        "id", "user_id", "project_id", "work_date", "hours_worked")
    a = assignments.select(F.col("pa_users_id").alias("a_user"), F.col("projects_id").alias("a_project"),
                           F.col("start_date").alias("a_start"), F.col("end_date").alias("a_end"),
                           is_true("is_active").alias("a_active"))
    covering = ((rows["user_id"] == a["a_user"]) & (rows["project_id"] == a["a_project"]) & a["a_active"]
                & (a["a_start"].isNull() | (a["a_start"] <= rows["work_date"]))
                & (a["a_end"].isNull() | (a["a_end"] >= rows["work_date"])))
    uncovered = rows.join(a, covering, "left_anti")
    per_pair = a.groupBy("a_user", "a_project").agg(F.bool_or("a_active").alias("any_active"))
    j = uncovered.join(per_pair, (uncovered["user_id"] == per_pair["a_user"])
                       & (uncovered["project_id"] == per_pair["a_project"]), "left")
    reason = (F.when(F.col("any_active").isNull(), "no_assignment")
              .when(~F.col("any_active"), "inactive_assignment").otherwise("outside_dates"))
    return j.select("id", "user_id", "project_id", "work_date", "hours_worked", reason.alias("reason"))


# Jobs over a folder of tables -------------------------------------------------------------

def run_user_search(spark, base_dir: str, term: str | None = DEFAULT_TERM,
                    is_active: bool | None = None) -> DataFrame:
    return user_search(Tables(spark, base_dir).users, term, is_active)


def run_paginate(spark, base_dir: str, order_by: str = "created_at", direction: str = "ASC",
                 page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    return paginate(Tables(spark, base_dir).users, order_by, direction, page, page_size)


def run_page_summary(spark, base_dir: str, page: int = 1,
                     page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    return user_search_summary(Tables(spark, base_dir).users, page, page_size)


def run_list_users(spark, base_dir: str, term: str | None = DEFAULT_TERM,
                   is_active: bool | None = None, page: int = 1,
                   page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    return list_users(Tables(spark, base_dir).users, term, is_active, page, page_size)


def run_time_entry_filter(spark, base_dir: str) -> DataFrame:
    return time_entry_filter(Tables(spark, base_dir).timesheet_entries)


def run_time_entries_detailed(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return time_entries_detailed(t.timesheet_entries, t.users, t.projects)


def run_count_total(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return count_total(t.timesheet_entries, t.users, t.projects)


def run_list_time_entries(spark, base_dir: str, page: int = 1,
                          page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    t = Tables(spark, base_dir)
    return list_time_entries(t.timesheet_entries, t.users, t.projects, page=page, page_size=page_size)


def run_project_assignments_detailed(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return project_assignments_detailed(t.project_assignments, t.users, t.projects, t.project_bill_code)


def run_project_weekly_hours(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return project_weekly_hours(t.timesheet_entries, t.projects)


def run_approval_latency(spark, base_dir: str) -> DataFrame:
    return approval_latency(Tables(spark, base_dir).timesheet_entries)


def run_assignment_hours_mismatch(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assignment_hours_mismatch(t.timesheet_entries, t.project_assignments)


def run_weekly_timesheet_rollup(spark, base_dir: str) -> DataFrame:
    return weekly_timesheet_rollup(Tables(spark, base_dir).timesheet_entries)


# DuckDB statements over the same tables, used by the tests as independent oracles.

USER_SEARCH_SQL = """
SELECT users_id, email, username, first_name, last_name, is_active, created_at, updated_at
FROM users
WHERE lower(username) LIKE '%ka%' OR lower(email) LIKE '%ka%'
   OR lower(first_name) LIKE '%ka%' OR lower(last_name) LIKE '%ka%'
"""

PAGINATE_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_at ASC NULLS FIRST, users_id) AS position,
           users_id, email, username, first_name, last_name, is_active, created_at, updated_at
    FROM users
) WHERE position BETWEEN 1 AND 20
"""

PAGE_SUMMARY_SQL = """
SELECT count(*) AS total, 1 AS page, 20 AS page_size, CAST(ceil(count(*) / 20) AS BIGINT) AS total_pages
FROM users
WHERE lower(username) LIKE '%ka%' OR lower(email) LIKE '%ka%'
   OR lower(first_name) LIKE '%ka%' OR lower(last_name) LIKE '%ka%'
"""

LIST_USERS_SQL = """
WITH m AS (
    SELECT users_id, email, username, first_name, last_name, is_active, created_at, updated_at
    FROM users
    WHERE lower(username) LIKE '%ka%' OR lower(email) LIKE '%ka%'
       OR lower(first_name) LIKE '%ka%' OR lower(last_name) LIKE '%ka%'
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, users_id) AS position, m.*,
           (SELECT count(*) FROM m) AS total
    FROM m
) WHERE position BETWEEN 1 AND 20
"""

TIME_ENTRY_FILTER_SQL = """
SELECT * FROM timesheet_entries
WHERE work_date >= DATE '2024-01-01' AND work_date <= DATE '2024-01-31'
"""

_DETAILED_SQL = """
SELECT e.id, e.work_date, e.hours_worked, e.description, e.status, e.submitted_at, e.approved_at,
       e.created_at, e.updated_at, o.username, o.first_name, o.last_name,
       p.name AS project_name, p.status AS project_status, a.username AS approved_by_username
FROM timesheet_entries e
JOIN users o ON o.users_id = e.user_id
JOIN projects p ON p.projects_id = e.project_id
LEFT JOIN users a ON a.users_id = e.approved_by
"""

TIME_ENTRIES_DETAILED_SQL = _DETAILED_SQL

COUNT_TOTAL_SQL = ("SELECT count(*) AS total FROM (" + _DETAILED_SQL
                   + " WHERE e.work_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31')")

LIST_TIME_ENTRIES_SQL = """
WITH d AS (""" + _DETAILED_SQL + """ WHERE e.work_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31')
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY work_date DESC NULLS LAST, id) AS position, d.*,
           (SELECT count(*) FROM d) AS total
    FROM d
) WHERE position BETWEEN 1 AND 20
"""

PROJECT_ASSIGNMENTS_DETAILED_SQL = """
SELECT a.project_assignments_id, a.pa_users_id, a.projects_id, a.role_in_project, a.start_date,
       a.end_date, a.is_active, u.first_name, u.last_name, u.email, p.name AS project_name,
       p.client_name, p.status AS project_status, b.project_bill_codes, b.project_description
FROM project_assignments a
JOIN users u ON u.users_id = a.pa_users_id
JOIN projects p ON p.projects_id = a.projects_id
JOIN project_bill_code b ON b.project_billable_id = a.bill_code
WHERE a.is_active
"""

WEEKLY_TIMESHEET_ROLLUP_SQL = """
WITH e AS (
    SELECT DISTINCT * FROM timesheet_entries WHERE work_date IS NOT NULL
), d AS (
    SELECT user_id, project_id, CAST(hours_worked AS DECIMAL(15,2)) AS h,
           (isodow(work_date) - 1) AS dd,
           CAST(work_date - (isodow(work_date) - 1) * INTERVAL 1 DAY AS DATE) AS start_date
    FROM e
)
SELECT user_id, project_id, start_date, CAST(start_date + INTERVAL 6 DAY AS DATE) AS end_date,
       CAST(sum(h) FILTER (WHERE dd = 0) AS DECIMAL(15,2)) AS monday,
       CAST(sum(h) FILTER (WHERE dd = 1) AS DECIMAL(15,2)) AS tuesday,
       CAST(sum(h) FILTER (WHERE dd = 2) AS DECIMAL(15,2)) AS wednesday,
       CAST(sum(h) FILTER (WHERE dd = 3) AS DECIMAL(15,2)) AS thursday,
       CAST(sum(h) FILTER (WHERE dd = 4) AS DECIMAL(15,2)) AS friday,
       CAST(sum(h) FILTER (WHERE dd = 5) AS DECIMAL(15,2)) AS saturday,
       CAST(sum(h) FILTER (WHERE dd = 6) AS DECIMAL(15,2)) AS sunday,
       CAST(sum(h) AS DECIMAL(15,2)) AS total_hours_worked
FROM d GROUP BY user_id, project_id, start_date
"""

PROJECT_WEEKLY_HOURS_SQL = """
WITH e AS (
    SELECT DISTINCT * FROM timesheet_entries WHERE work_date IS NOT NULL AND hours_worked IS NOT NULL
), d AS (
    SELECT project_id, user_id, CAST(hours_worked AS DECIMAL(15,2)) AS h, lower(trim(status)) AS s,
           CAST(work_date - (isodow(work_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start
    FROM e
), w AS (
    SELECT project_id, week_start, count(*) AS entries, count(DISTINCT user_id) AS users,
           CAST(sum(h) AS DECIMAL(15,2)) AS hours_total,
           CAST(coalesce(sum(h) FILTER (WHERE s = 'approved'), 0) AS DECIMAL(15,2)) AS hours_approved,
           CAST(coalesce(sum(h) FILTER (WHERE s = 'rejected'), 0) AS DECIMAL(15,2)) AS hours_rejected
    FROM d GROUP BY project_id, week_start
)
SELECT w.project_id, p.name AS project_name, w.week_start, w.entries, w.users, w.hours_total,
       w.hours_approved, w.hours_rejected,
       CAST(w.hours_total - w.hours_approved - w.hours_rejected AS DECIMAL(15,2)) AS hours_pending
FROM w LEFT JOIN projects p ON p.projects_id = w.project_id
"""

APPROVAL_LATENCY_SQL = """
WITH e AS (
    SELECT DISTINCT * FROM timesheet_entries
    WHERE lower(trim(status)) = 'approved' AND approved_by IS NOT NULL
      AND submitted_at IS NOT NULL AND approved_at IS NOT NULL
), d AS (
    SELECT approved_by,
           CAST(CAST(approved_at AS DATE) - (isodow(CAST(approved_at AS DATE)) - 1) * INTERVAL 1 DAY AS DATE)
               AS week_start,
           (epoch_us(approved_at) - epoch_us(submitted_at)) / 3600000000.0 AS h
    FROM e
)
SELECT approved_by, week_start, count(*) AS approvals, count(*) FILTER (WHERE h < 0) AS early_approvals,
       avg(h) FILTER (WHERE h >= 0) AS avg_hours, max(h) FILTER (WHERE h >= 0) AS max_hours
FROM d GROUP BY ALL
"""

ASSIGNMENT_HOURS_MISMATCH_SQL = """
WITH e AS (
    SELECT DISTINCT id, user_id, project_id, work_date, hours_worked FROM timesheet_entries
    WHERE work_date IS NOT NULL
)
SELECT e.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM project_assignments a
                             WHERE a.pa_users_id = e.user_id AND a.projects_id = e.project_id) THEN 'no_assignment'
            WHEN NOT EXISTS (SELECT 1 FROM project_assignments a
                             WHERE a.pa_users_id = e.user_id AND a.projects_id = e.project_id AND a.is_active)
                 THEN 'inactive_assignment'
            ELSE 'outside_dates' END AS reason
FROM e
WHERE NOT EXISTS (
    SELECT 1 FROM project_assignments a
    WHERE a.pa_users_id = e.user_id AND a.projects_id = e.project_id AND a.is_active
      AND (a.start_date IS NULL OR a.start_date <= e.work_date)
      AND (a.end_date IS NULL OR a.end_date >= e.work_date))
"""
