"""Billing, payroll, leave and reminder jobs over time entries.

Entries can be delivered twice, so distinct rows count. Hours are added up per person,
project and day before they meet users or projects. Date ranges become one row per week or
month that they touch, with a bit for each day, so overlapping ranges never count a day twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.functions.text import folded
from staffgrid.operators.directory import active_grant_names, admin_flag, is_true
from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

APPROVING_ROLES = ("Admin", "Manager")
WEEKDAYS = sum(31 << 7 * week for week in range(6))  # Monday to Friday of six weeks, as bits


def status_is(value: str) -> Column:
    """Whether the row's status is ``value`` but for case and trailing spaces."""
    return is_true(F.lower(F.rtrim("status")) == value)


def distinct_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of all distinct entries; only a hash of the other columns is shuffled."""
    return (entries.select("id", *[c for c in columns if c != "id"], F.xxhash64(*entries.columns).alias("row"))
            .distinct().select(*columns))


def spread(key: str, by: str) -> Column:
    """A join key that deals rows without ``key`` over all tasks; they match nothing."""
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.col(by)))


def month_of(day: str) -> Column:
    return F.trunc(day, "month").cast("date")


def weekday_bits(first: str, last: str, period: str, days: int) -> Column:
    """Bits of the Mondays to Fridays from ``first`` to ``last`` in the ``days`` days from ``period`` on."""
    low = F.greatest(F.datediff(first, period), F.lit(0))
    high = F.least(F.datediff(last, period), F.lit(days - 1))
    span = F.call_function("shiftleft", F.lit(2).cast("long"), high) - F.call_function("shiftleft", F.lit(1).cast("long"), low)
    return F.when(low <= high, span.bitwiseAND(F.call_function("shiftright", F.lit(WEEKDAYS), F.weekday(period)))).otherwise(0)


def approved_leave(leave_requests: DataFrame) -> DataFrame:
    return leave_requests.filter(status_is("approved") & (F.col("start_date") <= F.col("end_date")))


def by_month(ranges: DataFrame) -> DataFrame:
    """One row per range and calendar month that it touches."""
    months = F.sequence(month_of("start_date"), month_of("end_date"), F.expr("INTERVAL 1 MONTH"))
    return ranges.withColumn("month", F.explode(months))


def approval_audit(entries, users, user_roles, roles) -> DataFrame:
    """Approved entries whose approver was missing or had no right to approve them."""
    authority = (active_grant_names(user_roles, roles).filter(F.col("name").isin(*APPROVING_ROLES))
                 .select("users_id").distinct().withColumn("authority", F.lit(True)))
    approvers = (users.select("users_id", F.lit(True).alias("known"), is_true("is_active").alias("active"))
                 .join(authority, "users_id", "left").withColumnRenamed("users_id", "approver"))
    approved = distinct_entries(entries.filter(status_is("approved")), "id", "user_id", "approved_by")
    reason = (F.when(F.col("approved_by").isNull(), "no_approver")
              .when(F.col("approved_by") == F.col("user_id"), "own_entry")
              .when(F.col("known").isNull(), "unknown_approver")
              .when(~F.col("active"), "inactive_approver")
              .when(F.col("authority").isNull(), "no_authority"))
    return (approved.withColumn("approver", spread("approved_by", "id")).join(approvers, "approver", "left")
            .select("id", "user_id", "approved_by", reason.alias("reason")).filter("reason IS NOT NULL"))


def budget_burn(entries, users, projects) -> DataFrame:
    """Monthly cost of each project at its workers' rates, and what is left of its budget."""
    booked = distinct_entries(entries.filter(F.col("work_date").isNotNull() & F.col("project_id").isNotNull() & ~status_is("rejected")),
                              "id", "project_id", "user_id", "work_date", "hours_worked")
    daily = (booked.groupBy("project_id", "user_id", "work_date")
             .agg(F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("decimal(15,2)").alias("h")))
    known = projects.select(F.col("projects_id").alias("project_id"), "start_date", "end_date", "budget")
    outside = is_true(F.col("work_date") < F.col("start_date")) | is_true(F.col("work_date") > F.col("end_date"))
    rates = users.select(F.col("users_id").alias("user_id"), F.col("hourly_rate").alias("rate"))
    # Days outside the project's dates are marked first, then days fold into months before rates are looked up.
    monthly = (daily.join(known, "project_id").groupBy("project_id", "user_id", month_of("work_date").alias("month"))
               .agg(F.sum("h").cast("decimal(15,2)").alias("h"), F.first("budget").alias("budget"),
                    F.sum(F.when(outside, F.col("h")).otherwise(0)).alias("outside")))
    spent = (monthly.join(rates, "user_id", "left").groupBy(F.col("project_id").alias("projects_id"), "month")
             .agg(F.sum("h").cast("decimal(15,2)").alias("hours"),
                  F.coalesce(F.sum(F.col("h") * F.col("rate")), F.lit(0)).cast("decimal(28,4)").alias("cost"),
                  F.sum(F.when(F.col("rate").isNull(), F.col("h")).otherwise(0)).cast("decimal(15,2)").alias("unpriced_hours"),
                  F.sum("outside").cast("decimal(15,2)").alias("outside_hours"), F.first("budget").alias("budget")))
    to_date = F.sum("cost").over(Window.partitionBy("projects_id").orderBy("month")).cast("decimal(28,4)")
    return (spent.withColumn("spent_to_date", to_date)
            .withColumn("remaining", (F.col("budget") - F.col("spent_to_date")).cast("decimal(28,4)")))


def billing_outcomes(entries, projects, accounts_id: str | None = None, projects_id: str | None = None,
                     first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """Approved entries with the client, rate and billing outcome of each."""
    approved = distinct_entries(entries.filter(status_is("approved")), "id", "project_id", "work_date", "hours_worked")
    known = projects.select(F.col("projects_id").alias("key"), "accounts_id", "client_name", "is_billable", "hourly_rate", F.lit(True).alias("known"))
    rows = approved.withColumn("key", spread("project_id", "id")).join(known, "key", "left")
    for value, passes in ((accounts_id, F.col("accounts_id") == accounts_id), (projects_id, F.col("project_id") == projects_id),
                          (first_date, F.col("work_date") >= F.lit(first_date)), (last_date, F.col("work_date") <= F.lit(last_date))):
        if value is not None:
            rows = rows.filter(passes)
    hours = F.col("hours_worked")
    return rows.withColumn("outcome", F.when(F.col("known").isNull(), "no_project")
                           .when(F.col("work_date").isNull(), "no_date")
                           .when(~is_true("is_billable"), "not_billable")
                           .when(F.col("hourly_rate").isNull(), "no_rate")
                           .when(~is_true((hours > 0) & (hours <= 24)), "bad_hours").otherwise("billed"))


def invoice_lines(outcomes: DataFrame) -> DataFrame:
    """Entries, hours and amount per project, month and outcome."""
    amount = F.when(F.col("outcome") == "billed", F.col("hours_worked") * F.col("hourly_rate")).otherwise(0)
    return (outcomes.groupBy(F.col("project_id").alias("projects_id"), month_of("work_date").alias("month"), "outcome")
            .agg(F.first("accounts_id").alias("accounts_id"), F.first("client_name").alias("client_name"), F.count("*").alias("entries"),
                 F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("decimal(15,2)").alias("hours"),
                 F.sum(amount).cast("decimal(28,4)").alias("amount")))


def directory_leavers(users, feed, user_roles, roles, refresh_tokens) -> DataFrame:
    """Active accounts that the central directory no longer exports, with the access they keep."""
    gone = users.filter(is_true("is_active")).select("users_id", "email", "username", "employee_id", "last_login")
    for column, key in [("users_id", F.col("users_id"))] + [(c, folded(c)) for c in ("email", "username", "employee_id")]:
        exported = feed.filter(F.col(column).isNotNull()).select(key.alias("exported")).distinct()
        gone = gone.withColumn("key", key).join(exported, F.col("key") == F.col("exported"), "left_anti").drop("key")
    export = feed.agg(F.count("*").alias("size"), F.max("exported_at").alias("exported_at")).filter("size > 0")
    grants = user_roles.filter(is_true("is_active")).groupBy("users_id").agg(F.count("*").alias("active_grants"))
    tokens = (refresh_tokens.filter(F.col("is_revoked") == F.lit(False)).crossJoin(export)
              .filter(F.col("expires_at") > F.col("exported_at"))
              .groupBy(F.col("user_id").alias("users_id")).agg(F.count("*").alias("live_tokens")))
    reports = (users.filter(is_true("is_active") & (F.col("manager_id") != F.col("users_id")))
               .groupBy(F.col("manager_id").alias("users_id")).agg(F.count("*").alias("reports")))
    found = gone.crossJoin(export.select("size")).join(admin_flag(users, user_roles, roles), "users_id", "left")
    for counts in (grants, tokens, reports):
        found = found.join(counts, "users_id", "left")
    return found.select("users_id", "email", "last_login", "is_admin",
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active_grants", "live_tokens", "reports")])


def leave_problems(leave_requests, leave_types, users) -> DataFrame:
    """Approved and pending requests with ``problem``: unknown user or type, bad dates, or null."""
    known = users.select("users_id").distinct().withColumn("known", F.lit(True))
    types = leave_types.select("leave_type_id", "name", "is_paid", F.lit(True).alias("typed"))
    open_requests = leave_requests.filter(status_is("approved") | status_is("pending"))
    return (open_requests.join(known, "users_id", "left").join(types, "leave_type_id", "left")
            .withColumn("problem", F.when(F.col("known").isNull(), "unknown_user").when(F.col("typed").isNull(), "unknown_type")
                        .when(~is_true(F.col("start_date") <= F.col("end_date")), "bad_dates")))


def leave_balances(judged: DataFrame) -> DataFrame:
    """Days taken and awaiting approval per user, leave type and year of the start date."""
    def days(status: str) -> Column:
        return F.coalesce(F.sum(F.when(status_is(status), F.col("total_days"))), F.lit(0))
    return (judged.filter("problem IS NULL").groupBy("users_id", "leave_type_id", F.year("start_date").alias("year"))
            .agg(F.first("name").alias("leave_type"), F.first("is_paid").alias("is_paid"),
                 days("approved").alias("taken_days"), days("pending").alias("pending_days")))


def leave_work_overlap(entries, leave_requests) -> DataFrame:
    """Every entry with hours booked on a day of the person's approved leave."""
    worked = distinct_entries(entries.filter("hours_worked > 0 AND work_date IS NOT NULL"),
                              "id", "user_id", "work_date", "project_id", "hours_worked").withColumn("month", month_of("work_date"))
    leave = by_month(approved_leave(leave_requests)).select("leave_requests_id", F.col("users_id").alias("user_id"), "start_date", "end_date", "month")
    return (worked.join(leave, ["user_id", "month"]).filter(F.col("work_date").between(F.col("start_date"), F.col("end_date")))
            .select("id", "leave_requests_id", "user_id", "work_date", "project_id", "hours_worked"))


def missing_timesheets(users, assignments, entries, leave_requests) -> DataFrame:
    """Weeks in which active staff had working days on a project but booked nothing."""
    monday = lambda c: F.trunc(c, "week").cast("date")
    span = entries.agg(monday(F.min("work_date")).alias("begin"), F.date_add(monday(F.max("work_date")), 6).alias("end")).filter("begin IS NOT NULL")

    def weekly(ranges: DataFrame, name: str) -> DataFrame:
        """(users_id, week_start, bits of the working days that any of the ranges covers)"""
        cut = (ranges.crossJoin(span).select("users_id", F.greatest("start_date", "begin").alias("first"), F.least("end_date", "end").alias("last"))
               .filter("first <= last"))
        weeks = cut.withColumn("week_start", F.explode(F.sequence(monday("first"), monday("last"), F.expr("INTERVAL 7 DAYS"))))
        return weeks.groupBy("users_id", "week_start").agg(F.bit_or(weekday_bits("first", "last", "week_start", 7)).alias(name))

    staffed = weekly(assignments.filter(is_true("is_active")).withColumnRenamed("pa_users_id", "users_id"), "staffed")
    away = weekly(approved_leave(leave_requests), "away")
    booked = entries.filter("work_date IS NOT NULL").select(F.col("user_id").alias("users_id"), monday("work_date").alias("week_start")).distinct()
    free = F.bit_count(F.col("staffed").bitwiseAND(F.bitwise_not(F.coalesce("away", F.lit(0).cast("long")))))
    due = (staffed.join(away, ["users_id", "week_start"], "left").withColumn("working_days", free.cast("int"))
           .filter("working_days > 0").join(booked, ["users_id", "week_start"], "left_anti"))
    managers = users.select(F.col("users_id").alias("boss"), F.col("email").alias("manager_email"))
    staff = (users.filter(is_true("is_active")).withColumn("boss", spread("manager_id", "users_id"))
             .join(managers, "boss", "left").select("users_id", "manager_id", "manager_email"))
    return due.join(staff, "users_id").select("users_id", "week_start", "working_days", "manager_id", "manager_email")


def monthly_time(entries, leave_requests, leave_types) -> DataFrame:
    """Approved hours and paid and unpaid leave days per person and month."""
    worked = (distinct_entries(entries.filter(status_is("approved") & F.col("work_date").isNotNull()), "id", "user_id", "work_date", "hours_worked")
              .groupBy(F.col("user_id").alias("users_id"), month_of("work_date").alias("month"))
              .agg(F.coalesce(F.sum("hours_worked"), F.lit(0)).alias("hours")))
    paid = leave_types.filter(is_true("is_paid")).select("leave_type_id").distinct().withColumn("paid", F.lit(True))
    bits = weekday_bits("start_date", "end_date", "month", 31)
    # A range's days in a month end with the month, so that no day counts in two.
    leave = (by_month(approved_leave(leave_requests).join(paid, "leave_type_id", "left"))
             .withColumn("end_date", F.least("end_date", F.last_day("month"))).withColumn("bits", bits).filter("bits <> 0")
             .groupBy("users_id", "month").agg(F.bit_or(F.when(F.col("paid"), F.col("bits")).otherwise(0)).alias("paid"),
                                               F.bit_or(F.when(F.col("paid").isNull(), F.col("bits")).otherwise(0)).alias("unpaid")))
    days = leave.select("users_id", "month", F.bit_count("paid").alias("paid_leave_days"),
                        F.bit_count(F.col("unpaid").bitwiseAND(F.bitwise_not("paid"))).alias("unpaid_leave_days"))
    return (worked.unionByName(days, allowMissingColumns=True).groupBy("users_id", "month")
            .agg(F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(15,2)").alias("hours"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in ("paid_leave_days", "unpaid_leave_days")]))


def payroll_month(monthly: DataFrame, users: DataFrame) -> DataFrame:
    """The months of known users with the pay that their hours earn."""
    return monthly.join(users.select("users_id", "hourly_rate"), "users_id").select(
        "users_id", "month", "hours", (F.col("hours") * F.col("hourly_rate")).cast("decimal(28,4)").alias("pay"),
        "paid_leave_days", "unpaid_leave_days")


# Jobs over a folder of tables -------------------------------------------------------------

def run_approval_audit(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approval_audit(t.timesheet_entries, t.users, t.user_roles, t.roles)


def run_budget_burn(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_burn(t.timesheet_entries, t.users, t.projects)


def run_client_invoices(spark, base_dir: str, **limits) -> DataFrame:
    """Write invoice lines by month, and the unbilled entries with their outcome."""
    t, run = Tables(spark, base_dir), Run(spark, "client_invoices")
    outcomes = billing_outcomes(t.timesheet_entries, t.projects, **limits)
    lines = invoice_lines(outcomes)
    unbilled = outcomes.filter("outcome <> 'billed'").select("id", "project_id", "work_date", "hours_worked", "outcome")
    written = run.write_all({"lines": lines, "unbilled": unbilled}, partition_by={"lines": ["month"]})
    run.publish()
    return written["lines"].withColumn("month", F.col("month").cast("date")).select(lines.columns)


def run_directory_leavers(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return directory_leavers(t.users, t.directory_feed, t.user_roles, t.roles, t.refresh_tokens)


def run_leave_balances(spark, base_dir: str) -> DataFrame:
    """Write leave accounts, and the requests that fit no account with their problem."""
    t, run = Tables(spark, base_dir), Run(spark, "leave_balances")
    judged = leave_problems(t.leave_requests, t.leave_types, t.users)
    written = run.write_all({"balances": leave_balances(judged), "set_aside": judged.filter("problem IS NOT NULL")
                             .select("leave_requests_id", "users_id", "leave_type_id", "start_date", "end_date", "problem")})
    run.publish()
    return written["balances"]


def run_leave_work_overlap(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return leave_work_overlap(t.timesheet_entries, t.leave_requests)


def run_missing_timesheets(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return missing_timesheets(t.users, t.project_assignments, t.timesheet_entries, t.leave_requests)


def run_payroll_month(spark, base_dir: str) -> DataFrame:
    """Write the payroll, and the hours and leave of people who are not in the directory."""
    t, run = Tables(spark, base_dir), Run(spark, "payroll_month")
    monthly = run.write("monthly", monthly_time(t.timesheet_entries, t.leave_requests, t.leave_types))
    written = run.write_all({"payroll": payroll_month(monthly, t.users),
                             "unknown_users": monthly.join(t.users, "users_id", "left_anti")})
    run.publish()
    return written["payroll"]


# DuckDB statements over the same tables, used by the tests as independent oracles.

APPROVAL_AUDIT_SQL = """
SELECT * FROM (
    SELECT e.id, e.user_id, e.approved_by,
           CASE WHEN e.approved_by IS NULL THEN 'no_approver' WHEN e.approved_by = e.user_id THEN 'own_entry'
                WHEN e.approved_by NOT IN (SELECT users_id FROM users) THEN 'unknown_approver'
                WHEN e.approved_by NOT IN (SELECT users_id FROM users WHERE is_active) THEN 'inactive_approver'
                WHEN e.approved_by NOT IN (SELECT g.users_id FROM user_roles g JOIN roles r USING (roles_id)
                    WHERE g.is_active AND r.is_active AND r.name IN ('Admin', 'Manager') AND g.users_id IS NOT NULL)
                THEN 'no_authority' END AS reason
    FROM (SELECT DISTINCT * FROM timesheet_entries) e WHERE lower(rtrim(e.status)) = 'approved')
WHERE reason IS NOT NULL
"""

BUDGET_BURN_SQL = """
WITH m AS (
    SELECT p.projects_id, CAST(date_trunc('month', e.work_date) AS DATE) AS month, sum(coalesce(hours_worked, 0)) AS hours,
           sum(coalesce(hours_worked * u.hourly_rate, 0)) AS cost,
           sum(CASE WHEN u.hourly_rate IS NULL THEN coalesce(hours_worked, 0) ELSE 0 END) AS unpriced,
           sum(CASE WHEN work_date < p.start_date OR work_date > p.end_date THEN coalesce(hours_worked, 0) ELSE 0 END) AS outside,
           any_value(p.budget) AS budget
    FROM (SELECT DISTINCT * FROM timesheet_entries) e JOIN projects p ON p.projects_id = e.project_id
    LEFT JOIN users u ON u.users_id = e.user_id
    WHERE work_date IS NOT NULL AND lower(rtrim(coalesce(e.status, ''))) <> 'rejected' GROUP BY ALL)
SELECT a.*, (SELECT sum(b.cost) FROM m b WHERE b.projects_id = a.projects_id AND b.month <= a.month) AS spent,
       a.budget - (SELECT sum(b.cost) FROM m b WHERE b.projects_id = a.projects_id AND b.month <= a.month) AS remaining
FROM m a
"""

CLIENT_INVOICES_SQL = """
SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month, outcome, any_value(accounts_id), any_value(client_name),
       count(*), sum(coalesce(hours_worked, 0)), sum(CASE WHEN outcome = 'billed' THEN hours_worked * hourly_rate ELSE 0 END)
FROM (SELECT e.*, p.accounts_id, p.client_name, p.hourly_rate,
             CASE WHEN p.projects_id IS NULL THEN 'no_project' WHEN work_date IS NULL THEN 'no_date'
                  WHEN is_billable IS DISTINCT FROM true THEN 'not_billable' WHEN p.hourly_rate IS NULL THEN 'no_rate'
                  WHEN hours_worked > 0 AND hours_worked <= 24 THEN 'billed' ELSE 'bad_hours' END AS outcome
      FROM (SELECT DISTINCT * FROM timesheet_entries) e LEFT JOIN projects p ON p.projects_id = e.project_id
      WHERE lower(rtrim(e.status)) = 'approved')
GROUP BY ALL
"""

DIRECTORY_LEAVERS_SQL = """
SELECT u.users_id, u.email, u.last_login,
       EXISTS (SELECT 1 FROM user_roles g JOIN roles r USING (roles_id)
               WHERE g.users_id = u.users_id AND g.is_active AND r.is_active AND contains(lower(r.name), 'admin')) AS is_admin,
       (SELECT count(*) FROM user_roles g WHERE g.users_id = u.users_id AND g.is_active),
       (SELECT count(*) FROM refresh_tokens k WHERE k.user_id = u.users_id AND NOT k.is_revoked
            AND k.expires_at > (SELECT max(exported_at) FROM directory_feed)),
       (SELECT count(*) FROM users r WHERE r.manager_id = u.users_id AND r.users_id <> u.users_id AND r.is_active)
FROM users u
WHERE u.is_active AND EXISTS (SELECT 1 FROM directory_feed) AND NOT EXISTS (
    SELECT 1 FROM directory_feed f WHERE f.users_id = u.users_id
       OR lower(strip_accents(rtrim(f.email))) = lower(strip_accents(rtrim(u.email)))
       OR lower(strip_accents(rtrim(f.username))) = lower(strip_accents(rtrim(u.username)))
       OR lower(strip_accents(rtrim(f.employee_id))) = lower(strip_accents(rtrim(u.employee_id))))
"""

LEAVE_BALANCES_SQL = """
SELECT users_id, leave_type_id, year(start_date), any_value(t.name), any_value(t.is_paid),
       coalesce(sum(total_days) FILTER (WHERE lower(rtrim(status)) = 'approved'), 0),
       coalesce(sum(total_days) FILTER (WHERE lower(rtrim(status)) = 'pending'), 0)
FROM leave_requests JOIN leave_types t USING (leave_type_id)
WHERE lower(rtrim(status)) IN ('approved', 'pending') AND end_date >= start_date AND users_id IN (SELECT users_id FROM users)
GROUP BY ALL
"""

LEAVE_WORK_OVERLAP_SQL = """
SELECT e.id, l.leave_requests_id, e.user_id, e.work_date, e.project_id, e.hours_worked
FROM (SELECT DISTINCT * FROM timesheet_entries) e JOIN leave_requests l
  ON l.users_id = e.user_id AND e.work_date BETWEEN l.start_date AND l.end_date
WHERE e.hours_worked > 0 AND lower(rtrim(l.status)) = 'approved'
"""

MISSING_TIMESHEETS_SQL = """
WITH span AS (SELECT date_trunc('week', min(work_date)) AS a, date_trunc('week', max(work_date)) + INTERVAL 6 DAY AS b FROM timesheet_entries),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
work AS (SELECT DISTINCT pa_users_id AS users_id, d FROM project_assignments JOIN days
         ON d >= coalesce(start_date, d) AND d <= coalesce(end_date, d) WHERE is_active AND isodow(d) < 6),
away AS (SELECT DISTINCT users_id, d FROM leave_requests JOIN days ON d BETWEEN start_date AND end_date WHERE lower(rtrim(status)) = 'approved'),
due AS (SELECT users_id, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS n FROM work ANTI JOIN away USING (users_id, d) GROUP BY ALL)
SELECT users_id, week_start, n, u.manager_id, m.email
FROM due JOIN users u USING (users_id) LEFT JOIN users m ON m.users_id = u.manager_id
WHERE u.is_active AND NOT EXISTS (SELECT 1 FROM timesheet_entries e
    WHERE e.user_id = due.users_id AND e.work_date BETWEEN week_start AND week_start + 6)
"""

PAYROLL_MONTH_SQL = """
WITH h AS (SELECT user_id AS users_id, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(coalesce(hours_worked, 0)) AS hours
           FROM (SELECT DISTINCT * FROM timesheet_entries) WHERE lower(rtrim(status)) = 'approved' AND work_date IS NOT NULL GROUP BY ALL),
d AS (SELECT l.users_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d, coalesce(t.is_paid, false) AS paid
      FROM leave_requests l LEFT JOIN leave_types t USING (leave_type_id) WHERE lower(rtrim(status)) = 'approved'),
v AS (SELECT users_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) FILTER (WHERE paid) AS p, count(*) FILTER (WHERE NOT paid) AS n
      FROM (SELECT users_id, d, bool_or(paid) AS paid FROM d WHERE isodow(d) < 6 GROUP BY ALL) GROUP BY ALL)
SELECT users_id, month, coalesce(hours, 0), coalesce(hours, 0) * u.hourly_rate, coalesce(p, 0), coalesce(n, 0)
FROM h FULL JOIN v USING (users_id, month) JOIN users u USING (users_id)
"""
