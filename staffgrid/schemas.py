"""Declared schemas of the directory, work and log tables.

Every reader passes these to ``spark.read.schema(...)`` so that nothing is
inferred and a file whose column has another type fails the read.
"""

from __future__ import annotations

ROLE_STRUCT = (
    "struct<roles_id:string,name:string,description:string,permissions:string,"
    "is_active:boolean,created_at:timestamp,updated_at:timestamp>"
)

USER_COLUMNS_DDL = (
    "users_id string, email string, username string, first_name string, last_name string, "
    "phone string, department string, employee_id string, hire_date date, "
    "hourly_rate decimal(10,2), `group` string, is_active boolean, is_admin boolean, "
    "manager_id string, password_hash string, last_login timestamp, created_at timestamp, "
    "updated_at timestamp"
)

TABLE_DDL = {
    "users": USER_COLUMNS_DDL,
    "roles": (
        "roles_id string, name string, description string, permissions string, "
        "is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "user_roles": (
        "user_roles_id string, users_id string, roles_id string, assigned_at timestamp, "
        "is_active boolean"
    ),
    "directory_feed": (
        USER_COLUMNS_DDL + ", exported_at timestamp, grants array<struct<user_roles_id:string,"
        "assigned_at:timestamp,is_active:boolean,role:" + ROLE_STRUCT + ">>"
    ),
    "user_changes": (
        "seq bigint, ts timestamp, actor_id string, action string, target_id string, "
        "email string, username string, password string, first_name string, last_name string, "
        "`group` string, is_active boolean, is_admin boolean, new_password_hash string, "
        "current_password_ok boolean"
    ),
    "project_bill_code": (
        "project_billable_id string, project_bill_codes string, project_description string, "
        "active boolean"
    ),
    "projects": (
        "projects_id string, accounts_id string, name string, description string, "
        "client_name string, project_code string, start_date date, end_date date, "
        "budget decimal(15,2), hourly_rate decimal(10,2), status string, is_billable boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "project_assignments": (
        "project_assignments_id string, pa_users_id string, projects_id string, "
        "bill_code string, role_in_project string, start_date date, end_date date, "
        "is_active boolean, created_at timestamp"
    ),
    "timesheet_entries": (
        "id string, user_id string, project_id string, work_date date, "
        "hours_worked decimal(5,2), description string, status string, "
        "submitted_at timestamp, approved_at timestamp, approved_by string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "refresh_tokens": (
        "id bigint, user_id string, token_hash string, expires_at timestamp, "
        "is_revoked boolean, created_at timestamp"
    ),
    "login_attempts": (
        "attempt_id bigint, ts timestamp, received_at timestamp, client_addr string, "
        "channel string, identifier string, password_ok boolean, id_claims string"
    ),
    "request_log": (
        "request_id bigint, ts timestamp, received_at timestamp, client_addr string, "
        "method string, path string, status_code int, latency_ms int, user_agent string, "
        "bearer_token string, refresh_token string"
    ),
    "leave_types": (
        "leave_type_id string, name string, description string, is_paid boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "leave_requests": (
        "leave_requests_id string, leave_type_id string, users_id string, leave_type string, "
        "start_date date, end_date date, total_days int, reason string, status string, "
        "approved_at timestamp, rejection_reason string, emergency_contact string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "joiner_logins": (
        "attempt_id bigint, ts timestamp, received_at timestamp, client_addr string, "
        "channel string, id_claims string"
    ),
}

TABLES = tuple(TABLE_DDL)

# Primary key (first column) of each stored table.
PRIMARY_KEY = {
    "users": "users_id",
    "roles": "roles_id",
    "user_roles": "user_roles_id",
    "project_bill_code": "project_billable_id",
    "projects": "projects_id",
    "project_assignments": "project_assignments_id",
    "timesheet_entries": "id",
    "refresh_tokens": "id",
    "user_changes": "seq",
    "login_attempts": "attempt_id",
    "request_log": "request_id",
    "directory_feed": "users_id",
    "leave_types": "leave_type_id",
    "leave_requests": "leave_requests_id",
    "joiner_logins": "attempt_id",
}

# The 17 user columns other than the id, in table order.
USER_VALUE_COLUMNS = (
    "email", "username", "first_name", "last_name", "phone", "department", "employee_id",
    "hire_date", "hourly_rate", "group", "is_active", "is_admin", "manager_id",
    "password_hash", "last_login", "created_at", "updated_at",
)
USER_COLUMNS = ("users_id",) + USER_VALUE_COLUMNS

# Column rules of the stored tables: (table, column) -> (max characters, required).
# Text columns ending in "_id" that are not listed here hold at most 36 characters.
COLUMN_RULES = {
    ("users", "email"): (255, True),
    ("users", "username"): (100, True),
    ("users", "first_name"): (100, True),
    ("users", "last_name"): (100, True),
    ("users", "group"): (200, True),
    ("users", "password_hash"): (255, True),
    ("users", "phone"): (20, False),
    ("users", "department"): (100, False),
    ("users", "employee_id"): (50, False),
    ("roles", "name"): (100, True),
    ("projects", "name"): (200, True),
    ("projects", "client_name"): (200, False),
    ("projects", "project_code"): (50, False),
    ("projects", "status"): (50, False),
    ("project_assignments", "role_in_project"): (100, False),
    ("project_bill_code", "project_bill_codes"): (100, True),
    ("project_bill_code", "project_description"): (500, False),
    ("timesheet_entries", "status"): (50, False),
    ("refresh_tokens", "token_hash"): (255, False),
}
ID_MAX_LENGTH = 36

# Columns holding JSON text that must parse when not null.
JSON_COLUMNS = {("roles", "permissions")}

# Unique keys checked under the case-, accent- and trailing-space-insensitive comparison.
UNIQUE_KEYS = {
    "users": (("users_id",), ("email",), ("username",), ("employee_id",)),
    "roles": (("roles_id",), ("name",)),
    "user_roles": (("user_roles_id",), ("users_id", "roles_id")),
    "projects": (("projects_id",), ("project_code",)),
    "project_assignments": (("project_assignments_id",),),
    "timesheet_entries": (("id",),),
    "refresh_tokens": (("id",),),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("user_roles", "users_id", "users", "users_id"),
    ("user_roles", "roles_id", "roles", "roles_id"),
    ("project_assignments", "pa_users_id", "users", "users_id"),
    ("project_assignments", "projects_id", "projects", "projects_id"),
    ("project_assignments", "bill_code", "project_bill_code", "project_billable_id"),
    ("refresh_tokens", "user_id", "users", "users_id"),
    ("timesheet_entries", "user_id", "users", "users_id"),
    ("timesheet_entries", "project_id", "projects", "projects_id"),
)
