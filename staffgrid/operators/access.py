"""Roles as they were: a history of grants built from snapshots, and requests judged by it.

A snapshot says who held which grant at one instant. The history keeps one row per
unbroken stretch of snapshots that a grant is in, so it grows with changes, not with days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.operators.directory import is_true
from staffgrid.operators.sessions import audited_requests

GRANT = ("user_roles_id", "users_id", "roles_id")
HISTORY = (*GRANT, "held_from", "held_until")


def grant_history(snapshots: DataFrame, taken: DataFrame) -> DataFrame:
    """History of all ``snapshots`` (taken_at and the grant's columns).

    ``taken`` has one row (taken_at) per snapshot, empty ones included. held_until is the
    first snapshot without the grant, null if the last one still has it.
    """
    # One row per snapshot: small enough to be numbered in one task.
    order = Window.orderBy("taken_at")
    numbered = taken.distinct().select("taken_at", F.row_number().over(order).alias("number"), F.lead("taken_at").over(order).alias("next"))
    rows = snapshots.select("taken_at", *GRANT).join(F.broadcast(numbered), "taken_at")
    # A grant's consecutive snapshots have the same distance between number and rank. Copies of a row share
    # its rank, so they needn't be removed first and every row is shuffled only once.
    stretch = F.col("number") - F.dense_rank().over(Window.partitionBy(*GRANT).orderBy("number"))
    return (rows.withColumn("stretch", stretch).groupBy(*GRANT, "stretch")
            .agg(F.min("taken_at").alias("held_from"), F.max_by("next", "number").alias("held_until")).select(*HISTORY))


def extended(history: DataFrame, snapshot: DataFrame, taken_at) -> DataFrame:
    """``history`` with one later snapshot: its new grants begin, missing ones end, closed rows stay as they are."""
    now = F.lit(taken_at).cast("timestamp")
    current = snapshot.select(*GRANT).distinct().withColumn("here", F.lit(True))
    still_open = history.filter(F.col("held_until").isNull())
    met = still_open.join(current, list(GRANT), "full")
    opened = F.coalesce("held_from", now).alias("held_from")
    return history.filter(F.col("held_until").isNotNull()).unionByName(
        met.select(*GRANT, opened, F.when(~is_true("here"), now).alias("held_until")))


def role_timelines(history: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per user: ``states``, the role names held from each change on, in order of time."""
    names = roles.filter(is_true("is_active")).select("roles_id", "name")
    held = history.join(names, "roles_id").groupBy("users_id").agg(F.collect_list(F.struct("name", "held_from", "held_until")).alias("grants"))
    changes = F.array_sort(F.array_distinct(F.concat("grants.held_from", F.array_compact("grants.held_until"))))

    def state(at: Column) -> Column:
        then = F.filter("grants", lambda g: (g["held_from"] <= at) & (g["held_until"].isNull() | (g["held_until"] > at)))
        return F.struct(at.alias("at"), F.array_sort(F.transform(then, lambda g: g["name"])).alias("names"))
    return held.select("users_id", F.transform(changes, state).alias("states"))


def access_as_of(log: DataFrame, users: DataFrame, roles: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """For every request with a valid token of a known user, the roles held at that time.

    Each request meets one row, its user's timeline, so busy users don't multiply rows.
    """
    valid = audited_requests(log.filter(F.col("bearer_token").isNotNull()), key, "request_id", "ts").filter("token_verdict = 'valid'")
    known = users.select(F.col("users_id").alias("subject"))
    then = F.try_element_at(F.filter("states", lambda s: s["at"] <= F.col("ts")), F.lit(-1))["names"]
    names = F.coalesce(then, F.array().cast("array<string>"))
    return (valid.join(known, "subject", "left_semi").withColumnRenamed("subject", "users_id")
            .join(role_timelines(history, roles), "users_id", "left").withColumn("names", names)
            .select("request_id", "users_id", F.when(F.size("names") > 0, F.array_join("names", ",")).alias("roles"),
                    F.exists("names", lambda n: F.lower(n).contains("admin")).alias("is_admin")))
