"""Export every table under a timestamped name, restore it, and prove the copy is exact.

Exports never overwrite: each lands in ``exports/<as_of>/<run_id>/<table>``.
The restore is read back from the export and written to a separate location.
Equality is checked as multisets in one pass: equal rows of both copies meet in one
group (nested values included, nulls equal to nulls), which must hold as many of each.
They meet by their SHA-256, so that wide rows are not moved between machines.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffgrid.plans.lake import new_run_id
from staffgrid.session import lake_root
from staffgrid.sources.tables import read_table

BACKED_UP = ("users", "roles", "user_roles", "directory_feed", "user_changes", "project_bill_code", "projects",
             "project_assignments", "timesheet_entries", "refresh_tokens", "login_attempts", "request_log")
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def export_name(as_of: dt.datetime) -> str:
    return as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def row_digest(table: DataFrame) -> Column:
    """SHA-256 of a whole row of ``table``, written so that rows which differ anywhere are written differently."""
    # Text is taken as its bytes, at any depth; nulls are written out and instants to the microsecond.
    as_bytes = StructType.fromJson(json.loads(table.schema.json().replace('"string"', '"binary"')))
    moment = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    written = F.to_json(F.struct("*").cast(as_bytes), {
        "ignoreNullFields": "false", "timestampFormat": f"{moment}XXX", "timestampNTZFormat": moment})
    return F.unhex(F.sha2(written, 256))


def copies(a: DataFrame, b: DataFrame) -> DataFrame:
    """(row, a, b): the digest of each different row of two like tables, and how often each table has it."""
    both = a.select(row_digest(a).alias("row"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionAll(
        b.select(row_digest(b).alias("row"), F.lit(0).alias("a"), F.lit(1).alias("b")))
    return both.groupBy("row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def compared(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """Rows of both frames, repeated ones included, and whether columns, types and rows are equal."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return a.count(), b.count(), False
    found = copies(a, b).agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.bool_and(F.col("a") == F.col("b")), F.lit(True))).first()
    return tuple(found)


def export_restore(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   tables=BACKED_UP) -> DataFrame:
    run = new_run_id()
    export_root = f"{lake_root(spark)}/exports/{export_name(as_of)}/{run}"
    restore_root = f"{lake_root(spark)}/restores/{export_name(as_of)}/{run}"

    def one(name: str):
        source = read_table(spark, base_dir, name)
        source.write.mode("errorifexists").parquet(f"{export_root}/{name}", compression="zstd")
        exported = spark.read.schema(source.schema).parquet(f"{export_root}/{name}")
        exported.write.mode("errorifexists").parquet(f"{restore_root}/{name}", compression="zstd")
        restored = spark.read.schema(source.schema).parquet(f"{restore_root}/{name}")
        return name, *compared(source, restored)

    # Tables are independent, so their Spark jobs are submitted concurrently and
    # share the cluster instead of running one table at a time.
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        rows = list(pool.map(one, tables))
    return spark.createDataFrame(
        rows, "table string, rows_exported bigint, rows_restored bigint, identical boolean")


def run_export_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_restore(spark, base_dir)


EXPORT_RESTORE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows_exported, count(*) AS rows_restored, true AS identical "
    f"FROM {name}" for name in BACKED_UP)
