"""Typed readers for the Parquet tables of a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.schemas import TABLE_DDL


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a column of another type fails the scan."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).users`` reads ``users`` once per object."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


def table_scan(spark: SparkSession, base_dir: str, department: str = "Engineering") -> DataFrame:
    """Users of one department, selected with a named parameter bound as a value.

    The parameter never becomes part of the statement text, so quotes or SQL in
    it are just a value that matches nothing.
    """
    users = read_table(spark, base_dir, "users")
    return spark.sql("SELECT * FROM {users} WHERE department = :department",
                     args={"department": department}, users=users)


def run_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir)


TABLE_SCAN_SQL = "SELECT * FROM users WHERE department = 'Engineering'"
