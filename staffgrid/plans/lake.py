"""Run folders and publication of table snapshots.

Parquet folders cannot be updated in place, so every job run writes its outputs
to a fresh folder ``<lake>/<job>/runs/<run_id>/<table>`` and, only when all of
them are complete and checked, appends one row to ``<lake>/<job>/_published``.
Readers take the newest published run. A run that stops partway leaves an
unpublished folder that no reader sees, so a rerun simply starts a new run.

All writes go through Spark, so the lake can live on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffgrid.session import lake_root

PUBLISHED = "_published"


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Run:
    """One run of a job: write its tables, then publish them together."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None):
        self.spark = spark
        self.job = job
        self.run_id = run_id or new_run_id()
        self.job_dir = f"{lake_root(spark)}/{job}"
        self.path = f"{self.job_dir}/runs/{self.run_id}"
        self.tables: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one output table of this run and return it read back from storage.

        Reading back cuts the lineage, so callers never recompute the job.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        self.tables.append(name)
        return self.spark.read.parquet(self.table_path(name))

    def write_all(self, tables: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write independent output tables concurrently; returns them read back.

        Each write is its own Spark job; submitting them from several threads lets
        the scheduler run their stages side by side instead of one after another.
        """
        partition_by = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
            futures = {name: pool.submit(self.write, name, df, partition_by.get(name))
                       for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self) -> None:
        """Record the run as complete; written last, after every table."""
        row = [(self.job, self.run_id, self.path, ",".join(self.tables))]
        marker = self.spark.createDataFrame(
            row, "job string, run_id string, path string, tables string"
        ).withColumn("published_at", F.current_timestamp())
        marker.coalesce(1).write.mode("append").parquet(f"{self.job_dir}/{PUBLISHED}")


def latest_published(spark: SparkSession, job: str) -> str | None:
    """Folder of the newest published run of ``job``, or None."""
    path = f"{lake_root(spark)}/{job}/{PUBLISHED}"
    try:
        marks = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = marks.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("path").first()
    return newest["path"] if newest else None
