"""The whole time-entry listing laid out as numbered pages, any of which can be read alone.

Rows are sorted by ranges, one per task, and stored in that order. How many rows lie before
a range is one number per task. A row's position follows from both, so nothing is sorted
twice, no task holds more than its own range, and a deep page is as cheap as the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffgrid.operators.listing import (DEFAULT_PAGE_SIZE, DETAILED_ENTRY_COLUMNS, MAX_PAGE_SIZE, PagingError, entry_order,
                                         page_summary, time_entries_detailed)
from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

ROW_BITS = 33  # of a place: the row's number within its range; the range's number stands above them


def lay_out(run: Run, rows: DataFrame, order: list) -> None:
    """Store ``rows`` in order with a rising ``place``, and how many rows lie before each range."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ranges = run.write("listing", placed).groupBy(F.shiftright("place", ROW_BITS).alias("range")).count()
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")  # one row per range
    run.write("ranges", ranges.select("range", before.alias("before"), "count").coalesce(1))


def positions(spark: SparkSession, path: str) -> DataFrame:
    """The stored listing with ``position``, counted from 1."""
    ranges = spark.read.parquet(f"{path}/ranges").select("range", "before")
    rows = spark.read.parquet(f"{path}/listing")
    in_range = F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    return (rows.join(F.broadcast(ranges), F.shiftright("place", ROW_BITS) == F.col("range"))
            .withColumn("position", F.col("before") + in_range + 1).drop("range", "before", "place"))


def read_page(spark: SparkSession, path: str, page: int, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of a stored listing. Only the parts of files that hold it are read."""
    page_size = checked_size(page_size)
    if page < 1:
        raise PagingError(f"page must be at least 1, got {page}")
    first = (page - 1) * page_size
    wanted = F.lit(False)
    for r in spark.read.parquet(f"{path}/ranges").filter((F.col("before") < first + page_size) & (F.col("before") + F.col("count") > first)).collect():
        low, high = max(first - r.before, 0), min(first + page_size - r.before, r["count"])
        wanted |= F.col("place").between((r.range << ROW_BITS) + low, (r.range << ROW_BITS) + high - 1)
    # The page is small: its order is restored by one task.
    rows = spark.read.parquet(f"{path}/listing").filter(wanted)
    return (rows.withColumn("position", (F.row_number().over(Window.orderBy("place")) + first).cast("long"))
            .select("position", *[c for c in rows.columns if c != "place"]))


def checked_size(page_size: int) -> int:
    if page_size < 1:
        raise PagingError(f"page_size must be at least 1, got {page_size}")
    return min(page_size, MAX_PAGE_SIZE)


def publish_pages(tables: Tables, page_size: int = DEFAULT_PAGE_SIZE) -> Run:
    """Store all time entries with their names as pages, and a one-row summary."""
    page_size, run = checked_size(page_size), Run(tables.spark, "listing_pages")
    lay_out(run, time_entries_detailed(tables.timesheet_entries, tables.users, tables.projects).select(*DETAILED_ENTRY_COLUMNS), entry_order())
    total = tables.spark.read.parquet(run.table_path("ranges")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"))
    run.write("summary", page_summary(total, 1, page_size).drop("page"))
    run.publish()
    return run


def run_listing_pages(spark: SparkSession, base_dir: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Position and page of every row of the listing."""
    run = publish_pages(Tables(spark, base_dir), page_size)
    page = F.floor((F.col("position") - 1) / checked_size(page_size)) + 1
    return positions(spark, run.path).select("position", page.cast("long").alias("page"), "id")


LISTING_PAGES_SQL = f"""
SELECT row_number() OVER w AS position, (row_number() OVER w - 1) // {DEFAULT_PAGE_SIZE} + 1 AS page, e.id
FROM timesheet_entries e JOIN users u ON u.users_id = e.user_id JOIN projects p ON p.projects_id = e.project_id
WINDOW w AS (ORDER BY e.work_date DESC NULLS LAST, e.id)
"""
