"""Backups with a proof of their content, and the rows that changed since one was taken.

A table's keys are hashed into ranges. The proof holds a digest per range, so two states of
a table are compared by a few numbers, and only ranges that differ are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def key_range(key: str, ranges: int = RANGES) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), key), F.lit(ranges)).cast("int").alias("range")


def row_hashes(columns: list[str]) -> Column:
    """Two independent 64-bit hashes of a row. Nulls count: they are marked, as hashing skips them."""
    parts = [part for c in columns for part in (F.col(c), F.isnull(c))]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def proof(table: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """(range, rows, a, b): number of rows and digests of each key range, whatever the order of rows."""
    total = lambda part: F.sum(F.col(f"h.{part}").cast("decimal(38,0)")).alias(part)
    return (table.select(key_range(key, ranges), row_hashes(table.columns).alias("h"))
            .groupBy("range").agg(F.count(F.lit(1)).alias("rows"), total("a"), total("b")))


def differing_ranges(before: DataFrame, now: DataFrame) -> DataFrame:
    """(range): the key ranges whose proofs differ, or that only one state has."""
    sides = before.withColumn("side", F.lit(0)).unionByName(now.withColumn("side", F.lit(1)))
    return sides.groupBy("range", "rows", "a", "b").count().filter("count = 1").select("range").distinct()


def changed_rows(backup: DataFrame, current: DataFrame, key: str, ranges: DataFrame, count: int = RANGES) -> DataFrame:
    """(row_id, change) of the rows in ``ranges`` that were added, removed or changed since the backup.

    Keys are unique within each state. ``ranges`` has at most ``count`` rows.
    """
    def narrow(table: DataFrame, name: str) -> DataFrame:
        rows = table.select(key_range(key, count), F.col(key).cast("string").alias("row_id"), row_hashes(table.columns).alias(name))
        return rows.join(F.broadcast(ranges), "range", "left_semi").drop("range")
    met = narrow(backup, "before").join(narrow(current, "now"), "row_id", "full")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(F.col("before") != F.col("now"), "changed"))
    return met.select("row_id", change.alias("change")).filter("change is not null")
