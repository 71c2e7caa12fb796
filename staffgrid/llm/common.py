"""Helpers shared by the text operators: words, bindings, samples, table reading."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.session import checkpoint_dir

# White space that separates words: space and the five control characters TAB to CR.
SMALL_TABLE = 100_000  # rows of a few numbers each that every task may hold
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table of a folder, with the schema its files declare."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; an empty array for a null text.

    Splitting at one plain character is several times faster than at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the key and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / float(1 << 40)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, seed: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each label, chosen by a hash of ``key``, and the label counts.

    A label with fewer rows is taken whole. The same rows are chosen at every run.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_class / n))])
    return rows.filter(unit_hash(F.col(key), seed) < share[F.col(label)]), counts


def attached(rows: DataFrame, table: DataFrame, count: int, on: Column) -> DataFrame:
    """``rows`` left-joined with a small table of ``count`` rows, without moving ``rows`` unless it is a large one."""
    return rows.join(F.broadcast(table) if count <= SMALL_TABLE else table, on, "left")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the shared checkpoint folder, so nothing above is recomputed."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for the files of one run, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/staffgrid-{name}-{uuid.uuid4().hex}"
