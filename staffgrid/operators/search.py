"""Search of the directory for many terms at once, through an index of short pieces of text.

Every user is listed under all pieces of up to three characters that occur in their names
and email. A term is looked up under its rarest piece only, and what is found there is
checked against the whole term. So terms and users are never compared each with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.plans.lake import Run
from staffgrid.sources.tables import Tables

SEARCHED = ("username", "email", "first_name", "last_name")
PIECE = 3


def pieces(text: Column, size: int) -> Column:
    """All substrings of ``size`` characters; none of a shorter or null text."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))), F.array().cast("array<string>"))


def piece_index(users: DataFrame) -> DataFrame:
    """(piece, users_id) for every piece of a user's searched columns in lower case; the empty piece is in all."""
    found = [pieces(F.lower(c), size) for c in SEARCHED for size in range(1, PIECE + 1)]
    return users.select("users_id", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), *found))).alias("piece"))


def term_pieces(terms: DataFrame) -> DataFrame:
    """(needle, piece): the longest pieces of each term's parts between wildcards, the empty one if it has none."""
    parts = F.split("needle", "[%_]")
    longest = F.least(F.lit(PIECE), F.array_max(F.transform(parts, F.length)))
    of = lambda size: F.flatten(F.transform(parts, lambda part: pieces(part, size)))
    choice = F.array(F.lit(""))
    for size in range(1, PIECE + 1):
        choice = F.when(longest == size, of(size)).otherwise(choice)
    return terms.select("needle", F.explode(F.array_distinct(choice)).alias("piece"))


def search_all(terms: DataFrame, users: DataFrame, index: DataFrame) -> DataFrame:
    """(term, users_id) for every user that a single search for the term finds.

    '%' and '_' in a term are wildcards. Null and empty terms are left out. ``index`` is the
    stored piece index of ``users``.
    """
    given = terms.filter(F.length("term") > 0).select("term", F.lower("term").alias("needle")).distinct()
    asked = term_pieces(given.select("needle").distinct())
    held = index.join(asked.select("piece").distinct(), "piece", "left_semi")
    sizes = held.groupBy("piece").agg(F.count(F.lit(1)).alias("size"))
    # A piece that no user has rules its term out.
    rarest = (asked.join(sizes, "piece", "left").groupBy("needle")
              .agg(F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "piece")).alias("rarest"))
              .select("needle", F.col("rarest.piece").alias("piece")))
    likely = held.join(rarest, "piece").select("needle", "users_id").join(users.select("users_id", *SEARCHED), "users_id")
    pattern = likely.withColumn("pattern", F.concat(F.lit("%"), F.replace("needle", F.lit("\\"), F.lit("\\\\")), F.lit("%")))
    found = pattern.filter(" or ".join(f"{c} ilike pattern" for c in SEARCHED)).select("needle", "users_id")
    return found.join(given, "needle").select("term", "users_id")


def run_applicant_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users found under the last names on all account requests."""
    t, run = Tables(spark, base_dir), Run(spark, "applicant_search")
    index = run.write("index", piece_index(t.users))
    terms = t.user_changes.filter(F.col("action").isin("register", "create")).select(F.col("last_name").alias("term"))
    found = run.write("found", search_all(terms, t.users, index))
    run.publish()
    return found


APPLICANT_SEARCH_SQL = """
SELECT term, users_id FROM users, (
    SELECT DISTINCT last_name AS term, '%' || replace(last_name, '\\', '\\\\') || '%' AS pattern
    FROM user_changes WHERE action IN ('register', 'create') AND last_name <> '')
WHERE username ILIKE pattern ESCAPE '\\' OR email ILIKE pattern ESCAPE '\\'
   OR first_name ILIKE pattern ESCAPE '\\' OR last_name ILIKE pattern ESCAPE '\\'
"""
