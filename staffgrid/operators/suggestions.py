"""Accounts that a mistyped login name may have meant: names at most two single-character edits away.

Two texts that close share a text that is left when up to two characters are taken out of
each. So the first BEGINNING characters of both, shorter texts filled up with spaces, give
an equal text when the right two are taken out. Both sides are listed under all texts made
that way, so that only likely pairs meet; each is then measured whole. Names are never
compared each with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# Characters of a name that are listed. More make more pieces of each name, fewer let more unlike names meet.
BEGINNING = 16


def each_name(names: DataFrame) -> DataFrame:
    """The distinct rows of ``names`` (name), spread over all tasks: little to read, but much work each."""
    return names.distinct().repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def keyed(names: DataFrame, name_id: str) -> DataFrame:
    """(``name_id``, piece): hashes of each name and of its beginning without any two characters."""
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(BEGINNING)))
    once = F.transform(F.sequence(F.lit(1), F.lit(BEGINNING - 1)), lambda i: without(F.col("start"), i))
    # The second character taken out stands behind the first.
    twice = F.transform("once", lambda text, i: F.transform(
        F.sequence(i + 1, F.lit(BEGINNING - 1)), lambda j: F.xxhash64(without(text, j))))
    return (names.select(F.xxhash64("name").alias(name_id), F.rpad("name", BEGINNING, " ").alias("start"))
            .select(name_id, once.alias("once")).select(name_id, F.explode(F.array_distinct(F.flatten(twice))).alias("piece")))


def suggestions(typed: DataFrame, accounts: DataFrame) -> DataFrame:
    """(typed, users_id, distance) of every active account whose username or email is near enough.

    ``typed`` has the column typed. Account names are taken in lower case without outer
    spaces. Null names match nothing.
    """
    clean = lambda c: F.trim(F.lower(c))
    owners = (accounts.filter(F.col("is_active") == F.lit(True))
              .select("users_id", F.explode(F.array(clean("username"), clean("email"))).alias("account_name")).filter("account_name is not null"))
    asked = each_name(typed.filter("typed is not null").select(F.col("typed").alias("name")))
    held = each_name(owners.select(F.col("account_name").alias("name")))
    # A name has a hundred pieces, which size estimates don't know: neither side may be sent whole to every task.
    met = keyed(asked, "asked_id").hint("merge").join(keyed(held, "held_id"), "piece").select("asked_id", "held_id").distinct()
    near = (met.join(asked.withColumn("asked_id", F.xxhash64("name")), "asked_id")
            .join(held.select(F.xxhash64("name").alias("held_id"), F.col("name").alias("account_name")), "held_id")
            .withColumn("distance", F.levenshtein("name", "account_name", MOST_EDITS)).filter("distance >= 0"))
    return near.join(owners, "account_name").groupBy(F.col("name").alias("typed"), "users_id").agg(F.min("distance").alias("distance"))
