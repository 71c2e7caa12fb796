"""Accounts that belong to one person, found without known examples.

Pairs worth a look share a phone number, or a last name, department and beginning of the
first name. Each compared column speaks for or against a pair as much as it tells people
apart: how often it agrees by chance follows from how common its values are, how often it
agrees for one person is learned from the pairs themselves by expectation maximisation.
The learning needs only the number of pairs with each pattern of agreement.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ("first_name", "last_name", "phone", "department", "manager_id", "hire_date")
ROUNDS = 100
SURE = 0.99  # an agreement or disagreement of one person's accounts is never taken for more certain


def comparable(accounts: DataFrame) -> DataFrame:
    """users_id and the compared columns as texts, without case and outer spaces; empty ones are null."""
    clean = lambda c: F.nullif(F.trim(F.lower(F.col(c).cast("string"))), F.lit(""))
    return accounts.select("users_id", *[clean(c).alias(c) for c in COMPARED])


def agreement(column: str) -> Column:
    """1 if both accounts agree, 0 if not, -1 if one has no value. First names may differ by one letter."""
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    same = F.levenshtein(a, b, 1) >= 0 if column == "first_name" else a == b
    return F.when(a.isNull() | b.isNull(), -1).when(same, 1).otherwise(0).cast("int").alias(column)


def likely_pairs(people: DataFrame) -> DataFrame:
    """(users_id_a, users_id_b, agreement of each column) of the pairs worth a look, each once."""
    beginning = F.substring("first_name", 1, 3)
    keys = (F.col("phone"), F.concat_ws("\0", F.col("last_name"), beginning, F.coalesce("department", F.lit(""))))
    usable = (F.lit(True), F.col("last_name").isNotNull() & F.col("first_name").isNotNull())
    pairs = []
    for key, use in zip(keys, usable):
        side = people.filter(use & key.isNotNull()).withColumn("key", key)
        pairs.append(side.alias("a").join(side.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.users_id") < F.col("b.users_id")))
                     .select(F.col("a.users_id").alias("users_id_a"), F.col("b.users_id").alias("users_id_b"), *map(agreement, COMPARED)))
    return reduce(DataFrame.unionByName, pairs).distinct()


def chance(people: DataFrame) -> dict[str, float]:
    """For each column, how often two accounts that have a value agree by chance."""
    out = {}
    for c in COMPARED:
        value = F.substring(c, 1, 3) if c == "first_name" else F.col(c)
        counts = people.filter(F.col(c).isNotNull()).groupBy(value.alias("value")).count()
        n, pairs = counts.agg(F.sum("count"), F.sum(F.col("count").cast("double") * (F.col("count") - 1))).first()
        out[c] = min(max((pairs or 0.0) / max((n or 0) * ((n or 0) - 1), 1), 1 / max(n or 1, 2) ** 2), SURE)
    return out


def learned(patterns: dict[tuple[int, ...], int], by_chance: dict[str, float], accounts: int) -> tuple[dict[str, float], float]:
    """How often each column agrees for one person, and the share of all pairs that are one person."""
    seen, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    u, m = np.array([by_chance[c] for c in COMPARED]), np.full(len(COMPARED), 0.9)
    everyone = accounts * (accounts - 1) / 2
    share = min(accounts / everyone, 0.5)
    for _ in range(ROUNDS):
        one = counts * probability(seen, m, u, share)
        m = np.clip(((seen == 1) * one[:, None]).sum(axis=0) / np.maximum(((seen >= 0) * one[:, None]).sum(axis=0), 1e-9), 1 - SURE, SURE)
        share = min(max(one.sum() / everyone, 0.1 / everyone), 0.5)
    return dict(zip(COMPARED, m.tolist())), float(share)


def probability(seen: np.ndarray, m: np.ndarray, u: np.ndarray, share: float) -> np.ndarray:
    odds = np.where(seen == 1, np.log(m / u), np.where(seen == 0, np.log((1 - m) / (1 - u)), 0)).sum(axis=1) + math.log(share / (1 - share))
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def duplicate_people(accounts: DataFrame, least: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """(users_id_a, users_id_b, probability) of pairs judged to be one person, and each column's weights.

    Weights are powers of two: what agreement adds and disagreement takes. Accounts without
    a name and a phone number are never paired. users_id is unique.
    """
    spark, people = accounts.sparkSession, comparable(accounts)
    pairs, count = likely_pairs(people), people.count()
    patterns = {tuple(r)[:-1]: r[-1] for r in pairs.groupBy(*COMPARED).count().collect()}  # at most three to the number of columns
    if not patterns:
        return (spark.createDataFrame([], "users_id_a string, users_id_b string, probability double"),
                spark.createDataFrame([], "column string, agrees double, differs double"))
    by_chance = chance(people)
    m, share = learned(patterns, by_chance, count)
    weights = [(c, math.log2(m[c] / by_chance[c]), math.log2((1 - m[c]) / (1 - by_chance[c]))) for c in COMPARED]
    odds = F.lit(math.log2(share / (1 - share)))
    for c, agrees, differs in weights:
        odds += F.when(F.col(c) == 1, agrees).when(F.col(c) == 0, differs).otherwise(0.0)
    found = pairs.select("users_id_a", "users_id_b", (1 / (1 + F.pow(F.lit(2.0), -odds))).alias("probability"))
    return found.filter(F.col("probability") >= least), spark.createDataFrame(weights, "column string, agrees double, differs double")
