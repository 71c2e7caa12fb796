"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the general pigeonhole principle: the 64 bits are dealt into parts,
correlated bits together, and each part gets its own number of bits that may differ. If the
allowances and the number of parts together exceed the distance by one, two fingerprints
within the distance agree in at least one part up to its allowance. A small dynamic program
picks the allowances with the fewest estimated candidates. Statistics choose only this plan;
every plan finds the same links.

Copies share a fingerprint and are handled as one. Groups of near copies are first linked
through one member per bucket, and only what is still apart is compared pair by pair, so a
large group never expands into all of its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import read, saved, unit_hash
from staffgrid.llm.components import components

SHINGLE = 4
DISTANCE = 4
SEED = 42
PIECE = 1 << 16  # shingles handled at once
SAMPLE = 3000  # fingerprints that the plan is estimated on
KEY_COST = 30  # of writing and sorting one key, in comparisons of two fingerprints

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of the word shingles of a whole text; 0 if it has no word.

    A text of fewer words is one shingle. Repeated shingles count each time.
    """
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    k, joined = min(shingle, len(w)), b" ".join(w)
    ends = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(w) - k + 1]
    ends, counts = ends[k - 1:], np.zeros((8, 256), np.int64)
    for at in range(0, len(starts), PIECE):
        spans = zip(starts[at:at + PIECE].tolist(), ends[at:at + PIECE].tolist())
        hashes = b"".join(map(xxhash.xxh64_digest, [joined[s:e] for s, e in spans], repeat(SEED)))
        columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(columns.ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ BITS).ravel()
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(text)


def dealt_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bit positions in ``parts`` groups of nearly equal size, correlated ones together."""
    spread = bits - bits.mean(axis=0) if len(bits) else bits
    scale = np.maximum(np.sqrt((spread ** 2).sum(axis=0)), 1e-9)
    alike = np.abs((spread / scale).T @ (spread / scale))
    free, groups = set(range(64)), []
    for i in range(parts):
        size = 64 * (i + 1) // parts - 64 * i // parts
        group = [min(free)]
        free.discard(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: alike[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(group)
    return groups


def masks(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[int]:
    """Bit masks under which any two fingerprints within ``distance`` agree at least once.

    A part with allowance t gives one mask for each choice of t of its bits left out.
    """
    value = sample.astype(np.uint64)
    bits = (value[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    left, right = np.triu_indices(len(value), 1)
    differ = value[left] ^ value[right]
    best = None
    for parts in range(2, distance + 2):
        groups = dealt_bits(bits.astype(float), parts)
        cost = []
        for g in groups:
            apart = np.bitwise_count(differ & np.uint64(sum(1 << b for b in g)))
            # What few sampled pairs can't show is taken from evenly spread bits.
            even = np.cumsum([comb(len(g), t) for t in range(distance + 1)]) / 2.0 ** len(g)
            close = np.array([np.mean(apart <= t) if len(apart) else 0.0 for t in range(distance + 1)])
            cost.append([0.0] + [KEY_COST * total * comb(len(g), t) + total ** 2 / 2 * max(close[t], even[t]) for t in range(distance + 1)])
        # least[s]: cheapest way for the parts so far to use up s of distance + 1; a part uses its allowance + 1, or 0 if unused.
        least = {0: (0.0, [])}
        for c in cost:
            least = {s: min((least[s - u][0] + c[u], least[s - u][1] + [u]) for u in range(s + 1) if s - u in least)
                     for s in range(distance + 2) if any(s - u in least for u in range(s + 1))}
        found = least[distance + 1]
        if best is None or found[0] < best[0]:
            best = (found[0], [(g, u - 1) for g, u in zip(groups, found[1]) if u])
    whole = [sum(1 << b for b in set(g) - set(out)) for g, t in best[1] for out in combinations(g, t)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def linked(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(node, root) of all fingerprints in ``codes`` (column code, no repeats) that have a link."""
    total = codes.count()
    some = codes.filter(unit_hash(F.col("code"), 5) < min(1.0, SAMPLE / max(total, 1)))
    chosen = masks(np.array([r.code for r in some.collect()], np.int64), total, distance)
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    keyed = codes.select("*", F.posexplode(F.transform(F.array(*map(F.lit, chosen)), lambda m: F.col("code").bitwiseAND(m))).alias("part", "key"))

    hubs = keyed.groupBy("part", "key").agg(F.min("code").alias("low"), F.max("code").alias("high")).filter("low <> high")
    met = keyed.join(hubs, ["part", "key"])
    stars = components(met.filter(near("code", "low")).select(F.col("code").alias("a"), F.col("low").alias("b")).unionByName(
        met.filter(near("code", "high")).select(F.col("code").alias("a"), F.col("high").alias("b"))))

    # In each bucket, everything outside its largest group so far is compared with all others.
    grouped = saved(codes.join(stars, F.col("code") == F.col("node"), "left")
                    .select("code", F.coalesce("root", "code").alias("own")))
    keyed = grouped.select("*", F.posexplode(F.transform(F.array(*map(F.lit, chosen)), lambda m: F.col("code").bitwiseAND(m))).alias("part", "key"))
    largest = (keyed.groupBy("part", "key", "own").count().groupBy("part", "key")
               .agg(F.max(F.struct("count", "own"))["own"].alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1"))
    open_keys = keyed.join(largest.select("part", "key", "main"), ["part", "key"])
    rest = open_keys.filter("own <> main").select("part", "key", F.col("code").alias("c"), F.col("own").alias("o"))
    apart = rest.join(open_keys, ["part", "key"]).filter(
        near("c", "code") & (F.col("o") != F.col("own")) & ((F.col("own") == F.col("main")) | (F.col("c") < F.col("code"))))
    merged = components(apart.select(F.col("o").alias("a"), F.col("own").alias("b")))
    return (grouped.join(merged, F.col("own") == F.col("node"), "left")
            .select(F.col("code").alias("node"), F.coalesce("root", "own").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links of at most ``distance`` bits lead to.
    Texts without words share the fingerprint zero and link like any others.
    """
    printed = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("code")))
    codes = saved(printed.groupBy("code").agg(F.min("doc_id").alias("first")))
    roots = linked(codes.select("code"), distance)
    least = codes.join(roots, F.col("code") == F.col("node")).select("code", "first", "root")
    ids = least.groupBy("root").agg(F.min("first").alias("component_id"))
    found = saved(least.join(ids, "root").select("code", "component_id"))
    return printed.join(found, "code").select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents with the smallest doc_id of each group, with all their columns.

    Of rows that share a doc_id one stays. Rows without a doc_id can't be named and all stay.
    """
    stay = near_duplicates(docs.filter(F.col("doc_id").isNotNull()), shingle, distance).select(F.col("component_id").alias("doc_id")).distinct()
    named = docs.filter(F.col("doc_id").isNotNull()).join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter(F.col("doc_id").isNull())).select(docs.columns)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))
