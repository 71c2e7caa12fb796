"""Benchmark items that leaked into training documents, found by MinHash containment.

Items are partitioned by their number of five-word shingles. For each size, a document is
seen through overlapping windows two to three times as long as the items, each with one
MinHash value per hash function; an item that lies in a window has a good share of its
shingles, so that at least one of the minima almost surely agrees. Every hit is verified by
the exact share of the item's shingles that the whole document contains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import read, saved

SHINGLE = 5
CONTAINED = 0.8
HASHES = 24
BLOCK_BYTES = 16 << 20  # text of items that one pass over the documents looks for
PIECE = 1 << 20  # bytes of documents hashed at once

# Everything in ASCII that is neither letter nor digit separates words.
CLEAN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
RNG = np.random.default_rng(8)
BYTE_VALUES = RNG.integers(1, 1 << 63, 256, np.uint64)
FACTORS = RNG.integers(1, 1 << 63, HASHES, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(PIECE + 8, BASE))
BACK = np.cumprod(np.full(PIECE + 8, np.uint64(pow(int(BASE), -1, 1 << 64))))


def normalised(text: str | None) -> bytes:
    """Lower-case words of letters and digits, separated by single characters at least."""
    return (text or "").lower().encode("utf-8", "replace").translate(CLEAN)


def shingles(clean: bytes, wanted: set | None = None) -> set[tuple[bytes, ...]]:
    """All runs of five words, or those in ``wanted``; a text of fewer words is one run; none without words."""
    w = clean.split()
    runs = zip(*(w[i:] for i in range(SHINGLE))) if len(w) >= SHINGLE else [tuple(w)] if w else []
    return set(runs if wanted is None else filter(wanted.__contains__, runs))


def shingle_hashes(clean: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the five-word runs of at most PIECE bytes, and where each run begins."""
    data = np.frombuffer(b" " + clean + b" ", np.uint8)
    inside = data != 32
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # A word's hash is a difference of running sums, shifted back to the word's beginning.
    sums = np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)])
    word = (sums[ends] - sums[starts]) * BACK[starts]
    word ^= word >> np.uint64(29)
    n = min(SHINGLE, len(word))
    run = np.zeros(len(word) - n + 1, np.uint64)
    for i in range(n):
        run = run * np.uint64(0xBF58476D1CE4E5B9) + word[i:i + len(run)]
    run ^= run >> np.uint64(31)
    return run, starts[:len(run)]


class Index:
    """MinHash signatures of benchmark items, partitioned by size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[tuple[int, set]] = []
        self.longest = 0  # bytes
        self.short: dict[tuple, set[int]] = defaultdict(set)  # items of fewer words than a shingle
        self.minima: dict[int, list[dict[int, list[int]]]] = {}
        for item_id, text in items:
            clean = normalised(text)
            if not (runs := shingles(clean)):
                continue
            if len(clean.split()) < SHINGLE:
                self.short[next(iter(runs))].add(len(self.items))
                self.items.append((item_id, runs))
                continue
            self.longest = max(self.longest, len(clean))
            hashes = np.concatenate([shingle_hashes(clean[at:at + PIECE])[0] for at in range(0, len(clean), PIECE)])
            level = max((len(runs) - 1).bit_length() - 1, 0)
            per_hash = self.minima.setdefault(level, [defaultdict(list) for _ in range(HASHES)])
            for found, factor in zip(per_hash, FACTORS):
                found[int((hashes * factor).min())].append(len(self.items))
            self.items.append((item_id, runs))
        self.known = {level: [self.flags(found) for found in per_hash] for level, per_hash in self.minima.items()}

    @staticmethod
    def flags(found: dict[int, list[int]]) -> np.ndarray:
        """Quick test by the low bits of a value."""
        out = np.zeros(1 << 16, bool)
        out[np.array(list(found), np.uint64) & np.uint64(0xFFFF)] = True
        return out

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first, last): windows of shingles that agree with an item in a minimum."""
        for h, factor in enumerate(FACTORS if len(hashes) else ()):
            low = hashes * factor
            for level in range(max(self.minima) + 1):
                if level:  # blocks of 2 ** level shingles
                    if len(low) % 2:
                        low = np.append(low, low[-1])
                    low = np.minimum(low[::2], low[1::2])
                if level not in self.minima:
                    continue
                padded = np.concatenate([low, np.repeat(low[-1:], 2)])
                window = np.minimum(np.minimum(padded[:-2], padded[1:-1]), padded[2:])
                for at in np.flatnonzero(self.known[level][h][window & np.uint64(0xFFFF)]):
                    for item in self.minima[level][h].get(int(window[at]), ()):
                        yield item, at << level, min((at + 3) << level, len(hashes)) - 1

    def leaks(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """For each text the items that it contains, with the share of their shingles."""
        clean = [normalised(text) for text in texts]
        likely = [set(self.short.get(tuple(c.split(None, SHINGLE)), ())) if self.short else set() for c in clean]
        for owners, begins, data in self.pieces(clean) if self.minima else ():
            hashes, where = shingle_hashes(data)
            spans = {(i, a, b) for i, a, b in self.candidates(hashes)}
            for item, a, b in spans:
                first, last = np.searchsorted(begins, [where[a], where[b]], "right") - 1
                for k in range(first, min(last + 1, len(owners) - 1) + 1):
                    likely[owners[k]].add(item)
        out = []
        for text, items in zip(clean, likely):
            found = []
            if items:
                wanted = set().union(*(self.items[i][1] for i in items))
                held = shingles(text, wanted)
                found = [(self.items[i][0], len(self.items[i][1] & held) / len(self.items[i][1])) for i in items]
            out.append(sorted(f for f in found if f[1] >= CONTAINED))
        return out

    def pieces(self, texts: list[bytes]) -> Iterator[tuple[list[int], list[int], bytes]]:
        """Texts joined up to PIECE bytes, longer ones cut with an overlap that holds any item:
        (text number and beginning of each part, joined bytes)."""
        owners, begins, parts, size = [], [], [], 0
        step = max(PIECE - 4 * self.longest, PIECE // 2)
        for number, clean in enumerate(texts):
            for at in range(0, max(len(clean), 1), step):
                part = clean[at:at + PIECE]
                if size + len(part) + 1 > PIECE and parts:
                    yield owners, begins, b" ".join(parts)
                    owners, begins, parts, size = [], [], [], 0
                owners.append(number)
                begins.append(size)
                parts.append(part)
                size += len(part) + 1
        if parts:
            yield owners, begins, b" ".join(parts)


def blocks(benchmark: DataFrame) -> Iterator[tuple[Index, bool]]:
    """The benchmark's items in blocks of about BLOCK_BYTES of text, and whether there are several.

    Items without text or words are left out; equal items are all reported.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    for i in range(count):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i)
        yield Index(sorted(((r.item_id, r.text) for r in part.collect()), key=repr)), count > 1


def found_in(text: Column, index: Index, kind: str) -> Column:
    """Array of (item_id, containment) of the index's items that a text contains to 80 % or more."""
    @F.pandas_udf(f"array<struct<item_id:{kind},containment:double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": c} for i, c in x] for x in index.leaks(list(texts))], dtype=object)
    return found(text)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item in each document; null and empty texts contain none.

    A large benchmark is searched for block by block, so that neither the driver nor a task
    ever holds more than one block.
    """
    kind, parts = benchmark.schema["item_id"].dataType.simpleString(), []
    for index, several in blocks(benchmark):
        part = (docs.select("doc_id", F.explode(found_in(F.col("text"), index, kind)).alias("leak"))
                .select("doc_id", "leak.item_id", "leak.containment"))
        parts.append(saved(part) if several else part)
    return reduce(DataFrame.unionByName, parts)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; null and empty texts contain none."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for index, several in blocks(benchmark):
        docs = docs.filter(F.size(found_in(F.col("text"), index, kind)) == 0)
        docs = saved(docs) if several else docs
    return docs


def run_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
