"""Learned text quality: a factorisation machine over words and the shape of a text.

A document becomes a sparse vector of hashed words, binned statistics of its structure and
binned numeric metadata. The machine adds a weight per feature and a low-rank weight per
pair of features; the pairs cost no more than the features, because the sum over pairs
equals half the square of the sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import fold_of, read, sample_per_class

WORD_DIMS = 1 << 15
BINS = 16
PER_CLASS = 4000  # labelled documents of each class that the model is fitted on
RANK = 8
EPOCHS = 12
PIECE = 1 << 22  # bytes handled at once

BYTES = np.arange(256)
CLASSES = {
    "upper": (BYTES >= 65) & (BYTES <= 90),
    "digits": (BYTES >= 48) & (BYTES <= 57),
    "symbols": np.isin(BYTES, list(b"#*$%&|<>@^~=+{}[]\\/_")),
    "stops": np.isin(BYTES, list(b".,;:")),
    "shouts": np.isin(BYTES, list(b"!?")),
    "lines": BYTES == 10,
}
CLASS_TABLE = np.stack(list(CLASSES.values()), axis=1).astype(float)


def features(text: str | None, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of the features of a whole text; null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    hist, counts = np.zeros(256), Counter()
    at = 0
    while at < len(raw):
        end = at + PIECE
        if end < len(raw):  # up to the next space, so that no word is cut
            end = (raw.find(b" ", end) + 1) or len(raw)
        piece = raw[at:end]
        hist += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
        counts.update(piece.lower().split())
        at = end
    n, total = sum(counts.values()), max(len(raw), 1)
    shares = hist @ CLASS_TABLE / total
    top = max(counts.values(), default=0)
    # Shares on a logarithmic scale, so that rare and common symbols get bins of their own.
    shape = [*(np.log2(1 + 1000 * shares) * 1.5), np.log2(1 + n), BINS * len(counts) / (n + 1),
             BINS * top / (n + 1), total / (n + 1)]
    numeric = [0.0 if v is None or v != v else 1 + np.log2(1 + max(v, 0.0)) / 2 for v in metadata]
    bins = np.clip(np.array([*shape, *numeric]), 0, BINS - 1).astype(np.int64)
    binned = WORD_DIMS + np.arange(len(bins)) * BINS + bins
    ids = np.fromiter((zlib.crc32(w) for w in counts), np.int64, len(counts)) % WORD_DIMS
    weight = 1 + np.log(np.fromiter(counts.values(), float, len(counts)))
    weight /= max(np.linalg.norm(weight), 1e-9)
    return np.concatenate([ids, binned]), np.concatenate([weight, np.full(len(binned), 0.5)]).astype(np.float32)


@dataclass
class Machine:
    bias: float
    linear: np.ndarray
    pairs: np.ndarray  # feature x rank

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        v = self.pairs[ids] * values[:, None]
        total = v.sum(axis=0)
        z = self.bias + self.linear[ids] @ values + 0.5 * float(total @ total - (v * v).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int, float]], dims: int) -> Machine:
    """Logistic loss by AdaGrad in small batches; a row is (ids, values, label, weight)."""
    rng = np.random.default_rng(3)
    m = Machine(0.0, np.zeros(dims, np.float32), rng.normal(0, 0.02, (dims, RANK)).astype(np.float32))
    seen_w, seen_v, seen_b = np.full(dims, 1e-6), np.full((dims, RANK), 1e-6), 1e-6
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = [rows[i] for i in order[at:at + 64]]
            ids, x = np.concatenate([r[0] for r in batch]), np.concatenate([r[1] for r in batch])
            starts = np.cumsum([0] + [len(r[0]) for r in batch[:-1]])
            own = np.repeat(np.arange(len(batch)), [len(r[0]) for r in batch])
            vx = m.pairs[ids] * x[:, None]
            total = np.add.reduceat(vx, starts)
            z = m.bias + np.add.reduceat(m.linear[ids] * x, starts) + 0.5 * ((total ** 2).sum(1) - np.add.reduceat((vx ** 2).sum(1), starts))
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - np.array([r[2] for r in batch])) * np.array([r[3] for r in batch])
            used, where = np.unique(ids, return_inverse=True)
            gw = np.bincount(where, slope[own] * x, len(used)) / len(batch) + 1e-6 * m.linear[used]
            each = (slope[own] * x)[:, None] * (total[own] - vx)
            gv = np.stack([np.bincount(where, each[:, f], len(used)) for f in range(RANK)], 1) / len(batch) + 1e-5 * m.pairs[used]
            gb = slope.mean()
            seen_w[used] += gw ** 2
            seen_v[used] += gv ** 2
            seen_b += gb ** 2
            m.linear[used] -= 0.1 * gw / np.sqrt(seen_w[used])
            m.pairs[used] -= 0.02 * gv / np.sqrt(seen_v[used])
            m.bias -= 0.1 * gb / np.sqrt(seen_b)
    return m


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: tuple[str, ...] = (),
        per_class: int = PER_CLASS) -> Machine | None:
    """Fit on about ``per_class`` documents of each label, weighted back to the labels' shares.

    ``labels`` has doc_id and ``label`` (0 or 1; null rows are ignored). None without labels.
    """
    sample, counts = sample_per_class(labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y")),
                                      "y", "doc_id", per_class, seed=3)
    text = docs.select("doc_id", "text", F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>").alias("meta"))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            got = [features(t, list(meta)) for t, meta in zip(b.text, b.meta)]
            yield pd.DataFrame({"doc_id": b.doc_id, "y": b.y, "ids": [i.astype(np.int32).tobytes() for i, _ in got],
                                "x": [x.tobytes() for _, x in got]})

    rows = text.join(F.broadcast(sample), "doc_id").mapInPandas(encoded, "doc_id long, y int, ids binary, x binary").collect()
    if not rows:
        return None
    taken, total = Counter(r.y for r in rows), sum(counts.values())
    weight = {y: (counts[y] / total) / (n / len(rows)) for y, n in taken.items()}
    return train([(np.frombuffer(r.ids, np.int32), np.frombuffer(r.x, np.float32), r.y, weight[r.y])
                  for r in sorted(rows, key=lambda r: (r.doc_id, r.ids))], WORD_DIMS + BINS * (10 + len(metadata)))


def scored(text: Column, metadata: list[Column], machine: Machine | None) -> Column:
    """Probability of label 1 for every text, null and empty ones included; 0.5 without a model."""
    @F.pandas_udf("double")
    def score(texts: pd.Series, meta: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*features(t, list(m))) if machine else 0.5 for t, m in zip(texts, meta)], dtype=float)
    return score(text, F.array(*[c.cast("double") for c in metadata]).cast("array<double>"))


def run_quality_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; one fold of three is held out of the fit."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    machine = fit(docs, labels.filter(~held_out), metadata=("n_chars",))
    return (docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), [F.col("n_chars")], machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
