"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed character n-grams (one to three characters, letters
only, lower case), scaled to length one. A bounded sample of labelled texts is clustered
within each language; a text gets the language of the centroid with the highest cosine.
A text further from it than nearly all training texts of that language is marked rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import fold_of, read, sample_per_class

DIMS = 4096
PER_LANGUAGE = 600  # texts per language that the model is fitted on
CENTROIDS = 4
REJECT_SHARE = 0.005  # of the training texts of a language that lie beyond its limit
UNKNOWN = "und"
PIECE = 1 << 20  # characters handled at once, so that very long texts need little memory
NOT_LETTERS = regex.compile(r"\P{L}+")


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams over the whole text; None if it has no letter."""
    clean = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not clean:
        return None
    codes = np.frombuffer(f" {clean} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(DIMS)
    for at in range(0, len(codes), PIECE):
        c = codes[at:at + PIECE + 2]
        grams, own = c.copy(), min(len(c), PIECE)
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint32(0x9E3779B1) + c[n:]
            mixed = (grams[:own] + np.uint32(n)) * np.uint32(0x85EBCA6B)
            counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(20) & np.uint32(DIMS - 1), minlength=DIMS)
    return counts


@dataclass
class Model:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    limits: np.ndarray  # least cosine of each centroid's language

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)


def unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def clustered(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means with spread-out first centres; at most ``k`` centroids."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(10):
        own = (x @ centres.T).argmax(axis=1)
        centres = unit(np.stack([x[own == i].sum(axis=0) for i in range(len(centres)) if (own == i).any()]))
    return centres


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit on about ``per_language`` texts of each value of lang; None without labelled text."""
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sample, _ = sample_per_class(known, "lang", "doc_id", per_language, seed=2)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            got = [(lang, c.astype(np.float32).tobytes()) for lang, t in zip(b.lang, b.text) if (c := gram_counts(t)) is not None]
            yield pd.DataFrame(got, columns=["lang", "counts"])

    rows = sorted(map(tuple, sample.mapInPandas(counted, "lang string, counts binary").collect()))
    if not rows:
        return None
    langs, counts = np.array([r[0] for r in rows]), np.stack([np.frombuffer(r[1], np.float32) for r in rows])
    names = sorted(set(langs))
    # Every language weighs the same, however many texts it has.
    share = np.mean([(counts[langs == n] > 0).mean(axis=0) for n in names], axis=0)
    model = Model(np.log(1 + 1 / (share + 1e-3)), np.empty((0, DIMS), np.float32), [], np.empty(0))
    x = model.vectors(counts)
    parts = [clustered(x[langs == n], CENTROIDS) for n in names]
    limits = [np.quantile((x[langs == n] @ c.T).max(axis=1), REJECT_SHARE) for n, c in zip(names, parts)]
    sizes = [len(c) for c in parts]
    return Model(model.idf, np.vstack(parts), list(np.repeat(names, sizes)), np.repeat(limits, sizes))


def predicted(text: Column, model: Model | None) -> Column:
    """Struct (lang, score, rejected): nearest language, its cosine, and whether it is too far.

    Texts that are null or have no letter, and all texts without a model, get ``und`` and 0.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 256):
            counts = [gram_counts(t) if model else None for t in texts[at:at + 256]]
            rows = [(UNKNOWN, 0.0, True)] * len(counts)
            some = [i for i, c in enumerate(counts) if c is not None]
            if some:
                cos = model.vectors(np.stack([counts[i] for i in some])) @ model.centroids.T
                for i, best, row in zip(some, cos.argmax(axis=1), cos):
                    rows[i] = (str(model.languages[best]), float(min(max(row[best], 0), 1)), bool(row[best] < model.limits[best]))
            out += rows
        return pd.DataFrame(out, columns=["lang", "score", "rejected"])
    return nearest(text)


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one fold of five is held out of the fit."""
    docs = read(spark, base_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))
