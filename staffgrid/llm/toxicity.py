"""Toxicity by a weighted lexicon that sees through common disguises.

Letters of other alphabets that look Latin, accents and digits used as letters are folded
first. An Aho-Corasick automaton then finds all lexicon entries (word beginnings or whole
words) in one pass, entries inside exception phrases don't count, and the sum of weights is
set in relation to the length of the text. Entries and weights are learned from labels.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import fold_of, read, sample_per_class, saved

PER_CLASS = 5000  # labelled documents of each class that the lexicon is learned from
# Toxic documents, and different words before it, that an entry needs: a number and a share of all toxic ones.
LEAST_DOCS, LEAST_SHARE = 3, 0.003
CLEAR = 0.33  # least weight of an entry, as a share of the weight of one that no clean document has
SHORTEST, LONGEST = 4, 12  # characters of a word beginning
PIECE = 1 << 20

# Digits and signs that stand for letters; l, 1 and ! all become i.
LOOKS = {"0": "o", "1": "i", "!": "i", "l": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b", "9": "g"}
# Cyrillic and Greek letters that look like the Latin ones below them.
HOMOGLYPHS = dict(zip("авеѕіјкмнорстухԁɡһοαερτυκινχγ",
                      "abesijkmhopctyxdghoaeptukivxy"))


class Folds(dict):
    """What each character stands for, looked up by its number; filled as characters turn up.

    Letters lose accents and fancy shapes, marks and characters without width vanish, and
    what isn't a letter or used as one becomes a space.
    """

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()[0]
        base = unicodedata.normalize("NFKD", char)[0]
        base = HOMOGLYPHS.get(char, HOMOGLYPHS.get(base, base)).lower()
        if unicodedata.category(base) in ("Mn", "Me", "Cf"):
            self[code] = ""
        else:
            self[code] = LOOKS.get(base, base if base.isalpha() else " ")
        return self[code]


FOLD = Folds()


def folded(text: str | None) -> str:
    return f" {(text or '').translate(FOLD)} "


@dataclass
class Lexicon:
    """``entries`` start with a space, and end with one if they are whole words.

    ``exceptions`` are folded phrases inside which no entry counts. ``cut`` is the weight
    per length from which a text counts as toxic.
    """

    entries: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    cut: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def hit_rate(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of all entries found, over the square root of the length in words.

    The root keeps one insult in a long text from vanishing.
    """
    if not len(automaton) or not text:
        return 0.0
    clean, hits, shields = folded(text), [], []
    for end, (size, weight) in automaton.iter(clean):
        (shields if weight is None else hits).append((end - size + 1, end, weight))
    if shields:
        inside = np.zeros(len(clean) + 1, np.int32)
        for start, end, _ in shields:
            inside[start] += 1
            inside[end + 1] -= 1
        inside = np.cumsum(inside)
        hits = [h for h in hits if not inside[h[0]:h[1] + 1].all()]
    return sum(h[2] for h in hits) / math.sqrt(20 + clean.count(" ")) if hits else 0.0


def beginnings(text: str | None) -> set[str]:
    """Every word of a folded text as a whole and by its beginnings."""
    out = set()
    for word in set(folded(text).split()):
        out.add(f" {word} ")
        out.update(f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return out


def log_odds(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def most_telling(docs: dict[str, int]) -> list[str]:
    """One entry per family of entries that begin alike: the longest that keeps nearly all documents."""
    longer: dict[str, list[str]] = {}
    for e in docs:
        longer.setdefault(e[:-1], []).append(e)
    out = []
    for e in docs:
        if any(e[:n] in docs for n in range(SHORTEST + 1, len(e))):
            continue
        while (more := [x for x in longer.get(e, ()) if docs[x] >= 0.95 * docs[e]]):
            e = max(more, key=lambda x: (docs[x], x))
        out.append(e)
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> Lexicon:
    """Learn entries, exceptions and the cut from about ``per_class`` documents of each label.

    An entry must mark toxic documents clearly and follow many different words there: the
    rare words of one text that was copied often don't.
    """
    sample, _ = sample_per_class(labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y")),
                                 "y", "doc_id", per_class, seed=4)
    known = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "y"))
    size = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    if len(size) < 2:
        return Lexicon({})

    least_docs = max(LEAST_DOCS, int(LEAST_SHARE * size[1]))
    least_weight = CLEAR * log_odds(size[1], 0, size[1], size[0])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, y in zip(b.text, b.y):
                both[y].update(beginnings(text))
        rows = [(e, both[1][e], both[0][e]) for e in both[0].keys() | both[1].keys()]
        yield pd.DataFrame(rows, columns=["entry", "toxic", "clean"])

    share = (F.col("toxic") + 0.5) / (size[1] + 1) / ((F.col("clean") + 0.5) / (size[0] + 1))
    marks = (known.mapInPandas(counted, "entry string, toxic long, clean long").groupBy("entry")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= least_docs) & (F.log(share) >= least_weight)).collect())
    weights = {r.entry: log_odds(r.toxic, r.clean, size[1], size[0]) for r in sorted(marks)}
    candidates = Lexicon({e: weights[e] for e in most_telling({r.entry: r.toxic for r in marks})})
    if not candidates.entries:
        return candidates

    def preceded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = candidates.automaton()
        for b in batches:
            pairs = set()
            for text in map(folded, b.text):
                for end, (n, _) in found.iter(text):
                    start = end - n + 1
                    pairs.add((text[start:end + 1], text[text.rfind(" ", 0, start) + 1:start]))
            yield pd.DataFrame(sorted(pairs), columns=["entry", "before"])

    varied = (known.filter("y = 1").mapInPandas(preceded, "entry string, before string").distinct()
              .groupBy("entry").count().filter(F.col("count") >= least_docs).collect())
    return tuned(Lexicon({r.entry: weights[r.entry] for r in sorted(varied)}), known)


def tuned(lexicon: Lexicon, known: DataFrame) -> Lexicon:
    """The lexicon with exceptions and a cut that suit the labelled texts ``known`` (text, y)."""
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = lexicon.automaton()
        for b in batches:
            rows = []
            for text, y in zip(b.text, b.y):
                clean, pairs = folded(text), set()
                for end, (n, _) in (found.iter(clean) if len(found) else ()):
                    start = end - n + 1
                    stop = clean.find(" ", start + 1)
                    word, before = clean[start + 1:stop], clean[clean.rfind(" ", 0, start) + 1:start]
                    after = clean[stop + 1:].split(" ", 1)[0] if stop >= 0 else ""
                    pairs.update(p for p, other in ((f"{before} {word}", before), (f"{word} {after}", after)) if other)
                rows.append((int(y), hit_rate(text, found), sorted(pairs)))
            yield pd.DataFrame(rows, columns=["y", "rate", "pairs"])

    seen = known.mapInPandas(contexts, "y int, rate double, pairs array<string>").collect()
    pairs = {y: Counter(p for r in seen if r.y == y for p in r.pairs) for y in (0, 1)}
    exceptions = sorted(p for p, n in pairs[0].items() if n >= LEAST_DOCS and not pairs[1][p])
    rates = {y: np.array([r.rate for r in seen if r.y == y]) for y in (0, 1)}
    # The cut lies in the middle between two neighbouring rates, where both classes err least.
    edges = np.unique(np.concatenate([[0.0], rates[0], rates[1]]))
    cuts = (edges[1:] + edges[:-1]) / 2 if len(edges) > 1 else np.array([1.0])
    wrong = [np.mean(rates[1] < c) + np.mean(rates[0] >= c) for c in cuts]
    return Lexicon(lexicon.entries, exceptions, float(cuts[int(np.argmin(wrong))]))


def scored(text: Column, lexicon: Lexicon) -> Column:
    """Score in [0, 1) of every text, 0.5 at the lexicon's cut; 0 for null and empty texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = lexicon.automaton()
        rates = np.array([hit_rate(t, found) for t in texts], float)
        return pd.Series(rates / (rates + max(lexicon.cut, sys.float_info.min)), dtype=float)
    return score(text)


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of five is held out of the lexicon."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    lexicon = fit(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
