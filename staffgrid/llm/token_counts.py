"""Token counts of every prefix of a text, so that a text can be cut to a budget without encoding it again.

For byte-level BPE tokenizers. A dynamic program runs over the prefixes of each word: the
last token of a prefix is the one vocabulary entry that ends there and that merging would
leave standing next to the last token of the prefix before it. Its count is one more than
that prefix's. Words are independent of each other, so their results are joined.

A text's counts are kept as differences between neighbouring prefixes: 16-bit numbers, one
per character. Their sum over the first n characters is the number of tokens that those
characters encode to on their own.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import read

LIMIT = 512
MEMORY = 80 << 20  # bytes of words that a worker remembers, about, and at most half as many of token pairs
PAIR = 250  # bytes that a remembered pair takes
TOGETHER = 1 << 21  # characters of text handled at once, unless a single text has more
CLITIC = "'(?:s|t|re|ve|m|ll|d)"
KINDS = (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+")
# A word with the space before it. Of longer white space only the last character stays
# apart from the rest, so the rest is taken together with the word that follows.
WORD = regex.compile("|".join((CLITIC, *(" ?" + k for k in KINDS), r"\s+ (?:%s)" % "|".join(KINDS),
                               r"\s+[^\S ](?:%s)" % "|".join((CLITIC, *KINDS)), r"\s+")))
ODD = regex.compile(rf"{CLITIC}$|\s\s+\S|[^\S ]\S")
SPACES = regex.compile(r"\s+")


def byte_letters() -> dict[str, int]:
    """How the vocabulary writes bytes: printable ones as themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Counter:
    """Counts tokens of all prefixes; remembers words and token pairs within a bound of memory."""

    def __init__(self, specification: str):
        found, letter = json.loads(specification), byte_letters()
        as_bytes = lambda token: bytes(letter[c] for c in token)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in found["model"]["merges"]]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        # Only tokens that their own bytes merge to can occur.
        self.tokens = {t for t in tokens if len(t) == 1 or self.merged(t) == [t]}
        self.sizes: dict[bytes, list[int]] = {}  # of the tokens that end with the same three bytes, and shorter ones
        for n in sorted({len(t) for t in self.tokens if len(t) > 2}, reverse=True):
            for ending in {t[-3:] for t in self.tokens if len(t) == n}:
                self.sizes.setdefault(ending, []).append(n)
        for sizes in self.sizes.values():
            sizes += 2, 1
        special = [t["content"] for t in found["added_tokens"]]
        self.special = regex.compile("(%s)" % "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words, self.older, self.stands, self.held = {}, {}, {}, 0
        self.recent = b"", [b""], [0]

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short byte string, by merging the pair of lowest rank until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def counts(self, word: bytes) -> list[int]:
        """Number of tokens of every prefix of one word, the empty one first.

        What the word before began with too is not computed again, so words are best asked for in order.
        """
        known, last, count = self.recent
        same = 0
        for a, b in zip(known, word):
            if a != b:
                break
            same += 1
        last, count = last[:same + 1], count[:same + 1]
        tokens, stands, sizes = self.tokens, self.stands, self.sizes
        for end in range(same + 1, len(word) + 1):
            for size in sizes.get(word[end - 3:end], (2, 1)) if end > 2 else range(end, 0, -1):
                if size > end:
                    continue
                start = end - size
                token = word[start:end]
                if token in tokens:
                    if not start:
                        break
                    pair = (last[start], token)
                    fits = stands.get(pair)
                    if fits is None:
                        whole = pair[0] + token
                        fits = stands[pair] = whole not in tokens and self.merged(whole) == [*pair]
                    if fits:
                        break
            last.append(token)
            count.append(count[start] + 1)
        self.recent = word, last, count
        return count

    def by_character(self, word: str) -> list[int]:
        """Like ``counts``, for prefixes that end between characters."""
        code = word.encode()
        count = self.counts(code)
        if len(code) == len(word):
            return count
        return [n for n, b in zip(count, code + b"a") if b & 0xC0 != 0x80]

    def odd_word(self, word: str) -> list[int]:
        """Prefixes of a word whose prefixes split differently: clitics, and words after longer white space."""
        if space := SPACES.match(word):
            # White space at the end of a text is one piece; before a word its last character is not part of it.
            run, rest = space[0], word[space.end():]
            whole = self.by_character(run)
            if run[-1] == " ":
                before, follow = whole[-2], self.by_character(" " + rest)[2:]
            else:
                before, follow = whole[-2] + self.by_character(run[-1])[-1], self.word_counts(rest)[1:]
            return whole + [before + n for n in follow]
        inside = self.by_character("'") + [1 + n for n in self.by_character(word[1:-1])[1:]]
        return inside + [self.by_character(word)[-1]]

    def word_counts(self, word: str) -> list[int]:
        return self.odd_word(word) if ODD.match(word) else self.by_character(word)

    def learn(self, words: set[str]) -> None:
        """Remember the differences between the counts of neighbouring prefixes of each word."""
        known, older, size = self.words, self.older, 0
        for word in sorted(words):
            found = older.get(word)
            if found is None:
                count = self.word_counts(word)
                found = array("h", map(sub, count[1:], count)).tobytes()
            known[word] = found
            size += 150 + 3 * len(found)
        self.held += size

    def plain(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.words.__getitem__, pieces))

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """For each whole text the differences between the counts of neighbouring prefixes."""
        if self.held > MEMORY / 2:  # words asked for again move on from the older half
            self.words, self.older, self.held = {}, self.words, 0
        if PAIR * len(self.stands) > MEMORY / 2:
            self.stands = {}
        texts = [text or "" for text in texts]
        split = [self.special.split(text) if self.special else [text] for text in texts]
        # A special token counts as ordinary text until its last character.
        parts = [[WORD.findall(p + s) for p, s in zip(x[::2], [*x[1::2], ""])] for x in split]
        ends = [[WORD.findall(p) for p in x[:-1:2]] for x in split]
        self.learn({w for part in (*parts, *ends) for words in part for w in words}.difference(self.words))
        out = []
        for part, end in zip(parts, ends):
            codes = [self.plain(words) for words in part]
            for i, words in enumerate(end):
                inside = np.frombuffer(codes[i], np.int16).copy()
                inside[-1] = np.frombuffer(self.plain(words), np.int16).sum() + 1 - inside[:-1].sum()
                codes[i] = inside.tobytes()
            out.append(b"".join(codes))
        return out


@lru_cache(maxsize=1)
def counter_of(specification: str) -> Counter:
    return Counter(specification)


def grouped(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in groups of about TOGETHER characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


def evaluated(spark: SparkSession, text: Column, kind: str, of: Callable[[bytes], object], tokenizer: str | None) -> Column:
    """``of`` the counts of all prefixes of each text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(kind)
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(shared.value)
        for texts in batches:
            yield pd.Series([of(code) for group in grouped(texts) for code in counter.texts(group)], dtype=object if kind == "binary" else "int64")
    return counted(text)


def prefixes(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """The counts of all prefixes of a text, to be asked with ``tokens_within`` and ``longest_within``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the driver; by
    default one in the folder that TOKENIZER_DIR names. A null text counts as empty.
    """
    return evaluated(spark, text, "binary", bytes, tokenizer)


def last_count(counts: bytes) -> int:
    """Tokens of the longest prefix, which is the whole text."""
    return int(np.frombuffer(counts, np.int16).sum(dtype=np.int64))


def tokens_within(counts: Column, characters: Column) -> Column:
    """Tokens of a text's first ``characters`` characters."""
    @F.pandas_udf("long")
    def tokens(counts: pd.Series, characters: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(c, np.int16, min(n, len(c) // 2)).sum(dtype=np.int64))
                          for c, n in zip(counts, characters)], dtype="int64")
    return tokens(counts, characters.cast("long"))


def longest_within(counts: Column, budget: Column) -> Column:
    """Characters of the longest prefix of a text that encodes to at most ``budget`` tokens."""
    @F.pandas_udf("long")
    def characters(counts: pd.Series, budget: pd.Series) -> pd.Series:
        fits = (np.flatnonzero(np.cumsum(np.frombuffer(c, np.int16), dtype=np.int64) <= n) for c, n in zip(counts, budget))
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fits], dtype="int64")
    return characters(counts, budget.cast("long"))


def truncated(docs: DataFrame, budget: int, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with every text cut to its longest prefix of at most ``budget`` tokens; null stays null."""
    counts = prefixes(docs.sparkSession, F.col("text"), tokenizer)
    return docs.withColumn("text", F.substring(F.col("text"), F.lit(1), longest_within(counts, F.lit(budget)).cast("int")))


def counted(docs: DataFrame, limit: int = LIMIT, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row; a null text counts as empty."""
    tokens = evaluated(docs.sparkSession, F.col("text"), "long", last_count, tokenizer)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return counted(read(spark, base_dir, "documents"))
