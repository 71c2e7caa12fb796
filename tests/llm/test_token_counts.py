"""Token counts of prefixes against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from staffgrid.llm import token_counts
from staffgrid.llm.common import F, read
from tests.llm.rows import odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# White space of several kinds, clitics, scripts, digits, and whole and broken special tokens.
PIECES = ["  ", " ", "\n", "\t", "　", "\x1c", "\x85", "'re", "'s", "'ll", "'", "re", "word", "Wörter", "12", "３", "=", "=" * 70,
          "<|endoftext|>", "<|endof", "text|>", "é", "😀", "中文", "​", "½", "\x00"]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_every_prefix_of_mixed_texts(spark, encoded):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(0, 9))) for _ in range(150)]
    rows = spark.createDataFrame([(t, n) for t in set(texts) for n in range(len(t) + 1)], "text string, n int")
    got = rows.select("text", "n", token_counts.tokens_within(token_counts.prefixes(spark, F.col("text")), F.col("n")).alias("tokens"))
    for r in got.collect():
        assert r.tokens == encoded(r.text[:r.n]), (r.text, r.n)


def test_documents_count_as_the_tokenizer_says(spark, base, encoded):
    docs = read(spark, base, "documents").select("doc_id", "text").unionByName(odd_documents(spark).select("doc_id", "text"))
    got = token_counts.counted(docs)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = [(r.doc_id, len((r.text or "").encode()), n := encoded(r.text), n > 512) for r in docs.collect()]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert token_counts.counted(docs.limit(0)).count() == 0


def test_texts_are_cut_at_the_longest_prefix_that_fits(spark, encoded):
    docs = odd_documents(spark)
    cut = token_counts.truncated(docs, 20)
    assert cut.columns == docs.columns
    short = {(r.doc_id, r.text) for r in cut.collect()}
    for r in docs.collect():
        fits = [n for n in range(min(len(r.text or ""), 200) + 1) if encoded(r.text[:n] if r.text else "") <= 20]
        assert (r.doc_id, r.text and r.text[:fits[-1]]) in short


def test_small_memory_gives_the_same_counts(spark, base, monkeypatch):
    texts = [r.text for r in read(spark, base, "documents").limit(60).collect()]
    with open(PATH, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read())
    want = counter.texts(texts)
    monkeypatch.setattr(token_counts, "MEMORY", 1 << 16)
    assert [counter.texts([t])[0] for t in texts] == want
