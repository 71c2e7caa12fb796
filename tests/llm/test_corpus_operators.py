"""Near duplicates, leaked benchmark items, mixing and token files against plain statements."""

import json
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from corpus_pipeline import STAGES, run
from staffgrid.llm import decontamination, mixing, simhash, token_files
from staffgrid.llm.common import F, read
from tests.llm.rows import ODD, SCHEMA, odd_documents


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower) if x]
    runs = [" ".join(w[i:i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(codes):
    """Smallest id reachable over links of at most four bits, by union-find over all pairs."""
    ids, root = sorted(codes), {i: i for i in codes}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    values = np.array([codes[i] for i in ids], np.uint64)
    for a in range(len(ids)):
        for b in np.flatnonzero(np.bitwise_count(values[a + 1:] ^ values[a]) <= 4):
            x, y = sorted((top(ids[a]), top(ids[a + 1 + b])))
            root[y] = x
    return {i: top(i) for i in ids}


def test_fingerprints_and_groups_equal_all_pairs(spark, base):
    docs = read(spark, base, "documents").select("doc_id", "text").unionByName(
        odd_documents(spark).dropDuplicates(["doc_id"]).select((-F.col("doc_id")).alias("doc_id"), "text"))
    codes = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(codes)


def near_codes(seed):
    """Random fingerprints, chains of small steps and one dense cloud around a centre."""
    pick = random.Random(seed)
    flip = lambda c, n: c ^ sum(1 << b for b in pick.sample(range(64), n))
    codes = {pick.getrandbits(64) for _ in range(400)}
    for _ in range(20):
        c = pick.getrandbits(64)
        for _ in range(10):
            codes.add(c := flip(c, pick.choice([3, 4, 5])))
    centre = pick.getrandbits(64)
    return sorted(codes | {flip(centre, pick.choice([2, 3, 4])) for _ in range(500)})


@pytest.mark.parametrize("seed", range(2))
def test_links_equal_all_pairs_for_any_plan(spark, seed, monkeypatch):
    codes = near_codes(seed)
    monkeypatch.setattr(simhash, "KEY_COST", [0.001, 30][seed])
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long")
    root = {r.node % (1 << 64): r.root for r in simhash.linked(table).collect()}
    got, want = defaultdict(set), defaultdict(set)
    for i, own in plain_groups(dict(enumerate(codes))).items():
        want[own].add(codes[i])
        got[root.get(codes[i], codes[i])].add(codes[i])
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("total", [1000, 10 ** 6, 10 ** 9])
def test_masks_meet_every_pair_within_the_distance(total):
    pick = random.Random(total)
    chosen = simhash.masks(np.array([pick.getrandbits(63) for _ in range(300)], np.int64), total)
    for _ in range(3000):
        differ = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(differ & m == 0 for m in chosen)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(None, ODD[0][1], *[None] * 5)] * 2, SCHEMA))
    left = simhash.one_per_group(docs)
    assert left.columns == docs.columns
    # The first text, in upper case or many times over, has nearly the same shingles.
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, -1, 1, 2, 5, 6, 8]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def plain_leaks(docs, items):
    runs = {i: decontamination.shingles(decontamination.normalised(t)) for i, t in items}
    for d, text in docs:
        own = decontamination.shingles(decontamination.normalised(text))
        yield from ((d, i) for i, r in runs.items() if r and len(r & own) >= 0.8 * len(r))


def test_leaks_equal_a_search_of_all_pairs(spark, base, monkeypatch):
    docs = [(r.doc_id, r.text) for r in read(spark, base, "documents").collect()] + [(-r[0], r[1]) for r in ODD]
    items = [(r.item_id, r.text) for r in read(spark, base, "benchmark").collect()] + [
        (900, None), (901, ""), (902, "one"), (903, " ".join(ODD[0][1].split()[7:20])), (904, ODD[0][1] * 3)]
    index = decontamination.Index(items)
    found = {(d, i) for (d, _), x in zip(docs, index.leaks([t for _, t in docs])) for i, _ in x}
    assert found == set(plain_leaks(docs, items)) and len(found) > 20
    monkeypatch.setattr(decontamination, "PIECE", 1 << 12)  # long texts are cut with an overlap
    assert {(d, i) for (d, _), x in zip(docs, index.leaks([t for _, t in docs])) for i, _ in x} == found
    got = decontamination.run_decontamination(spark, base)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {p for p in found if p[0] >= 0 and p[1] < 900}


def test_clean_documents_on_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, ODD[0][1].title()), (2, None)], "item_id long, text string")
    left = decontamination.clean_documents(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5, 6, 8]
    assert decontamination.clean_documents(docs, items.limit(0)).count() == docs.count()
    assert decontamination.clean_documents(docs.limit(0), items).count() == 0


def test_mix_meets_targets(spark, base):
    rows = mixing.run_mixing(spark, base).join(read(spark, base, "documents").select("doc_id", "source"), "doc_id").toPandas()
    assert all(rows.taken <= 2 * rows["size"])
    assert rows.taken.sum() == pytest.approx(1.5 * rows["size"].sum(), rel=0.01)
    for _, own in rows.groupby("source"):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.03)
    again = mixing.run_mixing(spark, base).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(rows.doc_id, rows.taken))


def test_targets_share_out_what_small_sources_cannot_take():
    got = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert got["a"] == 20 and got["c"] == 0 and got["b"] == 200
    assert sum(got.values()) == pytest.approx(1.5 * 1110)
    assert mixing.targets({}) == {}


def test_mixture_repeats_documents_and_survives_odd_rows(spark):
    docs = odd_documents(spark)
    took = {r.doc_id: r.taken // max(r.size, 1) for r in mixing.mixed(docs).collect()}
    mix = mixing.mixture(docs)
    assert mix.columns == docs.columns
    rows = [r.doc_id for r in mix.collect()]
    assert {i: rows.count(i) for i in took if i != 7} == {i: n for i, n in took.items() if i != 7}
    assert mixing.mixture(docs.limit(0)).count() == 0 and mixing.mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("high", [1, 2, 300, 70_000, 1 << 32])
def test_packing_is_an_exact_round_trip(high):
    rng = np.random.default_rng(high)
    for n in (0, 1, 5, 4096, 9001):
        values = np.where(rng.random(n) < 0.01, (1 << 32) - 1, rng.integers(0, high, n)).astype(np.uint32)
        data = token_files.pack(values)
        assert (token_files.unpack(data) == values).all()
        if n > 4096:
            assert (token_files.block_of(data, 1) == values[4096:8192]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, base):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    hard = ["It's THE end., (really).\tYes\x0b!! x<|endoftext|>y <|ENDOFTEXT|>", "ΟΔΟΣ Σ. éà. İi ½.,", "a b c.,'s ..a"]
    docs = read(spark, base, "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-i - 1, t) for i, t in enumerate([r[1] for r in ODD] + hard)], "doc_id long, text string"))
    got, start = {r.doc_id: r for r in token_files.tokenized(docs).collect()}, 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert got.keys() == texts.keys()
    for d in sorted(texts):
        ids = np.array(tokenizer.encode(texts[d] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (got[d].start, got[d].n_tokens, got[d].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), d
        start += len(ids)


def test_remembered_words_give_the_ids_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    tokenizer, encoder = Tokenizer.from_str(specification), token_files.Encoder(specification)
    monkeypatch.setattr(token_files, "MEMORY", 40_000)  # words are forgotten every few batches
    rng = np.random.default_rng(5)
    # Made-up texts of signs that tokenizers trip over: marks that combine, odd spaces, control characters.
    signs = list("aAbZ'sStT.,<|>0\0 \n\t\u0338\u0301éßΣİ中😀½ \x1c\u200b-_") + ["<|endoftext|>", " 'LL", "don't "]
    for _ in range(200):
        texts = ["".join(rng.choice(signs, rng.integers(30))) for _ in range(20)] + [None]
        want = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert encoder.ids(texts) == want


def test_the_tokenizer_gets_every_piece_of_a_word_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder, got = token_files.Encoder(file.read()), []

    class Listening:
        def encode_batch_fast(self, texts, inner=encoder.merges, **options):
            got.extend(w for text in texts for w in text.split())
            return inner.encode_batch_fast(texts, **options)
    monkeypatch.setattr(encoder, "merges", Listening())
    texts = ["Thonre, thonre. THONRE thonre-ingble", "ingble, (Thonre) Ingble."] * 60  # made-up words
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.ids(texts) == want
    assert sorted(w for w in got if w.isalpha()) == ["ingble", "thonre"]
    monkeypatch.setattr(token_files, "MEMORY", 1)  # every text on its own
    assert encoder.ids(texts) == want


def test_tokenizers_without_a_suffix_get_whole_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        found = json.load(file)
    found["model"]["end_of_word_suffix"] = None
    encoder, texts = token_files.Encoder(json.dumps(found)), ["It's THE end., été", None, "a \0b c\0"]
    assert encoder.ids(texts) == [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
                                  for t in texts]


def test_token_files_of_odd_tables(spark):
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(None, "a b", *[None] * 5)], SCHEMA))
    rows = sorted(token_files.tokenized(docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(r[0] for r in ODD)]
    assert token_files.tokenized(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, base):
    docs = read(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs.limit(50), base).columns == docs.columns
    assert run(spark, base).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_benchmark_in_several_blocks_finds_the_same(spark, base, monkeypatch):
    docs, items = read(spark, base, "documents"), read(spark, base, "benchmark")
    found, clean = (sorted(map(tuple, rows.collect())) for rows in (decontamination.leaks(docs, items), decontamination.clean_documents(docs, items).select("doc_id")))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", items.agg({"text": "count"}).first()[0] * 40)
    assert sorted(map(tuple, decontamination.leaks(docs, items).collect())) == found
    assert sorted(map(tuple, decontamination.clean_documents(docs, items).select("doc_id").collect())) == clean
