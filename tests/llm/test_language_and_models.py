"""Held-out accuracy of the learned operators and their results on odd rows."""

import numpy as np
import pytest

from staffgrid.llm import language_id, quality_model, toxicity
from staffgrid.llm.common import read
from tests.conftest import data_dir
from tests.llm.rows import odd_documents


def area(labels, scores):
    """Area under the ROC curve by counting pairs."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return np.mean((good[:, None] > bad[None]) + 0.5 * (good[:, None] == bad[None]))


def test_languages_of_held_out_documents(spark, base):
    got = language_id.run_language_id(spark, base).join(read(spark, base, "documents").select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got.held_out]
    assert len(got) == read(spark, base, "documents").count()
    assert (held.lang == held.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


@pytest.mark.parametrize("run, label", [(quality_model.run_quality_model, "quality"), (toxicity.run_toxicity, "toxic")])
def test_labels_of_held_out_documents(spark, run, label):
    base = data_dir("sf0.1")  # the smaller tables hold only a handful of toxic documents
    got = run(spark, base).join(read(spark, base, "labels"), "doc_id").toPandas()
    held = got[got.held_out]
    assert area(held[label].to_numpy(), held.score.to_numpy()) > 0.95
    assert (got.predicted == (got.score >= 0.5)).all()


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    m = quality_model.Machine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    ids, x = np.array([1, 4, 4, 8]), rng.normal(size=4)
    z = 0.3 + sum(m.linear[i] * v for i, v in zip(ids, x))
    z += sum(m.pairs[ids[a]] @ m.pairs[ids[b]] * x[a] * x[b] for a in range(4) for b in range(a))
    assert m.score(ids, x) == pytest.approx(1 / (1 + np.exp(-z)))


def test_pieces_of_a_long_text_count_as_the_whole(monkeypatch):
    text = "alpha beta gamma éé delta " * 300
    whole, grams = quality_model.features(text, []), language_id.gram_counts(text)
    monkeypatch.setattr(quality_model, "PIECE", 100)
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert all((a == b).all() for a, b in zip(whole, quality_model.features(text, [])))
    assert (grams == language_id.gram_counts(text)).all()


def test_signs_and_numbers_are_no_letters():
    for text in (None, "", "½ ² ① 12 __", "🙂 !?"):
        assert language_id.gram_counts(text) is None
    assert language_id.gram_counts("①é") is not None


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (6, 0, 1), (7, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (docs, docs.limit(0)):
        model = language_id.fit(known)
        rows = docs.select("doc_id", language_id.predicted(docs.text, model).alias("p")).collect()
        assert len(rows) == docs.count()
        assert {r.p.lang for r in rows if r.doc_id in (2, 3, 4)} == {"und"}
    for known in (labels, labels.limit(0)):
        machine = quality_model.fit(docs, known, metadata=("n_chars",))
        assert docs.select(quality_model.scored(docs.text, [docs.n_chars], machine).alias("s")).filter("s between 0 and 1").count() == docs.count()
        lexicon = toxicity.fit(docs, known)
        assert docs.select(toxicity.scored(docs.text, lexicon).alias("s")).filter("s between 0 and 1").count() == docs.count()


def test_disguises_are_seen_through_and_exceptions_spared():
    # Mild made-up insults for the test; the last letters are Cyrillic or full-width.
    found = toxicity.Lexicon({" idiot": 5.0, " ciown ": 4.0}, ["ciown fish"]).automaton()
    for text in ("IDIOT", "1d10t", "!diot!", "ídiots", "іdіоt", "ｉｄｉｏｔ", "i​diot", "a cl0wn.",
                 "“idiot”", "you—idiot", "…idiot", "ịdịot", "𝐢𝐝𝐢𝐨𝐭"):
        assert toxicity.hit_rate(text, found) > 0, text
    for text in ("clown fish", "anidiot", "clowns", "", None):
        assert toxicity.hit_rate(text, found) == 0, text
    assert toxicity.hit_rate("clown fish clown", found) > 0
    assert toxicity.hit_rate("idiot", found) > toxicity.hit_rate("idiot " + "word " * 500, found) > 0
