"""Trained models: held-out accuracy on made-up texts, gradients, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import language, toxicity
from tarmac.llm.subwords import read_vocabulary
from tests.llm.conftest import WORDS


def made_up(syllables, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


TONGUES = {"aa": "ka lo mi ren su".split(), "bb": "ßu grü then ock ier".split(), "cc": "éa ou que lle ço".split()}


def test_languages_of_held_out_texts(spark, odd_documents):
    sample = [(made_up(s, 3 + i % 40, i), name) for name, s in TONGUES.items() for i in range(60)]
    model = language.train_languages(*map(list, zip(*sample)))
    rows = [(i, made_up(s, 1 + i % 9, 1000 + i), name) for name, s in TONGUES.items() for i in range(40)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    want = sorted((i, name) for i, _, name in rows)
    got = sorted((r.doc_id, r.lang_pred) for r in found.collect())
    assert sum(a == b for a, b in zip(got, want)) >= 0.97 * len(want)

    odd = language.identify_languages(odd_documents, model).collect()
    assert len(odd) == odd_documents.count()
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0.0, False) for r in odd if r.doc_id in (1, 2, 3))
    assert all(r.lang_pred in TONGUES and 0 < r.score <= 1 for r in odd if r.doc_id == 6)
    assert language.identify_languages(odd_documents.limit(0), model).count() == 0


def test_a_model_without_labels_determines_nothing(spark, odd_documents):
    model = language.fit_languages(odd_documents.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify_languages(odd_documents, model).collect()} == {"und"}


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    model = toxicity._new_model(rng)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    inputs = np.vstack((rng.normal(0, 1, (6, 16)), np.zeros((1, 16))))
    ids = rng.integers(0, 6, (3, toxicity.WINDOW))
    ids[1, 20:] = 6
    target = np.array([1.0, -2.0, 0.5])
    value = lambda: float(target @ model.forward(model.gates(inputs), ids))
    model.forward(model.gates(inputs), ids, keep=True)
    grads, to_inputs = model.backward(inputs, ids, target)
    for array, grad in [*((model.weights[k], g) for k, g in grads.items()), (inputs[:6], to_inputs[:6])]:
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in array.shape)
            old = array[at]
            array[at] = old + 1e-2
            up = value()
            array[at] = old - 1e-2
            down = value()
            array[at] = old
            assert (up - down) / 2e-2 == pytest.approx(grad[at], rel=0.05, abs=5e-3)


def test_windows_cover_every_word():
    first = np.cumsum([0, 0, 1, 32, 33, 500])
    row, at = toxicity.windows_of(first)
    assert set(at[at >= 0]) == set(range(first[-1])) and 0 not in row
    assert all((np.diff(w[w >= 0]) == 1).all() for w in at)


def test_toxicity_of_held_out_texts(spark, odd_documents):
    # Made-up insults: a stem with any ending.
    def text(seed, toxic):
        rng = random.Random(seed)
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 150))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = "blorgface" + rng.choice(["d", "s", "st", "ry", ""])
        return " ".join(words)

    texts = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_toxicity(*map(list, zip(*texts)), steps=80)
    held = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(1000, 1200)]
    scores = model.scores(pa.array([t for t, _ in held]))
    assert ((scores >= 0.5) == np.array([y for _, y in held])).mean() >= 0.95

    rows = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.score == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert toxicity.drop_toxic(odd_documents, model).columns == odd_documents.columns
    assert toxicity.score_toxicity(odd_documents.limit(0), model).count() == 0


def test_vocabulary_reads_words_of_all_rows():
    read = read_vocabulary(pa.array(["Ab, cd", None, "CD ab-ab"]), (3,), 1 << 10)
    assert read.first.tolist() == [0, 2, 2, 5] and len(read.hashes) == 2
    assert read.ids[0] == read.ids[3] == read.ids[4] and read.ids[1] == read.ids[2]
    assert np.diff(read.bounds).tolist() == [3, 3]  # the word, "<ab" and "ab>"
