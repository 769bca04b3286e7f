"""The quality classifier on made-up texts: word vectors by hand, held-out accuracy, odd rows."""

import random
from collections import Counter

import numpy as np

from parcelrisk.llm import quality_classifier as module

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "io", "or", "un")]


def text(seed, good):
    rnd = random.Random(seed)
    words = [rnd.choice(WORDS) for _ in range(rnd.randint(20, 120))]
    return " ".join(words) if good else " ".join(w + rnd.choice(("##", "%%")) for w in words)


def test_contexts_are_sums_of_the_neighbours_vectors():
    fixed = module.index_vectors()
    table = np.zeros(module.SIZE << module.BUCKET_BITS)
    words, counts = np.array([5, 6, 5, 9, 7, 5]), np.array([4, 0, 2])
    module.add_contexts(table, words, counts, fixed)

    def vector(word):
        row = np.zeros(module.SIZE)
        row[fixed[0][word]] = fixed[1][word]
        return row

    near = {5: Counter([6, 5, 6, 5, 9, 7]), 6: Counter([5, 5, 9]), 9: Counter([5, 6]), 7: Counter([5])}
    table = table.reshape(-1, module.SIZE)
    for word, others in near.items():
        assert np.allclose(table[word], sum(n * vector(o) for o, n in others.items()))
    assert set(np.flatnonzero(table.any(axis=1))) <= set(near)


def test_descriptions_match_direct_means():
    vectors = np.random.default_rng(1).normal(size=(1 << module.BUCKET_BITS, module.SIZE)).astype(np.float32)
    words, counts = np.array([3, 4, 4, 8, 3]), np.array([0, 3, 1, 0, 1])
    got = module.describe(words, counts, vectors)
    own = vectors[[3, 4, 4]]
    assert not got[0].any() and not got[3].any()
    assert np.allclose(got[1, :-2], np.concatenate([own.mean(axis=0), own.std(axis=0)]), atol=1e-5)
    assert np.isclose(got[1, -2], (own[0] @ own[1] + own[1] @ own[2]) / 2, atol=1e-4) and got[2, -2] == 0


def test_temperature_undoes_overconfidence():
    rng = np.random.default_rng(2)
    z = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < module.sigmoid(z)).astype(int)
    assert 2.7 < module.best_temperature(3 * z, labels, np.ones(len(z))) < 3.3


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(i, i % 3 != 0), "x") for i in range(600)]
    odd = [(900, None, "x"), (901, "", "x"), (902, " \n ", "x"), (903, "an " * 50_000, "x"), (None, "ban del", "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(600)] + [(1, None, None), (None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    got = module.score_quality(docs, labels, train_on=labels.doc_id < 400).collect()
    assert len(got) == 606 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    held = [r.predicted == (r.doc_id % 3 != 0) for r in got if r.doc_id and 400 <= r.doc_id < 600]
    assert sum(held) >= 0.97 * len(held)
    scores = {}
    for r in got:
        scores.setdefault(r.doc_id, set()).add(r.score)
    assert len(scores[5]) == 1 and scores[900] == scores[901] == scores[902]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in module.score_quality(docs, none).collect()] == [0.5, 0.5]
    assert module.score_quality(docs.where("false"), none).count() == 0
