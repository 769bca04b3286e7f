"""Periodic runs against a search of every period at every place; all texts are made up."""

import random

import numpy as np
import pytest

from parcelrisk.llm import periodic_runs as module


def brute_runs(words):
    """Maximal stretches of every period, the smallest period of each stretch."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + q
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def text_with_runs(rnd):
    """Words of a small vocabulary, with stretches repeated and runs nested in longer runs."""
    letters = "abcde"[:rnd.randint(1, 5)]
    words = []
    for _ in range(rnd.randint(1, 5)):
        block = [rnd.choice(letters) for _ in range(rnd.randint(1, 30))]
        if rnd.random() < 0.4:
            block = block[:3] * rnd.randint(1, 12) + block
        words += (block * rnd.randint(1, 9))[:rnd.randint(1, 200)]
        words += [rnd.choice(letters + "xyz") for _ in range(rnd.randint(0, 6))]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_match_brute_force(seed):
    rnd = random.Random(seed)
    documents = [text_with_runs(rnd) for _ in range(60)] + [[], ["a"], ["a"] * 23, ["a"] * 24]
    got = module.find_runs([[w.encode() for w in words] for words in documents])
    assert got == [brute_runs(words) for words in documents]
    assert sum(map(len, got)) > 40


def test_successors_match_sorted_lists():
    rng = np.random.default_rng(3)
    numbers = rng.permutation(100)
    tree = module.WaveletTree(numbers)
    first = rng.integers(0, 100, 500)
    last, least = rng.integers(first, 101), rng.integers(0, 140, 500)
    want = [min((x for x in numbers[a:b] if x >= c), default=100) for a, b, c in zip(first, last, least)]
    assert tree.successor(first, last, least).tolist() == want


def test_odd_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BATCH_WORDS", 50)
    long = " ".join(f"w{i % 70_000}" for i in range(250_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a  b c\td"), (None, "x y " * 20), (5, "z " * 100_000), (5, "é " * 30),
            (6, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in module.periodic_runs(docs).collect()}
    assert got == {(1, ""): [], (2, ""): [], (3, ""): [], (4, "a b c d"): [], (None, "x y"): [(0, 40, 2)],
                   (5, "z"): [(0, 100_000, 1)], (5, "é"): [(0, 30, 1)],
                   (6, " ".join(f"w{i}" for i in range(70_000))): [(0, 250_000, 70_000)]}
    assert module.periodic_runs(docs.where("false")).count() == 0
