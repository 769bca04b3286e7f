"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet usually a few sentences offend.  Each sentence gets a
probability from its words, a document is toxic if any of its sentences is (noisy-or), and the
word weights are fitted so that the documents' probabilities match their labels.  The fitted
sentence scores then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import labelled_sample, remainder
from .words import texts

LABELLED_ROWS = 6_000
BUCKET_BITS = 20
STEPS = 100
RATE = 0.1
PENALTY = 4e-4
RARE = 4
STEM_LETTERS = range(4, 10)
REMEMBERED_WORDS = 1_000_000
_PUNCTUATION = b".,;:!?\"'()[]{}<>#*$%&|-_/"
_LINE_END = b" . "


def word_features(word: bytes) -> list[int]:
    """Buckets of the word itself and of the stems it extends, so that inflected forms share weight."""
    bare = word.strip(_PUNCTUATION)
    if not bare:
        return []
    letters = bare.decode()
    stems = [letters[:n].encode() + b"+" for n in STEM_LETTERS if n < len(letters)]
    return [xxhash.xxh3_64_intdigest(f) >> (64 - BUCKET_BITS) for f in (bare, *stems)]


class Sentences(dict):
    """Splits texts into sentences of numbered words; ``new_word`` is told of each new number."""

    def __init__(self, new_word: Callable[[int, bytes], None]):
        super().__init__()
        self.new_word = new_word

    def __missing__(self, word: bytes) -> int:
        number = len(self)
        self.new_word(number, word)
        self[word] = code = number << 1 | word.rstrip(b"\"')]#*$%&").endswith((b".", b"!", b"?"))
        return code

    def split(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Number of each word, first word of each sentence, and the words as written."""
        text = (text or b"").replace(b"\n", _LINE_END)
        words = text.lower().split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        starts = np.flatnonzero(np.concatenate([[1], codes[:-1] & 1])) if len(codes) else codes
        return codes >> 1, starts, text.split()


class SentenceScorer:
    """Probability of each sentence of a text under fitted word weights."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.of_word = np.zeros(REMEMBERED_WORDS * 2)
        self.sentences = Sentences(self._weigh)

    def _weigh(self, number: int, word: bytes) -> None:
        if number >= len(self.of_word):
            self.of_word = np.concatenate([self.of_word, np.zeros(len(self.of_word))])
        self.of_word[number] = self.weights[word_features(word)].sum() if word else 0.0

    def score(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        if len(self.sentences) > REMEMBERED_WORDS:
            self.sentences.clear()
        numbers, starts, words = self.sentences.split(text)
        if not len(numbers):
            return np.empty(0), starts, words
        z = np.add.reduceat(self.of_word[numbers], starts) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40))), starts, words


def noisy_or(scores: np.ndarray) -> float:
    """Probability that at least one sentence offends; 0 without sentences."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum())) if len(scores) else 0.0


def fit_sentences(docs: list[bytes], labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Feature weights and bias that maximise the noisy-or likelihood of the document labels.

    Features of fewer than ``RARE`` documents get no weight.  Classes weigh the same in total,
    whatever their numbers.
    """
    features: list[list[int]] = []
    split = Sentences(lambda number, word: features.append(word_features(word)))
    number, starts, owner = [], [], []
    at, seen = 0, np.zeros(1 << BUCKET_BITS, np.int64)
    for i, text in enumerate(docs):
        n, s, _ = split.split(text)
        seen[np.unique([f for w in np.unique(n) for f in features[w]]).astype(int)] += 1
        number.append(n)
        starts.append(s + at)
        owner.append(np.full(len(s), i))
        at += len(n)
    weights, bias = np.zeros(1 << BUCKET_BITS), -5.0
    if not at:
        return weights, bias
    number, starts, owner = map(np.concatenate, (number, starts, owner))
    sentence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, at)))

    # Words and their features as (word, feature) pairs, features renumbered without the rare ones.
    word = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.array([f for own in features for f in own], np.int64)
    word, feature = word[seen[feature] >= RARE], feature[seen[feature] >= RARE]
    used, feature = np.unique(feature, return_inverse=True)
    matters = np.zeros(len(features), bool)
    matters[word] = True
    sentence, number = sentence[matters[number]], number[matters[number]]

    share = max(1e-3, min(1 - 1e-3, float(labels.mean())))
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(len(used) + 1)
    first, second = np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        of_word = np.bincount(word, w[feature], len(features))
        z = np.clip(np.bincount(sentence, of_word[number], len(starts)) + w[-1] + bias, -30, 30)
        clean = np.exp(np.bincount(owner, -np.logaddexp(0, z), len(labels)))
        slope = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance
        by_sentence = slope[owner] / (1 + np.exp(-z)) / len(labels)
        by_word = np.bincount(number, by_sentence[sentence], len(features))
        gradient = np.append(np.bincount(feature, by_word[word], len(used)), by_sentence.sum())
        # Proximal gradient steps: features that explain little stay at exactly zero.
        first = 0.9 * first + 0.1 * gradient
        second = np.maximum(0.99 * second, gradient**2)
        rate = RATE / (np.sqrt(second) + 1e-4)
        w -= rate * first
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate[:-1] * PENALTY, 0)
    weights[used] = w[:-1]
    return weights, bias + w[-1]


def score_toxicity(docs: DataFrame, labels: DataFrame, train_on: Column | None = None,
                   rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, score, predicted, offending`` for each row of ``docs``.

    ``offending`` lists the sentences whose own probability is at least one half, in order.  The
    model is fitted on at most ``rows`` labelled documents for which ``train_on`` (over
    ``doc_id``) holds.  Only the text enters a score; null and empty texts score 0.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, train_on).toPandas()
    fitted = fit_sentences([(t or "").encode() for t in sample["text"]], sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(*shared.value)
        for batch in batches:
            scores, offending = [], []
            for text in texts(batch):
                each, starts, words = scorer.score(text)
                scores.append(noisy_or(each))
                ends = np.append(starts[1:], len(words))
                offending.append([b" ".join(words[starts[i]:ends[i]]).decode() for i in np.flatnonzero(each >= 0.5)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))],
                ["doc_id", "score", "offending"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double, offending array<string>")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth id is held out of the training."""
    held_out = remainder("doc_id", 5) == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
