"""Quality scores from word vectors and a small neural network.

Random indexing gives each word a fixed sparse vector of a few +1 and -1, and its meaning is the sum
of its neighbours' vectors over all documents.  Words share a fixed number of rows by their hash, so
the table stays small however large the vocabulary.  A document is described by the mean and spread
of its words' vectors and by how alike neighbouring words are; a network with one hidden layer turns
that into a probability, whose confidence is then set on labelled documents it was not fitted on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import labelled_sample, remainder
from .words import REMEMBERED_WORDS, texts

LABELLED_ROWS = 20_000
BUCKET_BITS = 14
SIZE = 32
MARKS = 4
WINDOW = 2
HIDDEN = 24
PASSES = 60
# Words handled at a time: many for the sums over the whole table, few where each word takes its vector.
CONTEXT_WORDS = 200_000
DESCRIBED_WORDS = 32_000
# Letters, digits and runs of other signs are words of their own; case matters.
_WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


class Buckets(dict):
    """The table row of each word; repeated words are looked up, up to a bound on memory."""

    def __missing__(self, word: bytes) -> int:
        row = xxhash.xxh3_64_intdigest(word) >> (64 - BUCKET_BITS)
        if len(self) < REMEMBERED_WORDS:
            self[word] = row
        return row

    def of(self, text: bytes | None) -> np.ndarray:
        words = _WORD.findall(text or b"")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def parts(batch: pa.RecordBatch, buckets: Buckets, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of whole texts, ``size`` or more at a time, and how many each text has."""
    held, counts, total = [], [], 0
    for text in texts(batch):
        held.append(buckets.of(text))
        counts.append(len(held[-1]))
        total += counts[-1]
        if total >= size:
            yield np.concatenate(held), np.array(counts)
            held, counts, total = [], [], 0
    if held:
        yield np.concatenate(held), np.array(counts)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each table row, the places and signs of the entries of its fixed vector."""
    rng = np.random.default_rng(1)
    rows = 1 << BUCKET_BITS
    places = rng.permuted(np.tile(np.arange(SIZE), (rows, 1)), axis=1)[:, :MARKS]
    return places, rng.choice([-1.0, 1.0], (rows, MARKS))


def add_contexts(table: np.ndarray, words: np.ndarray, counts: np.ndarray, fixed: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each word's row the fixed vectors of the words around it in the same text."""
    places, signs = fixed
    owner = np.repeat(np.arange(len(counts)), counts)
    for apart in range(1, WINDOW + 1):
        together = owner[apart:] == owner[:-apart]
        left, right = words[:-apart][together], words[apart:][together]
        for word, near in ((left, right), (right, left)):
            for mark in range(MARKS):
                table += np.bincount(word * SIZE + places[near, mark], signs[near, mark], table.size)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, gathered from every text: unit length, without what all words share."""
    names = [f"v{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, fixed, table = Buckets(), index_vectors(), np.zeros(SIZE << BUCKET_BITS)
        for batch in batches:
            for words, counts in parts(batch, buckets, CONTEXT_WORDS):
                add_contexts(table, words, counts, fixed)
        table = table.reshape(-1, SIZE).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)], ["row", *names])

    sums = (docs.select(F.col("text").cast("string"))
            .mapInArrow(run, "row long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    table = np.zeros((1 << BUCKET_BITS, SIZE), np.float32)
    if len(sums):
        found = unit(sums[names].to_numpy(float))
        table[sums["row"].to_numpy(int)] = unit(found - found.mean(axis=0))
    return table


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def described(docs: DataFrame, vectors: Broadcast, keep: str, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``keep`` and what ``finish`` makes of each text's description, an array of numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            found = [finish(describe(words, counts, vectors.value)) for words, counts in parts(batch, buckets, DESCRIBED_WORDS)]
            rows = np.concatenate(found) if found else np.empty((0, 1))
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel(), pa.float64()), rows.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(keep), values.cast(pa.list_(pa.float64()))], [keep, "found"])

    return (docs.select(F.col(keep).cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"{keep} long, found array<double>"))


def describe(words: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean and spread of its word vectors, likeness of neighbours, and length."""
    found = np.zeros((len(counts), 2 * SIZE + 2), np.float32)
    full = np.flatnonzero(counts)
    if not len(full):
        return found
    own, n = vectors[words], counts[full, None]
    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
    mean = np.add.reduceat(own, starts) / n
    found[full, :SIZE] = mean
    found[full, SIZE:-2] = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean**2, 0))
    alike = np.append((own[1:] * own[:-1]).sum(axis=1), 0)
    alike[starts[1:] - 1] = 0
    found[full, -2] = np.add.reduceat(alike, starts) / np.maximum(counts[full] - 1, 1)
    found[full, -1] = np.log1p(counts[full]) / 10
    return found


@dataclass
class Network:
    """A hidden layer and an output; inputs are brought to mean 0 and spread 1 first."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((rows - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows) / self.temperature)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_network(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int = 1) -> Network:
    """Fitted on four fifths of the rows; the rest set the temperature."""
    rng = np.random.default_rng(seed)
    shuffled = rng.permutation(len(rows))
    held, used = shuffled[::5], np.delete(shuffled, np.s_[::5])
    net = Network(rows[used].mean(axis=0), rows[used].std(axis=0) + 1e-3,
                  [rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    x = (rows - net.centre) / net.spread
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    step = 0
    for _ in range(PASSES):
        for some in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            step += 1
            w1, b1, w2, b2 = net.layers
            hidden = np.tanh(x[some] @ w1 + b1)
            slope = (sigmoid(hidden @ w2 + b2[0]) - labels[some]) * weights[some] / weights[some].sum()
            back = slope[:, None] * w2 * (1 - hidden**2)
            for i, g in enumerate((x[some].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ slope + 1e-4 * w2,
                                   slope.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net.layers[i] = net.layers[i] - 3e-3 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net.temperature = best_temperature(net.logits(rows[held]), labels[held], weights[held])
    return net


def best_temperature(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    tried = np.geomspace(0.25, 16, 97)
    losses = [(weights * np.logaddexp(0, np.where(labels == 1, -1, 1) * logits / t)).sum() for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: Broadcast, train_on: Column | None = None,
                rows: int = LABELLED_ROWS) -> Callable[[np.ndarray], np.ndarray]:
    """What turns descriptions into scores, learned from at most ``rows`` labelled documents.

    Each class gives at most half of them; weights restore the classes' shares among all labelled
    documents.  With few labels, or all alike, every text gets the share of good ones.
    """
    sample = described(labelled_sample(docs, labels, "quality", rows, train_on), vectors, "label", lambda x: x).toPandas()
    if len(sample) < 20 or sample["label"].nunique() < 2:
        share = (float(sample["label"].sum()) + 1) / (len(sample) + 2)
        return lambda found: np.full(len(found), share)
    known = labels if train_on is None else labels.where(train_on)
    counts = {r.quality: r["count"] for r in known.groupBy(F.col("quality").cast("int").alias("quality")).count().collect()}
    x, y = np.vstack(sample["found"]), sample["label"].to_numpy()
    # The rows arrive in any order; the fit should not depend on it.
    order = np.lexsort(np.column_stack([y, x]).T)
    x, y = x[order], y[order]
    weights = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    return fit_network(x, y, weights / weights.mean()).score


def score_quality(docs: DataFrame, labels: DataFrame, train_on: Column | None = None,
                  rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``; a higher score means better text.

    The word vectors come from all texts, the labels (``doc_id, quality``) only from documents for
    which ``train_on`` holds.  Only the text enters a score.  Null and empty texts are all scored
    alike, as texts without words; repeated rows get equal scores.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))
    score = fit_quality(docs, labels, vectors, train_on, rows)
    # The last digits depend on which texts are multiplied together.
    return (described(docs, vectors, "doc_id", lambda found: score(found)[:, None].round(9))
            .select("doc_id", F.get("found", F.lit(0)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; every third id is held out of the training."""
    held_out = remainder("doc_id", 3) == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
