"""Benchmark decontamination: rare words as seeds and local alignment.

A passage that reaches the score must share a known number of words with its benchmark item, so some
of them are among the item's rarest words in the corpus.  These lead from documents to items without
missing any; a Smith-Waterman alignment of words then scores the passages, edited copies as well.
The benchmark is the query set: it is worked off in blocks of bounded size, each against all
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import WordHashes, texts

SEED_HITS = 5
DOCUMENTS_TOGETHER = 256
CELLS = 50_000
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, 1
PUNCTUATION = b".,;:!?\"'()[]{}<>#*$%&|-_/"
_FILTER_BITS = 22


class Seeds:
    """Sorted words of a block of items, each once per item that it leads to.

    A passage of score ``s`` matches at least the share ``s`` of an item's ``n`` words.  So of any
    ``n - s n + k`` of them it matches ``k``: the rarest that many are kept, and ``k`` must be hit.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], least_score: float):
        self.ids = [i for i, _ in items]
        self.words = [w for _, w in items]
        sizes = np.array([len(w) for w in self.words])
        self.matches = np.maximum(1, np.ceil(least_score * sizes - 1e-9).astype(int))
        self.needed = np.minimum(SEED_HITS, self.matches)
        # Each match is worth as much as two gaps, which bounds the length of a passage.
        self.span = np.maximum(sizes, np.floor((3 - 2 * least_score) * sizes + 1e-9).astype(int))
        self._set(np.concatenate(self.words), np.repeat(np.arange(len(items)), sizes))

    def _set(self, word: np.ndarray, owner: np.ndarray) -> None:
        order = np.lexsort((owner, word))
        word, owner = word[order], owner[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
        self.word, self.owner = word[new], owner[new]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.word >> np.uint64(64 - _FILTER_BITS)] = True

    def keep_rare(self, frequency: dict[int, int]) -> None:
        """Keep as many of each item's rarest words as it takes to miss no passage."""
        sizes = np.array([len(w) for w in self.words])
        word, owner = np.concatenate(self.words), np.repeat(np.arange(len(sizes)), sizes)
        counts = np.array([frequency.get(w, 0) for w in word.view(np.int64).tolist()])
        order = np.lexsort((word, counts, owner))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chosen = order[rank < np.repeat(sizes - self.matches + self.needed, sizes)]
        self._set(word[chosen], owner[chosen])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and the items that their words lead to."""
        at = np.flatnonzero(self.maybe[words >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.word, words[at]), np.searchsorted(self.word, words[at], "right")
        many = high - low
        entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        return np.repeat(at, many), self.owner[entry]


def _columns(texts: list[np.ndarray], filler: int) -> np.ndarray:
    """The texts' word hashes as columns, filled up to the length of the longest."""
    table = np.full((max(map(len, texts)), len(texts)), filler, np.uint64)
    for i, words in enumerate(texts):
        table[:len(words), i] = words
    return table


def align_all(items: list[np.ndarray], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``align`` of each item and the part of a text beside it, all at a time."""
    # The fillers are equal to no word, so they add nothing to the best score.
    words, passage = _columns(items, 0), _columns(parts, 1)
    drift = GAP * np.arange(len(passage) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(passage) + 1, len(parts)), np.int32)
    best, end = np.zeros(len(parts), np.int32), np.zeros(len(parts), int)
    for word in words:
        step = np.maximum(row - np.int32(GAP), 0)
        pair = (passage == word) * np.int32(MATCH - MISMATCH)
        pair += row[:-1]
        pair += np.int32(MISMATCH)
        np.maximum(step[1:], pair, out=step[1:])
        step += drift
        row = np.maximum.accumulate(step, axis=0)
        row -= drift
        top = row.max(axis=0)
        better = np.flatnonzero(top > best)
        if len(better):
            best[better] = top[better]
            end[better] = row[:, better].argmax(axis=0)
    return best / (MATCH * np.array([max(1, len(i)) for i in items])), end


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment as a share of a perfect one, and where in the passage it ends."""
    score, end = align_all([item], [passage])
    return float(score[0]), int(end[0])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their word hashes, a bounded number of words at a time."""
    hashes, block, size = WordHashes(PUNCTUATION), [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    for row in rows.toLocalIterator():
        words = hashes.of(row["text"].encode())
        if len(words):
            block.append((row["item_id"], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _frequencies(docs: DataFrame, seeds: Seeds) -> dict[int, int]:
    """How often each of the block's words stands in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, hashes = shared.value, WordHashes(PUNCTUATION)
        distinct = np.unique(seeds.word)
        counts = np.zeros(len(distinct), np.int64)
        for batch in batches:
            for words in _together(texts(batch), hashes):
                words = np.concatenate(words)
                words = words[seeds.maybe[words >> np.uint64(64 - _FILTER_BITS)]]
                at = np.minimum(np.searchsorted(distinct, words), len(distinct) - 1)
                counts += np.bincount(at[distinct[at] == words], minlength=len(distinct))
        found = counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(distinct[found].view(np.int64)), pa.array(counts[found])],
                                         ["word", "times"])

    table = docs.select("text").mapInArrow(run, "word long, times long")
    return dict(table.groupBy("word").agg(F.sum("times")).toPandas().itertuples(index=False, name=None))


def _together(whole: list[bytes | None], hashes: WordHashes) -> Iterator[list[np.ndarray]]:
    """Word hashes of some texts at a time."""
    for at in range(0, len(whole), DOCUMENTS_TOGETHER):
        yield [hashes.of(text) for text in whole[at:at + DOCUMENTS_TOGETHER]]


def _aligned(docs: DataFrame, seeds: Seeds, least_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, hashes = shared.value, WordHashes(PUNCTUATION)
        for batch in batches:
            rows, ids, first = [], batch.column("doc_id").to_pylist(), 0
            for words in _together(texts(batch), hashes):
                rows += [(ids[first + d], *found) for d, *found in passages(words, seeds, least_score)]
                first += len(words)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "score", "end_word"), r)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                           ("end_word", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, item_id long, score double, end_word long")


def _regions(docs: list[np.ndarray], seeds: Seeds) -> Iterator[tuple[int, int, int, int]]:
    """``document, item, low, high`` of the parts of documents with enough seeds close together."""
    ends = np.cumsum([len(d) for d in docs])
    at, owner = seeds.hits(np.concatenate(docs))
    order = np.argsort(owner, kind="stable")
    at, owner = at[order], owner[order]
    doc = np.searchsorted(ends, at, "right")
    last = np.arange(len(at)) + seeds.needed[owner] - 1
    inside = np.minimum(last, len(at) - 1)
    close = np.flatnonzero((last < len(at)) & (owner[inside] == owner) & (doc[inside] == doc)
                           & (at[inside] - at < seeds.span[owner]))
    if not len(close):
        return
    owner, doc, span = owner[close], doc[close], seeds.span[owner[close]]
    begin = ends[doc] - np.array([len(d) for d in docs])[doc]
    low = np.maximum(at[inside[close]] - span + 1, begin) - begin
    high = np.minimum(at[close] + span, ends[doc]) - begin
    # Regions that overlap are aligned as one.
    new = np.ones(len(close), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]) | (low[1:] > high[:-1])
    starts = np.flatnonzero(new)
    yield from zip(doc[starts].tolist(), owner[starts].tolist(), low[starts].tolist(),
                   high[np.append(starts[1:], len(close)) - 1].tolist())


def passages(docs: list[np.ndarray], seeds: Seeds, least_score: float) -> list[tuple[int, int, float, int]]:
    """``document, item_id, score, end_word`` of the best passage per document and item that reaches the score."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    regions = sorted(_regions(docs, seeds), key=lambda r: r[3] - r[2])
    while regions:
        # The longest regions come first, as many as fit into a table of bounded size.
        many = max(1, CELLS // (regions[-1][3] - regions[-1][2]))
        some, regions = regions[-many:], regions[:-many]
        owners = np.array([owner for _, owner, _, _ in some])
        items, parts = [seeds.words[o] for o in owners], [docs[d][low:high] for d, _, low, high in some]
        passage = _columns(parts, 1)
        shared = sum((passage == word).any(axis=0).astype(int) for word in _columns(items, 0))
        likely = np.flatnonzero(shared >= seeds.matches[owners]).tolist()
        if not likely:
            continue
        scores, ends = align_all([items[i] for i in likely], [parts[i] for i in likely])
        for i, score, end in zip(likely, scores.tolist(), ends.tolist()):
            d, owner, low, _ = some[i]
            if score >= least_score and (score, -low - end) > best.get((d, owner), (0.0, 0)):
                best[d, owner] = (score, -low - end)
    return [(d, seeds.ids[owner], score, -end) for (d, owner), (score, end) in best.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, end_word`` of documents that hold a benchmark item's text.

    ``score`` is the alignment's share of a perfect one (1 for a copy); passages below
    ``least_score`` are left out.  Words are compared without case and surrounding punctuation.
    Null or empty texts and items match nothing; a repeated document row gives its rows again.
    """
    found = None
    for block in _blocks(benchmark):
        seeds = Seeds(block, least_score)
        seeds.keep_rare(_frequencies(docs, seeds))
        part = _aligned(docs, seeds, least_score)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    return found


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and alignment scores."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
