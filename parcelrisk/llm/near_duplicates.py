"""Near-duplicate documents: a signature-coordinate inverted join with exact confirmation.

Each document's set of word shingles gets a MinHash signature.  Documents are posted under
coordinate-value pairs of a prefix of the signature; two documents that agree on enough
coordinates must share a pair of any prefix of that length.  Within a posting list the agreeing
coordinates are counted, and members that an earlier one already gathered are skipped.  Groups of
candidates are then confirmed on their full shingle sets, so the signature decides only what is
compared, never what is linked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.session import materialize

from .groups import bounded_cells, components, small_side, whole_groups
from .words import WordHashes, grams, texts

COORDINATES = 32
MISSED = 1e-6
POSTING_BLOCK = 4_096
SHINGLE_BLOCK = 500_000

_random = np.random.default_rng(20_240_501)
_FLIPS = _random.integers(0, 2**64, COORDINATES, np.uint64)
_FACTORS = _random.integers(0, 2**64, COORDINATES, np.uint64) | np.uint64(1)
_SLICE = 8_192


def required_matches(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """Agreeing coordinates that a pair of this similarity reaches with probability 1 - ``missed``."""
    below = 0.0
    for m in range(coordinates + 1):
        below += math.comb(coordinates, m) * similarity**m * (1 - similarity) ** (coordinates - m)
        if below > missed:
            return max(1, m)
    return coordinates


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of the keyed hash orders over the set, a slice of the set at a time."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), _SLICE):
        least = np.minimum(least, ((shingles[at:at + _SLICE, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return least


def sketches(docs: DataFrame, shingle_words: int, posted: int) -> DataFrame:
    """Per document: set size, 128-bit set fingerprint, posting keys and one byte per coordinate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        place = np.arange(posted, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for batch in batches:
            sizes, sums, mixes, keys, digests = [], [], [], [], []
            for text in texts(batch):
                found = np.unique(grams(hashes.of(text), shingle_words))
                least = signature(found)
                sizes.append(len(found))
                sums.append(found.sum(dtype=np.uint64))
                mixes.append(((found ^ (found >> np.uint64(29))) * _FACTORS[0]).sum(dtype=np.uint64))
                keys.append((least[:posted] + place).view(np.int64))
                digests.append((least >> np.uint64(40)).astype(np.uint8).tobytes())
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixes, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * posted, flat),
                 pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "keys", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_sum long, set_mix long, keys array<long>, digest binary")


def gather(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each member the first member of its component; those already gathered are not compared again.

    ``linked(i, others)`` tells which of the others member i links to.
    """
    first = np.arange(count)
    left = np.arange(count)
    while len(left) > 1:
        root, left, waiting = left[0], left[1:], [left[0]]
        while waiting and len(left):
            hit = linked(waiting.pop(), left)
            first[left[hit]] = root
            waiting.extend(left[hit])
            left = left[~hit]
    return first


def _edges(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moved = first != np.arange(len(ids))
    return ids[moved], ids[first[moved]]


def _candidates(needed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            ids = table.column("doc_id").to_numpy()
            digests = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            pairs = pairs[(digests[pairs] == digests[pairs + 1]).sum(axis=1) >= needed]
            found = [(ids[pairs], ids[pairs + 1])]
            for k in np.flatnonzero(sizes > 2):
                own = digests[bounds[k]:bounds[k + 1]]
                first = gather(len(own), lambda i, others: (own[others] == own[i]).sum(axis=1) >= needed)
                found.append(_edges(ids[bounds[k]:bounds[k + 1]], first))
            yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["a", "b"])
    return run


def _confirmed(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table, bounds in whole_groups(batches, "candidates"):
            ids, whole = table.column("doc_id").to_numpy(), table.column("text").cast(pa.binary())
            found = [(ids[:0], ids[:0])]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                sets = [np.unique(grams(hashes.of(t), shingle_words)) for t in whole[start:end].to_pylist()]
                found.append(_edges(ids[start:end], gather(len(sets), similar(sets, percent))))
            yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["a", "b"])
    return run


def similar(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact test of one set against others: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(values), bool)
    held: dict = {}

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        if held.get("members") is not others and (
                "members" not in held or len(others) * 2 < len(held["members"])):
            held["members"] = others
            held["codes"] = np.concatenate([codes[starts[o]:starts[o + 1]] for o in others])
            held["starts"] = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat(marked[held["codes"]].astype(np.int64), held["starts"])
        shared = shared[np.searchsorted(held["members"], others)]
        marked[own] = False
        return (100 * shared >= percent * (sizes[i] + sizes[others] - shared)) & (shared > 0)

    return linked


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents link when ``100 * intersection >= percent * union`` of their sets of distinct word
    shingles (A-Z lower-cased).  ``component_id`` is the smallest ``doc_id`` reachable over links
    and ``kept`` says whether that is the document itself.

    A text of fewer words than a shingle is one shingle.  Null and empty texts have no set and link
    to nothing.  Rows that share a ``doc_id`` are one document: their links are joined.  A null
    ``doc_id`` links to nothing, has a null component and is kept.  Other columns are ignored.
    """
    needed = required_matches(percent / 100)
    sketch = materialize(sketches(docs, shingle_words, COORDINATES - needed + 1), "sketches")
    same_set = ["set_sum", "set_mix", "n_shingles"]
    usable = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = materialize(usable.groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"), F.first("digest").alias("digest")), "sets")

    posts = sets.select(F.explode("keys").alias("key"), F.col("first_id").alias("doc_id"), "digest")
    candidates = components(bounded_cells(posts, "key", F.lit(1), POSTING_BLOCK, "doc_id")
                            .mapInArrow(_candidates(needed), "a long, b long"))

    whole = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(small_side(candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("candidates"))),
                   "doc_id"))
    # A shingle is about six bytes of text, so text length stands for the size of the set.
    cells = bounded_cells(whole, "candidates", F.octet_length("text") / 6 + 1, SHINGLE_BLOCK, "doc_id")
    links = cells.mapInArrow(_confirmed(shingle_words, percent), "a long, b long")
    copies = (usable.select("doc_id", *same_set).join(sets.select(*same_set, "first_id"), same_set)
              .where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    found = components(links.unionByName(copies))

    component = F.coalesce("component", "doc_id")
    return (sketch.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, on three-word shingles at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
