"""Periodic runs: stretches of a text that say the same words three times or more in a row.

A run of period q holds an aligned block of 2**k words, no longer than q, that occurs again q words
later.  So the texts of a batch are put into one suffix array, a wavelet tree over it gives the next
occurrences of each repeated block in the window where such a period would put them, and the
distances are the candidate periods.  Occurrences that overlap form a progression; its difference
is the block's own period, and the ends of the two periodic stretches give the one candidate.  A
candidate becomes a run when the words themselves confirm it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import grams, texts

REPEATS = 3
SHORTEST_RUN = 24
# The longest power of two of which a run of the shortest length holds an aligned block and its next copy.
SHORTEST_BLOCK = 8
BATCH_WORDS = 200_000
RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Answers, for ranges of a list of numbers, which is the next number from a given one on."""

    def __init__(self, numbers: np.ndarray):
        self.size = len(numbers)
        self.levels = []
        for bit in reversed(range(self.size.bit_length())):
            high = (numbers >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~high)])))
            numbers = np.concatenate([numbers[~high], numbers[high]])

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` at places first to last - 1; the list's size if there is none."""
        least = np.minimum(least, self.size)
        lo, hi, smaller = first, last, np.zeros(len(first), np.int64)
        for bit, low_before in self.levels:
            a, b, high = low_before[lo], low_before[hi], (least >> bit & 1).astype(bool)
            smaller = smaller + np.where(high, b - a, 0)
            lo, hi = np.where(high, low_before[-1] + lo - a, a), np.where(high, low_before[-1] + hi - b, b)
        none = smaller >= last - first
        lo, hi, found = first, last, np.zeros(len(first), np.int64)
        for bit, low_before in self.levels:
            a, b = low_before[lo], low_before[hi]
            high = smaller >= b - a
            found |= high.astype(np.int64) << bit
            smaller = np.where(high, smaller - (b - a), smaller)
            lo, hi = np.where(high, low_before[-1] + lo - a, a), np.where(high, low_before[-1] + hi - b, b)
        return np.where(none, self.size, found)


def repeated_blocks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``codes``, sorted as far as blocks of ``longest`` need, and the repeated blocks.

    For each power of two from ``SHORTEST_BLOCK`` on: where its aligned blocks that occur more than
    once begin, and the range of the suffix array that holds the block's occurrences.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, places, keys = np.arange(size), order.copy(), codes[order]
    rank, length, blocks = np.full(size + 1, -1), 1, []
    while True:
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        members = np.diff(np.append(begins, len(keys)))
        first = np.repeat(slots[begins], members)
        rank[places] = first
        members = np.repeat(members, members)
        again = members > 1
        slots, places, first, members = slots[again], places[again], first[again], members[again]
        if length >= SHORTEST_BLOCK:
            own = places % length == 0
            blocks.append((length, places[own], first[own], (first + members)[own]))
        if not len(places) or 2 * length > longest:
            return order, blocks
        keys = first * (size + 1) + rank[np.minimum(places + length, size)] + 1
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key], keys[by_key]
        order[slots] = places
        length *= 2


def matches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches whose words equal those ``period`` later."""
    equal = np.zeros(max(0, len(words) - period) + 2, np.int8)
    equal[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(equal))
    return edges[::2], edges[1::2]


def candidate_periods(codes: np.ndarray, bounds: np.ndarray) -> dict[int, set[int]]:
    """Periods that runs of each text may have; text i is ``codes[bounds[i]:bounds[i + 1]]``.

    No word of one text may have the code of a word of another.
    """
    order, blocks = repeated_blocks(codes, int(np.diff(bounds).max()) // REPEATS)
    tree = WaveletTree(order)
    periods: dict[int, set[int]] = defaultdict(set)

    def add(at: np.ndarray, distance: np.ndarray) -> None:
        for text, period in set(zip((np.searchsorted(bounds, at, "right") - 1).tolist(), distance.tolist())):
            periods[text].add(period)

    for length, at, first, last in blocks:
        # Shorter periods have no block of their own length, so the shortest block looks for them as well.
        found = at if length == SHORTEST_BLOCK else at + length - 1
        earlier = []
        while len(at):
            found = tree.successor(first, last, found + 1)
            inside = found < np.minimum(at + 2 * length, tree.size)
            at, first, last, found = at[inside], first[inside], last[inside], found[inside]
            earlier = [e[inside] for e in earlier]
            if length > SHORTEST_BLOCK and len(earlier) == 2:
                _add_progressions(codes, bounds, length, at, earlier[0], earlier[1] - earlier[0], add)
                break
            add(at, found - at)
            earlier.append(found)
    return periods


def _add_progressions(codes, bounds, length, at, copy, own_period, add) -> None:
    """Candidates of blocks with three or more overlapping copies, from where their own periods begin and end."""
    text = np.searchsorted(bounds, at, "right") - 1
    for i, period in set(zip(text.tolist(), own_period.tolist())):
        rows = (text == i) & (own_period == period)
        begins, ends = matches(codes[bounds[i]:bounds[i + 1]], period)
        here = np.searchsorted(begins, at[rows] - bounds[i], "right") - 1
        there = np.searchsorted(begins, copy[rows] - bounds[i], "right") - 1
        for edges in (begins, ends):
            distance = edges[there] - edges[here]
            fits = (distance >= length) & (distance < 2 * length)
            add(at[rows][fits], distance[fits])


def runs_with_periods(words: np.ndarray, periods: set[int]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs with one of these periods, by start, then period."""
    smallest: dict[tuple[int, int], int] = {}
    for period in sorted(periods):
        begins, ends = matches(words, period)
        long = ends - begins + period >= max(SHORTEST_RUN, REPEATS * period)
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            # A multiple of a run's period describes the same stretch.
            smallest.setdefault((begin, end + period - begin), period)
    return sorted((start, length, period) for (start, length), period in smallest.items())


def find_runs(documents: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in documents]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    # Only texts that repeat eight words can hold a run.
    chosen = []
    for i, words in enumerate(coded):
        if len(words) >= SHORTEST_RUN:
            blocks = np.sort(grams(words.astype(np.uint64), SHORTEST_BLOCK))
            if (blocks[1:] == blocks[:-1]).any():
                chosen.append(i)
    if chosen:
        bounds = np.concatenate([[0], np.cumsum([len(coded[i]) for i in chosen])])
        codes = np.concatenate([coded[i] + n * len(numbers) for n, i in enumerate(chosen)])
        for n, periods in candidate_periods(codes, bounds).items():
            runs[chosen[n]] = runs_with_periods(coded[chosen[n]], periods)
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, each run reduced to its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return list(compress(words, np.cumsum(edges[:-1]) == 0))


def _parts(words: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Consecutive texts of about ``BATCH_WORDS`` words; a longer text is a part of its own."""
    begin = held = 0
    for i, own in enumerate(words):
        if held and held + len(own) > BATCH_WORDS:
            yield begin, i
            begin, held = i, 0
        held += len(own)
    yield begin, len(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    A run is a stretch of at least 24 words, and three times its period, whose words equal those one
    period later, extended as far as they do; the period is the smallest possible.  ``runs`` lists
    their first word (counted from 0), length and period, by first word, then period; runs may
    overlap.  ``collapsed`` is the text with one blank between words and without the words that only
    repeat a run's first period.  Null and empty texts have no runs and collapse to an empty text;
    repeated rows and null ids come back as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(text or b"").split() for text in texts(batch)]
            for begin, end in _parts(words):
                found = find_runs(words[begin:end])
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in found])])
                columns = np.array([r for own in found for r in own], np.int64).reshape(-1, 3).T
                structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                collapsed = [b" ".join(without_repeats(w, own)) for w, own in zip(words[begin:end], found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string"))
