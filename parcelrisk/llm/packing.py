"""Packing documents into training sequences of related text, with next to no padding.

Documents are sorted by their most telling terms and indexed in shards of bounded size, so that
related ones meet wherever they were stored.  A BM25 inverted index over a shard's tokens
returns the unused neighbours of each seed document, which fill the seed's window in order of
relevance.  The document that overflows a window is cut there and its rest seeds the next one.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.session import materialize

from .words import texts

WINDOW = 4096
SHARD_TOKENS = 4_000_000
END_OF_TEXT = 2
REMEMBERED_WORDS = 1_200_000
TOGETHER = 10_000
GROUP = 256
K1, B = 1.2, 0.75
COMMON = 30
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_MARKS = string.punctuation.encode()
_NAMES = [column.split()[0] for column in PIECES.split(", ")]


def _written(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The array with ``values`` at a place, in a larger and if need be wider copy when they do not fit."""
    if at + len(values) > len(array) or array.dtype.itemsize < values.dtype.itemsize and values.max(initial=0) > 65535:
        kind = np.promote_types(array.dtype, values.dtype) if values.max(initial=0) > 65535 else array.dtype
        array = np.concatenate([array, np.zeros(at + len(values), array.dtype)]).astype(kind, copy=False)
    array[at:at + len(values)] = values
    return array


class WordTokens:
    """Token ids of texts for tokenizers that drop white space, so words can be encoded apart.

    Each distinct word is encoded once by the tokenizer and its ids are remembered.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(tokenizer)
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.encoder.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Whether letters and the punctuation after them are encoded apart.
        self.apart = all(self.closing[found.ids].sum() == 2 for found in
                         self.encoder.encode_batch_fast([f"a{mark}" for mark in string.punctuation], add_special_tokens=False))
        self._forget()

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.place: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)
        self.known = self.used = 0

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [found.ids for found in self.encoder.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def _in_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per word, from one text of all the words.

        Each word ends in a closing token, so if there are no more of these than words, they tell
        the words apart.
        """
        ids = np.array(self.encoder.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        return ids, np.diff(ends, prepend=0)

    def _new(self) -> list[bytes]:
        """Words that have a number but no ids yet."""
        return list(islice(reversed(self.place), len(self.place) - self.known))[::-1]

    def _all_letters(self, word: bytes) -> bool:
        """Whether the word is letters only and stays so when the tokenizer normalises it."""
        if word.isascii():
            return word.isalpha()
        text, normal = word.decode(), self.encoder.normalizer
        return text.isalpha() and (normal is None or normal.normalize_str(text).isalpha())

    def _learn(self) -> None:
        joint: tuple[list[int], list[int], list[int]] = [], [], []
        if self.apart:
            for number, word in enumerate(self._new(), self.known):
                letters = word.rstrip(_MARKS)
                if len(letters) < len(word) and self._all_letters(letters):
                    for own, value in zip(joint, (number, self.place[letters], self.place[word[len(letters):]])):
                        own.append(value)
        plain, others = ([], []), ([], [])
        composed = set(joint[0])
        for number, word in enumerate(map(bytes.decode, self._new()), self.known):
            if number not in composed:
                numbers, words = plain if word.isalpha() else others
                numbers.append(number)
                words.append(word)
        self.known = len(self.place)
        self.starts, self.sizes = (_written(a, self.known - 1, np.zeros(1, np.int64)) for a in (self.starts, self.sizes))
        for i in range(0, len(plain[0]), TOGETHER):
            self._remember(plain[0][i:i + TOGETHER], *self._in_one_text(plain[1][i:i + TOGETHER]))
        self._remember(others[0], *self._one_by_one(others[1]))
        if composed:
            halves = np.array(joint[1:]).T
            self._remember(joint[0], self._ids(halves.ravel()), self.sizes[halves].sum(axis=1))

    def _remember(self, numbers: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[numbers] = np.cumsum(sizes) - sizes + self.used
        self.sizes[numbers] = sizes
        self.ids = _written(self.ids, self.used, ids)
        self.used += len(ids)

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of words, one after the other."""
        size = self.sizes[numbers]
        ends = np.cumsum(size)
        return self.ids[np.arange(size.sum()) + np.repeat(self.starts[numbers] - ends + size, size)]

    def encode(self, batch: list[bytes | None]) -> list[np.ndarray]:
        """Ids of each text, closed by the end-of-text id; a null text is empty."""
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        whole = pa.array([text or b"" for text in batch], pa.large_string())
        # Special strings are matched before lower-casing, so texts that may hold one keep their case.
        whole = pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole))
        # White space at either end of a text leaves an empty word, which has no ids.
        words = pc.ascii_split_whitespace(whole)
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))
        if len(self.place) > self.known:
            self._learn()
        places = places[distinct.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self.sizes[places])])[np.cumsum(pc.list_value_length(words).to_numpy())]
        ids, found, start = self._ids(places), [], 0
        for end in ends.tolist():
            own = np.full(end - start + 1, END_OF_TEXT, np.uint32)
            own[:-1] = ids[start:end]
            found.append(own)
            start = end
        return found


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The encoder of this Python worker, which later tasks find with its words remembered."""
    return WordTokens(tokenizer)


class Neighbours:
    """BM25 inverted index of a shard: each posting holds its term's finished score for its document."""

    def __init__(self, docs: list[np.ndarray]):
        self.count = len(docs)
        sizes = np.array([len(d) for d in docs])
        keys = np.concatenate(docs).astype(np.int64) * self.count + np.repeat(np.arange(self.count), sizes)
        keys, often = np.unique(keys, return_counts=True)
        term, self.doc = np.divmod(keys, self.count)
        self.starts = np.searchsorted(term, np.arange(int(term[-1]) + 2))
        spread = np.diff(self.starts)
        self.rarity = np.log1p((self.count - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.score = self.rarity[term] * often * (K1 + 1) / (often + norm[self.doc])
        # Terms of many documents are kept as rows of a table, which are added up faster than postings.
        common = np.flatnonzero(spread > self.count / COMMON)
        self.row = np.full(len(spread), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.count), np.float32)
        held = self.row[term] >= 0
        self.table[self.row[term[held]], self.doc[held]] = self.score[held]

    def of(self, ids: np.ndarray, unused: np.ndarray, most: int) -> np.ndarray:
        """Unused documents by their BM25 score for all terms of the text, best first."""
        terms = np.unique(ids).astype(np.int64)
        rows = self.row[terms]
        terms = terms[rows < 0]
        first, many = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        total = np.bincount(self.doc[at], self.score[at], self.count)
        total = total + self.table[rows[rows >= 0]].sum(axis=0)
        total[~unused] = 0
        best = np.argpartition(-total, most)[:most] if most < self.count else np.arange(self.count)
        best = best[total[best] > 0]
        return best[np.lexsort((best, -total[best]))]


def pack_shard(docs: list[np.ndarray], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold each token of the shard once.

    All sequences are full but those cut from the last window, whose lengths are powers of two.
    """
    sequences = [[(d, start, window)] for d, ids in enumerate(docs)
                 for start in range(0, len(ids) - window + 1, window)]
    start = [len(ids) // window * window for ids in docs]
    unused = np.array([s < len(ids) for s, ids in zip(start, docs)])
    if not unused.any():
        return sequences
    index = Neighbours(docs)
    typical = max(1, int(sum(map(len, docs)) / len(docs)))
    most = min(len(docs), 4 + 2 * window // typical)
    pieces: list[tuple[int, int, int]] = []
    room, seed, first = window, -1, 0

    def place(d: int) -> bool:
        """Put what the window takes of the document; tells whether the window is full."""
        nonlocal room, pieces, seed
        length = min(room, len(docs[d]) - start[d])
        pieces.append((d, start[d], length))
        start[d] += length
        room -= length
        unused[d] = False
        seed = d if start[d] < len(docs[d]) else -1
        if room:
            return False
        sequences.append(pieces)
        pieces, room = [], window
        return True

    while True:
        if seed < 0:
            while first < len(docs) and not unused[first]:
                first += 1
            if first == len(docs):
                break
            seed = first
        chosen = docs[seed]
        if not place(seed):
            for d in index.of(chosen, unused, most):
                if place(d):
                    break
    while pieces:
        length, part = 1 << (sum(p[2] for p in pieces).bit_length() - 1), []
        while length:
            d, at, size = pieces.pop(0)
            taken = min(size, length)
            part.append((d, at, taken))
            length -= taken
            if taken < size:
                pieces.insert(0, (d, at + taken, size - taken))
        sequences.append(part)
    return sequences


def term_rarity(spread: np.ndarray, documents: int) -> np.ndarray:
    """How telling each token is, from the number of documents that hold it."""
    rarity = np.log1p((documents - spread + 0.5) / (spread + 0.5))
    # A term of one document brings nothing together.
    rarity[spread < 2] = 0
    return rarity


def distinct_terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, term, often`` for each term of each text, in this order."""
    keys = np.repeat(np.arange(len(docs), dtype=np.int64) << 32, [len(ids) for ids in docs]) | np.concatenate(docs)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))


def telling_terms(docs: list[np.ndarray], rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's most telling term, and each text's second one.  No text may be without a term."""
    doc, term, often = distinct_terms(docs)
    weight = rarity[term] * often / (often + K1)
    starts, found = np.searchsorted(doc, np.arange(len(docs))), []
    for _ in range(2):
        best = np.flatnonzero(weight == np.maximum.reduceat(weight, starts)[doc])
        best = best[np.unique(doc[best], return_index=True)[1]]
        found.append(term[best])
        weight[best] = -1
    return found


def encoded(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """``doc_id, size, ids``: each document's token ids as bytes.

    Each task adds a row with size 0 whose ids are the number of its documents that hold each token.
    """
    vocabulary = len(word_tokens(tokenizer.value).closing)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def rows(ids: pa.Array, sizes: list[int], found: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "size", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer.value)
        spread = np.zeros(vocabulary, "<i8")
        for batch in batches:
            ids, whole = batch.column("doc_id"), texts(batch)
            for at in range(0, len(whole), GROUP):
                found = encoder.encode(whole[at:at + GROUP])
                spread += np.bincount(distinct_terms(found)[1], minlength=vocabulary)
                yield rows(ids.slice(at, GROUP), list(map(len, found)), [tokens.astype(kind).tobytes() for tokens in found])
        yield rows(pa.array([None], pa.int64()), [0], [spread.tobytes()])

    return docs.mapInArrow(run, "doc_id long, size long, ids binary")


def token_spread(stored: DataFrame, vocabulary: int) -> np.ndarray:
    """The number of documents that hold each token, over all tasks' rows of ``encoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for counts in batch.column("ids"):
                total += np.frombuffer(counts.as_buffer(), "<i8")
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["token", "documents"])

    counts = stored.where(F.col("size") == 0).select("ids").mapInArrow(run, "token long, documents long")
    spread = np.zeros(vocabulary, np.int64)
    # One row for each token of the vocabulary at most.
    for token, documents in counts.groupBy("token").agg(F.sum("documents")).collect():
        spread[token] = documents
    return spread


def with_telling_terms(stored: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The documents of ``encoded`` with their two most telling terms, ``first`` and ``second``."""
    shared = stored.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = [np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // size}")
                    for ids, size in zip(batch.column("ids"), batch.column("size").to_pylist())]
            pairs = [telling_terms(docs[at:at + GROUP], shared.value) for at in range(0, len(docs), GROUP)]
            if pairs:
                first, second = map(np.concatenate, zip(*pairs))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)],
                                                 [*batch.schema.names, "first", "second"])

    return stored.where(F.col("size") > 0).mapInArrow(run, "doc_id long, size long, ids binary, first long, second long")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document in a sequence: the columns of ``PIECES``.

    A document is its token ids and an end-of-text id; a null or empty text is that id alone.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's, and
    ``ids_crc32`` checks the piece's ids as little-endian unsigned 32-bit numbers.  Repeated rows
    are packed as often as they occur.

    The encoded documents are stored once and then dealt to partitions of about a shard by ranges of
    their telling terms; a term of very many documents is split over several.  Each partition ends
    with one window that may be less than full.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every document is encoded by now, so the words that this worker remembers only take up memory.
        word_tokens.cache_clear()
        sequence = TaskContext.get().partitionId() << 36
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack_shard(held):
                offset = 0
                for d, start, length in pieces:
                    check = zlib.crc32(held[d][start:start + length].astype("<u4").tobytes())
                    rows.append((names[d], start, length, check, len(held[d]), sequence, offset))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], _NAMES)

        for batch in batches:
            for doc_id, many, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "size", "ids"))):
                names.append(doc_id)
                held.append(np.frombuffer(ids, f"<u{len(ids) // many}"))
                size += many
                if size >= SHARD_TOKENS:
                    yield packed()
                    names, held, size = [], [], 0
        if held:
            yield packed()

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stored = materialize(encoded(docs, shared), "encoded")
    # Ranges differ in size, so they aim below a shard to be rarely cut.
    documents, tokens = stored.where(F.col("size") > 0).agg(F.count("*"), F.sum("size")).first()
    parts = 1 + (tokens or 0) * 4 // (3 * SHARD_TOKENS)
    spread = token_spread(stored, len(word_tokens(shared.value).closing))
    telling = with_telling_terms(stored, term_rarity(spread, documents))
    order = ["first", "second", F.xxhash64("doc_id", "size")]
    return (telling.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .select("doc_id", "size", "ids").mapInArrow(run, PIECES))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed; the tokenizer lies in the folder ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
