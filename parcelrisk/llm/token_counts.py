"""Exact token counts of byte-level BPE vocabularies, without producing token ids.

A text is split into words as the vocabulary's library does; the pairs of a word's symbols wait in
a heap by merge rank while a linked list keeps the symbols' order.  Each pop merges one pair, so
the word has as many tokens as it had bytes, less the merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED_WORDS = 1_200_000
# How byte-level vocabularies split text into words.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or the next one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Tokens per word, remembered for repeated words; ``count`` adds up a whole text."""

    def __init__(self, vocabulary: str):
        super().__init__()
        stored = json.loads(vocabulary)
        ids = stored["model"]["vocab"]
        self.symbols = [ids[letter] for _, letter in sorted(byte_letters().items())]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        special = sorted((t["content"] for t in stored["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        data = word.encode()
        tokens = len(data) - self.merges(data)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = tokens
        return tokens

    def merges(self, data: bytes) -> int:
        """How many merges the word's bytes allow."""
        ranks, size = self.ranks, len(data)
        symbol = [self.symbols[b] for b in data]
        heap = [rank << 32 | i for i in range(size - 1)
                if (rank := ranks.get(symbol[i] << 32 | symbol[i + 1])) is not None]
        if not heap:
            return 0
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        done = 0
        while heap:
            top = heappop(heap)
            i, rank = top & 0xFFFFFFFF, top >> 32
            j = after[i]
            # A pair that changed since it was pushed has another rank or is gone.
            if j >= size or symbol[i] < 0 or ranks.get(symbol[i] << 32 | symbol[j]) != rank:
                continue
            symbol[i], symbol[j] = self.merged[rank], -1
            done += 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get(symbol[i] << 32 | symbol[k])) is not None:
                    heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks.get(symbol[h] << 32 | symbol[i])) is not None:
                heappush(heap, rank << 32 | h)
        return done

    def count(self, text: str | None) -> int:
        """Tokens of the text; each special string in it is one token."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, WORD.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.count(part) for part in parts)


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of this Python worker, which later tasks find with its words remembered."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``vocabulary_file`` is a byte-level BPE vocabulary as JSON, read on the driver.  A null text
    counts as empty, with 0 bytes and tokens; repeated rows are counted again.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            tokens = [counter.count(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
