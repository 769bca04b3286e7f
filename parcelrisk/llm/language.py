"""Language identification of mixed-language text.

Each word is scored per language from its character trigrams; languages never seen in the word's
script are ruled out first.  A Viterbi pass with a penalty for switching then labels spans, so a
quotation inside a text keeps its own language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import remainder
from .words import texts

LABELLED_ROWS = 4_000
SWITCH = 12.0
BUCKET_BITS = 18
UNKNOWN = "und"
_RULED_OUT = -50.0

# Scripts by the first byte of a letter's UTF-8 form: 1 Latin, 2 Greek, 3 Cyrillic, 4 Hebrew,
# 5 Arabic, 6 South and South-East Asian, 7 Georgian and other alphabets, 8 Han and kana, 9 Hangul.
_SCRIPT = np.zeros(256, np.uint8)
for _bytes, _script in (((65, 91), 1), ((97, 123), 1), ((0xC3, 0xCC), 1), ((0xCE, 0xD0), 2), ((0xD0, 0xD5), 3),
                        ((0xD6, 0xD8), 4), ((0xD8, 0xDC), 5), ((0xE0, 0xE1), 6), ((0xE1, 0xE2), 7),
                        ((0xE3, 0xEA), 8), ((0xEA, 0xEE), 9)):
    _SCRIPT[slice(*_bytes)] = _script
SCRIPTS = 10
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket and script at each byte of the text, and where its words begin.

    A word owns the trigrams centred on its bytes, white space at both ends included.
    """
    lowered = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    space = _SPACE[lowered]
    wide = np.where(space, 32, lowered).astype(np.uint32)
    mixed = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761)
    starts = np.flatnonzero(space[:-2] & ~space[1:-1])
    return mixed >> np.uint32(32 - BUCKET_BITS), _SCRIPT[lowered[1:-1]], starts


class LanguageModel:
    """Log-probabilities of trigrams, and the scripts each language is written in."""

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        if self.names:
            table = np.stack([counts[n] for n in self.names], axis=1).astype(float) + 0.1
            self.logs = np.log(table / table.sum(axis=0)).astype(np.float32)
            seen = np.stack([scripts[n] for n in self.names], axis=1).astype(float)
            share = seen / np.maximum(seen[1:].sum(axis=0), 1)
            self.barred = np.where(share >= 0.01, 0, _RULED_OUT)
            self.barred[0] = 0
            # A script that no language uses rules nobody out.
            self.barred[(self.barred < 0).all(axis=1)] = 0

    def word_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Scores (words, languages) and letters of each word."""
        bucket, script, starts = trigrams(text)
        if not len(starts):
            return np.zeros((0, len(self.names))), np.zeros(0, int)
        owned = script > 0
        logs = np.where(owned[:, None], self.logs[bucket], 0)
        scores = np.add.reduceat(logs, starts, axis=0)
        letters = np.add.reduceat(owned.astype(int), starts)
        return scores + self.barred[np.maximum.reduceat(script, starts)], letters


def viterbi(scores: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """Best language of each word per text; all texts advance together, longest first."""
    order = np.argsort([-len(s) for s in scores], kind="stable")
    lengths = np.array([len(scores[i]) for i in order])
    if not len(order) or not lengths[0]:
        return [np.zeros(0, int) for _ in scores]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    offset = np.concatenate([[0], np.cumsum(active)])
    # Words of equal place lie side by side.
    rank = np.repeat(np.arange(len(order)), lengths)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat = np.empty((lengths.sum(), scores[0].shape[1]), np.float32)
    target = offset[place] + rank
    flat[target] = np.concatenate([scores[i] for i in order])

    stay = np.empty(flat.shape, bool)
    leader = np.empty(len(flat), np.int16)
    value = np.zeros((len(order), flat.shape[1]), np.float64)
    for at, count in enumerate(active):
        now, span = value[:count], slice(offset[at], offset[at + 1])
        top = now.max(axis=1, keepdims=True)
        leader[span] = now.argmax(axis=1)
        np.greater_equal(now, top - switch, out=stay[span])
        np.maximum(now, top - switch, out=now)
        now += flat[span]
    state = value.argmax(axis=1)
    labels = np.empty(len(flat), np.int16)
    for at in range(len(active) - 1, -1, -1):
        count, span = active[at], slice(offset[at], offset[at + 1])
        now = state[:count]
        labels[span] = now
        state[:count] = np.where(stay[span][np.arange(count), now], now, leader[span])
    split = np.split(labels[target], np.cumsum(lengths)[:-1])
    found: list = [None] * len(scores)
    for i, part in zip(order, split):
        found[i] = part
    return found


def fit_languages(docs: DataFrame, train_on: Column, rows: int = LABELLED_ROWS) -> LanguageModel:
    """Trigram counts of at most ``rows`` documents per language, chosen by a hash of their ids."""
    known = docs.where(train_on & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = known.select("doc_id", "lang")
    names = [r["lang"] for r in ids.select("lang").distinct().collect()]
    chosen = None
    for name in names:
        part = ids.where(F.col("lang") == name).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return LanguageModel({}, {})
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
                bucket, script, _ = trigrams(text)
                counts = held.setdefault(lang, np.zeros((1 << BUCKET_BITS) + SCRIPTS, np.int64))
                counts[:-SCRIPTS] += np.bincount(bucket[script > 0], minlength=1 << BUCKET_BITS)
                counts[-SCRIPTS:] += np.bincount(script, minlength=SCRIPTS)
        for lang, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), pa.array(some), pa.array(counts[some])],
                                             ["lang", "place", "n"])

    found = sample.select("lang", "text").mapInArrow(run, "lang string, place long, n long")
    table = found.groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    counts, scripts = {}, {}
    for lang, part in table.groupby("lang"):
        whole = np.zeros((1 << BUCKET_BITS) + SCRIPTS)
        whole[part["place"]] = part["n"]
        counts[lang], scripts[lang] = whole[:-SCRIPTS], whole[-SCRIPTS:]
    return LanguageModel(counts, scripts)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text.decode())


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each row of ``docs``.

    ``spans`` are runs of words of one language: ``lang, first_word, words``.  ``lang_pred`` is
    the language with most letters and ``score`` its share of them.  A text that is null or has no
    letter is ``und`` with score 0 and no spans, and so is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            whole = [t if model.names and has_letter(t) else b"" for t in texts(batch)]
            scored = [model.word_scores(t) if t else (np.zeros((0, len(model.names))), None) for t in whole]
            names, shares, spans = [], [], []
            for (_, letters), path, text in zip(scored, viterbi([s for s, _ in scored], switch), whole):
                if not text:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    spans.append([])
                    continue
                weight = np.bincount(path, np.maximum(letters, 1e-6), len(model.names))
                names.append(model.names[weight.argmax()])
                shares.append(float(weight.max() / weight.sum()))
                first = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
                many = np.diff(np.append(first, len(path)))
                spans.append([{"lang": model.names[path[f]], "first_word": f, "words": m}
                              for f, m in zip(first.tolist(), many.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, spans_type)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, "
             "spans array<struct<lang: string, first_word: long, words: long>>")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = remainder("doc_id", 3) == 1
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
