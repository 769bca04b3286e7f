"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on two thirds of the labelled
rows, prunes it on the rest, removes what it covers and goes on.  The list becomes one ordered
Spark ``CASE WHEN`` expression over the statistics, which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .sampling import labelled_sample
from .words import WordHashes, grams, texts

LABELLED_ROWS = 20_000
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks", "n_digits"]
_SPACE = [9, 10, 11, 12, 13, 32]
_SYMBOLS = list(b"#*$%&|<>")


def text_counts(text: bytes | None, hashes: WordHashes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * len(COUNTS)
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code_points = len(text) - int(of_byte[0x80:0xC0].sum())
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return (len(words), code_points - int(of_byte[_SPACE].sum()), int(of_byte[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(hashes.all(words)), len(lines),
            int(of_byte[65:91].sum()), int(of_byte[33]), int(of_byte[48:58].sum()))


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    if len(hashes) <= window:
        return 0
    runs = grams(hashes, window)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` for its ``text``; columns of those names are replaced."""
    kept = docs.drop(*COUNTS)
    width = len(COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = np.array([text_counts(t, hashes) for t in texts(batch)], np.int64).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)],
                                             [*batch.schema.names, *COUNTS])

    counts = [StructField(name, LongType()) for name in COUNTS]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *counts]))


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def features() -> dict[str, Column]:
    """What rules may test: shares that do not depend on a text's length."""
    return {
        "chars_per_word": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": _ratio("n_repeat_words", "n_words"),
        "upper_share": _ratio("n_upper", "word_chars"),
        "marks_per_word": _ratio("n_marks", "n_words"),
        "digit_share": _ratio("n_digits", "word_chars"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def expression(self) -> Column:
        v = features()[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: list[Condition], values: dict[str, np.ndarray], rows: int) -> np.ndarray:
    hit = np.ones(rows, bool)
    for condition in rule:
        hit &= condition.holds(values)
    return hit


def _thresholds(v: np.ndarray) -> np.ndarray:
    """Midpoints between neighbouring distinct values, at most 64 of them."""
    distinct = np.unique(v)
    middles = (distinct[1:] + distinct[:-1]) / 2
    return middles[np.linspace(0, len(middles) - 1, min(64, len(middles))).astype(int)] if len(middles) else middles


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    rule, inside = [], np.ones(len(bad), bool)
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 0.0
        for name, v in values.items():
            for threshold in _thresholds(v[inside]):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    hit = inside & condition.holds(values)
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain + 1e-9:
                        best, gain = condition, g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                least_rows: int = 3) -> list[list[Condition]]:
    """Ordered conjunctions that mark bad rows, most useful first.

    A rule is kept only if, on the rows it was not grown on, at least ``precision`` of what it
    covers is bad; the first that is not ends the list.  No bad or no good rows: no rules.
    """
    rules: list[list[Condition]] = []
    rows = len(bad)
    left = np.ones(rows, bool)
    held = np.arange(rows) % 3 == 2
    while (left & bad).sum() >= least_rows and (left & ~bad).any():
        grown_on, pruned_on = left & ~held, left & held
        rule = _grow({k: v[grown_on] for k, v in values.items()}, bad[grown_on])

        def worth(size: int) -> float:
            hit = _covers(rule[:size], values, rows) & pruned_on
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        hit = _covers(rule, values, rows) & left
        if worth(len(rule)) < 2 * precision - 1 or (hit & bad).sum() < least_rows:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for rows to keep: the rules in order, the first that holds rejects."""
    if not rules:
        return F.lit(True)
    cases = None
    for rule in rules:
        test = rule[0].expression()
        for condition in rule[1:]:
            test = test & condition.expression()
        cases = F.when(test, False) if cases is None else cases.when(test, False)
    return cases.otherwise(True)


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Rules learned from at most ``rows`` documents whose ``quality`` is labelled 0 or 1."""
    sample = text_statistics(labelled_sample(docs, labels, "quality", rows)).where(~base_failed())
    table = sample.select("label", *[c.alias(k) for k, c in features().items()]).toPandas()
    table = table.sample(frac=1, random_state=1) if len(table) else table
    return learn_rules({k: table[k].to_numpy(float) for k in features()}, (table["label"] == 0).to_numpy())


def judge_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with the text counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rules.  Repeated rows are judged alike;
    all columns of ``docs`` stay except those whose names the result needs.
    """
    return (text_statistics(docs.drop("base_failed", "kept"))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(fit_quality_rules(docs, labels, rows))))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts and whether the learned rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")
