"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, data_dir)``, works on all documents its predecessor kept and
returns a DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.llm.decontamination import contaminated
from parcelrisk.llm.near_duplicates import near_duplicates
from parcelrisk.llm.packing import pack_documents
from parcelrisk.llm.pseudonyms import pseudonymize, secret_key
from parcelrisk.llm.quality_rules import judge_quality
from parcelrisk.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the quality labels."""
    # The other columns travel as one, so that none of them meets a name the judging adds.
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    judged = judge_quality(rows, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.where("kept").select("text", "others.*").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies; a row that repeats another's id and text goes too."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data and lengths to match."""
    safe = pseudonymize(docs, secret_key())
    if "n_chars" in docs.columns:
        safe = safe.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
    return safe.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of one context window."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
