"""The stages from documents to sequences, and the held-out columns of the jobs.  All texts are made up."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from parcelrisk.llm import language, quality_classifier, toxicity

STEMS = [a + b for a in ("ban", "dor", "fil", "gor", "kam", "lun", "mer", "pol", "rin", "sat") for b in ("a", "el", "io", "or", "us", "en")]


def prose(seed, words=80):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(STEMS) + rnd.choice(STEMS) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, junk, copies, a benchmark passage and a card number, with odd rows among them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(120)}
    texts |= {i: " ".join(w + "###" for w in prose(i).split()) for i in range(200, 260)}
    texts |= {300: texts[7], 301: texts[7], 302: texts[8].replace(texts[8].split()[40], "edited", 1)}
    item = prose(999, 40)
    texts |= {310: prose(310, 30) + " " + item + " " + prose(311, 30), 320: prose(320) + " card 4041894974608795", 330: None, 331: ""}
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), int(i % 10 == 0)) for i in [*range(100), *range(200, 250)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect_and_clean_texts_arrive_whole(spark, corpus, monkeypatch):
    kept, real = [], corpus_pipeline.materialize

    def materialize(df, label):
        kept.append(real(df, label))
        return kept[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize)
    pieces = corpus_pipeline.run(spark, corpus).collect()
    good, single, clean, safe, _ = [{r.doc_id for r in df.select("doc_id").collect()} for df in kept]
    assert good == {*range(120), 300, 301, 302, 310, 320}
    assert single == {*range(120), 310, 320}
    assert clean == safe == {*range(120), 320}
    assert "4041894974608795" not in kept[3].where("doc_id = 320").first().text
    assert kept[3].columns == spark.read.parquet(f"{corpus}/documents.parquet").columns
    lengths = {}
    for p in pieces:
        lengths.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
    assert set(lengths) == clean
    for own in lengths.values():
        at = 0
        for start, length, total in sorted(own):
            assert start == at
            at += length
        assert at == total


@pytest.mark.parametrize("job, divisor, held", [(toxicity.toxicity_job, 5, 0), (language.language_job, 3, 1),
                                                (quality_classifier.quality_classifier_job, 3, 1)])
def test_jobs_mark_the_documents_they_did_not_learn_from(spark, corpus, job, divisor, held):
    rows = job(spark, corpus).collect()
    assert len(rows) == spark.read.parquet(f"{corpus}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == held) and 0 <= r.score <= 1


def test_held_out_labels_do_not_reach_the_scores(spark, corpus):
    """Turning the labels of the held-out documents around changes no score."""
    docs, labels = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    turned = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = ({r.doc_id: r.score for r in quality_classifier.score_quality(docs, own, ~held).collect()} for own in (labels, turned))
    assert first == second
