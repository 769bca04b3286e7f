"""Document operators against brute force, exact round trips and held-out accuracy.

All texts, labels and personal data below are made up for these tests.
"""

import os
import random
import re
import statistics

import numpy as np
import pytest

from parcelrisk.llm import decontamination, language, packing, pseudonyms, quality_rules, token_counts, toxicity
from parcelrisk.llm.near_duplicates import near_duplicates, required_matches

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD = [None, "", " \n\t ", "one", "a <|endoftext|> b", "Ünïcode ΑΣ 日本語 🙂🙂", "x" * 30_000, "x" * 30_000]


def prose(seed, words=60, vocabulary=4_000):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    found = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = [low if f == high else f for f in found]
    return [(i, len(s), found[i], found[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    """Chains of edits, exact copies and small blocks, so that groups are split into cells."""
    from parcelrisk.llm import near_duplicates as module

    monkeypatch.setattr(module, "POSTING_BLOCK", 8)
    monkeypatch.setattr(module, "SHINGLE_BLOCK", 600)
    texts, rnd = [*ODD], random.Random(5)
    for seed in range(12):
        words = prose(seed).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = f"edit{rnd.random()}"
    texts += [prose(3)] * 20
    got = near_duplicates(documents(spark, texts), shingle_words=3, percent=85)
    assert sorted(map(tuple, got.collect())) == brute_components(texts, 3, 85)


def test_no_documents_and_null_ids(spark):
    docs = documents(spark, ["a b c", "a b c"]).selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "1 AS component_id")
    assert [r.kept for r in near_duplicates(docs).collect()] == [True, True]
    assert near_duplicates(docs.where("false")).count() == 0
    assert required_matches(0.85) > required_matches(0.5)


def test_text_counts_and_repeated_windows():
    words = "a b c d e x a b c d e".split()
    assert quality_rules.repeated_words(quality_rules.WordHashes().all([w.encode() for w in words])) == 10
    counts = quality_rules.text_counts("é #b\n\n é #b\nA!".encode(), quality_rules.WordHashes())
    assert dict(zip(quality_rules.COUNTS, counts)) == {
        "n_words": 5, "word_chars": 8, "n_symbols": 2, "n_dup_lines": 0, "n_repeat_words": 0,
        "n_lines": 3, "n_upper": 1, "n_marks": 1, "n_digits": 0}


def test_quality_rules_find_the_planted_fault(spark):
    texts = [prose(i) if i % 4 else prose(i).replace(" ", "### ") for i in range(120)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(90)] + [(None, 0), (5, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(kept[i] == bool(i % 4) for i in range(120)) and not any(kept[i] for i in range(120, len(texts)))
    unlabelled = quality_rules.judge_quality(docs, labels.where("false")).where("kept").count()
    assert unlabelled == 120


def test_benchmark_passages_are_found_through_edits(spark):
    items = [prose(1000 + i, 30) for i in range(5)]
    edited = items[1].split()
    edited[7], edited[20] = "other", "words"
    del edited[13]
    texts = [prose(1), f"{prose(2)} {items[0]} {prose(3)}", f"{prose(4)} {' '.join(edited).upper()}", *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)} and found[1, 0] == 1.0 > found[2, 1] > 0.7
    assert decontamination.contaminated(documents(spark, texts), benchmark.where("false")).count() == 0


@pytest.mark.parametrize("copied", [False, True])
def test_heavily_edited_benchmark_passages_are_found(spark, copied):
    """Every passage that reaches the score, also if no two of its words stand side by side any more."""
    items, rnd = [prose(2000 + i, 30, 600) for i in range(20)], random.Random(3)
    texts, wanted = [], set()
    for i, item in enumerate(items):
        for share in (0.2, 0.25, 0.3):
            words = item.split()
            for at in rnd.sample(range(30), round(30 * share)):
                words[at] = f"edit{rnd.random()}"
            wanted.add((len(texts), i))
            texts.append(f"{prose(i, 40, 600)} {' '.join(words)} {prose(i + 50, 40, 600)}")
    wanted.add((len(texts), 0))
    texts.append(" between ".join(items[0].split()))
    whole = [f"{prose(9)} {item}" for item in items] if copied else []
    wanted |= {(len(texts) + i, i) for i in range(len(whole))}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts + whole), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / (2 * len(a))


def test_alignment_matches_the_plain_table():
    rnd = np.random.default_rng(1)
    for _ in range(30):
        a, b = rnd.integers(0, 4, 12), rnd.integers(0, 4, 17)
        assert decontamination.align(a, b)[0] == plain_alignment(a, b)


@needs_tokenizers
def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [*ODD, "I'll don't 12 345,  \n\n x  ", "naïve café " * 30]
    wanted = [len(e.ids) for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = sorted(token_counts.count_tokens(documents(spark, texts), file).collect())
    assert [r.n_tokens for r in got] == wanted
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


@needs_tokenizers
def test_packing_counts_the_documents_of_every_token(spark):
    """A word of 20,003 documents is counted in all of them, however they are dealt to tasks."""
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    words = packing.WordTokens(source)
    rows = spark.range(0, 30_000, 1, 3).selectExpr("id AS doc_id", "if(id < 20003, 'river river', 'stone') AS text")
    stored = packing.encoded(rows, spark.sparkContext.broadcast(source))
    spread = packing.token_spread(stored, len(words.closing))
    river, stone = (set(ids.tolist()) - {packing.END_OF_TEXT} for ids in words.encode([b"river", b"stone"]))
    assert {int(spread[t]) for t in river - stone} == {20_003} and {int(spread[t]) for t in stone - river} == {9_997}
    assert spread[packing.END_OF_TEXT] == 30_000


def test_packing_holds_each_token_once(spark):
    import zlib

    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD, *[prose(i, 50 + 40 * i) for i in range(40)]]
    tokens = [[*e.ids, 2] for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    places, sequences = {}, {}
    for r in packing.pack_documents(documents(spark, texts), file).collect():
        ids = np.array(tokens[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(ids.tobytes()), len(tokens[r.doc_id]))
        places.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found, whole in ((places, {i: len(t) for i, t in enumerate(tokens)}), (sequences, None)):
        for name, parts in found.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == whole[name] if whole else at <= 4096 and at & (at - 1) == 0
    assert len(places) == len(texts)


@needs_tokenizers
def test_related_documents_meet_across_partitions(spark, monkeypatch):
    """Topics are dealt over all partitions in turn, and a shard holds far less than all documents."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    topics = "volcano guitar penguin bicycle cathedral diamond elephant football".split()
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(["the", "of", "and", "with", "from", topics[i % 8]]) for _ in range(400)) for i in range(400)]
    docs = documents(spark, texts).repartition(16)
    sequences = {}
    for r in packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect():
        sequences.setdefault(r.sequence_id, []).append(r.doc_id % 8)
    alike = sum(max(map(own.count, own)) for own in sequences.values())
    assert alike > 0.85 * sum(map(len, sequences.values()))


@needs_tokenizers
def test_words_encoded_apart_equal_whole_texts():
    """Letters that change their number of parts when normalised, and every character beside others."""
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    signs = [chr(c) for c in (*range(0x21, 0xD7FF), *range(0xE000, 0x1FFFF))]
    texts = ["İstanbul İ. plain word", "don't DON'T it's. ''s x's's", "\ufb01 \ufb1d\ufb1d. \u2126 A\u030a e\u0301",
             "B<|endoftext|>C C<|END", *ODD, "".join(signs), " ".join(s + "." for s in signs), " ".join(s + "b" for s in signs)]
    library, words = Tokenizer.from_str(source), packing.WordTokens(source)
    for text in texts * 2:
        wanted = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert words.encode([text and text.encode()])[0].tolist() == wanted


@needs_tokenizers
def test_words_with_punctuation_are_learned_from_their_parts(monkeypatch):
    """The tokenizer gets each run of letters once, whatever punctuation follows it."""
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        words, given = packing.WordTokens(file.read()), []
    encode = words._in_one_text
    monkeypatch.setattr(words, "_in_one_text", lambda plain: given.extend(plain) or encode(plain))
    words.encode([b"river, stone. river", b"River; (stone) stone!?"])
    assert sorted(given) == ["river", "stone"]


def test_telling_terms_are_rare_in_others_and_frequent_in_their_text():
    rarity = np.array([0.1, 2.0, 2.0, 3.0])
    docs = [np.array(ids, np.uint16) for ids in ([0, 1, 2, 2, 0], [3, 0, 0], [0], [2, 1])]
    first, second = packing.telling_terms(docs, rarity)
    assert first.tolist() == [2, 3, 0, 1] and second.tolist() == [1, 0, 0, 2]


def test_neighbours_rank_shared_rare_terms_first():
    docs = [np.array(x, np.uint32) for x in ([1, 2, 3, 9], [5, 6, 7, 9], [1, 2, 8, 9], [4, 4, 4, 9])]
    best = packing.Neighbours(docs).of(docs[0], np.array([False, True, True, True]), 3)
    assert best[0] == 2


def test_neighbours_are_ranked_by_all_terms():
    """The first document's 30 repeated terms tell most, but the last one shares 200 others."""
    seed = np.array([*range(30)] * 3 + [*range(30, 230)], np.uint32)
    docs = [seed, np.array([*range(10), *range(300, 490)], np.uint32), np.arange(30, 230, dtype=np.uint32)]
    docs += [np.arange(500 + 200 * i, 700 + 200 * i, dtype=np.uint32) for i in range(5)]
    assert packing.Neighbours(docs).of(seed, np.arange(8) > 0, 2).tolist() == [2, 1]


def test_pseudonyms_keep_formats_and_links(spark):
    card, text = "4041894974608795", "pay {0} or {0}, mail und.34@mail7.example.com, +1 (217) 555-7713 23.25.14.120 078-05-1120"
    texts = [text.format(card), f"{card} on 2017-03-04 and 31.12.1999", "4041894974608796 999.1.1.1 2017-13-41 v2.0", *ODD]
    rows = sorted(pseudonyms.pseudonymize(documents(spark, texts).selectExpr("*", "1 AS kept"), "test key").collect())
    new = [r.text for r in rows]
    shape = r"pay (\d{16}) or \1, mail [a-z]{3}\.\d\d@mail7\.example\.com, \+1 \(\d{3}\) \d{3}-\d{4} (\d+\.){3}\d+ \d{3}-\d\d-\d{4}"
    other = re.fullmatch(shape, new[0])[1]
    digits = [int(c) for c in reversed(other)]
    assert other != card and new[1].startswith(other)
    assert sum(digits[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) % 10
    assert re.search(r" on 20\d\d-\d\d-\d\d and \d\d\.\d\d\.19\d\d$", new[1])
    assert new[2:] == texts[2:]


def test_values_written_in_several_ways_stay_linked(spark):
    """Made-up numbers; the digits of one value get the same new digits in every notation."""
    ways = {"card": ["4041894974608795", "4041 8949 7460 8795", "4041-8949-7460-8795"],
            "phone": ["+1 (217) 555-7713", "+12175557713", "217-555-7713", "(217) 555-7713"],
            "mail": ["Anna.Lee@example.com", "anna.lee@example.com", "ANNA.LEE@example.com"]}
    texts = [f"see {v} now" for values in ways.values() for v in values] + ["version 1.2.3.4 and firmware: 10.0.0.1"]
    frame = pseudonyms.pseudonymize(documents(spark, texts), "test key")
    new = [r.text for r in frame.orderBy("doc_id").collect()]
    assert new.pop() == texts[-1]
    at = 0
    for kind, values in ways.items():
        found = new[at:at + len(values)]
        at += len(values)
        bare = {re.sub(r"[^0-9a-z@]", "", t[4:-4].replace("+1", "").lower()) for t in found}
        assert len(bare) == 1 and all(re.sub(r"\w", "x", a) == re.sub(r"\w", "x", f"see {b} now") for a, b in zip(found, values))
        assert not set(found) & set(texts), kind
    assert "test key" not in frame._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(frame, "")


def test_social_security_numbers_stay_possible_and_distinct(spark):
    from pyspark.sql import functions as F

    df = spark.range(4_000).select(F.format_string("%03d-%02d-%04d", 1 + F.col("id") * 7 % 899, 1 + F.col("id") % 99,
                                                   1 + F.col("id") * 13 % 9999).alias("text"))
    old = [r.text for r in df.collect()]
    new = [r.text for r in pseudonyms.pseudonymize(df, "test key").collect()]
    valid = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    assert all(valid.fullmatch(n) for n, o in zip(new, old) if valid.fullmatch(o))
    assert len(set(new)) == len(set(old))


def test_permutation_of_numbers_is_one_to_one(spark):
    from pyspark.sql import functions as F

    df = spark.range(77).select(pseudonyms.permuted_number(F.col("id"), 7, 11, F.lit("k"), "n").alias("v"))
    assert sorted(r.v for r in df.collect()) == list(range(77))


def test_toxicity_learns_sentences_from_document_labels(spark):
    def text(i):
        parts = [prose(i * 10 + k, 12, 300) for k in range(5)]
        if i % 3 == 0:
            parts[i % 5] += " you wretchedling"
        return ". ".join(parts) + "."

    docs = documents(spark, [text(i) for i in range(240)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert statistics.mean(rows[i].predicted == int(i % 3 == 0) for i in range(160, 240)) > 0.95
    assert all("wretchedling" in s for i in range(160, 240) for s in rows[i].offending)
    assert rows[240].score == rows[241].score == 0.0
    assert toxicity.noisy_or(np.array([0.5, 0.5])) == pytest.approx(0.75)


def test_languages_of_whole_texts_and_spans(spark):
    from pyspark.sql import functions as F

    stock = {"en": "the of and with that this from have which their", "de": "der und nicht ein mit sich auch über für wird",
             "ru": "это что как его она они был для"}

    def text(lang, seed, words=40):
        rnd = random.Random(seed)
        return " ".join(rnd.choice(stock[lang].split()) for _ in range(words))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(stock) * 20)]
    mixed = text("en", 1) + " " + text("ru", 2, 20)
    rows += [(100, mixed, None), (101, "12 34 !", "en"), (102, None, "en"), (103, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, F.col("doc_id") < 30)
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:60])
    assert [tuple(s) for s in got[100].spans] == [("en", 0, 40), ("ru", 40, 20)]
    assert {(got[i].lang_pred, got[i].score) for i in (101, 102, 103)} == {("und", 0.0)}
    none = language.fit_languages(docs, F.lit(False))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_viterbi_matches_every_path():
    from itertools import product

    rnd = np.random.default_rng(2)
    scores = [rnd.normal(0, 3, (n, 3)) for n in (5, 0, 2, 6)]
    for own, path in zip(scores, language.viterbi(scores, 2.0)):
        def worth(p, own=own):
            return sum(own[i, s] for i, s in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert worth(path) == pytest.approx(max(map(worth, product(range(3), repeat=len(own)))), abs=1e-4)
