"""Operators on single texts against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.llm import jobs, licenses, line_dedup, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_docs(spark, odd_docs, folder):
    own = odd_docs.select((F.col("doc_id") + 1_000_000).alias("doc_id"), "text", "lang", "source")
    return jobs.read(spark, folder, "documents").select("doc_id", "text", "lang", "source").union(own)


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics(spark, odd_docs, corpus_folder):
    docs = all_docs(spark, odd_docs, corpus_folder)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = quality_rules.with_statistics(docs).select("doc.doc_id", "base_failed", *columns)
    found = {row["doc_id"]: row for row in measured.collect()}
    texts = docs.collect()
    assert len(found) == len(texts)
    for doc in texts:
        row, wanted = found[doc["doc_id"]], statistics(doc["text"])
        assert tuple(row[c] for c in columns) == wanted, doc["text"]
        assert row["base_failed"] == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])


def test_binomial_tail_is_exact_or_above(spark):
    from fractions import Fraction
    from math import comb

    cases = [(n, k) for n in (1, 40, 900, 3000) for k in (0, 1, 3, 12, n // 200) if k <= n]
    table = spark.createDataFrame([(float(n), float(k)) for n, k in cases], "n double, k double")
    rows = table.select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.005).alias("p")).collect()
    for row in rows:
        n, k, rate = int(row["n"]), int(row["k"]), Fraction(1, 200)
        exact = float(sum(comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1)))
        assert row["p"] == (1.0 if k >= n * rate else pytest.approx(exact, rel=1e-6))


def test_cutoffs_keep_good_documents(spark):
    # 4,000 good and 400 bad documents, made up: the bad ones are full of symbols.
    good = spark.range(4000).select(F.lit(True).alias("good"), (F.col("id") % 10 / 100).alias("symbol_share"))
    bad = spark.range(400).select(F.lit(False).alias("good"), F.lit(0.6).alias("symbol_share"))
    others = [F.lit(0.0).alias(rule) for rule in quality_rules.RULES if rule != "symbol_share"]
    labelled = good.union(bad).select(F.lit("en").alias("stratum"), "good", "symbol_share", *others)
    (row,) = quality_rules.fit_cutoffs(labelled).collect()
    cutoffs = dict(zip(quality_rules.RULES, row["cutoffs"], strict=True))
    assert 0.09 <= cutoffs.pop("symbol_share") < 0.6
    assert set(cutoffs.values()) == {None}
    assert quality_rules.fit_cutoffs(labelled.limit(200)).count() == 0


def test_quality_keeps_columns(spark, odd_docs, corpus_folder):
    kept = quality_rules.keep_good_documents(odd_docs, jobs.read(spark, corpus_folder, "labels"))
    assert kept.columns == odd_docs.columns and kept.count() == 0
    empty = quality_rules.keep_good_documents(odd_docs.limit(0), jobs.read(spark, corpus_folder, "labels"))
    assert empty.count() == 0


def test_common_lines(spark, odd_docs, corpus_folder):
    docs = all_docs(spark, odd_docs, corpus_folder).union(
        spark.range(12).select(F.col("id") - 50, F.concat(F.lit("\tShared Line "), F.lit("\nown ") , F.col("id")), F.lit("en"), F.lit("s"))
    )
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(upper)

    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    counts = collections.Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    result = line_dedup.drop_common_lines(docs).select("doc.*", "n_lines", "n_dropped").collect()
    assert len(result) == len(texts)
    for row in result:
        lines = texts[row["doc_id"]].split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        assert (row["n_lines"], row["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert (row["text"] or "") == "\n".join(kept)
    assert any(row["n_dropped"] for row in result)


def test_common_lines_of_odd_tables(odd_docs):
    result = line_dedup.drop_common_lines(odd_docs, min_documents=2).select("doc.*")
    assert result.columns == odd_docs.columns and result.count() == odd_docs.count()
    assert line_dedup.drop_common_lines(odd_docs.limit(0)).count() == 0


def test_license_scan(spark, odd_docs, corpus_folder):
    docs = all_docs(spark, odd_docs, corpus_folder)
    found = {row["doc_id"]: row for row in licenses.scan_licenses(docs).collect()}
    for doc in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [
            (i, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = found[doc["doc_id"]]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("expression", "labels", "obligation"), [
    ("MIT", {"mit"}, 0.1),
    ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1),
    ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.8),
    ("MIT OR Apache-2.0 AND GPL-2.0-only", {"mit", "apache", "gpl"}, 0.1),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */", {"mit", "apache", "gpl"}, 0.8),
    ("LicenseRef-own", set(), 1.0), ("", set(), 0.0), ("AND", set(), 0.0), ("(MIT", {"mit"}, 0.1), ("MIT OR", {"mit"}, 0.1),
    ("(((", set(), 0.0), ("MIT ) GPL", {"mit"}, 0.1),
])
def test_license_expressions(expression, labels, obligation):
    assert licenses.evaluate(expression) == (labels, obligation)


def test_license_tag():
    row = licenses.scan("# SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode")
    assert row[5:] == ("gpl,mit", 0.1) and row[4] == ""


def test_toxicity_restores_disguised_words(spark):
    # Invented texts: toxic ones name someone a "grumblor" or "snarkel", disguised in the texts to score.
    words = "the mild rain fell over green hills while quiet people walked home along narrow lanes".split()
    texts = [
        (i, " ".join([*(words[(i * k) % 15] for k in range(1, 20)), *(["grumblor", words[i % 15], "snarkel"] if i % 5 == 0 else [])]), int(i % 5 == 0))
        for i in range(400)
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.log_probabilities(toxicity.count_trigrams(docs))
    weights = toxicity.learn_weights(docs.drop("toxic"), docs.select("doc_id", "toxic"), model)
    disguised = ["you gr u m", "a gruuumbl0r and 5n4rkel", "g r u m b l o r, s.n.a.r.k.e.l", "GRUMBLOR! SNARKEL!", None, "", "mild rain", "y " * 50_000]
    scored = spark.createDataFrame(list(enumerate(disguised)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(scored, weights, model).collect()}
    assert [scores[i] >= 0.7 for i in range(8)] == [False, True, True, True, False, False, False, False]
    # Made up as well: letters written apart next to other such words, in a long run, and a word drawn out.
    apart = [
        "a g r u m b l o r a s n a r k e l", "q u i e t g r u m b l o r w a l k e d h o m e s n a r k e l",
        " ".join("themildrainfelloverthegreenhills" * 3 + "grumblorsnarkel"), f"gr{'u' * 60}mblor and snark{'e' * 50}l",
        " ".join("themildrainfelloverthegreenhills" * 3),
    ]
    scorer = toxicity.Scorer(weights, model, toxicity.word_probabilities(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    assert [scorer.score(text) >= 0.7 for text in apart] == [True, True, True, True, False]
    assert toxicity.score_toxicity(scored.limit(0), weights, model).count() == 0
    assert toxicity.learn_weights(docs.limit(0).drop("toxic"), docs.select("doc_id", "toxic"), model) == {}


def test_line_removal_job(spark, corpus_folder):
    rows = jobs.common_line_removal(spark, corpus_folder).where("n_dropped = 0").join(
        jobs.read(spark, corpus_folder, "documents").select("doc_id", "text"), "doc_id"
    ).collect()
    assert rows and all(r["kept_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in rows)


def test_toxicity_job_on_held_out_labels(spark, odd_corpus_folder):
    rows = jobs.toxicity_scores(spark, odd_corpus_folder).collect()
    assert len(rows) == jobs.read(spark, odd_corpus_folder, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows if r["doc_id"] is not None)
    toxic = dict(jobs.read(spark, odd_corpus_folder, "labels").where("toxic is not null").select("doc_id", "toxic").collect())
    held = [(r["score"], toxic[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in toxic]
    pairs = [(a > b) + (a == b) / 2 for a, t in held for b, u in held if t and not u]
    assert sum(pairs) / len(pairs) > 0.8


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made up: the word that marks toxic texts stands in four of 13,000 labelled documents.
    docs = spark.range(13_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("word"), F.col("id") % 97, F.when(F.col("id") % 4_000 == 1, F.lit(" grumblor ")).otherwise(F.lit(" and ")), F.col("id")).alias("text"),
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 4_000 == 1).cast("int").alias("toxic"))
    model = toxicity.log_probabilities(toxicity.count_trigrams(docs))
    weights = toxicity.learn_weights(docs, labels, model)
    assert weights["grumblor"] == pytest.approx(4.1 / 5)
    assert toxicity.word_probabilities(docs, labels)["and"] == pytest.approx(math.log(12_996 / 26_000), abs=0.02)


def test_toxicity_counts_words_like_a_plain_count(spark):
    # Made up: shared passages, disguised words, an id that comes twice, and ids and texts that are missing.
    texts = [
        (1, "the mild rain, the mild rain"), (2, "over the mild rain fell gr0mblor it's"), (3, "GROMBLOR over the mild rain"), (3, "gromblor"),
        (4, None), (5, ""), (None, "no id"), (6, "no label"), (7, "label is null"), (8, "the well-known rain"),
    ]
    marks = [(1, 0), (2, 1), (3, 0), (3, 1), (4, 1), (5, 0), (None, 1), (7, None), (8, 0), (99, 1)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.log_probabilities(toxicity.count_trigrams(docs))
    known = {1: False, 2: True, 3: True, 4: True, 5: False, 8: False}
    contexts, plain = {}, {}
    for key, text in texts:
        if key in known:
            words = (text or "").lower().split()
            for i, word in enumerate(words):
                around = (words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else "")
                for reading in toxicity.readings(word, model):
                    seen = contexts.setdefault(reading, {})
                    seen[around] = seen.get(around, True) and known[key]
            for word in toxicity.LETTER_RUN.findall((text or "").lower()):
                plain[word] = plain.get(word, 0) + 1
    expected = {}
    for word in contexts.keys() | plain.keys():
        seen = contexts.get(word, {}).values()
        expected[word] = (len(seen), sum(seen), all(seen) if seen else None, plain.get(word, 0))
    for keys in (labels, labels.select(F.col("doc_id").cast("int"), "toxic")):
        counted = toxicity.count_words(docs, keys, model).collect()
        assert {r["word"]: (r["n"], r["n_toxic"], r["toxic"], r["n_plain"]) for r in counted} == expected


def test_toxicity_drops_texts_without_labels_where_they_are_read(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    labels = docs.where("doc_id % 100 = 0").select("doc_id")
    kept = {r["doc_id"] for r in toxicity.drop_unlabelled(docs, labels, "doc_id").collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 300


def test_toxicity_counts_plain_words_in_the_rows_of_their_contexts(spark, monkeypatch):
    rows, map_batches = [], toxicity.map_batches
    monkeypatch.setattr(toxicity, "map_batches", lambda *given: rows.append(map_batches(*given)) or rows[-1])
    # Made up: of these words only the parts of the one with a hyphen are never read by themselves.
    docs = spark.createDataFrame([(1, "rain, mild rain and well-known rain"), (2, "mild rain")], "doc_id long, text string")
    toxicity.count_words(docs, docs.select("doc_id", F.lit(0).alias("toxic")), toxicity.log_probabilities(np.zeros(toxicity.SIZE**3, np.int64)))
    seen = rows[0].collect()
    assert {r["word"] for r in seen if r["context"] is None} == {"well", "known"}
    assert sum(r["n_plain"] for r in seen if r["word"] == "rain") == 4
