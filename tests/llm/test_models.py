"""Quality rules learnt from trees, vector codes and the conversation trie, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.llm import conversation_trie, jobs, quality_classifier, vector_codes


def test_quality_scores_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.quality_scores(spark, folder)
    assert scores.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r["doc_id"]: r for r in scores.collect()}
    labels = {r["doc_id"]: r["quality"] for r in jobs.read(spark, folder, "labels").collect()}
    assert len(rows) == jobs.read(spark, folder, "documents").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    held_out = [(labels[k], r["predicted"]) for k, r in rows.items() if r["held_out"] and k in labels]
    good = [predicted for label, predicted in held_out if label == 1]
    bad = [predicted for label, predicted in held_out if label == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.25


def test_rules_follow_the_paths_of_a_tree(spark):
    tree = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 0 <= 10.0)
   If (feature 1 <= 2.5)
    Predict: 0.0
   Else (feature 1 > 2.5)
    Predict: 1.0
  Else (feature 0 > 10.0)
   If (feature 0 <= 20.0)
    Predict: 1.0
   Else (feature 0 > 20.0)
    Predict: 0.0
"""
    first, second = quality_classifier.STATISTICS[:2]
    wanted = [
        ((), ((first, 10.0),)), ((), ((first, 10.0), (second, 2.5))), (((second, 2.5),), ((first, 10.0),)),
        (((first, 10.0),), ()), (((first, 10.0),), ((first, 20.0),)), (((first, 20.0),), ()),
    ]
    rules = quality_classifier.tree_rules(tree)
    assert [(r.above, r.at_most) for r in rules] == [(a, tuple(sorted(b))) for a, b in wanted]
    classifier = quality_classifier.Classifier(0.5, ((rules[0], 1.0), (rules[2], -2.0)))
    table = spark.createDataFrame([(5.0, 1.0), (5.0, 3.0), (15.0, 3.0)], f"{first} double, {second} double")
    found = [r[0] for r in table.select(classifier.score()).collect()]
    assert found == pytest.approx([1 / (1 + np.exp(-x)) for x in (1.5, -0.5, 0.5)])


def test_quality_of_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(3, None), (None, 1)], "doc_id long, quality int")
    classifier = quality_classifier.fit_classifier(odd_docs, labels)
    rows = quality_classifier.score_quality(odd_docs, classifier).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_classifier.score_quality(odd_docs.limit(0), classifier).count() == 0
    unlabelled = quality_classifier.fit_classifier(odd_docs, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score_quality(odd_docs, unlabelled).collect()} == {0.5}
    all_good = quality_classifier.fit_classifier(odd_docs, labels.where("quality = 1"))
    assert {r["score"] > 0.9 for r in quality_classifier.score_quality(odd_docs, all_good).collect()} == {True}


def brute_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = np.floor(256 * vectors).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if turn < rounds else ():
            own = nearest[:, part] == entry
            if own.any():
                books[part, entry] = cut[own, part].sum(axis=0) // own.sum()
    return books, nearest, apart.min(axis=2).sum(axis=1)


def test_vector_codes(spark):
    # Few distinct components, so that many entries are equally near.
    values = np.random.default_rng(2).integers(-3, 4, (400, 12)) / 16
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [1.0] * 8]
    table = spark.createDataFrame(
        rows + [(1000 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, code string"
    ).repartition(5)
    books = vector_codes.train_codebooks(table, parts=4, entries=20, rounds=3)
    wanted, nearest, errors = brute_codes(values, 4, 20, 3)
    assert (books.entries == wanted).all()
    assert books.digest() == hashlib.sha256(",".join(str(x) for x in wanted.ravel()).encode()).hexdigest()
    found = sorted(vector_codes.encode_vectors(table, books).collect())
    assert found == [(i, "".join(f"{x:02x}" for x in nearest[i]), errors[i]) for i in range(400)]
    restored = np.array([vector_codes.decode(r["code"], books) for r in found])
    apart = ((np.floor(256 * values) - 256 * restored) ** 2).sum(axis=1)
    assert apart == pytest.approx(errors)
    assert vector_codes.train_codebooks(table.where("vec_id >= 1000 and vec_id < 1006")) is None
    with pytest.raises(ValueError):
        vector_codes.train_codebooks(table, parts=5)


def test_compressed_vectors(spark, corpus_folder, odd_corpus_folder):
    for folder in (corpus_folder, odd_corpus_folder):
        table = jobs.compressed_vectors(spark, folder)
        assert [name for name, _ in table.dtypes] == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        labels = {r["vec_id"]: r["label"] for r in jobs.read(spark, folder, "embeddings").collect()}
        rows, by_label = table.collect(), collections.Counter()
        for r in rows:
            by_label[labels[r["vec_id"]]] += r["error"]
        assert rows and all(r["label_error"] == by_label[labels[r["vec_id"]]] for r in rows)


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes from the members of every beginning."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        inner, keys = children[node], members[node]
        leaves[node] = sum(leaves[c] for c in inner) or 1
        saved[node] = (len(keys) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in inner)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        if node:
            children[node[:-1]].append(node)
        rows.append((
            min(keys), len(node), parent, len(keys), len(inner), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def turn_rows(conversations):
    """Turns in reverse order, with a row that only names each conversation."""
    return [(k, None, None, None) for k in conversations] + [
        (k, i, role, text) for k, turns in conversations.items() for i, (role, text) in reversed(list(enumerate(turns)))
    ]


@pytest.mark.parametrize("container", [1000, 10, 1])
def test_conversation_trie(spark, monkeypatch, container):
    # Made-up chats over few turns, so that many begin alike; many copies, a long one, some without turns.
    monkeypatch.setattr(conversation_trie, "CONTAINER", container)
    rng = np.random.default_rng(6)
    said = [("user", "hi"), ("bot", "hi"), ("user", ""), ("", "hello there"), ("user", "é🙂"), ("us", "er hi")]
    conversations = {
        int(k): [said[int(x)] for x in rng.integers(0, 1 + k % 6, rng.integers(0, 7))] for k in rng.permutation(150)
    }
    conversations |= {1000 + i: [said[0], said[1], said[2]] for i in range(80)}
    conversations |= {2000 + i: [said[3]] * (60 + i) for i in range(5)}
    table = spark.createDataFrame(turn_rows(conversations), "conv_id long, turn int, role string, text string")
    found = conversation_trie.conversation_trie(table.withColumn("depth", F.lit("x")).repartition(4))
    assert found.columns == [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_trie(conversations)


def test_conversation_trie_of_odd_turns(spark):
    rows = [(None, 1, "user", "a"), (1, 2, None, None), (1, 1, "user", None), (2, 1, "user", ""), (2, 2, "", ""), (3, None, "x", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = sorted((tuple(r) for r in conversation_trie.conversation_trie(table).collect()), key=str)
    assert found == brute_trie({1: [("user", ""), ("", "")], 2: [("user", ""), ("", "")], 3: []})
    assert conversation_trie.conversation_trie(table.limit(0)).count() == 0
