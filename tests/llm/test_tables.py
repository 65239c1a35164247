"""Operators on whole tables against plain Python versions, round trips and their own promises."""

from __future__ import annotations

import collections
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlake.llm import embedding_dedup, jaccard_join, jobs, mixing, packing, sharding, storage, token_files, tokenizing
from roadlake.llm.components import connected_components
from roadlake.llm.pairs import links_in_buckets
from roadlake.llm.text import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(name, text):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def groups(n, links):
    """Smallest member of each item's group."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_mix(spark, odd_docs, corpus_folder):
    docs = jobs.read(spark, corpus_folder, "documents").select("doc_id", "text", "source").union(
        odd_docs.select(F.col("doc_id") + 10_000, "text", "source"))
    sizes = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in docs.collect()}
    per_source = collections.Counter()
    for source, size in sizes.values():
        per_source[source] += size
    ordered = sorted((s for s in per_source if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}
    free, left, targets = set(ordered), 1.5 * sum(per_source.values()), {}
    while True:
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if level * weights[s] > 2 * per_source[s]}
        if not above:
            break
        for s in above:
            targets[s] = 2.0 * per_source[s]
            left -= targets[s]
        free -= above
    targets |= {s: level * weights[s] for s in free}

    rows = mixing.plan_mix(docs, word_count(F.col("text")), (3, 1, 2)).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(sizes)
    taken = collections.Counter()
    for r in rows:
        assert (r["source"], r["size"]) == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == per_source[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in ordered)

    mixed = mixing.mix_sources(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == collections.Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})
    assert mixing.mix_sources(odd_docs.limit(0), (3, 1, 2)).count() == 0


def test_shards(spark, odd_docs, corpus_folder):
    docs = jobs.read(spark, corpus_folder, "documents").select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    rows = sharding.assign_shards(docs, 5).select("doc.*", "size", "text_crc32", "shard", "slot").collect()
    assert len(rows) == docs.count()
    shard_of, slots, sizes = {}, collections.defaultdict(list), collections.Counter()
    for r in rows:
        content = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(content) + 1, zlib.crc32(content))
        assert shard_of.setdefault(content, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(sum(r["size"] for r in rows if r["text"] == t) for t in {r["text"] for r in rows})
    assert len(sizes) <= 5 and max(sizes.values()) <= sum(sizes.values()) / 5 + largest
    assert sharding.assign_shards(odd_docs.limit(0), 5).count() == 0


def test_shard_cuts_are_minimax(spark):
    rng = np.random.default_rng(3)
    for n, shards in ((1, 3), (7, 3), (12, 4), (12, 1)):
        sizes = rng.integers(1, 50, n).tolist()

        def fullest(cuts, sizes=sizes, n=n):
            bounds = [0, *cuts, n]
            return max(sum(sizes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True))

        best = {1: sum(sizes)}
        import itertools
        best = min(fullest(c) for k in range(shards) for c in itertools.combinations(range(1, n), k))
        table = spark.createDataFrame(list(enumerate(sizes)), "group int, size long")
        cuts = sharding.shard_cuts(table, shards)
        assert len(cuts) < shards and fullest(cuts) == best


def test_packing(spark, odd_docs, corpus_folder):
    docs = jobs.read(spark, corpus_folder, "documents").select("doc_id", "text").union(
        odd_docs.select(F.col("doc_id") + 10_000, "text"))
    wanted = {r["doc_id"]: tokens("byte_bpe_50k.json", r["text"]) for r in docs.collect()}
    pieces = packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json")).collect()
    found, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and p["doc_tokens"] == len(wanted[p["doc_id"]])
        found[p["doc_id"]][p["start"]] = ids
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, parts in found.items():
        assert [i for start in sorted(parts) for i in parts[start]] == wanted[doc]
    assert found.keys() == wanted.keys()
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(odd_docs.limit(0), jobs.tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(corpus_folder, name):
    # Made-up texts with special tokens' strings, odd white space, contractions, and letters that change when lowered.
    texts = [
        "a<|endoftext|>b c", "<|STARTOFTEXT|> <|startoftext|>x", "don't won'T it's we'll", "İstanbul ΑΣ ǅ ß Å e\u0301a \u0301b",
        "a\u00a0b c\x1cd \x85 e", "  two  spaces ", "\n\nx\n y", "12345 6a7 __x__ a.b,c!!", "🙂👍🏽 and 漢字かな", "\x00\x01 \ufeffx", "", None,
    ]
    import pyarrow.parquet as pq
    texts += pq.read_table(os.path.join(corpus_folder, "documents.parquet"), columns=["text"]).column(0).to_pylist()
    library = Tokenizer.from_file(jobs.tokenizer_file(name))
    found = tokenizing.word_tokenizer(jobs.tokenizer_file(name)).encode(texts)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_tokenizer_remembers_words_in_little_memory(name):
    encoder = tokenizing.WordTokenizer(jobs.tokenizer_file(name))
    # Made-up words, each of which is seen once.
    letters = str.maketrans("0123456789", "abcdefghij")
    tracemalloc.start()
    for i in range(0, 20_000, 500):
        encoder.encode([" ".join(str(k * 7_919 + 10**9).translate(letters) for k in range(i, i + 500))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 20_000 * 200


def test_best_fit_decreasing():
    lengths = np.random.default_rng(4).integers(1, 101, 400)
    sequences, offsets, used = packing.best_fit_decreasing(lengths, 100)
    rooms, expected = [], []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - lengths[i])
        expected += [] if fitting else [i]
    assert used == len(expected) and sorted(rooms) == sorted(
        100 - lengths[sequences == s].sum() for s in range(used))
    assert (offsets + lengths <= 100).all()


def test_token_files(spark, odd_docs, monkeypatch):
    # Small blocks, a key that many documents share, documents without a key.
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 40)
    docs = odd_docs.select(
        F.when(F.col("doc_id") % 7 != 0, F.col("doc_id") * 1000 - 9000).alias("doc_id"), "text", "size"
    ).union(spark.range(30).select(F.lit(77), F.concat(F.lit("copy "), F.col("id")), F.lit(0)))
    path, tokenizer = storage.new_folder(spark, "test"), jobs.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer)
    rows = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    end, found = 0, collections.Counter()
    for r in rows:
        assert r["start"] == end and len(r["ids"]) == 4 * r["n_tokens"]
        end += r["n_tokens"]
        found[r["key"], r["ids"]] += 1
    keys = [-(10**9) if r["key"] is None else r["key"] for r in rows]
    assert keys == sorted(keys)
    wanted = collections.Counter(
        (r["doc_id"], np.array(tokens("word_bpe_49k.json", r["text"]), "<u4").tobytes()) for r in docs.collect())
    assert found == wanted
    some = [r["key"] for r in rows if r["key"] is not None][::3]
    fetched = {r["key"]: r["ids"] for r in token_files.fetch(spark, path, [*some, 5, -123, 10**15]).collect()}
    assert fetched.keys() == set(some) and all((k, ids) in wanted for k, ids in fetched.items())
    empty = storage.new_folder(spark, "test")
    token_files.write_token_files(docs.limit(0), empty, tokenizer)
    assert token_files.read_documents(spark, empty).count() == token_files.fetch(spark, empty, []).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 if i <= 30 else 31 if i <= 60 else 100 for i in [*range(61), *range(100, 140)]}


def test_all_pairs_of_a_large_bucket_are_compared(spark):
    # Twos of equal numbers and one group of 60, all in one bucket.
    numbers = [i // 2 for i in range(200)] + [1000] * 60
    items = spark.createDataFrame(list(enumerate(numbers)), "node long, item long")
    buckets = items.select(F.lit(7).cast("long").alias("bucket"), "node")
    links = links_in_buckets(buckets, items, lambda column: column.to_numpy(), lambda x: x[:, None] == x[None, :], 16)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: numbers.index(n) for i, n in enumerate(numbers)}


def check_links(rows, key, similar):
    """Rows against the links and groups of all pairs; ``similar`` is in the order of the keys."""
    rows = sorted(rows, key=lambda r: r[key])
    found = groups(len(rows), zip(*np.nonzero(np.triu(similar, 1)), strict=True))
    for i, r in enumerate(rows):
        assert r["n_links"] == similar[i].sum() - similar[i, i], r
        assert r["component_id"] == rows[found[i]][key]


def made_up_copies(rng, families: int, copies: int, words: int, edits: int) -> list[str]:
    """Families of texts of random numbers, each copy with up to ``edits`` words changed."""
    texts = []
    for _ in range(families):
        base = rng.integers(0, 5000, words)
        for _ in range(copies):
            copy = base.copy()
            copy[rng.integers(0, words, rng.integers(0, edits + 1))] = rng.integers(0, 5000, 1)
            texts.append(" ".join(map(str, copy)))
    return texts


def similar_texts(texts: list[str | None]) -> np.ndarray:
    """Which texts have a Jaccard similarity of 0.8 or more with which, by plain sets."""
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return np.array([[bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])


@pytest.mark.parametrize("bucket", [1024, 16])
def test_jaccard_join(spark, odd_docs, monkeypatch, bucket):
    # A small bucket, so that large groups are split.
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)
    rng = np.random.default_rng(8)
    texts = made_up_copies(rng, 25, 5, 120, 4) + made_up_copies(rng, 1, 150, 120, 12)
    texts += ["the same text again and again"] * 30 + [r["text"] for r in odd_docs.orderBy("doc_id").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    similar = similar_texts(texts)
    wanted = groups(len(texts), zip(*np.nonzero(np.triu(similar, 1)), strict=True))
    rows = sorted(jaccard_join.jaccard_join(docs).collect())
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    # Nothing is linked that should not be.  A missed link can part all pairs of two groups, so the share is lower than that of links.
    assert all(wanted[r["doc_id"]] == wanted[r["component_id"]] for r in rows)
    together = [(a, b) for a, b in zip(*np.nonzero(np.triu(similar, 1)), strict=True)]
    assert np.mean([rows[a]["component_id"] == rows[b]["component_id"] for a, b in together]) >= 0.95
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    left = jaccard_join.drop_near_duplicates(docs).collect()
    assert {r["doc_id"] for r in left} == {r["component_id"] for r in rows}


def test_jaccard_join_with_a_lower_recall(spark):
    texts = made_up_copies(np.random.default_rng(8), 25, 5, 120, 4) + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    similar = similar_texts(texts)
    wanted = groups(len(texts), zip(*np.nonzero(np.triu(similar, 1)), strict=True))
    rows = sorted(jaccard_join.jaccard_join(docs, recall=0.999).collect())
    assert all(wanted[r["doc_id"]] == wanted[r["component_id"]] and r["n_links"] is None for r in rows)
    together = zip(*np.nonzero(np.triu(similar, 1)), strict=True)
    assert np.mean([rows[a]["component_id"] == rows[b]["component_id"] for a, b in together]) >= 0.95


def test_jaccard_join_with_repeated_and_missing_keys(spark):
    # Made-up texts: near copies under the keys 7, 7, 8 and none, other copies that all lack a key.
    words = [str(i) for i in range(60)]
    near = [" ".join(words), " ".join(words[1:]), " ".join(words[2:]), " ".join(words[:-1])]
    other = " ".join(words[::-1])
    rows = list(zip([7, 7, 8, None], near, strict=True)) + [(None, other), (None, other), (9, "alone"), (None, None)]
    found = jaccard_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_key = collections.Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found)
    assert by_key == {(7, 7, True): 2, (8, 7, False): 1, (None, 7, False): 1, (None, None, True): 3, (9, 9, True): 1}


def test_rows_of_the_join_grow_with_the_texts(spark, monkeypatch):
    # Loosely similar texts, few of them similar enough: four times as many give about four times the rows.
    monkeypatch.setattr(jaccard_join, "BUCKET", 64)
    placed = []
    for copies in (500, 2000):
        texts = made_up_copies(np.random.default_rng(12), 1, copies, 150, 25)
        docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
        sets = storage.checkpointed(jaccard_join._signatures(docs)).select("node", "item")
        buckets, _ = jaccard_join._buckets(sets, 0.8, 0.64, range(4))
        placed.append(buckets.count())
    assert placed[1] < 6 * placed[0]


def test_connecting_pairs():
    rng = np.random.default_rng(13)
    for n in (2, 3, 9, 40):
        values, own = rng.integers(0, 2, (n, 64)), np.unique(rng.integers(0, n, n), return_inverse=True)[1]
        equal = (values[:, None] == values[None]).mean(axis=2) >= 0.55
        a, b = jaccard_join.connecting_pairs(values, own, 0.55, n)
        assert equal[a, b].all() and (n <= jaccard_join.FEW or len(a) < n)
        known = [(i, j) for i in range(n) for j in range(n) if own[i] == own[j]]
        assert groups(n, [*known, *zip(a, b, strict=True)]) == groups(n, [*known, *zip(*np.nonzero(equal), strict=True)])


def test_runs_of_the_join_keep_the_recall():
    rng = np.random.default_rng(10)
    agreeing = rng.binomial(64, 0.8, 400_000) / 64
    for steps in (4, 9):
        met = np.zeros(len(agreeing), bool)
        for _ in range(jaccard_join.runs_for(0.999, 0.8, steps)):
            paths = np.ones(len(agreeing), int)
            for _ in range(steps):
                paths = rng.binomial(paths + rng.binomial(paths, 0.25), agreeing)
            met |= paths > 0
        assert (met & (agreeing >= jaccard_join.least_agreement(0.999, 0.8))).mean() > 0.9988


def test_near_duplicates_of_odd_tables(odd_docs):
    no_keys = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    # Each text of the table is there twice; those without words stay.
    assert jaccard_join.drop_near_duplicates(no_keys).count() < odd_docs.count()
    left = jaccard_join.drop_near_duplicates(odd_docs.union(odd_docs))
    assert left.columns == odd_docs.columns and left.count() == left.distinct().count()
    assert jaccard_join.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_different_texts_with_one_key_stay(spark):
    # Made-up texts: key 1 has a text of its own and a copy of key 0's.
    rows = [(0, "one two three four five six"), (1, "one two three four five six"), (1, "seven eight nine ten eleven"), (2, None), (2, "x")]
    left = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_embedding_dedup(spark):
    rng = np.random.default_rng(9)
    bases = rng.standard_normal((40, 16))
    vectors = [(bases[i % 40] + rng.standard_normal(16) * 0.12 * (i % 4)).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[0]] * 20
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 0.0]]
    rows = [(i, v, i % 3 if i % 50 else None) for i, v in enumerate(vectors + odd * 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    similar = np.zeros((len(rows), len(rows)), bool)
    for i, v, label in rows:
        for j, w, other in rows:
            if label is not None and label == other and v and w and None not in v and None not in w and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                if np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any():
                    similar[i, j] = a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93
    found = embedding_dedup.near_duplicate_vectors(table, recall=0.999999).collect()
    assert len(found) == len(rows)
    check_links(found, "vec_id", similar)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_pipeline(spark, corpus_folder):
    import corpus_pipeline

    docs = jobs.read(spark, corpus_folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = storage.new_folder(spark, "test")
        stage(spark, docs, corpus_folder).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns and after.count() > 0
        docs = after
    assert corpus_pipeline.run(spark, corpus_folder).count() > 0
    assert os.environ["TOKENIZER_DIR"]
