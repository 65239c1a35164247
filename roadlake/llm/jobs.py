"""Runnable jobs of the corpus operators.

Each takes a SparkSession and the folder holding the corpus tables
(``<folder>/documents.parquet`` and so on), works on the whole tables and
returns a DataFrame with one small row per document, text or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import (
    embedding_dedup,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
    toxicity,
    vector_codes,
)
from roadlake.llm.storage import checkpointed, new_folder, stored
from roadlake.llm.text import word_count

MIX_WEIGHTS = (3, 1, 2)
SHARDS = 16


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the corpus."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it; languages are the strata."""
    documents = read(spark, folder, "documents")
    stratum = F.coalesce(F.col("doc.lang"), F.lit(""))
    measured = checkpointed(quality_rules.with_statistics(documents, keep=["doc_id", "lang"]))
    labelled = quality_rules.label_documents(measured, read(spark, folder, "labels"), stratum)
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(labelled), stratum)
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.RULES,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    documents = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixing.plan_mix(documents, F.col("size"), MIX_WEIGHTS)
    return mix.select("doc.doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, in shards of nearly equal bytes."""
    shards = sharding.assign_shards(read(spark, folder, "documents"), SHARDS, keep=["doc_id"])
    return shards.select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document has and loses, and the hash of the text that stays."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    kept_text = F.coalesce(F.col("doc.text"), F.lit(""))
    return line_dedup.drop_common_lines(documents).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and return each document's place and checksum as read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_documents(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every document by the similarity of its word shingles."""
    return jaccard_join.jaccard_join(read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding vector by cosine similarity."""
    return embedding_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and obligations of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def _held_out(key: str, parts: int, part: int) -> Column:
    """Whether a document is held out from learning: by the checksum of its key, one part of several is."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by weighted rules; a fifth of the keys, by checksum, is held out from learning."""
    documents, held_out = read(spark, folder, "documents"), _held_out("doc_id", 5, 0)
    classifier = quality_classifier.fit_classifier(documents, read(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding vector, with the error that it brings and that of all vectors with its label."""
    embeddings = read(spark, folder, "embeddings")
    codebooks = vector_codes.train_codebooks(embeddings)
    if codebooks is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    encoded = checkpointed(vector_codes.encode_vectors(embeddings, codebooks, keep=("label",)))
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the keys, by checksum, is held out from learning."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = _held_out("doc_id", 3, 1)
    model = toxicity.log_probabilities(toxicity.count_trigrams(documents))
    # Texts that are held out have no known label, so they need not meet the labels.
    counted = stored(toxicity.count_words(documents.where(~held_out), labels.where(~held_out), model))
    weights, words = toxicity.weights_of(counted), toxicity.probabilities_of(counted)
    return toxicity.score_toxicity(documents, weights, model, words=words).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
