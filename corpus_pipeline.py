"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept.  Junk goes first,
then lines that many documents share, then near copies; the rest is mixed to
the sources' weights and packed into training sequences.

    python corpus_pipeline.py FOLDER

runs all stages on ``FOLDER/documents.parquet``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm import jaccard_join, jobs, line_dedup, mixing, packing, quality_rules
from roadlake.llm.storage import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs, jobs.read(spark, sf_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_common_lines(docs).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken to the sources' weights, some of them twice."""
    return mixing.mix_sources(docs, jobs.MIX_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of ``sf_dir``; each stage's result is a Parquet table in the shared folder."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
