"""Removal of lines that many documents share.

Lines are compared by their key: white space at both ends stripped and A-Z
lower-cased.  The keys of each document are exploded as hashes, the documents
of each hash are counted, and the lines of too common keys are dropped.  Only
hashes and line positions travel for the counts; the text itself is shuffled
once, when a document meets the positions it loses.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.storage import checkpointed
from roadlake.llm.text import WHITE_SPACE, wide_hash


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_documents`` rows or more.

    Returns ``doc`` (a struct of all columns of ``docs``, the text with its
    remaining lines joined by line feeds), ``n_lines`` (before dropping) and
    ``n_dropped``.  Keys shorter than ``min_chars`` code points, such as those
    of blank lines, are never dropped.  A NULL text counts as one empty line
    and stays NULL; repeated rows count as documents of their own; an empty
    table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Which lines a document loses depends on its text alone, so the text's hash links a document to them.
    lines = docs.select(
        wide_hash(whole).alias("text_key"),
        F.posexplode(F.transform(F.split(whole, "\n", -1), line_key)).alias("position", "key"),
    ).where(F.length("key") >= min_chars)
    # Rows with equal texts have the same lines, so they add up to one row per line here.
    lines = lines.groupBy("text_key", wide_hash(F.col("key")).alias("key"), "position").agg(F.count("*").alias("copies"))
    lines = checkpointed(lines)

    # A key counts once for a document, however many of its lines share it.
    per_text = lines.groupBy("key", "text_key").agg(F.max("copies").alias("documents"))
    counts = per_text.groupBy("key").agg(F.sum("documents").alias("documents"))
    common = counts.where(F.col("documents") >= min_documents).select("key")
    dropped = lines.join(common, "key", "left_semi").groupBy("text_key").agg(F.collect_list("position").alias("dropped"))

    keyed = docs.select(F.struct("*").alias("doc"), wide_hash(whole).alias("text_key"))
    joined = keyed.join(dropped, "text_key", "left")
    split = joined.select(
        "doc",
        F.split(F.coalesce(F.col("doc")[text], F.lit("")), "\n", -1).alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(positions, lambda i: F.get(F.col("lines"), i)), "\n")
    new_text = F.when(F.size("dropped") == 0, F.col("doc")[text]).otherwise(kept)
    return split.select(
        F.col("doc").withField(text, new_text).alias("doc"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
