"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its statistics lies above a cutoff.
Documents labelled good tell how many good ones a cutoff would reject.  A
cutoff counts as safe when, by the exact binomial distribution, so few
rejections among the labelled good documents would be improbable if the true
rate were above the allowed one.  Cutoffs are tried from the loosest on until
the first that fails, and the allowed error probability is divided among all
strata and rules, so that all guarantees hold together.  Of the safe cutoffs
of a rule, the one that separates labelled bad from good documents best is
used; a stratum with too few labels gets none and keeps its documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.text import WORD

WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Shares of a document that the rules look at; each is 0 for ordinary prose and grows towards 1 for junk.
RULES = ["symbol_share", "capital_share", "duplicate_line_share", "repeated_word_share"]
CUTOFFS = 50
# Terms of the binomial sum that are added one by one; what is left is bounded by a geometric series.
TERMS = 400


def _window_hashes(words: Column) -> Column:
    """A hash for each window of three words."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``doc`` (a struct of the columns in ``keep``, all by default) and the statistics of each text.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars`` (code
    points in them), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows
    found twice or more), ``base_failed`` (too short or mostly repetition)
    and the shares in ``RULES``.  A NULL text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hashed = docs.select(
        F.struct(*(docs.columns if keep is None else keep)).alias("doc"),
        whole.alias("text"),
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
    )
    counted = hashed.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D.,;:'?\-]")).alias("n_other"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        _window_hashes(F.col("words")).alias("windows"),
    )
    # Only texts with a repeated window need their windows in order of hash, where equal ones are neighbours.
    placed = counted.select(
        "*",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("sorted"),
    )
    repeated = F.filter(
        "sorted",
        lambda w, k: (w["h"] == F.get(F.col("sorted"), k - 1)["h"]) | (w["h"] == F.get(F.col("sorted"), k + 1)["h"]),
    )
    starts = placed.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    gaps = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), s - F.get(F.col("starts"), k - 1)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    with_counts = starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))

    def share(part: str, whole: Column) -> Column:
        return F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return with_counts.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        share("n_other", F.col("word_chars")).alias("symbol_share"),
        share("n_capitals", F.col("word_chars")).alias("capital_share"),
        share("n_dup_lines", F.size("lines")).alias("duplicate_line_share"),
        share("n_repeat_words", F.col("n_words")).alias("repeated_word_share"),
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, shifted so that its error stays below 1e-10."""
    x = n + 8.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    # x = n + 8 gives ln((n + 7)!); the seven factors above n are taken off again.
    shifted = [F.log(n + float(k)) for k in range(1, 8)]
    return series - sum(shifted[1:], shifted[0])


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X of the binomial distribution of ``n`` draws at ``rate``, never below the true value.

    Exact for ``k`` up to ``TERMS``; beyond it the smallest terms are replaced
    by a bound on their sum.  1 where ``k`` is not below the mean.
    """
    last = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    start = F.struct(last.alias("term"), F.lit(0.0).alias("sum"))

    def add(state: Column, step: Column) -> Column:
        at = k - step
        ratio = at * (1 - rate) / ((n - at + 1) * rate)
        return F.struct((state["term"] * ratio).alias("term"), (state["sum"] + state["term"]).alias("sum"))

    summed = F.aggregate(F.sequence(F.lit(0), F.least(k, F.lit(TERMS)).cast("int")), start, add)
    # The ratio between neighbouring terms only shrinks further down.
    ratio = k * (1 - rate) / ((n - k + 1) * rate)
    rest = summed["term"] / F.greatest(1 - ratio, F.lit(1e-12))
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.least(F.lit(1.0), summed["sum"] + rest))


def fit_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.02, error_probability: float = 0.05
) -> DataFrame:
    """The cutoffs of each stratum: ``stratum`` and ``cutoffs``, an array in the order of ``RULES``.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the shares in
    ``RULES``.  With probability ``1 - error_probability``, the rules reject
    together at most ``max_false_rejection`` of the good documents of every
    stratum.  A NULL among the cutoffs means that the rule rejects nothing.
    """
    rate = max_false_rejection / len(RULES)
    # level: how many of the cutoffs 0, 1/50, ... the share lies above.
    levels = F.array(*[
        F.struct(F.lit(i).alias("rule"), F.ceil(F.col(rule) * CUTOFFS).cast("int").alias("level"))
        for i, rule in enumerate(RULES)
    ])
    above = (
        labelled.select("stratum", "good", F.explode(levels).alias("at"))
        .groupBy("stratum", "at.rule", "at.level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # One row for each cutoff, with the documents above it.
    every = above.select("stratum", "rule").distinct().select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(CUTOFFS))).alias("level")
    )
    counts = every.join(above, ["stratum", "rule", "level"], "left").na.fill(0, ["good", "bad"])
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    group = Window.partitionBy("stratum", "rule")
    higher = stricter.rowsBetween(Window.unboundedPreceding, -1)
    tried = counts.select(
        "stratum", "rule", "level",
        F.coalesce(F.sum("good").over(higher), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad").over(higher), F.lit(0)).alias("bad_caught"),
        F.sum("good").over(group).alias("n_good"),
        F.greatest(F.sum("bad").over(group), F.lit(1)).alias("n_bad"),
    )
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy()))
    allowed = error_probability / (len(RULES) * strata)
    tail = binomial_tail(F.col("n_good").cast("double"), F.col("good_lost").cast("double"), rate)
    passed = tried.withColumn("passed", (F.col("n_good") > 0) & (tail <= allowed))
    safe = passed.withColumn("safe", F.min("passed").over(stricter)).where("safe")
    gain = F.col("bad_caught") / F.col("n_bad") - F.col("good_lost") / F.col("n_good")
    best = safe.groupBy("stratum", "rule").agg(
        F.max(F.struct(gain.alias("gain"), F.col("level"))).alias("best")
    ).where("best.gain > 0")
    chosen = best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", F.col("best.level") / CUTOFFS))).alias("by_rule")
    )
    return chosen.select(
        "stratum", F.array(*[F.try_element_at("by_rule", F.lit(i)) for i in range(len(RULES))]).alias("cutoffs")
    )


def judge(
    documents: DataFrame, cutoffs: DataFrame, stratum: Column
) -> DataFrame:
    """``documents`` (from :func:`with_statistics`) with ``kept``: the base rules and their stratum's cutoffs passed."""
    # Cutoffs exist only for strata with over a thousand labelled documents each, so this table stays small.
    judged = documents.withColumn("stratum", stratum).join(F.broadcast(cutoffs), "stratum", "left")
    over = [F.coalesce(F.col(rule) > F.col("cutoffs")[i], F.lit(False)) for i, rule in enumerate(RULES)]
    rejected = over[0]
    for rule in over[1:]:
        rejected = rejected | rule
    return judged.withColumn("kept", ~(F.col("base_failed") | rejected))


def label_documents(
    documents: DataFrame, labels: DataFrame, stratum: Column, key: str = "doc_id", quality: str = "quality"
) -> DataFrame:
    """The documents with a quality label as :func:`fit_cutoffs` takes them.

    A document labelled more than once is good only if all its labels are;
    NULL labels and keys are left out.
    """
    verdicts = labels.where(F.col(quality).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        (F.min(quality) > 0).alias("good")
    )
    keyed = documents.select(F.col("doc")[key].alias("key"), stratum.alias("stratum"), *RULES)
    return keyed.join(verdicts, "key").select("stratum", "good", *RULES)


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the base rules and the cutoffs learnt from ``labels`` keep.

    The texts are read twice, once for the cutoffs and once to judge them, and
    never shuffled.
    """
    group = F.coalesce(F.col("doc")[stratum], F.lit(""))
    cutoffs = fit_cutoffs(label_documents(with_statistics(docs, keep=["doc_id", stratum]), labels, group))
    judged = judge(with_statistics(docs), cutoffs, group)
    # A filter would be moved below the statistics and compute them again for each condition; a generator stays.
    once_if_kept = F.explode(F.when(F.col("kept"), F.array(F.lit(True))))
    return judged.select("doc", once_if_kept).select("doc.*")
