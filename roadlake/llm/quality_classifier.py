"""A quality classifier that is a short list of readable rules.

Every text has a few statistics, all Spark expressions.  A random forest over
labelled texts proposes rules: each path from a tree's root is a conjunction
of conditions on the statistics.  A logistic regression with an L1 penalty
gives the rules weights, zero for most of them, and the rules that remain
are compiled into one Spark column.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.storage import checkpointed
from roadlake.llm.text import word_count

# Characters that each count stands for; the counts are taken per character of the text.
CHARACTERS = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "stops": r"[.,;:]",
    "exclamations": r"[!?]",
    "symbols": r"[^\p{L}\p{M}\p{N}\s.,;:!?'\-]",
    "lines": r"\n",
}
# A word followed by itself.
REPEATED = r"(?<!\S)(\S+)(?=\s\1(?!\S))"
STATISTICS = ["words", "word_length", "repeated", *CHARACTERS]

_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


@dataclass(frozen=True)
class Rule:
    """Texts whose statistics lie above ``above`` and at or below ``at_most``; both map statistics to bounds."""

    above: tuple[tuple[str, float], ...]
    at_most: tuple[tuple[str, float], ...]

    def column(self) -> Column:
        """Whether the rule holds for a row with the statistics as columns."""
        conditions = [F.col(name) > bound for name, bound in self.above]
        conditions += [F.col(name) <= bound for name, bound in self.at_most]
        return functools.reduce(operator.and_, conditions)


@dataclass(frozen=True)
class Classifier:
    """Rules with their weights."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of label 1 for a row with the statistics as columns."""
        weights = [F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-functools.reduce(operator.add, weights, F.lit(self.intercept))))


def with_statistics(docs: DataFrame, text: str = "text", *keep: Column) -> DataFrame:
    """The columns in ``keep`` and the ``STATISTICS`` of each whole text; a NULL text is like an empty one."""
    whole, length = F.coalesce(F.col(text).cast("string"), F.lit("")), F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.col("words"), F.lit(1.0))
    counted = docs.select(
        *keep, length.alias("length"), word_count(whole).cast("double").alias("words"),
        F.regexp_count(whole, F.lit(REPEATED)).alias("repeated"),
        *(F.regexp_count(whole, F.lit(pattern)).alias(name) for name, pattern in CHARACTERS.items()),
    )
    kept = [name for name in counted.columns if name not in {"length", *STATISTICS}]
    return counted.select(
        *kept, "words", (F.coalesce("length", F.lit(0)) / words).alias("word_length"), (F.col("repeated") / words).alias("repeated"),
        *((F.col(name) / F.coalesce("length", F.lit(1))).alias(name) for name in CHARACTERS),
    )


def tree_rules(tree: str) -> list[Rule]:
    """The rules of all paths that begin at the root of ``tree``, in the text form that Spark gives of a tree."""
    rules, path = [], []
    for line in tree.splitlines():
        if not (found := _CONDITION.match(line)):
            continue
        depth, name, above, bound = len(found[1]), STATISTICS[int(found[2])], found[3] == ">", float(found[4])
        path = [step for step in path if step[0] < depth] + [(depth, name, above, bound)]
        lower, upper = {}, {}
        for _, name, above, bound in path:
            if above:
                lower[name] = max(bound, lower.get(name, bound))
            else:
                upper[name] = min(bound, upper.get(name, bound))
        rules.append(Rule(tuple(sorted(lower.items())), tuple(sorted(upper.items()))))
    return rules


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001,
    text: str = "text", key: str = "doc_id", label: str = "quality",
) -> Classifier:
    """Learn to tell documents labelled 1 (any number above 0) from those labelled 0.

    At most ``sample`` labelled documents are used, chosen by the hash of
    their key.  A document labelled more than once is good only if all its
    labels are; NULL labels and keys are left out.  Without any labelled
    document every text scores 0.5; with labels of one kind only, close to that
    label.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key")).agg((F.min(label) > 0).cast("double").alias("good"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    # The sample bounds this table.
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    # Measured by all tasks, then brought together: the models read these few rows many times.
    rows = checkpointed(with_statistics(labelled, "text", F.col("good")).repartition(4))
    kinds = {row["good"]: row["count"] for row in rows.groupBy("good").count().collect()}
    if len(kinds) < 2:
        return Classifier(0.0 if not kinds else 5.0 if 1.0 in kinds else -5.0, ())
    features = array_to_vector(F.array(*STATISTICS))
    forest = RandomForestClassifier(
        labelCol="good", numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=1
    ).fit(rows.select("good", features.alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return Classifier(math.log(kinds[1.0] / kinds[0.0]), ())
    held = array_to_vector(F.array(*(rule.column().cast("double") for rule in rules)))
    lasso = LogisticRegression(labelCol="good", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50)
    fitted = lasso.fit(rows.select("good", held.alias("features")))
    weighted = [(rule, float(weight)) for rule, weight in zip(rules, fitted.coefficients, strict=True) if weight]
    return Classifier(float(fitted.intercept), tuple(weighted))


def score_quality(docs: DataFrame, classifier: Classifier, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: likelier good) of every row of ``docs``, repeated ones included."""
    measured = with_statistics(docs, text, F.col(key).alias("key"))
    return measured.select(F.col("key").alias(key), classifier.score().alias("score"))
