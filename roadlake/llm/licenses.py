"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases of a text in one pass over
its words.  Where a text has a licence identifier tag, a shunting-yard parser
evaluates the expression behind it: AND adds obligations up to the strictest,
OR leaves the choice of the mildest, and WITH grants an exception.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.workers import map_batches

# Phrases that every scan counts, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases, with their labels.
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons": "cc",
    "licensed under cc by": "cc",
    "licensed under cc by nc": "cc-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How much each label obliges a user, from 0 (nothing) to 1 (no free use).
OBLIGATIONS = {
    "mit": 0.1, "bsd": 0.1, "apache": 0.2, "cc": 0.3, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-nc": 0.95,
    "proprietary": 1.0,
}
# Beginnings of licence identifiers, longest first where one begins another, with their labels.
IDENTIFIERS = {
    "mit": "mit", "bsd": "bsd", "0bsd": "bsd", "apache": "apache", "mpl": "mpl", "lgpl": "lgpl", "agpl": "agpl",
    "gpl": "gpl", "cc-by-nc": "cc-nc", "cc": "cc",
}
# An unknown identifier is taken for a licence that allows nothing.
UNKNOWN = 1.0
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
SYMBOL = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")

# Upper case to lower case, other ASCII characters outside words to spaces; all else stays.
_WORDS_ONLY = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def _label(identifier: str) -> str | None:
    return next((label for start, label in IDENTIFIERS.items() if identifier.startswith(start)), None)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in a licence expression, and how much it obliges; text that is no expression ends it."""
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        # An exception only ever takes obligations away; how many depends on the case, so the licence's own count.
        values.append({"or": min(left, right), "and": max(left, right), "with": left}[operator])

    wants_value = True
    for symbol in SYMBOL.findall(expression.lower()):
        if wants_value:
            if symbol == "(":
                operators.append(symbol)
                continue
            if symbol == ")" or symbol in PRECEDENCE:
                break
            label = _label(symbol)
            if label and (not operators or operators[-1] != "with"):
                labels.add(label)
            values.append(OBLIGATIONS.get(label, UNKNOWN))
            wants_value = False
        elif symbol == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif symbol in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[symbol]:
                apply()
            operators.append(symbol)
            wants_value = True
        else:
            break
    if wants_value and operators and operators[-1] in PRECEDENCE:
        operators.pop()
    while len(values) > 1 and operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return labels, values[0] if values else 0.0


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple:
    """Words, places of base phrases, first and last of their words, base labels, all labels and score of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS_ONLY).split()
    line = b" " + b" ".join(words) + b" "
    places, base, labels, expressions, at, before = [], set(), set(), False, 0, 0
    for end, phrase in _automaton().iter(line.decode("latin-1")):
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            # Counted on from the last place; a phrase that ends later may begin earlier.
            start = end - len(phrase)
            before += line.count(b" ", at, start) - line.count(b" ", start, at)
            at = start
            places.append(before - 1)
        elif phrase == TAG:
            expressions = True
        else:
            labels.add(MORE_PHRASES[phrase])
    labels |= base
    score = max((OBLIGATIONS[label] for label in labels), default=0.0)
    for match in EXPRESSION.finditer(text) if expressions else ():
        found, obligation = evaluate(match[1])
        labels |= found
        score = max(score, obligation)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licence notices of every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Returns ``key``, ``n_words``, ``n_base`` (places of the base
    phrases), ``first_word`` and ``last_word`` (the smallest and largest start
    of these, NULL without any), ``base_labels``, ``labels`` (those of all
    phrases and expressions) and ``score`` (the strictest obligation, from 0
    for none to 1).  A NULL text is like an empty one.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(scan, batch.column(1).to_pylist()), strict=True)
            columns = [pa.array(x, t) for x, t in zip(found, types, strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", *names])

    schema = (
        f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double"
    )
    documents = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_batches(documents, scan_batches, schema).withColumnRenamed("key", key)
