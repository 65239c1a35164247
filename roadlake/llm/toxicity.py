"""Toxicity of texts, with disguised words restored first.

Writers disguise words with look-alike characters, spaces between letters and
repeated letters.  Such a piece of text is taken as a noisy copy of ordinary
letters: its lattice holds every reading of each character, and a Viterbi
search finds the likeliest letters under a character trigram model, whose
counts come from all documents.  Words and word beginnings then have a weight
each: how surely they mark toxic texts among labelled ones.  Two words
together make a text toxic, or a single one that is nearly certain.
"""

from __future__ import annotations

import collections
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.workers import map_batches

# Letters that characters may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
# The model's characters: a word's edge, a-z, the accented letters of Latin-1, and one for all others.
LETTERS = " abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))
OTHER = len(LETTERS)
SIZE = OTHER + 1
# Natural logarithms of how often writers keep a letter, take a look-alike for it, or double it.
LOOK_ALIKE, REPEATED = math.log(0.2), math.log(0.1)
# Natural logarithm of how often a word is none of the known ones.
UNKNOWN = math.log(0.01)
# Readings kept for each pair of last letters.
KEPT = 4

PUNCTUATION = ".,;:!?*#%&$|\"'()[]{}<>-_~+=/\\"
SUSPICIOUS = re.compile(r"[^\W\d_][\W\d_]+[^\W_]|[\W\d_]+[^\W\d_]|([^\W\d_])\1\1")
LETTER_RUN = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<!\S)[^\s](?:[ .\-_*][^\s]){3,}(?![^\s.,;:!?])")
BEGINNINGS = (4, 5, 6)
# One word alone counts as its weight to this power.
ALONE = 8
# Words whose weight a Python process remembers.
REMEMBERED = 500_000
# Texts whose words a Python process holds at once while it counts them.
COUNTED_TEXTS = 1_000
# Values to which the keys of labels are hashed to find texts that surely have none.
KEY_HASHES = 1 << 20

_CODES = np.full(1 << 16, OTHER, np.int32)
_CODES[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
_CODES[[ord(c) for c in "\t\n\x0b\x0c\r"]] = 0


def _chunks(texts: list[str | None], size: int = 1 << 20) -> Iterator[str]:
    """The texts with spaces between them, some at a time."""
    part, length = [], 0
    for text in texts:
        part.append(text or "")
        length += len(part[-1])
        if length >= size:
            yield f" {' '.join(part)} "
            part, length = [], 0
    yield f" {' '.join(part)} "


def count_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of all character trigrams in the lower-cased texts; a table of one size for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column(0).to_pylist()):
                codes = _CODES[np.frombuffer(chunk.lower().encode("utf-16-le", "surrogatepass"), "<u2")]
                total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    counted = map_batches(docs.select(text), count, "trigram long, n long")
    table = np.zeros(SIZE**3, np.int64)
    for row in counted.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        table[row["trigram"]] = row["n"]
    return table


def log_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Log probability of each character after the two before it."""
    table = trigrams.reshape(SIZE * SIZE, SIZE) + 0.1
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32).ravel()


def _code(letter: str) -> int:
    return int(_CODES[ord(letter)]) if ord(letter) < 1 << 16 else OTHER


def _letters(written: str) -> list[str]:
    """The characters that are or may stand for letters."""
    return [c for c in written if c.isalpha() or c in READINGS]


def _options(character: str) -> list[tuple[str, float]]:
    """The letters that a character may stand for, and their log probabilities."""
    return [(character, 0.0)] if character.isalpha() else [(x, LOOK_ALIKE) for x in READINGS[character]]


def _score(path: tuple) -> float:
    return path[0]


def _joined(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def restore(written: str, model: np.ndarray) -> list[str]:
    """The likeliest readings of a disguised piece of text, best first; ``written`` is in lower case.

    Characters that stand for no letter are taken for separators and left out.
    """
    # For each pair of last codes: (log probability, (what came before, last letter)), best first.
    states: dict[tuple[int, int], list[tuple[float, tuple | None]]] = {(0, 0): [(0.0, None)]}

    def extended(states: dict, letter: str, cost: float) -> Iterator[tuple]:
        code = _code(letter)
        for (a, b), paths in states.items():
            step = cost + float(model[(a * SIZE + b) * SIZE + code])
            for score, letters in paths:
                yield (b, code), (score + step, (letters, letter))

    def best(found: Iterator[tuple]) -> dict:
        after: dict = {}
        for state, path in found:
            after.setdefault(state, []).append(path)
        return {state: sorted(paths, key=_score, reverse=True)[:KEPT] for state, paths in after.items()}

    bare = _letters(written)
    i = 0
    while i < len(bare):
        run = i
        while run < len(bare) and bare[run] == bare[i]:
            run += 1
        found = []
        for letter, cost in _options(bare[i]):
            once = best(extended(states, letter, cost + (REPEATED if run - i > 1 else 0.0)))
            found += [(state, path) for state, paths in once.items() for path in paths]
            if run - i > 1:
                # A letter written twice or more stands for one or two.
                twice = best(extended(best(extended(states, letter, cost)), letter, cost))
                found += [(state, path) for state, paths in twice.items() for path in paths]
        states, i = best(iter(found)), run
    ended = sorted((path for paths in states.values() for path in paths), key=_score, reverse=True)
    return [_joined(path) for _, path in ended[:KEPT]]


def split_run(written: str, model: np.ndarray, words: dict[str, float], longest: int) -> list[str]:
    """The likeliest words, each as written, of a run of letters written apart; ``written`` is in lower case.

    A word is as likely as ``words`` (log probabilities) say, or else as the
    model spells it.  No word is taken to be longer than ``longest``.
    """
    letters = _letters(written)
    # Of a letter repeated more often two are read.
    read = [i for i, c in enumerate(letters) if i < 2 or not c == letters[i - 1] == letters[i - 2]]
    forms = sorted({"".join(_options(letters[i])[k][0] for i in read) for k in (0, -1)})
    codes = [_code(c) for c in forms[0]]
    best, begun = [0.0] + [-math.inf] * len(read), [0] * (len(read) + 1)
    for low in range(len(read)):
        a, b, spelled = codes[low - 1] if low else 0, 0, UNKNOWN
        for high in range(low + 1, min(len(read), low + longest) + 1):
            code = codes[high - 1]
            spelled += float(model[(a * SIZE + b) * SIZE + code])
            a, b = b, code
            likely = max(spelled + float(model[(a * SIZE + b) * SIZE]), *(words.get(form[low:high], -math.inf) for form in forms))
            if best[low] + likely > best[high]:
                best[high], begun[high] = best[low] + likely, low
    found, high, end = [], len(read), len(letters)
    while high:
        high = begun[high]
        found.append("".join(letters[read[high] : end]))
        end = read[high]
    return found[::-1]


def readings(word: str, model: np.ndarray) -> list[str]:
    """What a word in lower case may say: itself without punctuation around it, or what it disguises."""
    bare = word.strip(PUNCTUATION)
    if not SUSPICIOUS.search(word):
        return [bare] if bare else []
    ended = word.rstrip(".,;:?!")
    # Of the marks at the end only "!" may stand for a letter.
    return [bare, *restore(ended, model), *(restore(word, model) if "!" in word[len(ended):] else [])]


def features(word: str) -> list[str]:
    """The word itself, and its beginnings where it is longer."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def drop_unlabelled(docs: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``docs`` without most of those whose ``key`` is not in ``labels``, found where they are read.

    All documents with labels stay.  The hashes that are sent to every task are
    never more than :data:`KEY_HASHES`, however many labels there are; the more
    of them are taken, the more documents without labels stay as well.
    """
    if docs.schema[key].dataType != labels.schema[key].dataType:
        return docs  # Equal keys of different types have different hashes.
    key_hash = F.pmod(F.xxhash64(key), F.lit(KEY_HASHES))
    hashes = labels.select(key_hash.alias("__key_hash")).distinct()
    return docs.withColumn("__key_hash", key_hash).join(F.broadcast(hashes), "__key_hash", "left_semi").drop("__key_hash")


def count_words(
    docs: DataFrame, labels: DataFrame, model: np.ndarray, text: str = "text", key: str = "doc_id", label: str = "toxic"
) -> DataFrame:
    """How all labelled documents use their words.

    For each ``word``, as it is read in lower case: ``n``, the pairs of
    neighbours that it has, ``n_toxic``, those that only toxic texts give it,
    ``toxic``, whether only toxic texts have it, and ``n_plain``, how often it
    stands undisguised.  A passage that many documents share counts once in the
    first two.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg((F.max(label) > 0).alias("toxic"))
    texts = drop_unlabelled(docs.select(key, F.col(text).alias("text")), known, key)
    labelled = texts.join(known.withColumnRenamed("toxic", "__toxic"), key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str, list[str]] = {}
        for part in (batch.slice(start, COUNTED_TEXTS) for batch in batches for start in range(0, batch.num_rows, COUNTED_TEXTS)):
            # The contexts of every word as it is written, in texts that are not toxic and in toxic ones.
            written, plain = (collections.defaultdict(list), collections.defaultdict(list)), collections.Counter()
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                lower = (text or "").lower()
                plain.update(LETTER_RUN.findall(lower))
                found, words = written[toxic], lower.split()
                for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                    found[word].append(hash_pair(before, after))
            # The rows of a word follow one another, so that the shuffle compresses them; the first has its plain count.
            words, contexts, marks, counts = [], [], [], []
            for toxic, found in zip((False, True), written, strict=True):
                for word, around in found.items():
                    if word not in read:
                        read[word] = readings(word, model)
                    for reading in read[word]:
                        words += [reading] * len(around)
                        contexts += around
                        marks += [toxic] * len(around)
                        counts += [plain.pop(reading, 0), *[0] * (len(around) - 1)]
            if len(read) > REMEMBERED:
                read.clear()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*words, *plain], pa.string()), pa.array([*contexts, *[None] * len(plain)], pa.int64()),
                    pa.array([*marks, *[None] * len(plain)], pa.bool_()), pa.array([*counts, *plain.values()], pa.int64()),
                ],
                ["word", "context", "toxic", "n_plain"],
            )

    seen = map_batches(labelled.select("text", "__toxic"), count, "word string, context long, toxic boolean, n_plain long")
    contexts = seen.groupBy("word", "context").agg(F.min("toxic").alias("toxic"), F.sum("n_plain").alias("n_plain"))
    return contexts.groupBy("word").agg(
        F.count("context").alias("n"), F.count_if("toxic").alias("n_toxic"), F.min("toxic").alias("toxic"),
        F.sum("n_plain").alias("n_plain"),
    )


def probabilities_of(words: DataFrame) -> dict[str, float]:
    """Log probabilities of the words from :func:`count_words` that stand undisguised three times or more."""
    counts = {row["word"]: row["n_plain"] for row in words.where("n_plain >= 3").select("word", "n_plain").collect()}
    total = sum(counts.values())
    return {word: math.log(n / total) for word, n in counts.items()}


def weights_of(words: DataFrame, least: float = 0.3) -> dict[str, float]:
    """How surely each word or beginning marks a toxic text, from 0 to 1; those below ``least`` are left out.

    A word of :func:`count_words` counts once for each pair of neighbours it
    has, a beginning once for each word that has it.
    """
    read = words.where("n > 0")
    lengths = F.filter(F.array(*map(F.lit, BEGINNINGS)), lambda length: length < F.length("word"))
    beginnings = read.select("toxic", F.explode(F.transform(lengths, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))).alias("feature"))
    counts = read.select(F.col("word").alias("feature"), "n_toxic", "n").unionByName(
        beginnings.select("feature", F.col("toxic").cast("long").alias("n_toxic"), F.lit(1).cast("long").alias("n"))
    ).groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    # As if each had been seen once more, in a text of average toxicity.
    weight: Column = (F.col("n_toxic") + 0.1) / (F.col("n") + 1)
    strong = counts.where(F.col("n_toxic") >= 3).select("feature", weight.alias("weight")).where(F.col("weight") >= least)
    return {row["feature"]: row["weight"] for row in strong.collect()}


def word_probabilities(docs: DataFrame, labels: DataFrame, **columns: str) -> dict[str, float]:
    """Log probabilities of the words that the labelled documents have three times or more."""
    return probabilities_of(count_words(docs, labels, log_probabilities(np.zeros(SIZE**3, np.int64)), **columns))


def learn_weights(docs: DataFrame, labels: DataFrame, model: np.ndarray, least: float = 0.3, **columns: str) -> dict[str, float]:
    """The weights of words and beginnings, see :func:`weights_of`, learnt from all labelled documents."""
    return weights_of(count_words(docs, labels, model, **columns), least)


def hash_pair(before: str, after: str) -> int:
    """A hash of two words that is the same in every process."""
    return zlib.crc32(before.encode("utf-8", "surrogatepass")) << 31 ^ zlib.crc32(after.encode("utf-8", "surrogatepass"))


@dataclass
class Scorer:
    """Scores texts by their two strongest words."""

    weights: dict[str, float]
    model: np.ndarray
    words: dict[str, float] = field(default_factory=dict)
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, [*self.words, *self.weights]), default=1)

    def _weight(self, word: str) -> float:
        weights = self.weights
        return max((weights.get(f, 0.0) for r in readings(word, self.model) for f in features(r)), default=0.0)

    def _known_weight(self, word: str) -> float:
        weight = self.known.get(word)
        if weight is None:
            weight = self.known[word] = self._weight(word)
        return weight

    def _words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, also those with their letters written apart."""
        lower = text.lower()
        words = set(lower.split())
        for run in {match[0] for match in SPACED.finditer(lower)}:
            # A run is one word or several, whichever says more.
            whole, parts = "".join(run.split()), split_run(run, self.model, self.words, self.longest)
            several = max(map(self._known_weight, parts), default=0.0) >= self._known_weight(whole)
            words.update(parts if several else [whole])
        return words

    def score(self, text: str | None) -> float:
        known, best, second = self.known, 0.0, 0.0
        for word in self._words(text or ""):
            weight = self._known_weight(word)
            if weight > second:
                best, second = max(best, weight), min(best, weight)
        if len(known) > REMEMBERED:
            known.clear()
        return max((best + second) / 2, best**ALONE)


def score_toxicity(
    docs: DataFrame, weights: dict[str, float], model: np.ndarray, text: str = "text", key: str = "doc_id",
    words: dict[str, float] | None = None,
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: likelier toxic) of every row; texts without words, or NULL, score 0.

    ``words``, from :func:`word_probabilities`, tell where words end whose letters are written apart.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((weights, model, words or {}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            scores = [scorer.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    documents = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_batches(documents, score, f"key {kind}, score double").withColumnRenamed("key", key)
