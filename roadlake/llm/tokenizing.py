"""Token ids of whole texts, from files of the ``tokenizers`` library.

Corpora repeat their words, so a text's ids are put together from those of its
words, and only new words are encoded, many at once.  That holds where a
tokenizer never joins characters across a space before a word.  Texts that have
other white space around their spaces, or the string of a special token, go to
the tokenizer whole.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

# Closes each document.
END = np.array([1], "<u4").tobytes()
# Words remembered by one Python process, about 150 bytes each.
REMEMBERED = 500_000
# Texts that are split into words at once; the words take far more memory than the texts.
TOGETHER = 256


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``spaced`` tells whether the tokenizer takes a word together with the
    space before it; otherwise white space has no ids at all.
    """

    def __init__(self, path: str):
        # Spark runs one task per core, so the library gets no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.spaced = bool(self._tokenizer.encode(" ", add_special_tokens=False).ids)
        self._known: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``; None for those that depend on what stands around them."""
        alone, as_written = [], []
        for word in words:
            if word.split() == [word]:
                as_written.append(f" {word}" if self.spaced else word)
            elif not self.spaced or (word[:1] == "\n" and word[1:].split() == [word[1:]]):
                as_written.append(word)
            else:
                self._known[word] = None
                continue
            alone.append(word)
        encoded = self._tokenizer.encode(as_written, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        # Where each word's ids end, in bytes.
        ends = 4 * np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(alone)))
        start = 0
        for word, end in zip(alone, ends.tolist(), strict=True):
            self._known[word] = ids[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a NULL text has none."""
        return [ids for i in range(0, len(texts), TOGETHER) for ids in self._encode(texts[i : i + TOGETHER])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [((text or "").replace("\n", " \n" if self.spaced else " ")).split(" ") for text in texts]
        if len(self._known) > REMEMBERED:
            self._known = {}
        known = self._known
        # With a space before it, a text's first word is like any other, so that word is encoded apart.
        bodies = [words[1:] for words in split] if self.spaced else split
        new = set().union(*bodies).difference(known)
        if new:
            self._learn(list(new))
        result = []
        for text, words, body in zip(texts, split, bodies, strict=True):
            parts = [known[word] for word in body]
            if None in parts or any(token in text for token in self._special if text):
                result.append(self._ids(text))
            else:
                result.append((self._ids(words[0]) if self.spaced else b"") + b"".join(parts))
        return result


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of the file at ``path``, kept by the Python process for its next tasks."""
    return WordTokenizer(path)
