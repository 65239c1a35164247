"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from roadlake.llm.token_files import mixed

WIDTH = 5
# Texts hashed together: the working arrays take about 40 bytes for each of these.
CHUNK_BYTES = 1 << 21

_random = np.random.default_rng(20200101)
_BYTE_VALUES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_WORD_FACTORS = _random.integers(0, 2**63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _powers(base: int, n: int) -> np.ndarray:
    """1, ``base``, ``base`` squared and so on, modulo 2 to the 64th."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_FORWARD = _powers(_BASE, CHUNK_BYTES)
_BACK = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES)


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``text``; words are runs of anything but ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(_SPACE[data].astype(np.int8), prepend=np.int8(1), append=np.int8(1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    forward, back = _FORWARD, _BACK
    if len(data) > CHUNK_BYTES:
        forward, back = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * forward[: len(data)])])
    return mixed((sums[ends] - sums[starts]) * back[starts]), starts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words.

    A text of one to four words has one shingle of them all; one without
    words, or NULL, has none.
    """
    result, i = [], 0
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    while i < len(encoded):
        j, size = i + 1, len(encoded[i])
        while j < len(encoded) and size + len(encoded[j]) + 1 <= CHUNK_BYTES:
            size += len(encoded[j]) + 1
            j += 1
        words, starts = _word_hashes(b"\n".join(encoded[i:j]))
        firsts = np.cumsum([0] + [len(x) + 1 for x in encoded[i:j]])
        bounds = np.searchsorted(starts, firsts)
        shingles = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            shingles += words[k : k + len(shingles)] * _WORD_FACTORS[k]
        shingles = mixed(shingles)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= WIDTH:
                result.append(np.unique(shingles[low : high - WIDTH + 1]))
            else:
                few = (words[low:high] * _WORD_FACTORS[: high - low]).sum(dtype=np.uint64)
                result.append(mixed(np.array([few + np.uint64(high - low)] if high > low else [], np.uint64)))
        i = j
    return result


def set_hash(shingles: np.ndarray) -> bytes:
    """128 bits of hash of a set of shingles, wide enough to stand for the set."""
    size = np.uint64(len(shingles))
    return mixed(np.array([shingles.sum(dtype=np.uint64) + size, np.bitwise_xor.reduce(mixed(shingles + size))])).tobytes()
