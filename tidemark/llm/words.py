"""Word and shingle hashes of texts, computed with numpy on UTF-8 bytes."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = 0x5851F42D4C957F2D
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
PIECE_BYTES = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    if n:
        factors[0] = 1
    return np.multiply.accumulate(factors)


FORWARD, BACKWARD = powers(MULTIPLIER, PIECE_BYTES), powers(INVERSE, PIECE_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes."""
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[0::2], edges[1::2]


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; words are runs of bytes other than ASCII white space.

    Text is hashed in pieces that end between words, so memory stays small; a single word
    longer than a piece is hashed piece by piece, consistently wherever it occurs.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if lower:
        data = LOWER[data]
    if len(data) <= PIECE_BYTES:
        return _hash_piece(data)
    starts, ends = word_spans(data)
    if len(starts) and (ends - starts).max() > PIECE_BYTES:
        return np.concatenate([_hash_long(data[a:b]) for a, b in zip(starts, ends, strict=True)])
    found, at = [], 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        found.append(_hash_piece(data[starts[at] : ends[upto - 1]]))
        at = upto
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hash_piece(data: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * FORWARD[: len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * BACKWARD[starts])


def _hash_long(word: np.ndarray) -> np.ndarray:
    parts = [_hash_piece(word[i : i + PIECE_BYTES]) for i in range(0, len(word), PIECE_BYTES)]
    return parts[0] if len(parts) == 1 else windows(np.concatenate(parts), len(parts))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + n]) * np.uint64(MULTIPLIER)
    return mixed(total)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words, letters A-Z lower-cased.

    A text with fewer words is one shingle, a text without words has none.
    """
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    found = np.sort(windows(words, min(size, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]
