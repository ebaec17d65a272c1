"""Hashed character n-grams of text columns, computed with numpy inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_CHARS = 1 << 19


def _pieces(texts: Iterable[str | None], overlap: int) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row number, part of its text), each of about PIECE_CHARS characters.

    A longer text is cut into parts that overlap by `overlap` characters, so that every
    n-gram lies in exactly one part and memory does not depend on the longest text.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        if not text:
            continue
        text = f" {text.lower()} "
        for start in range(0, max(1, len(text) - overlap), PIECE_CHARS):
            part = text[start : start + PIECE_CHARS + overlap]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= PIECE_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def hashed_ngrams(
    texts: Iterable[str | None], orders: tuple[int, ...], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row number, bucket) arrays covering every n-gram of every text.

    Texts are lower-cased and padded with one space on each side. Buckets are in
    [0, 2**bits). Null and empty texts have no n-grams. Only n-grams of the largest
    order are free of repeats where a very long text is cut; shorter ones repeat there
    by a handful of characters in half a million.
    """
    longest = max(orders)
    for rows, parts in _pieces(texts, longest - 1):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        part = np.repeat(np.arange(len(parts), dtype=np.int32), lengths)
        numbers = np.asarray(rows, np.int32)
        rolling = codes * np.uint32(0x9E3779B1)
        for n in range(1, longest + 1):
            if n > 1:
                if len(codes) < n:
                    break
                rolling = (rolling[:-1] ^ codes[n - 1 :]) * np.uint32(0x01000193 + 2 * n)
            if n in orders:
                mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA77)
                buckets = (mixed >> np.uint32(32 - bits)).astype(np.int32)
                inside = part[: len(part) - n + 1] == part[n - 1 :]
                yield numbers[part[: len(inside)][inside]], buckets[inside]
