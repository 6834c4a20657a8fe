"""Words of whole texts as 64-bit hashes, computed over byte buffers with numpy.

A word is a longest run of bytes other than space and 0x09-0x0D; A-Z count as
a-z unless asked otherwise. Equal words have equal hashes in every task and run. All functions take
the texts of one Arrow batch and work through them in windows of a quarter
megabyte, so memory follows the number of words, not a multiple of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of a batch; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def each(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.first[:-1], self.first[1:], strict=True):
            yield self.hashes[a:b]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def buffer_of(texts: pa.Array, end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each closed by ``end``, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_string()
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar(end, kind))
    starts = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset:][:len(closed) + 1]
    data = closed.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def word_hashes(texts: pa.Array, as_written: bool = False) -> Words:
    """Hash every word of every text, A-Z as a-z or ``as_written``."""
    data, starts = buffer_of(texts)
    letters = np.arange(256, dtype=np.uint8)
    if not as_written:
        letters[65:91] += 32
    table = mix(letters.astype(np.uint64) + np.uint64(BASE))
    power, inverse = powers(BASE, WINDOW), powers(INVERSE, WINDOW)
    hashes, begins, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        while end < len(data) and not is_space(data[end - 1:end])[0]:  # no word is cut
            gap = np.flatnonzero(is_space(data[end:end + WINDOW]))
            end = end + int(gap[0]) + 1 if len(gap) else min(end + WINDOW, len(data))
        part = data[at:end]
        if len(part) > len(power):
            power, inverse = powers(BASE, len(part)), powers(INVERSE, len(part))
        space = np.concatenate(([True], is_space(part), [True]))
        edge = np.flatnonzero(space[1:] != space[:-1])
        first, last = edge[::2], edge[1::2]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[part] * power[:len(part)], dtype=np.uint64)))
        hashes.append(mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
        begins.append(first + at)
        at = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbouring words; fewer words make one run of them all, none make none."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k, factor in enumerate(powers(INVERSE, n + 1)[1:]):
        out += hashes[k:len(hashes) - n + 1 + k] * factor
    return mix(out)


def pieces(text: str | None, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only at a space or line feed."""
    at, text = 0, text or ""
    while at < len(text):
        cut = min(at + size, len(text))
        while cut < len(text) and text[cut] not in " \n":
            cut += 1
        yield text[at:cut]
        at = cut


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending; for short arrays much faster than numpy's own."""
    found = np.sort(values)
    return found[np.append(True, found[1:] != found[:-1])[:len(found)]]


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of n words, ascending."""
    hashes, first = word_hashes(texts)
    every = runs(hashes, n)  # those that cross texts are left out below
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield distinct(every[a:b - n + 1] if b - a >= n else runs(hashes[a:b], n))
