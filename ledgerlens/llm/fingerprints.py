"""Fingerprints that tell how much of one text stands in another.

A text is cut where its own bytes say so: a gear hash of the last 16 bytes decides
after each byte, so an edit moves only the cuts next to it and all later pieces stay
the same, wherever they have shifted to. Up to the usual length a cut needs a rare
hash, beyond it a common one, which keeps lengths close together. The fingerprint
is the set of the pieces' digests, each weighted by the length that it covers.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix

#: Bytes of a piece: at least, up to here only rare hashes cut, and at most.
SHORTEST, USUAL, LONGEST = 16, 48, 128
#: Leading bits of the hash that must be 0 for a cut before and after the usual length.
RARE, COMMON = 7, 4
#: Bytes that are hashed at a time.
WINDOW = 1 << 20

GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte the hash of it and the 15 before: each step shifts by one bit and adds the byte's number."""
    hashes = GEAR[data]
    for k in (1, 2, 4, 8):  # doubles the bytes that a hash covers
        hashes[k:] += hashes[:-k] << np.uint16(k)
    return hashes


def possible_cuts(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Places after which a rare or a common hash allows a cut, ascending."""
    found = [], []
    for at in range(0, len(data), WINDOW):
        before = min(at, SHORTEST - 1)
        hashes = gear_hashes(data[at - before:at + WINDOW])[before:]
        for places, bits in zip(found, (RARE, COMMON), strict=True):
            places.append(np.flatnonzero(hashes < 1 << (16 - bits)) + at + 1)
    return tuple(np.concatenate(places).tolist() if places else [] for places in found)


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a text into pieces of SHORTEST to LONGEST bytes; only the last may be shorter."""
    rare, common = possible_cuts(np.frombuffer(text, np.uint8))
    for places in (rare, common):
        places.append(len(text) + LONGEST)
    at = 0
    while at < len(text):
        end = rare[bisect_left(rare, at + SHORTEST)]
        if end >= at + USUAL:
            end = min(common[bisect_left(common, at + USUAL)], at + LONGEST)
        yield text[at:end]
        at = end


def text_fingerprint(text: bytes) -> str:
    """Base64 of one 64-bit number for each different piece, ascending: half its digest, half the bytes that it covers."""
    covered = Counter()
    for piece in pieces(text):
        covered[xxhash.xxh3_64_intdigest(piece) >> 32 << 32] += len(piece)
    return base64.b64encode(np.sort(np.fromiter((digest | n for digest, n in covered.items()), np.uint64, len(covered))).tobytes()).decode()


def contained(part: str, whole: str) -> float:
    """Share of the first text, by length, whose pieces the second has too; repeated pieces count as often as both have them."""
    if part == whole:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint64) for x in (part, whole))
    covered = a & np.uint64(0xFFFFFFFF)
    _, i, j = np.intersect1d(a >> np.uint64(32), b >> np.uint64(32), assume_unique=True, return_indices=True)
    return float(np.minimum(covered[i], b[j] & np.uint64(0xFFFFFFFF)).sum() / covered.sum()) if len(a) else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; equal texts have equal ones, null and empty texts an empty one."""
    @F.arrow_udf("string")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"") for t in texts], pa.string())

    return computed(text.cast("binary"))


def containment(part: Column, whole: Column) -> Column:
    """How much of the text behind ``part`` stands in the one behind ``whole``, from 0 to 1, by their fingerprints.

    Equal fingerprints give 1, two empty ones included; an empty text is in no
    other. Null where a fingerprint is null.
    """
    @F.arrow_udf("double")
    def compared(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else contained(a, b) for a, b in zip(parts.to_pylist(), wholes.to_pylist(), strict=True)], pa.float64())

    return compared(part, whole)
