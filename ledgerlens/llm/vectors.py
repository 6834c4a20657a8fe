"""Compress vectors to short codes: each part of a vector is named by its nearest codebook entry.

A vector is cut into equal parts, and every part position has a codebook of its
own, refined by rounds of assigning all parts to their nearest entries and moving
each entry to the mean of its parts. All arithmetic is on integers, so the result
depends neither on the order of rows nor on the number of tasks.

Most distances are never computed. A few entries of the first codebook are fixed
as pivots, and the distance of every part to every pivot is computed once and kept
with the part. In each round only the distances between entries and pivots are new:
their difference from the part's own is a lower bound of the distance between part
and entry. Entries are tried in the order of that bound until it exceeds the best
distance found (LAESA).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import saved

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component becomes the integer below SCALE times its value.
SCALE = 4096
#: Pivots of each part position.
PIVOTS = 3
#: Integers of this size or more could overflow a squared distance.
LARGEST = 1 << 28


class Compressed(NamedTuple):
    """``rows``: the input's other columns with ``codes`` and ``error``; ``codebooks``: parts x entries x components."""

    rows: DataFrame
    codebooks: np.ndarray


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Euclidean distance of every part (rows) to every entry (columns)."""
    return np.sqrt(((parts[:, None, :] - entries[None]) ** 2).sum(axis=2).astype(np.float64))


def spread(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to n entries that lie far from each other: the first, then always the one farthest from those chosen."""
    chosen, near = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < n and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen + [0] * (n - len(chosen))]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower of equally near ones, and the squared distance."""
    from_pivots = distances(entries, pivots)
    bound = np.abs(to_pivots[:, None, :] - from_pivots).max(axis=2)
    slack = 1e-6 * (1 + to_pivots.max(initial=0) + from_pivots.max())  # distances are kept as 32-bit floats
    order = np.argsort(bound, axis=1, kind="stable")
    rows, best, code = np.arange(len(parts)), np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for turn in range(len(entries)):
        entry = order[rows, turn]
        able = bound[rows, entry] <= np.sqrt(best[rows].astype(np.float64)) + slack
        rows, entry = rows[able], entry[able]
        if not len(rows):
            break
        found = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[rows]) | ((found == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = found[better], entry[better]
    return code, best


def unpacked(batch: pa.RecordBatch, size: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer parts (parts x rows x components) and their distances to the pivots (parts x rows x pivots)."""
    whole = batch["ints"].flatten().to_numpy().astype(np.int64).reshape(-1, parts, size // parts)
    return whole.transpose(1, 0, 2), batch["to_pivots"].flatten().to_numpy().astype(np.float64).reshape(len(whole), parts, -1).transpose(1, 0, 2)


def lists(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def integers(values: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(values.astype(np.float64) * scale)
    if (np.abs(whole) >= LARGEST).any():
        raise ValueError(f"vector components must be smaller than {LARGEST // scale}")
    return whole.astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                     key: str = "vec_id", vector: str = "embedding") -> Compressed:
    """Learn codebooks from all vectors and encode each by them.

    Rows whose vector is null, empty or holds null, infinite or NaN components are
    left out, as are those of another length than the first by key. The codebooks
    start as the vectors of the smallest keys; rows with a null key come last, equal
    keys in the order of their vectors. An entry without parts stays as it is.
    Returns every other column of the kept rows (repeated rows stay repeated) with
    ``codes`` (which replaces a column of that name, as ``error`` does), one entry index for each part, and ``error``, the squared distance
    between the vector's integers and its entries. Without any kept row the
    codebooks are empty. A component of 2^28 / ``scale`` or more is an error, as is
    a length that can't be cut into equal parts.
    """
    value = F.col(vector)
    usable = vectors.where((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    seeds = [r[0] for r in usable.select(value.alias("v"), F.col(key).alias("k")).orderBy(F.col("k").asc_nulls_last(), "v").select("v").limit(entries).collect()]
    size = len(seeds[0]) if seeds else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size(value) == size)
    books = integers(np.array([s for s in seeds if len(s) == size], np.float64).reshape(-1, parts, size // parts), scale).transpose(1, 0, 2)
    pivots = np.array([spread(book, PIVOTS) for book in books]) if seeds else np.zeros((parts, PIVOTS, size // parts), np.int64)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integers(batch["v"].flatten().to_numpy(), scale).reshape(-1, parts, size // parts)
            away = np.stack([distances(whole[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["row"], lists(whole.reshape(len(whole), size).astype(np.int32)), lists(away.reshape(len(whole), parts * PIVOTS))],
                                             ["row", "ints", "to_pivots"])

    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c not in (vector, "codes", "error")])
    rows = usable.select(others.alias("row"), value.alias("v"))
    kept = T.StructType([rows.schema["row"]])
    table = saved(rows.mapInArrow(measured, T.StructType([*kept, T.StructField("ints", T.ArrayType(T.IntegerType())), T.StructField("to_pivots", T.ArrayType(T.FloatType()))])), "vectors")
    if seeds:
        for _ in range(rounds):
            books = moved(table, books, pivots, size)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(*x) for x in zip(*unpacked(batch, size, parts), books, pivots, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], lists(np.stack([code for code, _ in found], axis=1).astype(np.int32)), pa.array(sum(best for _, best in found), pa.int64())],
                                             ["row", "codes", "error"])

    result = table.mapInArrow(encoded, T.StructType([*kept, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]))
    return Compressed(result.select("row.*", "codes", "error"), books)


def moved(table: DataFrame, books: np.ndarray, pivots: np.ndarray, size: int) -> np.ndarray:
    """Codebooks with each entry at the mean of its parts, rounded down.

    Every task adds up its own parts; the driver receives one sum for each
    component of a codebook, however many vectors there are.
    """
    parts, entries = books.shape[:2]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size // parts + 1), np.int64)
        for batch in batches:
            for p, x in enumerate(zip(*unpacked(batch, size, parts), books, pivots, strict=True)):
                code, _ = nearest(*x)
                np.add.at(sums[p], code, np.column_stack((x[0], np.ones(len(code), np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    totals = table.select("ints", "to_pivots").mapInArrow(added, "slot long, total long").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    sums = np.array([int(total) for _, total in sorted(totals)], object).reshape(parts, entries, -1)
    means = sums[..., :-1] // np.maximum(sums[..., -1:], 1)
    return np.where(sums[..., -1:] > 0, means, books).astype(np.int64)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
