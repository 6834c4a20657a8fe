"""Fuzzy line deduplication: similar lines form a group, and one line of each group stays.

Every different line gets a MinHash signature over its character shingles. Lines
that agree in a band of the signature, and about as often in the rest of it as similar
ones would, are compared by exact Jaccard similarity of their shingles, and a
distributed union-find groups those that are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard
from ledgerlens.llm.components import connected_components, cut, linked, saved
from ledgerlens.llm.words import buffer_of, mix

SHINGLE = 5
PERCENT = 80
#: Two lines at the threshold meet in one of the bands with a probability of 99.7 percent, lines
#: of one language that have nothing else in common (3 percent) with one in two million.
BANDS, ROWS = 15, 5
#: Of 64 bits of the signatures, similar lines differ in about 6, unrelated ones in about 30.
FAR = 18
#: Bytes of lines whose signatures are computed at once.
SLICE = 1 << 21


def shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the bytes' n-grams, A-Z as a-z, and the number of the line that each is from.

    Every line must have at least SHINGLE bytes.
    """
    data, starts = buffer_of(lines)
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    codes = mix(lower.astype(np.uint64)).astype(np.uint32)[data]
    grams = np.zeros(len(codes), np.uint32)
    for k in range(SHINGLE):
        grams[:len(codes) - k] += codes[k:] * np.uint32(0x01000193 ** (k + 1) & 0xFFFFFFFF)
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x85EBCA6B)
    grams ^= grams >> np.uint32(13)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(starts))
    within = np.ones(len(grams), bool)
    for k in range(1, SHINGLE + 1):
        within[starts[1:] - k] = False
    return grams[within], line[within]


def shingle_sets(lines: pa.Array) -> np.ndarray:
    """The different shingles of all lines, ascending: a line's number in the upper, a shingle in the lower half."""
    grams, line = shingles(lines)
    members = np.sort(line << np.uint64(32) | grams)
    return members[np.append(True, members[1:] != members[:-1])[:len(members)]]


def signatures(lines: pa.Array) -> np.ndarray:
    """BANDS x ROWS numbers for each line, each equal for two lines with the probability of their similarity.

    For each row, shingles are scattered on a ring once; the first one from each of
    BANDS equally distant places on is the smallest by a hash that begins there.
    """
    grams, line = shingles(lines)
    own = line * np.uint64(BANDS)
    out = np.empty((len(lines), BANDS, ROWS), np.uint32)
    for row, seed in enumerate(mix(np.arange(1, ROWS + 1, dtype=np.uint64)).astype(np.uint32)):
        ring = (grams ^ seed) * (seed | np.uint32(1))
        ring = ((ring ^ ring >> np.uint32(16)) * np.uint32(0x9E3779B1)).astype(np.int64)
        arc = ring * BANDS + BANDS - 1 >> 32  # the last place at or before it
        first = np.full(len(lines) * BANDS, 1 << 32)
        np.minimum.at(first, own.astype(np.int64) + arc, ring)
        first = first.reshape(-1, BANDS)
        for band in (*range(BANDS - 1)[::-1], *range(BANDS)[::-1]):  # where no shingle is before the next place, its first one counts
            first[:, band] = np.where(first[:, band] >> 32, first[:, (band + 1) % BANDS], first[:, band])
        out[:, :, row] = first
    return out


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``class``, ``sketch`` (a bit of each of 64 numbers of the signature) and ``bands`` of every line that is new to the task."""
    seen: set[int] = set()
    for batch in batches:
        new = list({name: i for i, name in enumerate(batch["class"].to_pylist()) if name not in seen}.values())
        own = batch.take(pa.array(new, pa.int64()))
        seen.update(own["class"].to_pylist())
        size = np.cumsum(pc.binary_length(own["line"]).to_numpy()) // SLICE
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(size)) + 1):
            if len(part):
                rows = own.slice(part[0], len(part))
                found = signatures(rows["line"])
                sketch = np.packbits(found.reshape(len(part), -1)[:, :64].astype(np.uint8) & 1, axis=1).view(np.int64).ravel()
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
                for row in range(ROWS):
                    keys = mix(keys + found[:, :, row])
                keys = (keys >> np.uint64(16)).view(np.int64)  # 48 bits tell bands apart, and the shuffle compresses them
                yield pa.RecordBatch.from_pydict({"class": rows["class"], "sketch": pa.array(sketch),
                                                  "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))})


def similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``a``, ``b`` of classes, those whose lines are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = shingle_sets(batch["line_a"]), shingle_sets(batch["line_b"])
            n, m, shared = (np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=len(batch)) for x in (a, b, np.intersect1d(a, b, assume_unique=True)))
            yield batch.select(["a", "b"]).filter(pa.array(shared * (100 + percent) >= (n + m) * percent))

    a, b = (texts.select(F.col("class").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "line_a", "line_b").mapInArrow(compared, "a long, b long")


def line_sets(texts: DataFrame) -> DataFrame:
    """``group``, ``class`` and ``members``, the different shingles of each line."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = shingle_sets(batch["line"])
            ends = np.searchsorted(members, np.arange(len(batch) + 1, dtype=np.uint64) << np.uint64(32))
            yield pa.RecordBatch.from_pydict({"group": batch["group"], "class": batch["class"], "members": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(members.astype(np.uint32).view(np.int32)))})

    return texts.select("group", "class", "line").mapInArrow(listed, "group long, class long, members array<int>")


def similar_lines(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line with a word: ``doc_id``, ``line_no``, ``line``, ``component_id``, ``kept``.

    Lines are numbered from 0. Lines in one group have one ``component_id``, and
    only the first of them, by document and line, is ``kept``. Lines of fewer
    than SHINGLE bytes match only equal ones. Null texts have no lines; rows
    with the same key and text count as one document's, and rows without a key as
    one document that comes before all others.
    """
    lines = (docs.select(F.col(key).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("class", F.xxhash64("line")))
    long = lines.where(F.octet_length("line") >= SHINGLE).select("class", "line")
    bands = cut(long.mapInArrow(signed, "class long, sketch long, bands array<long>")).select("class", "sketch", F.explode("bands").alias("band"))
    shared = cut(jaccard.columns_of_several(bands, "band"))

    few = shared.where(F.col("many") <= jaccard.CROWD).drop("many")
    x, y = few.alias("x"), few.alias("y")
    near = F.bit_count(F.col("x.sketch").bitwiseXOR(F.col("y.sketch"))) <= FAR
    pairs = cut(x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.class") < F.col("y.class")) & near)
                .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())
    crowds = jaccard.crowds(shared.select("class", "many", F.col("band").alias("ngram")))
    chosen = saved(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).union(crowds.select("class")).distinct(), "classes")
    texts = saved(long.join(chosen, "class", "left_semi").dropDuplicates(["class"]), "lines")
    links = linked(pairs, lambda p: similar(p, texts, percent)).union(jaccard.multiplied(line_sets(texts.join(crowds, "class")), percent))
    groups = connected_components(links, "a", "b")

    place = F.struct("doc_id", "line_no")
    classes = lines.groupBy("class").agg(F.min(place).alias("first")).join(groups.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.select("class", F.coalesce("component", "class").alias("component_id"), "first")
    first = classes.groupBy("component_id").agg(F.min("first").alias("first"))
    named = classes.select("class", "component_id").join(first, "component_id")
    return lines.join(named, "class").select("doc_id", "line_no", "line", "component_id", place.eqNullSafe(F.col("first")).alias("kept"))
