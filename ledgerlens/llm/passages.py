"""Repeated passages by a sparse suffix array over the words of all texts.

Only suffixes that begin at minimisers are kept: positions whose run of words
has the smallest hash within a window. Equal passages of MIN_WORDS words or more
have such a position in common. Suffixes that share their first run with another
are sorted over the whole corpus; neighbours are compared, and what they share is
extended to the left and to the right. Other suffixes can sort between two that
need the words to their left for a match, so the stretches of MIN_WORDS words
around a suffix are also looked up by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved
from ledgerlens.llm.words import BASE, INVERSE, mix, powers, runs, word_hashes

MIN_WORDS = 50
RUN = 8


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each stretch of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - width + size], values[width - size:]) if width > size else values


def minimisers(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's minimisers and the hashes of their runs of words."""
    found, width = runs(hashes, RUN), min_words - RUN + 1
    if len(hashes) < min_words:
        return np.zeros(0, np.int64), found[:0]
    lowest = sliding(found, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)))
    chosen = found == sliding(padded, width, np.maximum)
    # where one word is said over and over, all runs are equal: take the first and then a few
    place = np.arange(len(found))
    since = place - np.maximum.accumulate(np.where(np.append(True, found[1:] != found[:-1]), place, 0))
    chosen &= since % (width // 2) == 0
    at = np.flatnonzero(chosen)
    return at, found[at]


def word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``codes`` of each text: 16 bits for each word, never 0. They are a fraction of the text, so they are moved instead of it."""
    for batch in batches:
        codes = [np.maximum(h >> np.uint64(48), np.uint64(1)).astype(">u2").tobytes() for h in word_hashes(batch["text"]).each()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "codes": pa.array(codes, pa.binary())})


def around(codes: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words from each position on, and of those before it, nearest first; 0 past the text's ends."""
    padded = np.concatenate((np.zeros(words, ">u2"), codes, np.zeros(words, ">u2")))
    step = np.arange(words)
    return padded[at[:, None] + words + step], padded[at[:, None] + words - 1 - step]


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words each row of a shares with that of b."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def stretches(right: np.ndarray, left: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, words before the suffix and hashes of the stretches around suffixes that can stand elsewhere.

    They hold the suffix's first run and go no further right than ``shared``, the
    most words that the suffix has in common with any other.
    """
    words = right.shape[1]
    before = np.arange(max(words - RUN, 0) + 1)
    possible = (before <= (left != 0).sum(axis=1)[:, None]) & (words - before <= np.minimum(shared, (right != 0).sum(axis=1))[:, None])
    rows = np.flatnonzero(possible.any(axis=1))
    codes = mix(np.concatenate((left[rows, ::-1], right[rows]), axis=1)) * powers(BASE, 2 * words)
    total = np.concatenate((np.zeros((len(rows), 1), np.uint64), np.cumsum(codes, axis=1, dtype=np.uint64)), axis=1)
    begin = words - before
    hashes = mix((total[:, begin + words] - total[:, begin]) * powers(INVERSE, words + 1)[begin])
    row, k = np.nonzero(possible[rows])
    return rows[row], before[k], hashes[row, k]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of text that stand elsewhere too: ``doc_id``, ``start``, ``end`` in words, end exclusive.

    A passage counts from ``min_words`` words, whether its other copy is in
    another document or the same one. Overlapping passages of a document are one
    stretch. Rows without a key or text have none; rows that share a key are one.
    """
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [minimisers(h, min_words) for h in word_hashes(batch["text"]).each()]
            places = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(places)), "at": pa.array(np.concatenate([at for at, _ in found]), pa.int64()),
                                              "run": pa.array(np.concatenate([r for _, r in found]).view(np.int64))})

    anchors = saved(rows.mapInArrow(anchored, f"doc_id {kind}, at long, run long"), "anchors")
    twice = anchors.groupBy("run").count().where("count > 1").select("run")
    places = anchors.join(twice, "run").groupBy("doc_id").agg(F.collect_set("at").alias("places"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, codes, places in zip(batch["doc_id"], batch["codes"], batch["places"], strict=True):
                codes, places = np.frombuffer(codes.as_buffer(), ">u2"), places.values.to_numpy()
                for k in range(0, len(places), 10_000):
                    at = places[k:k + 10_000]
                    right, left = around(codes, at[at < len(codes)], min_words)
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc.as_py()] * len(right)), "at": pa.array(at[at < len(codes)], pa.int64()),
                                                      "suffix": pa.array([r.tobytes() for r in right], pa.binary()), "before": pa.array([r.tobytes() for r in left], pa.binary())})

    whole, columns = f"doc_id {kind}, at long, suffix binary, before binary", ["doc_id", "at", "suffix", "before", "end", "stretch"]
    coded = rows.mapInArrow(word_codes, f"doc_id {kind}, codes binary")
    suffix = saved(coded.join(places, "doc_id").mapInArrow(suffixes, whole), "suffixes")

    def edge(row: pa.RecordBatch) -> pa.RecordBatch:
        return row.append_column("end", pa.nulls(1, pa.int64())).append_column("stretch", pa.nulls(1, pa.int64()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages that neighbours share and stretches to look up, with null contexts; the first and last suffix as they are."""
        last = None
        for batch in batches:
            if not len(batch):
                continue
            if last is None:
                yield edge(batch.slice(0, 1))
            table = pa.Table.from_batches(([last] if last else []) + [batch]).combine_chunks()
            last = batch.slice(len(batch) - 1)
            right, left = (np.frombuffer(b"".join(table[c].to_pylist()), ">u2").reshape(len(table), -1) for c in ("suffix", "before"))
            after, before = common(right[1:], right[:-1]), common(left[1:], left[:-1])
            at, ids = table["at"].to_numpy(), table["doc_id"].combine_chunks()
            hit = np.flatnonzero(after + before >= min_words)
            hit = hit[[ids[i] != ids[i + 1] or at[i] != at[i + 1] for i in hit]]
            both = np.concatenate((hit, hit + 1))
            none = pa.nulls(len(both), pa.binary())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(both)), pa.array(at[both] - np.tile(before[hit], 2)), none, none,
                                              pa.array(at[both] + np.tile(after[hit], 2)), pa.nulls(len(both), pa.int64())], columns)
            # the first of several with equal contexts stands for all; the batch's ends may have nearer neighbours outside
            most = np.maximum(np.append(min_words, after), np.append(after, min_words))
            most[1:][(right[1:] == right[:-1]).all(axis=1) & (left[1:] == left[:-1]).all(axis=1)] = 0
            row, k, hashes = stretches(right, left, most)
            none = pa.nulls(len(row), pa.binary())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(at[row] - k), none, none, pa.array(at[row] - k + min_words),
                                              pa.array(hashes.view(np.int64))], columns)
        if last is not None:
            yield edge(last)

    order = ["suffix", "before", "doc_id", "at"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = saved(suffix.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(compared, f"{whole}, end long, stretch long"), "passages")
    edges = (found.where("end is null").drop("end", "stretch").repartition(1).sortWithinPartitions(*order)
             .mapInArrow(compared, f"{whole}, end long, stretch long").where("stretch is null"))
    looked_up, place = found.where("stretch is not null"), F.xxhash64("doc_id", "at")
    again = looked_up.groupBy("stretch").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("stretch")
    spans = found.where("stretch is null").union(edges).where("end is not null").drop("stretch").union(looked_up.join(again, "stretch").drop("stretch"))
    return merged(spans.select("doc_id", F.col("at").alias("start"), "end"))


def merged(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans of a document as one."""
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.distinct().withColumn("new", (F.coalesce(reach, F.lit(-1)) < F.col("start")).cast("int"))
    return (begins.withColumn("n", F.sum("new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "n").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("n"))
