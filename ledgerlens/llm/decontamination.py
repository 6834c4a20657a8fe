"""Benchmark decontamination: find test items in training texts, edited copies included.

Runs of three words are seeds, and every seed joins texts to items. Ordinary
phrases do so too, but where too few of the item's words stand around a seed, no
alignment can pass and none is made. Around each of the others, a Smith-Waterman
alignment by words scores how much of the item is there; the score alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import runs, word_hashes

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Part of the best possible score from which a passage counts as a copy of the item.
MIN_SCORE = 0.5
#: Bytes of item texts looked for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Places in a text whose words are counted at once, and matches of seeds that are looked at together.
PLACES, MATCHES = 4096, 1 << 20


class Items(NamedTuple):
    """Word hashes of each item; seeds, ascending, each with its item and place there."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def index_items(ids: list, texts: list[str]) -> Items:
    words = list(word_hashes(pa.array(texts, pa.string())).each())
    seeds = [runs(w, SEED_WORDS) for w in words]
    flat = np.concatenate([np.zeros(0, np.uint64), *seeds])
    order = np.argsort(flat, kind="stable")
    item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
    place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(s)) for s in seeds]])
    return Items(ids, words, flat[order], item[order], place[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score and the place in the passage where it ends."""
    step = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + step) - step  # gaps in the item
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def reach(length: int | np.ndarray, min_score: float) -> int | np.ndarray:
    """Words that a copy can have more than its item of so many words, and still pass."""
    return np.ceil(length * (MATCH - min_score) / -GAP).astype(np.int64)


def places(hashes: np.ndarray, items: Items, min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """Items and where in the text they would begin, by each seed that has enough of the item's words around it.

    A word of the item adds MATCH to a score at most, so no copy that passes is left out.
    """
    found = runs(hashes, SEED_WORDS)
    first, last = np.searchsorted(items.seeds, found, "left"), np.searchsorted(items.seeds, found, "right")
    n = last - first
    parts = [np.zeros((0, 2), np.int64)]
    for seeds in np.split(np.arange(len(found)), np.flatnonzero(np.diff(np.cumsum(n) // MATCHES)) + 1):  # a text may repeat what an item repeats
        many = n[seeds]
        which = np.repeat(first[seeds] - np.cumsum(many) + many, many) + np.arange(many.sum())
        parts.append(np.unique(np.column_stack((items.item[which], np.repeat(seeds, many) - items.place[which])), axis=0))
    pairs = np.unique(np.concatenate(parts), axis=0)
    if not len(pairs):
        return pairs[:, 0], pairs[:, 1]
    different, word = np.unique(hashes, return_inverse=True)
    stands = np.append(np.sort(word * len(hashes) + np.arange(len(hashes))), len(different) * len(hashes))
    enough = []
    for k in range(0, len(pairs), PLACES):
        item, begin = pairs[k:k + PLACES].T
        words = [items.words[i] for i in item]
        size = np.array([len(w) for w in words])
        extra, flat = reach(size, min_score), np.concatenate(words)
        at = np.searchsorted(different, flat).clip(max=len(different) - 1)
        low, high = (at * len(hashes) + np.repeat(x.clip(0, len(hashes)), size) for x in (begin - extra, begin + size + extra))
        there = (different[at] == flat) & (stands[np.searchsorted(stands, low)] < high)
        enough.append(np.add.reduceat(there, np.cumsum(size) - size, dtype=np.int64) * MATCH / size >= min_score)
    return tuple(pairs[np.concatenate(enough)].T)


def copies(hashes: np.ndarray, items: Items, min_score: float) -> Iterator[tuple[int, float, int, int]]:
    """Item, score, first word and end of each item's best copy in a text."""
    if not len(hashes) or not len(items.seeds):
        return
    which, all_begins = places(hashes, items, min_score)
    found, first = np.unique(which, return_index=True)
    for item, begins in zip(found, np.split(all_begins, first[1:]), strict=False):
        words = items.words[item]
        extra = int(reach(len(words), min_score))
        best = (0.0, 0, 0)
        for group in np.split(begins, np.flatnonzero(np.diff(begins) > len(words)) + 1):
            a = max(0, int(group[0]) - extra)
            passage = hashes[a:int(group[-1]) + len(words) + extra]
            score, end = align(words, passage)
            if score / len(words) > best[0]:
                _, back = align(words[::-1], passage[:end][::-1])
                best = (score / len(words), a + end - back, a + end)
        if best[0] >= min_score:
            yield int(item), *best


def item_copies(text: Column, items: Items, min_score: float = MIN_SCORE) -> Column:
    """Copies of items in each whole text: an array of ``item`` (its place in the index), ``score``, ``start``, ``end`` in words."""
    @F.arrow_udf("array<struct<item: int, score: double, start: int, end: int>>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("item", "score", "start", "end"), c, strict=True)) for c in copies(h, items, min_score)]
                            for h in word_hashes(texts).each()], kind)

    return searched(text)


def indexed_blocks(benchmark: DataFrame, item: str, item_text: str) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size, ready to be looked for."""
    rows = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("id"), F.col(item_text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        yield index_items([r["id"] for r in own], [r["text"] for r in own])


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, key: str = "doc_id", text: str = "text",
                          item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``item_id``, ``score``, ``start``, ``end`` in words.

    ``score`` is the part of the item found, from ``min_score`` to 1; of equally good
    copies in a document the first counts. Null and
    empty texts hold nothing. Items of fewer than SEED_WORDS words say too little:
    they are only found in a text that is nothing else.
    """
    kind, out = benchmark.schema[item].dataType, None
    for items in indexed_blocks(benchmark, item, item_text):
        ids = F.array(*[F.lit(i) for i in items.ids]).cast(f"array<{kind.simpleString()}>")
        part = (docs.select(F.col(key).alias("doc_id"), F.explode(item_copies(F.col(text), items, min_score)).alias("c"))
                .select("doc_id", F.get(ids, F.col("c.item")).alias("item_id"), "c.score", "c.start", "c.end"))
        out = part if out is None else out.union(part)
    return out


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, text: str = "text",
                             item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no copy of any item, with all their columns."""
    for items in indexed_blocks(benchmark, item, item_text):
        docs = docs.where(F.size(item_copies(F.col(text), items, min_score)) == 0)
    return docs
