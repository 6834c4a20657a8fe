"""Mixing sources to target weights.

Documents of a source are dealt into blocks. A source's target decides how many
of its blocks the mix takes, whole passes first. A splitting tree then hands the
blocks to the output shards: at each node a multivariate hypergeometric draw
divides every source's blocks between the two halves, so shard quotas are exact
and shards are as alike as random ones. Each shard orders its rows by a hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import cut

#: Blocks over all sources, besides one for each source; documents that a block has at least on average.
BLOCKS = 20_000
BLOCK_DOCUMENTS = 64


class Mix(NamedTuple):
    """What a mix takes.

    ``sizes``: a row for each document: key, source, size, source_size, target,
    block. ``taken``: key, source, block, copy and shard of every copy taken.
    """

    sizes: DataFrame
    taken: DataFrame


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, limit: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get the weights in turn and divide
    ``share`` times all words among them. None gets more than ``limit`` times
    its own words; what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > limit * sizes[s]]
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = float(limit * sizes[s])
            left -= out[s]
            open_.remove(s)
    return out


def split(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``blocks``."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // shards, method="marginals")
    return np.concatenate((split(left, half, rng), split(blocks - left, shards - half, rng)))


def fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a source's block that is too large as a whole, the documents in random order that still fit its quota."""
    rows = rows.sort_values(["order", "size", "key"])
    left, taken = rows["quota"].iloc[0], []
    for size in rows["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return rows[taken][["source", "block", "key"]]


def plan_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, limit: float = 2.0, shards: int = 8, seed: int = 0,
             key: str = "doc_id", source: str = "source", text: str = "text") -> Mix:
    """Decide which documents a mix takes, how often, and into which shard they go.

    A document's size is its number of words; a null text has none. A null
    source is a source. Equal inputs and seeds give equal mixes. Rows that share
    a key are taken together. The driver holds one row per source and per block.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    narrow = cut(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")))
    by_source = narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in by_source}
    goal, total = targets(sizes, weights, share, limit), max(1, sum(sizes.values()))
    sources = [(r["source"], r["size"], goal[r["source"]], max(1, min(r["n"] // BLOCK_DOCUMENTS, round(BLOCKS * r["size"] / total)))) for r in by_source]
    spark = docs.sparkSession
    facts = spark.createDataFrame(sources, "_source string, source_size long, target double, blocks int")
    placed = (narrow.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("blocks")).cast("int")).drop("_source", "blocks"))
    by_block: dict[str | None, list[tuple[int, int, int]]] = {}
    least = F.min(F.when(F.col("size") > 0, F.col("size")))
    for r in placed.groupBy("source", "block").agg(F.sum("size").alias("size"), least.alias("least")).orderBy("source", "block").collect():
        by_block.setdefault(r["source"], []).append((r["block"], r["size"], r["least"]))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    random = F.xxhash64(F.lit(seed + 1), "key")

    def filled(open_blocks: list[tuple[str | None, int, int, float]]) -> DataFrame:
        """The documents taken from blocks, one of each source, that are too large as a whole."""
        edge = placed.join(F.broadcast(spark.createDataFrame(open_blocks, "_source string, _block int, copy int, quota double")), same)
        fitting = (edge.select("source", "block", "key", "size", "quota", random.alias("order")).groupBy("source")
                   .applyInPandas(fill, f"source string, block int, key {dict(placed.dtypes)['key']}").distinct())
        return (edge.alias("e").join(fitting.alias("f"), F.col("e.key").eqNullSafe(F.col("f.key")) & F.col("e.source").eqNullSafe(F.col("f.source")), "left_semi")
                .select("key", "source", "block", "copy", F.pmod(random, F.lit(shards)).cast("int").alias("shard"), "size"))

    rng, chosen, waiting, quota = np.random.default_rng(seed), [], [], {}
    for name in (order := sorted(by_block, key=lambda s: (s is None, s or ""))):
        blocks = [by_block[name][i] for i in rng.permutation(len(by_block[name]))]
        passes = int(goal[name] // sizes[name]) if sizes[name] else 0
        quota[name] = goal[name] - passes * sizes[name]
        chosen.append([(b, c) for c in range(passes) for b, _, _ in blocks])
        waiting.append((name, passes, iter(blocks), chosen[-1]))
    parts = []
    while True:  # until no document left would fit
        open_blocks = []
        for name, passes, blocks, own in waiting:
            for block, size, smallest in blocks:
                if size <= quota[name]:
                    own.append((block, passes))
                    quota[name] -= size
                elif smallest <= quota[name]:
                    open_blocks.append((name, block, passes, float(quota[name])))
                    break
        if not open_blocks:
            break
        parts.append(cut(filled(open_blocks)))
        for r in parts[-1].groupBy("source").agg(F.sum("size").alias("size")).collect():
            quota[r["source"]] = max(0.0, quota[r["source"]] - r["size"])
    quotas = split(np.array([len(own) for own in chosen], np.int64), shards, rng) if chosen else np.zeros((shards, 0), np.int64)
    whole = [(name, block, copy, int(shard)) for name, own, quota in zip(order, chosen, quotas.T, strict=True)
             for (block, copy), shard in zip(own, np.repeat(np.arange(shards), quota), strict=True)]
    whole = spark.createDataFrame(whole, "_source string, _block int, copy int, shard int")
    taken = placed.join(F.broadcast(whole), same).select("key", "source", "block", "copy", "shard")
    for part in parts:
        taken = taken.union(part.drop("size"))
    return Mix(placed, taken)


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, limit: float = 2.0, shards: int = 8, seed: int = 0,
                  key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed rows with the columns of ``docs``: one partition for each shard, in random order.

    A row comes once for each copy taken.
    """
    taken = plan_mix(docs, weights, share, limit, shards, seed, key, source, text).taken
    copies = taken.select(F.col("key").alias("_mix_key"), F.col("source").alias("_mix_source"), F.struct("shard", "copy").alias("_mix")).distinct()
    rows = docs.join(copies, docs[key].eqNullSafe(F.col("_mix_key")) & docs[source].eqNullSafe(F.col("_mix_source")))
    order = F.xxhash64(F.lit(seed + 2), "_mix_key", "_mix")
    return (rows.repartitionById(shards, F.col("_mix.shard")).sortWithinPartitions(order, "_mix_key")
            .drop("_mix_key", "_mix_source", "_mix"))
