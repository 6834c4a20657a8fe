"""Exact similarity join of documents by the word n-grams they share.

Think of the matrix of documents by n-grams: its product with itself holds how
many n-grams two documents share. The join computes only the entries that can
reach the threshold. Documents with equal sets are one row. All sets are ordered
the same way, n-grams common to many documents last; two similar sets then share
one of their first few members, so only those columns are multiplied, one block
of columns in each task. Overlap counts add up over the blocks; pairs whose count
is too low for their sets' sizes are discarded, the rest compared in full.

Columns that many documents share, as in a large group of near copies, would form
all pairs of them. Such documents are dealt into blocks instead, and each pair of
blocks is one dense product that gives out only as many links as connect its
similar documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, cut, linked, saved
from ledgerlens.llm.words import mix, shingle_sets

WORDS = 5
PERCENT = 80
#: An n-gram is common if at least one document in so many has it. There are at most
#: COMMON times the mean set size of them, whatever the number of documents.
COMMON = 1000

#: Columns with more documents than this are multiplied, in blocks of so many sets. Each set is sent once for each block.
CROWD, BLOCK = 256, 1024
#: More of each set than needed is multiplied, one member in so many, so that similar sets are sure to meet as often.
SURE = 20


def classes_of(sets: list[np.ndarray]) -> list[int | None]:
    """One number for each set, None for an empty one: equal sets have equal numbers."""
    sizes = np.array([len(s) for s in sets], np.int64)
    total = np.cumsum(mix(np.concatenate([np.zeros(1, np.uint64), *sets])), dtype=np.uint64)  # mix(0) is 0
    ends = np.cumsum(sizes)
    names = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
    return [name if size else None for name, size in zip(names.tolist(), sizes.tolist(), strict=True)]


def common_ngrams(docs: DataFrame, text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that many different documents have, ascending, and about how many.

    Every document is counted; within a batch, n-grams of a single document are
    left out of the sum, so counts are lower bounds. They only decide an order.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            sets = {name: s for name, s in zip(classes_of(found), found, strict=True) if len(s)}
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"ngram": pa.array(found[n > 1].view(np.int64)), "n": pa.array(n[n > 1]), "docs": pa.array(np.zeros((n > 1).sum(), np.int64))})
            yield pa.RecordBatch.from_pydict({"ngram": pa.array([None], pa.int64()), "n": pa.array([0]), "docs": pa.array([len(sets)])})

    counts = cut(docs.select(F.col(text).alias("text")).mapInArrow(counted, "ngram long, n long, docs long")
                 .groupBy("ngram").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    total = (counts.where("ngram is null").select("docs").first() or [0])[0]
    found = counts.where(F.col("ngram").isNotNull() & (F.col("n") >= max(8, total / COMMON))).select("ngram", "n").toArrow()
    ngrams, n = found["ngram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(ngrams)
    return ngrams[order], n[order]


def ordered(members: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The set's members in the order that all sets share: rare ones by hash, then common ones by count."""
    if not len(common):
        return members
    at = np.minimum(np.searchsorted(common, members), len(common) - 1)
    return members[np.lexsort((members, np.where(common[at] == members, counts[at], 0)))]


def enough(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether two sets that share so many members are similar enough."""
    return shared * (100 + percent) >= (size + other) * percent


def unseen_members(n: int | Column, percent: int) -> int | Column:
    """How many of a set's n members are not multiplied, the last ones in the common order."""
    if isinstance(n, Column):
        return F.greatest(F.ceil(n * percent / 100) - F.floor(n / SURE) - 1, F.lit(0))
    return max(-(-n * percent // 100) - n // SURE - 1, 0)


def document_sets(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` and, once per class and task, ``first``: the members that are multiplied."""
    common, counts = common_ngrams(docs, text, words)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sets, first = list(shingle_sets(batch["text"], words)), []
            classes = classes_of(sets)
            for name, members in zip(classes, sets, strict=True):
                if name is None or name in seen:
                    first.append(None)
                    continue
                seen.add(name)
                first.append(ordered(members, common, counts)[:len(members) - unseen_members(len(members), percent)].view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "class": pa.array(classes, pa.int64()),
                                              "first": pa.array(first, pa.list_(pa.int64()))})

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        described, f"doc_id {kind}, n_shingles long, class long, first array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``class`` and ``members`` for the documents in ``wanted`` (``doc_id``, ``class``)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            sets = [(name, s) for name, own, s in zip(batch["class"].to_pylist(), classes_of(found), found, strict=True)
                    if own == name]  # another text may have the same key
            yield pa.RecordBatch.from_pydict({"class": pa.array([name for name, _ in sets], pa.int64()),
                                              "members": pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64()))})

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(wanted, "doc_id")
    return rows.select("class", "text").mapInArrow(listed, "class long, members array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``a``, ``b`` of classes, those whose full sets are similar enough."""
    a, b = (sets.select(F.col("class").alias(x), F.col("members").alias(f"in_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(a, "a").join(b, "b").where(enough(shared, F.size("in_a"), F.size("in_b"), percent)).select("a", "b")


def meeting(shared: DataFrame, percent: int, unseen: Callable[[Column], Column]) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that meet in so many columns that the rest of their sets can make them similar."""
    x, y = shared.alias("x"), shared.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    met = x.join(y, (F.col("x.ngram") == F.col("y.ngram")) & (F.col("x.class") < F.col("y.class")) & enough(F.least(n, m), n, m, percent))
    counts = met.groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"), n.alias("n"), m.alias("m")).agg(F.count("*").alias("met"))
    most = F.col("met") + F.greatest(unseen(F.col("n")), unseen(F.col("m")))
    return counts.where(enough(most, F.col("n"), F.col("m"), percent)).select("a", "b")


def forest(similar: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Two rows of places: the fewest links that connect, beside the known ones, all that a symmetric matrix connects."""
    left, links = np.ones(len(similar), bool), []
    while left.any():
        new, near = np.array([left.argmax()]), np.zeros(len(similar), bool)
        while len(new):
            while len(new):
                left[new] = False
                near |= similar[new].any(axis=0)
                new = np.flatnonzero(known[new].any(axis=0) & left)
            new = np.flatnonzero(near & left)[:1]
            links += [((similar[at] & ~left).argmax(), at) for at in new]
    return np.array(links, np.int64).reshape(-1, 2).T


def multiplied(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets within each ``group``, by products of blocks of BLOCK sets.

    A product of a block with itself gives out fewer links than it has sets, however
    many pairs are similar; one of two blocks only links that these leave open.
    """
    blocks = sets.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (sets.join(blocks, "group").withColumn("own", own).withColumn("other", other)
             .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "class", "members"))

    def product(batch: pa.Table) -> pa.Table:
        names, own = batch["class"].to_numpy(), batch["own"].to_numpy()
        members = batch["members"].combine_chunks()
        sizes = np.diff(members.offsets.to_numpy())
        _, column = np.unique(members.flatten().to_numpy(), return_inverse=True)
        row, shared = np.repeat(np.arange(len(names)), sizes), np.zeros((len(names), len(names)), np.float32)
        for k in range(0, int(column.max(initial=-1)) + 1, 4096):  # a block of columns at a time
            part = (column >= k) & (column < k + 4096)
            incidence = np.zeros((len(names), 4096), np.float32)
            incidence[row[part], column[part] - k] = 1
            shared += incidence @ incidence.T
        similar = shared * (100 + percent) >= (sizes[:, None] + sizes) * percent
        known = similar & (own[:, None] == own) & (batch["i"][0] != batch["j"][0])
        a, b = names[forest(similar, known)]
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("group", "i", "j").applyInArrow(product, "a long, b long")


def columns_of_several(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` holds at least two different classes, with ``many``, how many rows it has.

    Counted where the rows of a column come together anyway, so that every row is moved once.
    """
    same = Window.partitionBy(column)
    counted = rows.select("*", F.count("*").over(same).alias("many"), F.min("class").over(same).alias("_low"), F.max("class").over(same).alias("_high"))
    return counted.where("_low != _high").drop("_low", "_high")


def crowds(shared: DataFrame) -> DataFrame:
    """Groups of classes that columns of more than CROWD documents connect: ``class``, ``group``."""
    crowded = shared.where(F.col("many") > CROWD)
    edges = crowded.join(crowded.groupBy("ngram").agg(F.min("class").alias("low")), "ngram")
    return connected_components(edges, "class", "low").select(F.col("node").alias("class"), F.col("component").alias("group"))


def similar_classes(columns: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int, meetings: Column, unseen: Callable[[Column], Column]) -> DataFrame:
    """Group the classes that are similar, directly or through others: ``node``, ``component``.

    ``columns`` has a row for each class in a column: ``class``, its set's size
    ``n`` and the column's name ``ngram``, one of the set's first members in an order
    common to all sets. Only classes that meet in a column are compared. ``sets``
    gives ``class`` and ``members`` of the classes it is asked for. A class with a
    similar one shares at least ``meetings`` of its columns with others, and
    ``unseen`` tells how many of a set's n members are in no column.
    """
    shared = cut(columns_of_several(columns, "ngram"))
    able = shared.groupBy("class", "n").count().where(F.col("count") >= meetings).select("class")
    shared = cut(shared.join(able, "class"))
    few = shared.where(F.col("many") <= CROWD).select("class", "n", "ngram").repartition("ngram").distinct()
    pairs = cut(meeting(few, percent, unseen))
    groups = crowds(shared)
    chosen = saved(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).union(groups.select("class")).distinct(), "classes")
    members = saved(sets(chosen), "sets")
    links = linked(pairs, lambda p: similar(p, members, percent)).union(multiplied(members.join(groups, "class"), percent))
    return connected_components(links, "a", "b")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Two documents link when they share at least ``percent`` in a hundred of all
    n-grams that either has. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id in the group. Texts of
    fewer words are one n-gram; a null text or one without words has none and
    links with nothing, nor does a row with a null key have an id to give.
    """
    described = cut(document_sets(docs, words, percent, key, text))
    columns = described.select("class", F.col("n_shingles").alias("n"), F.explode("first").alias("ngram"))

    def sets(chosen: DataFrame) -> DataFrame:
        wanted = described.join(chosen, "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
        return full_sets(docs, saved(wanted, "documents"), words, key, text)

    groups = similar_classes(columns, sets, percent, F.floor(F.col("n") * percent / 100 / SURE) + 1, lambda n: unseen_members(n, percent))
    named = described.select("doc_id", "n_shingles", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    ids = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(ids, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns; of rows that share a key, one.

    Rows without a key stay.
    """
    groups = similar_documents(docs, words, percent, key, text).where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    kept = docs.join(groups, F.col(key) == F.col("_other"), "left_anti")
    again = F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0)))
    return kept.withColumn("_again", again).where((F.col("_again") == 1) | F.col(key).isNull()).drop("_again")
