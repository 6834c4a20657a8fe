"""How the sources of each language differ in the words they use.

Equal texts of a language collapse into one that knows how many copies each source
has, so a text is taken apart once however often it was copied; its terms then
count once for each copy. From the counts of terms by language and source follow
two comparisons: every source with each other one over all common terms, and every
source with its whole language, term by term.

A term is a longest run of ASCII letters and characters beyond ASCII, A-Z as a-z.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved

#: A term counts if so many documents of its language have it.
MIN_DOCUMENTS = 30
#: Shares are whole numbers out of UNIT, each count raised by RAISED so that no term is impossible.
UNIT, RAISED = 1_000_000_000, 5
TOP_TERMS = 50
#: Entries that a task counts before it hands them on, and cells of one matrix of sources by terms.
HELD, CELLS = 500_000, 1 << 21

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(LETTERS).split()


def different_texts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``lang``, ``text`` and ``copies``, the number of copies that each source has of it.

    Copies are told by a digest, and combined within every task before texts are
    shuffled, so a text that a third of all rows repeat arrives once per task.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]).withColumn(
        "digest", F.unhex(F.md5("text")))
    copies = (named.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return named.select("lang", "digest", F.col("text").cast("binary").alias("text")).dropDuplicates(["lang", "digest"]).join(copies, ["lang", "digest"])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs``: how often a source has a term, and in how many documents.

    Each task gives its own counts, still to be added up. Each language and source also has
    rows with a null term, so that those without terms are known.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple[str, str], Counter] = defaultdict(Counter)
        having: dict[tuple[str, str], Counter] = defaultdict(Counter)
        added = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (own_lang, own_source), found in times.items():
                own = having[own_lang, own_source]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([own_lang] * (len(found) + 1), pa.string()), "source": pa.array([own_source] * (len(found) + 1), pa.string()),
                    "term": pa.array([None, *found], pa.binary()), "n": pa.array([0, *found.values()], pa.int64()),
                    "docs": pa.array([0, *map(own.__getitem__, found)], pa.int64())})
            times.clear()
            having.clear()

        for batch in batches:
            for own_lang, whole, copies in zip(batch["lang"].to_pylist(), batch["text"], batch["copies"].to_pylist(), strict=True):
                found = terms(whole.as_py())
                for copy in copies:
                    key = own_lang, copy["source"]
                    if copy["n"] == 1:
                        times[key].update(found)
                        having[key].update(set(found))
                    else:
                        for term, n in Counter(found).items():
                            times[key][term] += n * copy["n"]
                            having[key][term] += copy["n"]
                added += len(found) * len(copies)
                if added > HELD:
                    added = sum(map(len, times.values()))
                    if added > HELD // 2:
                        yield from rows()
                        added = 0
        yield from rows()

    return different_texts(docs, text, lang, source).select("lang", "text", "copies").mapInArrow(counted, "lang string, source string, term binary, n long, docs long")


def common_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """``counts`` added up, of terms that so many documents of their language have, and of null terms.

    ``lang_n`` counts the term in its whole language, and ``first`` is 1 in one row of each term and language.
    All of it takes a single shuffle, since rows that meet in a sum share the language and term.
    """
    added = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    return (added.select("lang", "source", F.col("term").cast("string").alias("term"), "n", F.sum("n").over(same).alias("lang_n"), F.sum("docs").over(same).alias("lang_docs"),
                         (F.row_number().over(same.orderBy("source")) == 1).cast("long").alias("first"))
            .where(F.col("term").isNull() | (F.col("lang_docs") >= min_documents)).drop("lang_docs"))


def share(n: str, total: str, terms_kept: str) -> Column:
    """A count's share of all, each count raised by RAISED, in whole billionths; never 0, null without terms."""
    return F.expr(f"1 + (cast({n} + {RAISED} as decimal(28,0)) * {UNIT}) div nullif({total} + {RAISED} * {terms_kept}, 0)")


def pair_sums(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Distance of every two sources over the terms of one block: the sum of differences between their shares.

    ``entries`` names only the terms that a source has; for others it has its
    share ``none``. A pair costs as much as the terms that the two have: the
    distance of one source's ``none`` to all shares of the other follows from
    these shares' running sums, and is then corrected for the terms it has.
    """
    none = sources["none"].to_numpy()
    row = pc.index_in(entries["source"], sources["source"]).to_numpy()
    names, column = np.unique(entries["term"].to_numpy(), return_inverse=True)
    shares = np.repeat(none[:, None], len(names), axis=1)
    shares[row, column] = entries["share"].to_numpy()
    own = [column[row == i] for i in range(len(none))]
    total = np.zeros((len(none), len(none)), np.int64)
    for j, has in enumerate(own):
        below = np.sort(shares[j, has])
        sums = np.append(0, np.cumsum(below))
        at = np.searchsorted(below, none)
        total[:, j] = none * (2 * at - len(has)) + sums[-1] - 2 * sums[at] + (len(names) - len(has)) * np.abs(none - none[j])
    for i, has in enumerate(own):
        others = shares[:, has]
        total[i] += (np.abs(others - shares[i, has]) - np.abs(others - none[i])).sum(axis=1)
    a, b = np.triu_indices(len(none), 1)
    return pa.table({"lang": sources["lang"].take(a), "source": sources["source"].take(a), "item": sources["source"].take(b), "value": total[a, b]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Compare the sources of every language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms that at least ``min_documents`` documents of a language have count, copies
    included. Part ``pair`` ranks all other sources of the language by their distance
    over all these terms, part ``term`` the ``top`` terms that the source uses more
    than its language as a whole. Values are differences of shares in billionths, and
    equal ones rank by item. A null language, source or text counts as an empty one.
    A source without terms still has its distances; without any common terms they are
    0. An only source has no others to compare with, and no rows stay without documents.
    """
    found = saved(common_terms(term_counts(docs, text, lang, source), min_documents), "common-terms")
    own = found.where("term is not null")
    sizes = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = own.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("terms"))
    # Blocks of terms small enough for one task whatever the number of sources.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / CELLS)).cast("int")
    groups = saved(found.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
                   .fillna(0, ["total", "lang_total", "terms"]).withColumn("blocks", blocks), "sources")
    shares = own.join(groups, ["lang", "source"]).select("lang", "source", "term", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
                                                         share("n", "total", "terms").alias("share"), share("lang_n", "lang_total", "terms").alias("lang_share"))
    left = shares.select("lang", "block", "source", "term", "share")
    right = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.coalesce(share("0", "total", "terms"), F.lit(0)).alias("none"))
    sums = (left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    unusual = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(unusual.withColumn("rank", rank).where(F.col("rank") <= top))
