"""Secrets in texts, with parts of one credential linked to each other.

Passwords and tokens in assignments, cloud access ids and long hexadecimal
strings count wherever they stand. Account names, mixed strings and endpoints
are weak candidates: each is harmless alone, and is reported only where the
parts that complete it begin within its scope, SCOPE code points to either side.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import cut

#: Code points between the beginnings of two parts of one credential, at most.
SCOPE = 400


class Kind(NamedTuple):
    """A pattern; the pattern its matches must also have to count; the part of a credential; whether it counts alone."""

    name: str
    pattern: str
    counts: str
    part: str
    alone: bool


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"""(?i)\A(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}\z""", "secret", True),
    Kind("access", r"AKIA[A-Z0-9]+", r"\A.{16,}", "identifier", True),
    Kind("hex", r"[0-9a-f]{32,}", r"", "secret", True),
    Kind("account", r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", r"", "identifier", False),
    Kind("mixed", r"[A-Za-z0-9+/_-]{20,}", r"\A(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", "secret", False),
    Kind("endpoint", r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""", r"", "endpoint", False),
)


def matches(text: Column, kind: Kind) -> Column:
    """Lengths of each match and of the text before it, and whether the match counts."""
    pattern = F.lit(kind.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    found = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit"), hit.rlike(kind.counts).alias("counts")))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast("array<struct<gap:int,hit:int,counts:boolean>>"))


def text_spans(texts: DataFrame) -> DataFrame:
    """Spans of every kind in rows of ``row`` and ``found``: ``row``, ``rank``, ``start``, ``end`` in code points."""
    each = (texts.select("row", F.posexplode("found").alias("rank", "hits")).select("row", "rank", F.posexplode("hits").alias("n", "h"))
            .where("h.hit is not null"))
    end = F.sum(F.col("h.gap") + F.col("h.hit")).over(Window.partitionBy("row", "rank").orderBy("n"))
    return each.withColumn("end", end).where("h.counts").select("row", "rank", (F.col("end") - F.col("h.hit")).alias("start"), "end")


def credential_spans(spans: DataFrame) -> DataFrame:
    """Spans that count alone, and weak ones that have their complementary parts in their scope.

    An identifier needs a secret, a secret an identifier, an endpoint both. Weak
    spans that begin inside a span that counts alone are part of it.
    """
    alone = F.col("rank") < sum(k.alone for k in KINDS)
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.max(F.when(alone, F.col("end"))).over(before)
    part = F.element_at(F.array(*[F.lit(k.part) for k in KINDS]), F.col("rank") + 1)
    spans = cut(spans.withColumn("own", own).where(alone | F.col("own").isNull() | (F.col("own") <= F.col("start"))).drop("own").withColumn("part", part))
    cell, parts = F.floor(F.col("start") / SCOPE), ("identifier", "secret")
    # the first and last part of each kind in a cell tell whether any part of it is in a scope that begins or ends there
    cells = spans.groupBy("row", cell.alias("cell")).agg(*[f(F.when(F.col("part") == p, F.col("start"))).alias(f"{f.__name__}_{p}") for p in parts for f in (F.min, F.max)])
    near = spans.where(~alone).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1))).join(cells, ["row", "cell"])
    there = [F.max(F.greatest(*[F.coalesce(F.abs(F.col(f"{f}_{p}") - F.col("start")) <= SCOPE, F.lit(False)) for f in ("min", "max")])).alias(p) for p in parts]
    linked = near.groupBy("row", "rank", "start", "end").agg(*there).where("identifier and secret")
    columns = ["row", "rank", "start", "end"]
    return spans.where(alone).select(columns).union(linked.select(columns))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``start``, ``rank``, ``kind``, ``end``.

    Spans are in code points with the end exclusive, by start and then in the
    order of KINDS. A null text is empty; repeated rows each give a row.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = cut(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"),
                            F.array(*[matches(content, k) for k in KINDS]).alias("found")))
    kind = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("rank") + 1)
    spans = (credential_spans(text_spans(texts)).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "rank", kind.alias("kind"), "end"))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return texts.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")


def alone_of(spans: Column) -> Column:
    """The spans that count wherever they stand."""
    return F.filter(spans, lambda s: s["rank"] < sum(k.alone for k in KINDS))
