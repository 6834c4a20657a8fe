"""URL filter: explicit rules by host and path, then a weighted vocabulary.

The vocabulary is matched with one Aho-Corasick pass over each URL. A term
counts only between characters that are no letters or digits. One strict term
rejects; soft terms reject when several different ones occur.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of these marks gambling or adult sites.
STRICT = ("adult", "casino", "hentai", "porn", "porno", "sexcam", "xxx")
#: Harmless alone; several together mark the same kind of site.
SOFT = ("bet", "bets", "betting", "bonus", "cams", "dating", "free", "jackpot", "lottery", "nude", "poker", "sex", "sexy",
        "slots", "win", "wins")
SOFT_NEEDED = 2
#: (verdict, host, path), for the host and its subdomains and every path that begins so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits, or null. The rules are a short list."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*[F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                               F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered])


def url_terms(url: Column, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> Column:
    """Struct of the number of strict hits and of different soft terms in each URL; a null URL has none."""
    @F.arrow_udf("n_strict int, n_soft int")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            finder.add_word(term, term)
        finder.make_automaton()
        hard = set(strict)
        for urls in batches:
            rows = []
            for url in urls:
                text = (url.as_py() or "").lower()
                hits = [term for end, term in finder.iter(text)
                        if not text[end + 1:end + 2].isalnum() and not text[max(0, end - len(term)):end - len(term) + 1].isalnum()]
                rows.append((sum(t in hard for t in hits), len({t for t in hits if t not in hard})))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int32()) for i in (0, 1)], ["n_strict", "n_soft"])

    return counted(url)


def vocabulary_verdict(terms: Column) -> Column:
    """``block`` on one strict or several different soft terms, else ``allow``."""
    return F.when((terms["n_strict"] > 0) | (terms["n_soft"] >= SOFT_NEEDED), "block").otherwise("allow")
