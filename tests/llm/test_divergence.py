"""Distances between sources against a plain count over all documents, on invented texts."""

import collections
import re

import pytest

from ledgerlens.llm import divergence

from .conftest import prose


def plain(rows, least, top):
    groups, langs, having = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        groups[lang, source].update(found)
        langs[lang].update(found)
        having.update((lang, t) for t in set(found))

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t in langs[lang] if having[lang, t] >= least]
        p, q = shares(counts, kept), shares(langs[lang], kept)
        others = {o: shares(c, kept) for (g, o), c in groups.items() if g == lang and o != source}
        pairs = sorted((-sum(abs(p[t] - r[t]) for t in kept), o.encode(), o) for o, r in others.items())
        unusual = sorted((q[t] - p[t], t.encode(), t) for t in kept if counts[t] and p[t] > q[t])[:top]
        for part, items in (("pair", pairs), ("term", unusual)):
            out |= {(lang, source, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize(("least", "cells"), [(3, 1 << 21), (2, 40), (10_000, 1 << 21)])
def test_distances_equal_a_plain_count(spark, docs, monkeypatch, least, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "HELD", 300)
    copied = "Über-all THE same text, 寿司 the same"
    rows = [(prose(k % 30, 12, "abc"), ("en", "de", None)[k % 3], f"s{k % 4}" if k % 11 else None) for k in range(150)]
    rows += [(copied, "en", f"s{k % 2}") for k in range(40)] + [("12 !?", "en", "wordless"), (None, "fr", "only")]
    extra = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    got = divergence.source_divergence(extra, least, 5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, least, 5)


def test_no_documents(nothing):
    assert divergence.source_divergence(nothing).collect() == []
