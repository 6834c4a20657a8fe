"""Fingerprints of invented texts against cuts found byte by byte."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints

from .conftest import prose


def plain_pieces(text):
    out, begin, state = [], 0, 0
    for i, byte in enumerate(text):
        state = ((state << 1) + int(fingerprints.GEAR[byte])) & 0xFFFF
        n = i + 1 - begin
        bits = fingerprints.RARE if n < fingerprints.USUAL else fingerprints.COMMON
        if n >= fingerprints.SHORTEST and state >> (16 - bits) == 0 or n == fingerprints.LONGEST:
            out.append(text[begin:i + 1])
            begin = i + 1
    return out + [text[begin:]] * (begin < len(text))


@pytest.mark.parametrize("window", [1 << 20, 100])
def test_cuts_equal_those_found_byte_by_byte(monkeypatch, window):
    monkeypatch.setattr(fingerprints, "WINDOW", window)
    for text in [b"", b"x", b"a" * 2000, prose(1, 900).encode(), "Straße 寿司 ".encode() * 90, random.Random(2).randbytes(5000)]:
        assert list(fingerprints.pieces(text)) == plain_pieces(text)


def test_containment_follows_what_two_texts_share(spark):
    long, other = prose(3, 1500), prose(4, 1500)
    pairs = [(long, long, 1, 1), (long, other, 0, 0.05), (long, "some words before " + long, 0.97, 1), (long, long[:len(long) // 2] + other, 0.45, 0.52),
             (long[:900], other + long, 0.8, 1), (None, "", 1, 1), ("", long, 0, 0), (long, None, 0, 0), ("short", "short", 1, 1), ("short", "shore", 0, 0)]
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    pairs = [(x, y, float(low), float(high)) for x, y, low, high in pairs]
    for row in spark.createDataFrame(pairs, "a string, b string, low double, high double").select("low", "high", fingerprints.containment(a, b).alias("share"), a.alias("f")).collect():
        assert row.low <= row.share <= row.high and row.f is not None
