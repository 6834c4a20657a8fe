"""Vector codes against a plain version that computes every distance, on invented vectors."""

import hashlib
import math
import random

import pytest

from ledgerlens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, row int"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks from all distances between parts and entries."""
    good = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    cut = [(i, [[math.floor(4096 * x) for x in v[k * len(v) // parts:(k + 1) * len(v) // parts]] for k in range(parts)]) for i, v in good]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v in cut:
                own[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(found) for c in zip(*found, strict=True)] if found else entry for found, entry in zip(own, book, strict=True)]
    ends = [(i, [near(v[p], books[p]) for p in range(parts)]) for i, v in cut]
    return sorted((i, tuple(k for _, k in e), sum(d for d, _ in e)) for i, e in ends), books


@pytest.mark.parametrize("spread", [0.02, 1.0, 900.0])
def test_codes_equal_those_from_all_distances(spark, spread):
    rng = random.Random(5)
    centres = [[rng.gauss(0, spread) for _ in range(12)] for _ in range(9)]
    rows = [(i, [float(f"{c + rng.gauss(0, spread / 5):.3f}") for c in rng.choice(centres)], i % 3, "x", 1) for i in range(400)]
    rows[7:12] = [(i, rows[3][1], None, "x", 1) for i in range(7, 12)]  # copies: entries that no part is nearest to
    rows += [(900, None, 1, "x", 1), (901, [], 1, "x", 1), (902, [None] * 12, 1, "x", 1), (903, [math.nan] * 12, 1, "x", 1), (904, [math.inf] * 12, 1, "x", 1), rows[20]]
    rows = spark.createDataFrame(rows, SCHEMA).repartition(5).collect()  # components as 32-bit floats
    want, books = plain([tuple(r) for r in rows], 4, 6, 3)
    got = vectors.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=6, rounds=3)
    assert got.codebooks.tolist() == books
    assert got.rows.columns == ["vec_id", "label", "row", "codes", "error"]
    assert sorted((r.vec_id, tuple(r.codes), r.error) for r in got.rows.collect()) == want
    assert vectors.digest(got.codebooks) == hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(None, [1.0, 2.0], 1, "x", 1), (3, [1.0, 2.0], 1, "x", 1), (4, [1.0, 2.0, 3.0], 1, "x", 1)], SCHEMA)
    assert [(r.vec_id, r.codes, r.error) for r in vectors.compress_vectors(two, parts=2).rows.orderBy("vec_id").collect()] == [(None, [0, 0], 0), (3, [0, 0], 0)]
    assert vectors.compress_vectors(two.where("false")).rows.collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vectors.compress_vectors(two)
