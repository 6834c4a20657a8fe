import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, class string, members int, key string, size int, row int"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows: null and empty texts, copies, near copies, a repeated row, a long text, columns whose names clash."""
    base = [prose(k, 80) for k in range(6)]
    near = [" ".join("changed" if i == 40 + k else w for i, w in enumerate(base[0].split())) for k in range(8)]
    texts = [*base, *near, base[1], base[1].upper(), None, "", " \n\t ", "one two", "One two", "ü 寿司\x0b" * 3, prose(99, 30_000), " ".join([prose(7, 60), base[2]])]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", "c", 1, None, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
