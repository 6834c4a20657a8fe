"""Quality rules: a trained classifier behind a few plain checks.

A logistic regression over hashed word and character n-grams, trained on
labelled documents and calibrated to probabilities, judges every text that
passes the plain checks, in Arrow batches and against fixed thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WINDOW, buffer_of, is_space, runs, word_hashes

BITS = 16
#: Labelled rows that training reads at most (on average).
TRAINING_ROWS = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A text goes when its calibrated probability of being good is below this.
MIN_GOOD = 0.5

VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
          "base_failed boolean, good double, kept boolean"


class Model(NamedTuple):
    """Weights of word n-grams and of character n-grams; a bias; slope and offset of the calibration."""

    words: np.ndarray
    chars: np.ndarray
    bias: float
    slope: float
    offset: float


def slots(data: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Slots of a text's n-grams by family: 0 for words and word pairs, 1 for four-byte pieces as written."""
    for n in (1, 2):
        if len(hashes) >= n:
            yield 0, (runs(hashes, n) >> np.uint64(64 - BITS)).astype(np.int64)
    for at in range(0, len(data) - 3, WINDOW):
        part = data[at:at + WINDOW + 3].astype(np.uint32)
        gram = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield 1, (gram * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64)


def frequencies(data: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filled slots of a text and the share of each within its family."""
    counts = np.zeros((2, 1 << BITS))
    for family, found in slots(data, hashes):
        counts[family] += np.bincount(found, minlength=1 << BITS)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    filled = np.flatnonzero(counts)
    return filled, counts.ravel()[filled]


def each_text(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and word hashes of every text, both as written."""
    data, starts = buffer_of(texts)
    for a, b, hashes in zip(starts[:-1], starts[1:], word_hashes(texts, as_written=True).each(), strict=True):
        yield data[a:b - 1], hashes


def fit(rows: list[tuple[float, np.ndarray, np.ndarray]], rounds: int = 60) -> Model | None:
    """Logistic regression by full gradient steps, calibrated on every fifth row."""
    labels = np.array([r[0] for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[~held])) < 2:
        return None
    row = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    slot = np.concatenate([r[1] for r in rows])
    value = np.concatenate([r[2] for r in rows]).astype(np.float64)
    share = np.where(labels == 1, 0.5 / (labels[~held] == 1).sum(), 0.5 / (labels[~held] != 1).sum()) * ~held
    weights, bias = np.zeros(2 << BITS), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for k in range(1, rounds + 1):
        margin = np.bincount(row, value * weights[slot], len(rows)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.append(np.bincount(slot, value * error[row], len(weights)) + 1e-7 * weights, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        step = 0.5 * first / (1 - 0.9 ** k) / (np.sqrt(second / (1 - 0.999 ** k)) + 1e-9)
        weights, bias = weights - step[:-1], bias - step[-1]
    margin = np.bincount(row, value * weights[slot], len(rows)) + bias
    return Model(*weights.reshape(2, -1), float(bias), *calibrate(margin[held], labels[held]))


def calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling with smoothed targets: slope and offset from margins to log odds."""
    good, bad = (labels == 1).sum(), (labels != 1).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, at = np.column_stack((margin, np.ones(len(margin)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_rows: int = TRAINING_ROWS) -> Model | None:
    """Learn from documents whose label is 1 (good) or 0.

    Reads about ``max_rows`` labelled rows at most, chosen by a hash of the key.
    None if the sample doesn't hold both labels; then only the plain checks decide.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_key", F.lit(2)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(known), "_key")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [frequencies(*x) for x in each_text(batch["_text"])]
            yield pa.RecordBatch.from_arrays([batch["_key"], batch["_label"], pa.array([f[0] for f in found], pa.list_(pa.int32())),
                                              pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["key", "label", "slots", "shares"])

    kind = rows.schema["_key"].dataType.simpleString()
    table = rows.mapInArrow(featured, f"key {kind}, label double, slots array<int>, shares array<float>").toArrow().sort_by("key")
    return fit([(y.as_py(), s.values.to_numpy(), v.values.to_numpy()) for y, s, v in zip(table["label"], table["slots"], table["shares"], strict=True) if len(s)]) if len(table) else None


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    if len(hashes) <= window:
        return 0
    found = runs(hashes, window)
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    if not same.any():
        return 0
    twice = np.union1d(order[1:][same], order[:-1][same])
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[twice] += 1
    edge[twice + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    return sum(n - 1 for line, n in Counter((text or "").split("\n")).items() if n > 1 and line.strip(" \t\n\r\x0b\x0c"))


def quality(text: Column, model: Model | None) -> Column:
    """Counts, calibrated probability ``good`` and verdict ``kept`` for each whole text.

    A null text counts as one without words; it fails the plain checks, as any
    text of fewer than 20 words does. ``good`` is null without a model.
    """
    @F.arrow_udf(VERDICT)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = np.zeros(256, np.uint8)
        symbols[list(b"[#*$%&|<>]"[1:-1])] = 1
        letters = ~is_space(np.arange(256, dtype=np.uint8)) & (np.arange(256) & 0xC0 != 0x80)
        for texts in batches:
            rows = []
            for whole, (data, hashes) in zip(texts, each_text(texts), strict=True):
                n, repeats = len(hashes), repeated_words(hashes)
                failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
                good = None
                if model:
                    total, seen = np.zeros(2), np.zeros(2)
                    for family, found in slots(data, hashes):
                        total[family] += model[family][found].sum()
                        seen[family] += len(found)
                    margin = (total / np.maximum(seen, 1)).sum() + model.bias
                    good = float(1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30))))
                rows.append((n, int(letters[data].sum()), int(symbols[data].sum(dtype=np.int64)), repeated_lines(whole.as_py()),
                             repeats, failed, good, not failed and (good is None or good >= MIN_GOOD)))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             [part.split()[0] for part in VERDICT.split(", ")])

    return judged(text)
