"""Language identification by words first, with a backoff to character n-grams.

A known word counts with its log frequency in each language. An unseen word is
judged by the longest of its character n-grams that were seen in training:
first those of four characters, then three, two and one. The model is learned
from labelled documents; nothing but the text enters a prediction.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import pieces

WORD = re.compile(r"[^\W\d_]+")
#: Documents per language that training reads at most (on average), and words that the model keeps of all languages together.
TRAINING_DOCUMENTS = 1000
VOCABULARY = 100_000
LONGEST_GRAM = 4
#: Unseen words whose scores a task remembers.
REMEMBERED = 200_000


class Model(NamedTuple):
    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word, its ends marked so that prefixes and endings differ."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def word_counts(text: str) -> Counter[str]:
    """Words of letters alone, in lower case; numeric signs such as a half part them like spaces."""
    found = Counter(WORD.findall(text.lower()))
    for run in [w for w in found if not w.isalpha()]:
        n = found.pop(run)
        for word in "".join(c if c.isalpha() else " " for c in run).split():
            found[word] += n
    return found


def log_frequencies(counts: dict[str, np.ndarray], totals: np.ndarray) -> np.ndarray:
    """Smoothed log relative frequency of each entry in each language."""
    if not counts:
        return np.zeros((0, len(totals)))
    return np.log((np.array(list(counts.values())) + 0.1) / (totals + 0.1 * len(counts)))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY) -> Model:
    """Learn word and n-gram frequencies from rows with a text and a language.

    Reads a sample of about ``documents`` rows per language, chosen by a hash of
    the key, and keeps the most frequent words of each language, which share the
    ``vocabulary`` equally, so the model's size is bounded whatever the table holds. Rows with a null text or language
    teach nothing; without any rows the model knows no language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(lang).cast("string")).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, {}, np.zeros((0, 0)), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, documents / sizes[name]))])
    chosen = rows.where(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 20)) < share[F.col(lang).cast("string")] * (1 << 20))
    words = (chosen.select(F.col(lang).cast("string").alias("l"), F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("w"))
             .where("w != ''").groupBy("l", "w").count()
             .withColumn("place", F.row_number().over(Window.partitionBy("l").orderBy(F.desc("count"), "w"))).where(F.col("place") <= -(-vocabulary // len(languages))).drop("place"))
    at = {name: i for i, name in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_gram: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    gram_totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    for name, word, n in words.collect():
        by_word[word][at[name]] += n
        for size in range(1, LONGEST_GRAM + 1):
            for gram in (found := grams_of(word, size)):
                by_gram[gram][at[name]] += n
            gram_totals[size, at[name]] += n * len(found)
    gram_scores = np.zeros((len(by_gram), len(languages)))
    lengths = np.array([len(g) for g in by_gram])
    for size in range(1, LONGEST_GRAM + 1):
        own = {g: c for g, c in by_gram.items() if len(g) == size}
        gram_scores[lengths == size] = log_frequencies(own, gram_totals[size])
    totals = sum(by_word.values(), np.zeros(len(languages)))
    return Model(languages, {w: i for i, w in enumerate(by_word)}, {g: i for i, g in enumerate(by_gram)},
                 log_frequencies(by_word, totals), gram_scores)


def backoff(model: Model, word: str) -> np.ndarray:
    """Score of an unseen word: the mean over its longest known n-grams."""
    for size in range(LONGEST_GRAM, 0, -1):
        if known := [i for g in grams_of(word, size) if (i := model.grams.get(g)) is not None]:
            return model.gram_scores[known].mean(axis=0)
    return np.zeros(len(model.languages))


def scorer(model: Model) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and score, which remembers unseen words."""
    known, base = dict(model.words), len(model.words)
    scores = np.concatenate((model.word_scores, np.zeros((REMEMBERED, len(model.languages)))))

    def place(word: str) -> int:
        if (i := known.get(word)) is None:
            if len(known) == len(scores):
                known.clear()
                known.update(model.words)
            i = known[word] = len(known)
            scores[i] = backoff(model, word)
        return i

    def judge(text: str | None) -> tuple[str, float]:
        total, n = np.zeros(len(model.languages)), 0
        for piece in pieces(text):
            counts = list(word_counts(piece).items())
            for k in range(0, len(counts), REMEMBERED // 2):
                part = counts[k:k + REMEMBERED // 2]
                if len(known) + len(part) > base + REMEMBERED:
                    known.clear()
                    known.update(model.words)
                times = np.array([c for _, c in part], np.float64)
                total += times @ scores[[place(w) for w, _ in part]]
                n += int(times.sum())
        if not n or not model.languages:
            return "und", 0.0
        odds = np.exp(total / n - (total / n).max())
        best = int(odds.argmax())
        return model.languages[best], float(odds[best] / odds.sum())

    return judge


def predict_language(text: Column, model: Model) -> Column:
    """Struct ``lang_pred``, ``score`` for each whole text.

    ``und`` with score 0 where the text is null or has no letter, or the model
    knows no language; ties go to the first language by name. The score is the
    language's share among all, from the mean log frequency of a word.
    """
    @F.arrow_udf("lang_pred string, score double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = scorer(model)
        for texts in batches:
            found = [judge(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return judged(text)
