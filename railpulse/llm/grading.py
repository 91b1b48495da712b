"""Quality classifier: ordinal regression on graded ratings.

Ratings are ordered grades.  A cumulative-link model gives every document one number from
shared weights over hashed text features, and ordered thresholds cut that number into
grades: P(grade <= k) = sigmoid(threshold_k - number).  The result is an expected grade and
tail probabilities, "at least grade k", to select by.

Features: each word and each word's shape (letters, digits and the punctuation around them),
hashed to a fixed number of weights, and how often a word repeats the one before it.

Edge cases: null and empty texts have no features and get the thresholds' own grade; missing
or null ratings are skipped; with a single grade in the ratings every document gets it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import coded_words, in_slices, labelled_sample

MAX_RATED = 10_000
FEATURES = 1 << 16
ROUNDS = 150
RIDGE = 1e-4
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray  # one less than there are grades

    def tails(self, number: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - number[:, None], -50, 50)))


def _shape(word: str) -> str:
    return ("upper " if len(word) > 1 and word.isupper() else "shape ") + DIGITS.sub("0", LETTERS.sub("a", word))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the nonzero features; each row's shares are square-rooted."""
    doc, codes, distinct = coded_words(texts, lower=False)
    bucket = lambda s: 1 + xxhash.xxh32_intdigest(s.encode()) % (FEATURES - 1)
    word = np.array([bucket(w.lower()) for w in distinct], np.int64)
    shape = np.array([bucket(_shape(w)) for w in distinct], np.int64)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1]))  # feature 0
    rows = np.concatenate([doc, doc, doc[again]])
    columns = np.concatenate([word[codes], shape[codes], np.zeros(len(again), np.int64)]) if len(codes) else codes
    keys, count = np.unique(rows * FEATURES + columns, return_counts=True)
    total = np.bincount(doc, minlength=len(texts))
    return keys // FEATURES, keys % FEATURES, np.sqrt(count / total[keys // FEATURES])


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int,
                rounds: int = ROUNDS, ridge: float = RIDGE) -> Model:
    """Maximum likelihood by Adam over all rows at once; ``grade`` counts from 0."""
    n = len(grade)
    share = np.clip(np.cumsum(np.bincount(grade, minlength=grades))[:-1] / max(1, n), 1e-3, 1 - 1e-3)
    first = np.log(share / (1 - share))
    # The first threshold and the logarithms of the steps above it keep the order.
    free = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-2)), np.zeros(FEATURES)])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for t in range(1, rounds + 1):
        steps, weights = np.exp(free[1:grades - 1]), free[grades - 1:]
        cuts = np.concatenate([[-np.inf], free[0] + np.concatenate([[0.0], np.cumsum(steps)]), [np.inf]])
        number = np.bincount(row, value * weights[column], n)
        high, low = sigmoid(cuts[grade + 1] - number), sigmoid(cuts[grade] - number)
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_cut = (np.bincount(grade, d_high, grades)[:-1] - np.bincount(grade, d_low, grades)[1:]) / n
        up = np.cumsum(by_cut[::-1])[::-1]  # a step moves every threshold above it
        slope = np.concatenate([-up[:1], -up[1:] * steps,
                                np.bincount(column, value * (d_high - d_low)[row], FEATURES) / n + ridge * weights])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        free = free - 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    steps = np.exp(free[1:grades - 1])
    return Model(free[grades - 1:], free[0] + np.concatenate([[0.0], np.cumsum(steps)]))


def fit(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
        max_rated: int = MAX_RATED) -> Model:
    """Learn from at most ``max_rated`` rated documents; grades are 0, 1, 2, ..."""
    known = ratings.filter(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("long").alias("_grade"))
    texts = docs.select(id_col, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            row, column, value = features(part["_text"])
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).tolist()
            column, value = column.astype("<i4"), value.astype("<f4")
            pairs = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [part["_grade"], pa.array([column[a:b].tobytes() for a, b in pairs], pa.binary()),
                 pa.array([value[a:b].tobytes() for a, b in pairs], pa.binary())], ["grade", "columns", "values"])

    rows = (labelled_sample(texts, known, id_col, max_rated).select("_text", "_grade")
            .mapInArrow(run, "grade long, columns binary, values binary").toPandas())
    grade = rows["grade"].to_numpy(np.int64)
    if not len(grade) or not grade.max():
        return Model(np.zeros(FEATURES), np.full(1, 50.0))
    sizes = np.array([len(c) // 4 for c in rows["columns"]], np.int64)
    return fit_ordinal(np.repeat(np.arange(len(rows)), sizes), np.frombuffer(b"".join(rows["columns"]), "<i4"),
                       np.frombuffer(b"".join(rows["values"]), "<f4").astype(float), grade, int(grade.max()) + 1)


def grade(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``expected_grade`` and ``at_least``, the tail probabilities from grade 1 up."""
    id_type = docs.schema[id_col].dataType.simpleString()
    # FEATURES numbers, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Model(*shared.value)
        for part in in_slices(batches, "_text"):
            row, column, value = features(part["_text"])
            tails = found.tails(np.bincount(row, value * found.weights[column], part.num_rows))
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(tails.sum(axis=1)), pa.array(list(tails))],
                                             ["_id", "expected_grade", "at_least"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return (texts.mapInArrow(run, f"_id {id_type}, expected_grade double, at_least array<double>")
            .withColumnRenamed("_id", id_col))
