"""Toxic passages: maximum-scoring segments over token log-odds.

Labelled documents give each word, and each word beginning (so that inflected forms share
what is known of their stem), a log-odds weight with an informative Dirichlet prior (its
share in all labelled documents).  The lexicon holds those that toxic documents clearly
prefer by a likelihood-ratio test, which also judges words that clean text never has.  A word counts
with its best entry, a word without one costs a little.  A linear scan finds all maximal segments of
the running score (Ruzzo and Tompa), so each toxic passage of a long document stands by
itself.  The best score that clean text of the same length reaches by chance follows an
extreme-value distribution (Karlin and Altschul); a segment's chance under it says whether
the passage is significant, and a logistic curve turns the best segment's into a score.

Edge cases: null and empty texts have no passage and get the score of such texts; labels
may be missing, null or repeated; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import coded_words, in_slices, labelled_sample, stored

MAX_LABELLED = 20_000
PRIOR_WORDS = 1000.0
# The lexicon holds words whose preference for toxic documents has at least this many standard
# deviations and that occur in at least this share of them, so its size is bounded by their length.
LEAST_Z, LEAST_SHARE, LEAST_DOCS = 3.0, 0.005, 3
# With many labels a slight preference is certain too; entries need at least this log-odds.
LEAST_WEIGHT = 2.5
DRIFT = 0.3
SIGNIFICANT = 0.01
BEGINNINGS = (4, 5, 6, 7)
EDGES = ".,;:!?\"'()[]*#$%&|<>-"
PASSAGES = "array<struct<first_word:int,last_word:int,score:double,chance:double>>"


@dataclass
class Model:
    weights: dict[str, float]
    decay: float  # of the chance of a segment with its score
    slope: float = 0.0
    level: float = -math.inf

    def chance(self, score: float, n_words: int) -> float:
        """The chance that clean text of ``n_words`` holds a segment with such a score."""
        return -math.expm1(-0.1 * n_words * math.exp(-self.decay * score))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.maximum(-self.level - self.slope * evidence, -50)))


def maximal_segments(places: list[int], weights: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text.

    ``places`` are the words with the positive ``weights``; every other word costs ``drift``.
    Each segment knows the nearest earlier one that starts lower, so a search passes over those
    between them and the scan takes time in proportion to the number of places.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total -= drift * (place - last - 1)
        first, before, after = place, total, total + weight
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, before, after, k))
        total, last = after, place
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _find(texts: pa.Array, model: Model) -> tuple[list[list[tuple]], np.ndarray]:
    """Each text's significant passages and the evidence of its best segment."""
    doc, codes, distinct = coded_words(texts)
    weight = np.array([max((model.weights.get(e, 0.0) for e in _entries(w)), default=0.0) for w in distinct])
    n_words = np.bincount(doc, minlength=len(texts))
    start = np.cumsum(n_words) - n_words
    hits = np.flatnonzero(weight[codes] > 0) if len(codes) else codes
    cuts = np.searchsorted(doc[hits], np.arange(len(texts) + 1)).tolist()
    place, value = (hits - start[doc[hits]]).tolist(), weight[codes[hits]].tolist()
    passages, evidence = [[] for _ in range(len(texts))], np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            scored = [(first, last, score, model.chance(score, int(n_words[i])))
                      for first, last, score in maximal_segments(place[a:b], value[a:b], DRIFT)]
            passages[i] = [s for s in scored if s[3] <= SIGNIFICANT]
            evidence[i] = math.log1p(-math.log10(max(1e-30, min(s[3] for s in scored))))
    return passages, evidence


def _entries(word: str) -> list[str]:
    """The lexicon entries that a word can match: itself and its beginnings."""
    word = word.strip(EDGES)
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)] if word else []


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each entry occurs in toxic and in other documents, and in how many toxic ones."""
    for part in in_slices(batches, "_text"):
        doc, codes, distinct = coded_words(part["_text"])
        keys, n = np.unique(doc * len(distinct) + codes, return_counts=True)
        if not len(keys):
            continue
        toxic = part["_toxic"].to_numpy(zero_copy_only=False).astype(bool)[keys // len(distinct)]
        word = keys % len(distinct)
        tally = lambda some, by: np.bincount(word[some], by, len(distinct)) if by is not None else np.bincount(
            word[some], minlength=len(distinct))
        entries = [_entries(w) for w in distinct]
        of_word = np.repeat(np.arange(len(distinct)), [len(e) for e in entries])
        coded = pa.array([e for some in entries for e in some], pa.string()).dictionary_encode()
        total = lambda values: np.bincount(coded.indices.to_numpy(), values[of_word], len(coded.dictionary))
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary, *(pa.array(total(t).astype(np.int64)) for t in (
                tally(toxic, n[toxic]), tally(~toxic, n[~toxic]), tally(toxic, None)))],
            ["word", "toxic", "other", "docs"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from at most ``max_labelled`` labelled documents.

    Half of them (by hash) give the word weights, the other half the score's calibration.
    """
    texts = docs.select(id_col, F.col(text_col).alias("_text"))
    known = labels.filter(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) > 0).alias("_toxic"))
    sample = stored(labelled_sample(texts, known, id_col, max_labelled)
                    .withColumn("_half", F.pmod(F.xxhash64(F.lit("half"), id_col), F.lit(2))), "toxicity")
    n_docs = {r[0]: r[1] for r in sample.filter("_half = 0").groupBy("_toxic").count().collect()}
    counts = (sample.filter("_half = 0").select("_text", "_toxic").mapInArrow(
        _entry_counts, "word string, toxic long, other long, docs long").groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("toxic", "other", "docs")]))
    totals = counts.filter(~F.col("word").endswith("*")).agg(F.sum("toxic"), F.sum("other")).first()
    n_toxic, n_other = float(totals[0] or 0), float(totals[1] or 0)
    if not n_toxic or not n_other:
        return Model({}, 1.0)
    both = F.col("toxic") + F.col("other")
    prior = F.lit(PRIOR_WORDS / (n_toxic + n_other)) * both
    # A word that clean text lacks may still turn up there, so it counts as seen once.
    seen = {"toxic": F.col("toxic") + prior, "other": F.greatest(F.col("other") + prior, F.lit(1.0))}
    odds = lambda c, n: F.log(seen[c] / (n + PRIOR_WORDS - seen[c]))
    surprise = lambda c, n: F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) * (n_toxic + n_other) / (n * both))
    z = F.sqrt(F.greatest(2 * (surprise("toxic", n_toxic) + surprise("other", n_other)), F.lit(0.0)))
    lexicon = (counts.filter(F.col("docs") >= max(LEAST_DOCS, LEAST_SHARE * n_docs.get(True, 0)))
               .select("word", (odds("toxic", n_toxic) - odds("other", n_other)).alias("weight"), z.alias("z"),
                       (seen["other"] / (n_other + PRIOR_WORDS)).alias("share"))
               .filter((F.col("weight") > LEAST_WEIGHT) & (F.col("z") > LEAST_Z)).collect())
    weights = {r.word: r.weight for r in lexicon}
    share, weight = np.array([r.share for r in lexicon]), np.array([r.weight for r in lexicon])
    if not weights:
        return Model({}, 1.0)
    low, high = 0.0, 20.0  # the decay makes the mean of exp(decay * weight) one in clean text
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * weight)).sum() + (1 - share.sum()) * math.exp(-middle * DRIFT)
        low, high = (middle, high) if mean < 1 else (low, middle)
    model = Model(weights, max(low, 1e-3))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([pa.array(_find(part["_text"], model)[1]), part["_toxic"]], ["x", "y"])

    points = (sample.filter("_half = 1").select("_text", "_toxic").mapInArrow(evidence, "x double, y boolean")
              .toPandas())
    x, y = points["x"].to_numpy(float), points["y"].to_numpy(float)
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):  # Newton steps with a little ridge, so that separable labels stay finite
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (y - p) - 0.1 * beta)
    model.level, model.slope = float(beta[0]), max(0.0, float(beta[1]))
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, toxicity ``score`` (0 to 1) and significant ``passages``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()),
                                 ("chance", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            passages, evidence = _find(part["_text"], model)
            found = [[dict(zip(("first_word", "last_word", "score", "chance"), s)) for s in p] for p in passages]
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(model.probability(evidence)),
                                              pa.array(found, fields)], ["_id", "score", "passages"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return (texts.mapInArrow(run, f"_id {id_type}, score double, passages {PASSAGES}")
            .withColumnRenamed("_id", id_col))
