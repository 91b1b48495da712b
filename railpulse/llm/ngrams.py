"""Language-model scores from an n-gram trie.

Counts come from all training documents.  Each chunk of documents receives the corpus-wide
counts of the word sequences that occur in it and builds its part of the model: a trie of
words, pairs and triples whose levels are Elias-Fano sequences.  A context's followers are
numbered relative to it, so one ascending sequence holds a whole level and a lookup is a
successor search in the context's range.  Smoothed probabilities are stored as 16-bit steps
on a logarithmic scale.

Probabilities: P(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1)), where all unknown words are one; a
longer context adds its counts to ``trust`` times the shorter context's probability.  Every
text ends with an end token, which is also what comes before its first word.

Edge cases: a null or empty text is its end token alone; without training documents every
token has probability 1 / (V + 1) = 1; repeated rows are scored, and counted, each; a row
without an id is scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.chunks import Chunk, answered, bucket_count, look_up, packed_chunks, single_rows, with_answers
from railpulse.llm.common import coded_words
from railpulse.llm.elias_fano import EliasFano, mapped

# What the shorter context counts for, in occurrences of the longer one: of one word, of two.
TRUST = (1000.0, 1000.0)
STEP = 1e-3  # of a stored log10 probability
MIX = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
# Key bits of pairs and triples beyond those that number the corpus's bytes: at most one lookup in
# 2 ** SPARE_BITS meets another sequence's count.
SPARE_BITS = 20


class Tokens:
    """A chunk's texts as word numbers: ``word`` holds each text's words and its end (number 0).

    ``hashes`` has a hash for each word number.  ``pairs`` are the distinct (word before * words + word),
    ``triples`` the distinct (index of the pair before * words + word); ``pair`` has each token's index in
    the one, ``triple`` in the other for the tokens ``inner``, those after a text's first word.  ``ending``
    has for each triple the index of its last two words in ``pairs``.
    """

    def __init__(self, word: np.ndarray, doc: np.ndarray, hashes: np.ndarray):
        before = np.concatenate([[0], word[:-1]])
        self.pairs, pair = np.unique(before * len(hashes) + word, return_inverse=True)
        inner = np.flatnonzero(before)
        self.triples, triple = np.unique(pair[inner - 1] * len(hashes) + word[inner], return_inverse=True)
        ending = np.empty(len(self.triples), np.int64)
        ending[triple] = pair[inner]
        self.hashes = hashes
        # A chunk has far fewer than 2 ** 31 tokens: half the width does for places in its arrays.
        self.word, self.doc, self.pair, self.inner, self.triple, self.ending = (
            a.astype(np.int32) for a in (word, doc, pair, inner, triple, ending))

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Values of words, pairs and triples, one after the other, apart."""
        return np.split(values, [len(self.hashes), len(self.hashes) + len(self.pairs)])


def tokens(chunk: Chunk) -> Tokens:
    doc, codes, distinct = coded_words(pa.array(chunk.texts(), pa.binary()).cast(pa.string()))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in distinct), np.uint64, len(distinct))
    del distinct
    pa.default_memory_pool().release_unused()
    ends = np.arange(len(chunk.ids))
    doc, word = np.concatenate([doc, ends]), np.concatenate([codes + 1, np.zeros(len(ends), np.int64)])
    order = np.argsort(doc, kind="stable")
    return Tokens(word[order], doc[order], np.concatenate([np.zeros(1, np.uint64), hashes]))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * MIX ^ first >> np.uint64(32)) + second
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _keys(t: Tokens, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of the chunk's words, pairs and triples, and which of them (in this order) each is.

    Keys of words are even.  The others keep ``bits`` upper bits, so that fewer bytes travel.
    """
    n, low = len(t.hashes), np.uint64(64 - bits)
    pairs = _joined(t.hashes[t.pairs // n], t.hashes[t.pairs % n])
    triples = _joined(pairs[t.triples // n], t.hashes[t.triples % n])
    keys = np.concatenate([t.hashes >> ONE << ONE, np.concatenate([pairs, triples]) >> low << low | ONE])
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _ask(bits: int):
    def ask(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        t = tokens(chunk)
        keys, order = _keys(t, bits)
        learnt = chunk.flags[t.doc]
        counts = np.concatenate([np.bincount(t.word[learnt], minlength=len(t.hashes)),
                                 np.bincount(t.pair[learnt], minlength=len(t.pairs)),
                                 np.bincount(t.triple[learnt[t.inner]], minlength=len(t.triples))])
        return keys, counts[order]

    return ask


def _total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Each entry's count over all chunks; the bucket's training tokens and distinct training words."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    sums = np.add.reduceat(counts[order].astype(np.int64), begins)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(sums, np.diff(np.append(begins, len(keys))))
    words = sums[(sorted_keys[begins] & ONE) == 0]
    return np.minimum(out, 0xFFFFFFFF), [int(words.sum()), int((words > 0).sum())]


def _steps(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(p) / STEP), 65535).astype(np.uint16)


class Level:
    """The followers of each context, ascending numbers (context * words + word), with their probabilities."""

    def __init__(self, words: int, contexts: int, followers: np.ndarray, p: np.ndarray):
        self.words = words
        self.pointers = EliasFano(np.searchsorted(followers // words, np.arange(contexts + 1)), len(followers) + 1)
        self.followers = EliasFano(followers, max(1, contexts) * words)
        self.steps = mapped(_steps(p))

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the asked followers there are, and their places in this level."""
        wanted = context * self.words + word
        at = self.followers.successor(wanted)
        inside = np.flatnonzero((at >= self.pointers.get(context)) & (at < self.pointers.get(context + 1)))
        hit = inside[self.followers.get(at[inside]) == wanted[inside]]
        return hit, at[hit]


class Trie:
    """Words, their followers and the followers of pairs, with smoothed probabilities.

    ``counts`` are the training counts of the words, pairs and triples of ``t``; what training lacks
    stays out of the trie.
    """

    def __init__(self, t: Tokens, counts: list[np.ndarray], total: int, distinct: int, trust: tuple[float, float]):
        n = self.words = len(t.hashes)
        count, pair_count, triple_count = counts
        single = (count + 0.5) / (total + 0.5 * (distinct + 1))
        # Sequences with colliding keys have their counts together: none exceeds its context's.
        pair_count = np.minimum(pair_count, count[t.pairs // n])
        seen = np.flatnonzero(pair_count)
        pairs, times = t.pairs[seen], pair_count[seen]
        both = (times + trust[0] * single[pairs % n]) / (count[pairs // n] + trust[0])
        node = np.cumsum(pair_count > 0) - 1
        context = t.triples // n
        kept = np.flatnonzero((triple_count > 0) & (pair_count[context] > 0) & (pair_count[t.ending] > 0))
        before = pair_count[context[kept]]
        three = (np.minimum(triple_count[kept], before) + trust[1] * both[node[t.ending[kept]]]) / (before + trust[1])
        self.single = mapped(_steps(single))
        self.shares = [mapped(_steps(w / (c + w))) for c, w in zip((count, times), trust)]
        self.pairs = Level(n, n, pairs, both)
        self.triples = Level(n, len(pairs), node[context[kept]] * n + t.triples[kept] % n, three)

    def steps(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """-log10 P(last word | those before it) of the pairs and triples of ``t``, in steps."""
        context, word = t.pairs // self.words, t.pairs % self.words
        pairs = self.shares[0][context].astype(np.int64) + self.single[word]
        known, node = self.pairs.find(context, word)
        pairs[known] = self.pairs.steps[node]
        place = np.full(len(pairs), -1)
        place[known] = node
        triples = pairs[t.ending]
        context = place[t.triples // self.words]
        known = np.flatnonzero(context >= 0)
        context = context[known]
        triples[known] += self.shares[1][context]
        hit, at = self.triples.find(context, t.triples[known] % self.words)
        triples[known[hit]] = self.triples.steps[at]
        return pairs, triples


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
          trust: tuple[float, float] = TRUST) -> DataFrame:
    """Scores of every document by a model of those for which ``learn`` holds.

    Columns: ``id_col`` (long), ``learnt``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words only) and ``score``, both log10 probabilities of the text.
    """
    packed = packed_chunks(docs, id_col, text_col, F.coalesce(learn, F.lit(False)))
    size = packed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(63, SPARE_BITS + size.bit_length())
    found = look_up(packed, _ask(bits), _total, 2 * bucket_count(packed))
    total, distinct = found.agg(F.sum(F.get("summary", F.lit(0))), F.sum(F.get("summary", F.lit(1)))).first()
    total, distinct = total or 0, distinct or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            chunk = Chunk(row)
            t = tokens(chunk)
            counts = np.empty(len(t.hashes) + len(t.pairs) + len(t.triples), np.int64)
            counts[_keys(t, bits)[1]] = answered(row)
            count, *longer = t.split(counts)
            pairs, triples = Trie(t, [count, *longer], total, distinct, trust).steps(t)
            steps = pairs[t.pair]
            steps[t.inner] = triples[t.triple]
            base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
            n = len(chunk.ids)
            yield pa.RecordBatch.from_arrays(
                [chunk.result_ids(), pa.array(chunk.flags), pa.array(np.bincount(t.doc, minlength=n)),
                 pa.array(np.bincount(t.doc, count[t.word] > 0, n).astype(np.int64)),
                 pa.array(np.full(n, total, np.int64)), pa.array(np.bincount(t.doc, base[t.word], n)),
                 pa.array(np.bincount(t.doc, -STEP * steps, n))],
                ["id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (with_answers(packed, found).mapInArrow(
        run, "id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("id", id_col))
