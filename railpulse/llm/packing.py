"""Packing documents into fixed windows of tokens by non-negative least squares.

A document fills whole windows as far as it can; what remains is shorter than a window.
Pairs and triples of remaining lengths that fill a window exactly are the patterns; how
often to use each is the non-negative least-squares solution against the histogram of
lengths, rounded down.  Documents take their places in a pattern by their number within
their length.  What the patterns leave is packed greedily: one document after the other,
cut where a window is full, so that only the very last window can have padding.

Only the histogram (one number per length below the window) reaches the driver.

Edge cases: a null or empty text is its end token alone; repeated rows are packed each on
its own; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import in_slices, ragged, running_total, stored

WINDOW = 2048
END_TOKEN = 1
# Third lengths of a triple are multiples of this share of the window.
TRIPLE_STEPS = 16
# Characters that never join a letter or digit before them in one token.
CLOSING = ".,;:!?|#$%&*)"
# Encoded words a task keeps, some 200 bytes each.
KNOWN_WORDS = 500_000
WORDS_PER_CALL = 500


def _encoder(definition: str):
    """Token ids of texts, as 32-bit little-endian bytes and their number per text.

    White space always separates tokens and letters are lower-cased, so each distinct word
    is encoded once; so do letters or digits and closing punctuation, so a word shares its
    tokens with the same word before a full stop.  A capital dotted I leaves a combining dot when
    lower-cased, which the tokenizer joins with what follows; such a word is encoded whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    known: dict[str, bytes] = {}
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def add(parts: list[str]) -> None:
        """Encode parts one by one, except where many can share a call.

        A run of letters is one unit whose last token, and no other, closes a word.
        """
        letters = [p for p in parts if p.isalpha() and (
            p.isascii() or unicodedata.normalize("NFC", p).lower().isalpha())] if suffix else []
        for at in range(0, len(letters), WORDS_PER_CALL):
            some = letters[at:at + WORDS_PER_CALL]
            ids = np.array(tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = (4 * np.flatnonzero(closes[ids]) + 4).tolist()
            data = ids.tobytes()
            if len(ends) == len(some):  # else a letter unknown to the tokenizer's tables: one by one
                known.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
        rest = [p for p in parts if p not in known]
        for part, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[part] = np.array(found.ids, "<u4").tobytes()

    def learn(words: list[str]) -> None:
        stems = [w.rstrip(CLOSING) for w in words]
        stems = [s if s and s.lower()[-1].isalnum() else w for s, w in zip(stems, words)]
        ends = [w[len(s):] for s, w in zip(stems, words)]
        add([p for p in {*stems, *ends} if p not in known])
        for word, stem, end in zip(words, stems, ends):
            if end:
                known[word] = known[stem] + known[end]

    def encode(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
        texts = pc.fill_null(texts, "")
        # A capital and a small letter may combine differently with an accent that follows.
        marked = pc.match_substring_regex(texts, "[\u0300-\u036f]")
        words = pc.ascii_split_whitespace(pc.if_else(marked, texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) > KNOWN_WORDS:
            known.clear()
        learn([w for w in distinct if w not in known])
        ids = [known[w] for w in distinct]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        codes = coded.indices.to_numpy()
        spread = flat[ragged((np.cumsum(size) - size)[codes], size[codes])] if len(codes) else flat
        before = np.concatenate([[0], np.cumsum(size[codes])]) if len(codes) else np.zeros(1, np.int64)
        cuts = before[words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = spread.tobytes()
        return [data[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], np.diff(cuts)

    return encode


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text",
              end_token: int = END_TOKEN) -> DataFrame:
    """``docs`` without its text, with ``tokens`` (32-bit little-endian ids) and ``n_tokens``.

    ``tokenizer_path`` names a tokenizer definition that drops white space between words; it
    is read once here and shipped to the tasks.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_token], "<u4").tobytes()
    kept = docs.drop(text_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(definition)
        for part in in_slices(batches, text_col):
            ids, size = encode(part[text_col])
            rest = part.drop_columns([text_col])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array([t + end for t in ids], pa.binary()), pa.array(size + 1)],
                [*rest.schema.names, "tokens", "n_tokens"])

    return docs.mapInArrow(run, f"{fields}, tokens binary, n_tokens long")


def patterns(window: int) -> np.ndarray:
    """Rows of three lengths (0 for none) that fill the window exactly."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    step = max(1, window // TRIPLE_STEPS)
    triples = [(c, a, window - c - a) for c in range(step, window - 1, step)
               for a in range(1, (window - c) // 2 + 1)]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def repeat_counts(lengths: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern: least squares against the histogram, never negative.

    Accelerated projected gradient; then rounded down so that no length is overdrawn.
    """
    used = lengths > 0
    take = lambda x: np.bincount(lengths.ravel(), np.repeat(x, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    give = lambda r: (r[lengths] * used).sum(axis=1)
    step = 1.0 / max(1.0, give(take(np.ones(len(lengths)))).max())  # bounds the largest eigenvalue
    x = ahead = np.zeros(len(lengths))
    momentum = 1.0
    for _ in range(rounds):
        nxt = np.maximum(0.0, ahead - step * give(take(ahead) - histogram))
        momentum, before = (1 + (1 + 4 * momentum * momentum) ** 0.5) / 2, momentum
        ahead, x = nxt + (before - 1) / momentum * (nxt - x), nxt
    left, out = histogram.astype(np.int64).copy(), np.zeros(len(lengths), np.int64)
    for round_up in (0, 1):  # whole parts first, then the largest fractions where lengths are left
        for i in np.argsort(-(x - out), kind="stable"):
            want = int(x[i]) if not round_up else int(x[i] - out[i] > 1e-3)
            parts = lengths[i][lengths[i] > 0]
            need = np.bincount(parts)
            can = int((left[parts] // need[parts]).min())
            if n := min(want, can):
                out[i] += n
                np.subtract.at(left, parts, n)
    return out


def pack(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``_row``, ``start``, ``length``, ``sequence_id``, ``offset``.

    ``tokens`` is a stored table with a unique ``_row`` and ``n_tokens``.  Pieces of a sequence
    adjoin from offset 0; sequence numbers are unique, from 0.
    """
    spark = tokens.sparkSession
    sized = tokens.select("_row", "n_tokens", F.expr(f"n_tokens DIV {window}").alias("_full"),
                          (F.col("n_tokens") % window).alias("_rest"))
    counts = {r[0]: r[1] for r in sized.groupBy("_rest").count().collect()}
    full = sized.agg(F.sum("_full")).first()[0] or 0
    histogram = np.array([counts.get(i, 0) if i else 0 for i in range(window)], np.int64)
    lengths = patterns(window)
    repeats = repeat_counts(lengths, histogram)

    places, given, sequence = [], np.zeros(window, np.int64), full
    for parts, n in zip(lengths[repeats > 0].tolist(), repeats[repeats > 0].tolist()):
        offset = 0
        for length in filter(None, parts):
            places.append((length, int(given[length]), int(given[length]) + n, sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    placed = spark.createDataFrame(places, "_rest long, _low long, _high long, _sequence long, offset long")

    whole = (running_total(sized.filter("_full > 0"), [], "_row", F.col("_full"), "_first")
             .select("_row", "_first", F.explode(F.sequence(F.lit(0), F.col("_full") - 1)).alias("_n"))
             .select("_row", (F.col("_n") * window).alias("start"), F.lit(window).cast("long").alias("length"),
                     (F.col("_first") + F.col("_n")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    numbered = stored(running_total(sized.filter("_rest > 0"), ["_rest"], "_row", F.lit(1), "_number")
                      .select("_row", "_rest", "_number", (F.col("_full") * window).alias("start")), "packing")
    # At most 3 * patterns places exist in all, whatever the number of documents.
    fitted = (numbered.join(F.broadcast(placed), "_rest")
              .filter("_number >= _low AND _number < _high")
              .select("_row", "start", F.col("_rest").alias("length"),
                      (F.col("_sequence") + F.col("_number") - F.col("_low")).alias("sequence_id"), "offset"))
    taken = spark.createDataFrame([(i, int(g)) for i, g in enumerate(given.tolist())], "_rest long, _given long")
    left = stored(numbered.join(F.broadcast(taken), "_rest").filter("_number >= _given"), "packing")
    begin, end = F.col("_at"), F.col("_at") + F.col("_rest")
    edge = F.col("_window") * window
    greedy = (running_total(left, [], "_row", F.col("_rest"), "_at")
              .withColumn("_window", F.explode(F.sequence(F.expr(f"_at DIV {window}"),
                                                          F.expr(f"(_at + _rest - 1) DIV {window}"))))
              .select("_row", (F.col("start") + F.greatest(edge - begin, F.lit(0))).alias("start"),
                      (F.least(edge + window, end) - F.greatest(edge, begin)).alias("length"),
                      (F.lit(sequence) + F.col("_window")).alias("sequence_id"),
                      F.greatest(begin - edge, F.lit(0)).alias("offset")))
    return whole.unionByName(fitted).unionByName(greedy)


def packed(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           window: int = WINDOW, end_token: int = END_TOKEN) -> DataFrame:
    """The packed pieces with their ``tokens`` (32-bit little-endian ids).

    Columns: ``id_col``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``tokens``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                       F.col(text_col).alias("_text"))
    tokens = stored(tokenized(rows, tokenizer_path, "_text", end_token), "tokens")
    pieces = pack(tokens.select("_row", "n_tokens"), window).groupBy("_row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("_pieces"))
    return (tokens.join(pieces, "_row")
            .select("_id", "n_tokens", F.explode(F.expr(
                "transform(_pieces, p -> struct(p.start, p.length, p.sequence_id, p.offset, substring(tokens, CAST(4 * p.start + 1 AS INT), "
                "CAST(4 * p.length AS INT)) AS tokens))")).alias("p"))
            .select(F.col("_id").alias(id_col), "p.start", "p.length", F.col("n_tokens").alias("doc_tokens"),
                    "p.sequence_id", "p.offset", "p.tokens"))
