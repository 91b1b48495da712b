"""Quality rules from tokeniser fertility.

A public subword vocabulary splits ordinary prose into few, varied pieces.  Text that it
splits unusually fine or coarse, spells out byte by byte, or fills with few distinct
pieces is rarely prose.  Three measures per document: letters and digits per token, the
share of tokens that fall back to single bytes, and the entropy of its tokens, averaged
over blocks of ``BLOCK`` tokens (so that it doesn't depend on length) as a share of what
such a block could have.

The accepted band of each measure belongs to a language, or to a script where the
language is unknown, and comes from the corpus itself: the median plus or minus a
multiple of the median distance to it, computed over all documents of the group.  Plain
counts of words, symbols, repeated lines and repeated word windows stand beside them;
documents that fail on these are out whatever the tokeniser says.

Edge cases: a null, empty or blank text has no words and fails; a null language goes by
script; repeated rows are judged each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, in_slices, ragged, stored

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
WINDOW = 5
# Bands that are sent to every task; more of them meet the documents in a shuffle.
MOST_SENT = 10_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MEASURES = {"chars_per_token": "double", "byte_share": "double", "token_entropy": "double"}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# First code point of scripts that don't share letters; the rest counts as Latin.
SCRIPTS = {0x0370: "greek", 0x0400: "cyrillic", 0x0530: "other", 0x0590: "hebrew", 0x0600: "arabic",
           0x0900: "indic", 0x0E00: "other", 0x3040: "cjk", 0xAC00: "hangul", 0xD7B0: "other"}
# Median distances to the median that a measure may lie away, and the least distance allowed.
BAND_WIDTH = 10.0
LEAST_BAND = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.03}
BLOCK = 128
# At this many characters the accepted distance is 1.4 times that of a long text.
SHORT_CHARS = 120.0


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(codes: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the words inside a 5-word window that its text holds at least twice."""
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(counts), np.int64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    key = (doc[:n].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(WINDOW):
        key = (key ^ mixed[i:i + n]) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(29)
    start = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    order = start[np.argsort(key[start])]
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(codes) + 1, np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(twice, found, 1)
    np.add.at(twice, found + WINDOW, -1)
    return np.bincount(doc[np.cumsum(twice)[:-1] > 0], minlength=len(counts))


def _scripts(vocabulary: list[str], codes: np.ndarray, doc: np.ndarray, n_docs: int) -> list[str]:
    """The script of most words of each document, by each word's last character."""
    names = sorted({"latin", *SCRIPTS.values()})
    bounds = np.array(sorted(SCRIPTS))
    by_range = np.array([names.index("latin"), *(names.index(SCRIPTS[b]) for b in sorted(SCRIPTS))])
    last = np.array([ord(w[-1]) for w in vocabulary], np.int64)
    of_word = by_range[np.searchsorted(bounds, last, side="right")]
    votes = np.bincount(doc * len(names) + of_word[codes], minlength=n_docs * len(names)).reshape(n_docs, -1)
    return [names[i] for i in votes.argmax(axis=1)]


def _block_entropy(ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Mean entropy of each document's blocks of tokens, from 0 (all equal) to 1 (all distinct).

    The last block ends with the document and overlaps the one before, so that every token
    counts and all blocks are equally long; only a shorter document has a shorter block.
    """
    blocks = np.maximum(1, -(-tokens // BLOCK))
    first = np.cumsum(blocks) - blocks
    size = np.repeat(np.minimum(tokens, BLOCK), blocks)
    place = (np.arange(len(size)) - np.repeat(first, blocks)) * BLOCK
    start = np.repeat(np.cumsum(tokens) - tokens, blocks) + np.minimum(place, np.repeat(tokens, blocks) - size)
    block = np.repeat(np.arange(len(size)), size)
    keys, repeats = np.unique(block * (1 << 32) + ids[ragged(start, size)], return_counts=True)
    n_log_n = np.bincount(keys >> 32, repeats * np.log2(repeats), len(size))
    log_size = np.log2(np.maximum(size, 2))
    entropy = np.where(size > 1, (log_size - n_log_n / np.maximum(size, 1)) / log_size, 0.0)
    return np.add.reduceat(entropy, first) / blocks


def measure(texts: list[bytes], tokenizer: sentencepiece.SentencePieceProcessor) -> dict[str, object]:
    """Counts and tokeniser measures of each text, as arrays by column name."""
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    doc = np.repeat(np.arange(len(texts)), counts)
    encoded = pa.array(chain.from_iterable(split), pa.binary(), size=int(counts.sum())).dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = [w.decode("utf-8", "replace") for w in encoded.dictionary.to_pylist()]
    per_doc = lambda values: np.bincount(doc, values[codes], len(texts)) if len(codes) else np.zeros(len(texts))
    chars = np.array([len(w) for w in vocabulary], np.int64)
    letters = np.array([sum(map(str.isalnum, w)) for w in vocabulary], np.int64)
    symbols = np.array([len(w) - len(w.translate(None, SYMBOLS)) for w in encoded.dictionary.to_pylist()], np.int64)

    pieces = tokenizer.encode(vocabulary, num_threads=1) if vocabulary else []
    size = np.array([len(p) for p in pieces], np.int64)
    flat = np.fromiter(chain.from_iterable(pieces), np.int64, int(size.sum()))
    n_pieces = tokenizer.get_piece_size()
    is_byte = np.array([tokenizer.is_byte(i) for i in range(n_pieces)])
    tokens = per_doc(size).astype(np.int64)
    ids = flat[ragged((np.cumsum(size) - size)[codes], size[codes])] if len(codes) else flat
    token_doc = np.repeat(np.arange(len(texts)), tokens)
    with np.errstate(divide="ignore", invalid="ignore"):
        return {
            "n_words": counts, "word_chars": per_doc(chars).astype(np.int64), "n_symbols": per_doc(symbols).astype(np.int64),
            "n_dup_lines": np.array([_duplicate_lines(t) for t in texts], np.int64),
            "n_repeat_words": _repeated_words(codes, doc, counts),
            "script": _scripts(vocabulary, codes, doc, len(texts)) if len(codes) else ["latin"] * len(texts),
            "chars_per_token": np.where(tokens > 0, per_doc(letters) / tokens, 0.0),
            "byte_share": np.where(tokens > 0, np.bincount(token_doc, is_byte[ids], len(texts)) / tokens, 0.0),
            "token_entropy": _block_entropy(ids, tokens),
        }


def token_measures(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Every row's id, language, script, plain counts and tokeniser measures.

    ``tokenizer_path`` names a SentencePiece model with byte fallback; it is read once here
    and shipped to the tasks, so only this process needs the file.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = {**{c: "long" for c in COUNTS}, "script": "string", **MEASURES}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        for part in in_slices(batches, "_text"):
            found = measure(byte_texts(part["_text"]), tokenizer)
            yield pa.RecordBatch.from_arrays([part["_id"], part["_lang"], *(pa.array(found[c]) for c in columns)],
                                             ["_id", "_lang", *columns])

    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), lang.alias("_lang"))
    schema = f"_id {id_type}, _lang string, " + ", ".join(f"{c} {t}" for c, t in columns.items())
    return texts.mapInArrow(run, schema).withColumnRenamed("_id", id_col).withColumnRenamed("_lang", "language")


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` stored, and sent to every task where it has few rows."""
    kept = stored(df, "bands")
    return F.broadcast(kept) if len(kept.head(MOST_SENT + 1)) <= MOST_SENT else kept


def bands(measured: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """One row per ``band`` (a language, or a script): each measure's median and accepted distance.

    Only documents that pass the plain counts set the bands; the medians come from mergeable
    sketches, so no group is gathered in one task.
    """
    passed = measured.filter(~base_failed())
    middle = passed.groupBy("band").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mid") for m in MEASURES])
    away = (passed.join(_small(middle), "band").groupBy("band", *[f"{m}_mid" for m in MEASURES])
            .agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 1000).alias(f"{m}_away")
                   for m in MEASURES]))
    reach = {m: F.greatest(F.lit(width) * F.col(f"{m}_away"), F.lit(LEAST_BAND[m])) for m in MEASURES}
    return away.select("band", *[f"{m}_mid" for m in MEASURES], *[reach[m].alias(f"{m}_reach") for m in MEASURES])


def judge(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str | None = "lang", width: float = BAND_WIDTH) -> DataFrame:
    """``token_measures`` with ``base_failed``, ``kept`` and the measures' bands.

    Each measure is bounded on both sides.  A group without a band has no document that
    passes the plain counts, so all of them have failed already.
    """
    measured = stored(token_measures(docs, tokenizer_path, id_col, text_col, lang_col)
                      .withColumn("band", F.coalesce(F.concat(F.lit("language "), "language"),
                                                     F.concat(F.lit("script "), "script"))), "fertility")
    inside = F.lit(True)
    # The measures of few words vary more by chance.
    short = F.sqrt(1 + SHORT_CHARS / F.greatest(F.col("word_chars"), F.lit(1)))
    for m in MEASURES:
        inside = inside & (F.abs(F.col(m) - F.col(f"{m}_mid")) <= F.col(f"{m}_reach") * short)
    return (measured.join(_small(bands(measured, width)), "band", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))
