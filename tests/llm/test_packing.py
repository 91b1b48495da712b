"""Packing: every token in one piece, full windows, and ids equal to plain encoding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from railpulse.llm import packing
from tests.llm.builders import documents, odd_texts, prose


def test_repeat_counts_never_overdraw():
    rng = np.random.default_rng(2)
    lengths = packing.patterns(64)
    assert (lengths.sum(axis=1) == 64).all()
    for scale in (0, 1, 5, 400):
        histogram = rng.integers(0, scale + 1, 64)
        histogram[0] = 0
        repeats = packing.repeat_counts(lengths, histogram)
        used = np.bincount(lengths.ravel(), np.repeat(repeats, 3), 64)[1:]
        assert (repeats >= 0).all() and (used <= histogram[1:]).all()
    assert used.sum() > 0.8 * histogram.sum()


def test_ids_are_the_tokenizers_own():
    import pyarrow as pa
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encode = Tokenizer.from_str(definition), packing._encoder(definition)
    rng = random.Random(12)
    signs = "aZiIİıßẞŒéñΩσς日한٣५7" + "\u0301\u0307\u0327\u200d\u00a0" + ".,;:!?|#$%&*)(-'\"/" + "  \n"
    texts = ["BELGESİ!", "İ.", "İi̇,"] + ["".join(rng.choices(signs, k=rng.randrange(1, 30))) for _ in range(20_000)]
    ids, sizes = encode(pa.array(texts))
    for text, found, size in zip(texts, ids, sizes.tolist()):
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert found == want.tobytes() and size == len(want), repr(text)


def test_pieces_cover_every_token_once(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(8)
    texts = odd_texts(rng) + ["made <|endoftext|> up", "tab\tline\r\nend"] + [
        prose(rng, int(rng.paretovariate(0.6)) % 500) for _ in range(300)]
    docs = documents(spark, texts).withColumnRenamed("lang", "tokens").withColumnRenamed("source", "start")
    want = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.packed(docs, window=128).collect():
        assert r.doc_tokens == len(want[r.doc_id]) and len(r.tokens) == 4 * r.length
        parts[r.doc_id][r.start] = np.frombuffer(bytes(r.tokens), "<u4")
        sequences[r.sequence_id][r.offset] = r.length
    for i, ids in enumerate(want):
        assert np.array_equal(np.concatenate([parts[i][s] for s in sorted(parts[i])]), ids)
    total = []
    for places in sequences.values():
        assert [sum(places[o] for o in places if o < at) for at in places] == list(places)
        total.append(sum(places.values()))
    assert max(total) <= 128 and sum(t < 128 for t in total) <= 1
    assert sorted(sequences) == list(range(len(sequences)))


def test_empty_table(spark):
    assert packing.packed(documents(spark, [])).count() == 0
