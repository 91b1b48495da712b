"""Passage removal against direct comparison of all windows."""

from __future__ import annotations

import random

from railpulse.llm.passages import remove_repeats
from tests.llm.builders import documents, odd_texts, prose


def plain_removal(texts, length=50):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[i:i + length] for i in range(len(data) - length + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(length)}
        seen.update(windows)
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def test_matches_plain_removal(spark):
    rng = random.Random(21)
    passages = [prose(rng, 15) for _ in range(6)] + ["ab" * 150, "x" * 400]
    texts = odd_texts(rng)
    for _ in range(80):
        parts = [rng.choice(passages)[rng.randrange(20):] if rng.random() < 0.5 else prose(rng, rng.randrange(1, 40))
                 for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "é", "\n"]).join(parts))
    texts += texts[-3:]
    docs = documents(spark, texts, first_id=3).withColumnRenamed("n_chars", "chunk").repartition(5)
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    want = plain_removal(texts)
    assert len(rows) == len(texts)
    for i, (n_bytes, n_gone, n_spans, kept) in enumerate(want):
        r = rows[i + 3]
        assert (r.n_bytes, sum(s.end - s.first for s in r.removed), len(r.removed)) == (n_bytes, n_gone, n_spans)
        assert bytes(r.kept) == kept


def test_equal_ids_are_one_document_and_empty_table(spark):
    text = "the same words in two rows of one document, which stay as they are"
    docs = documents(spark, [text]).union(documents(spark, [text]))
    assert [len(r.removed) for r in remove_repeats(docs).collect()] == [0, 0]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_rows_without_an_id_come_last(spark):
    text = "the same words in a document with an id and in two rows that have none, where they go"
    docs = documents(spark, [text], first_id=9).union(documents(spark, [text, text + "!"]).selectExpr(
        "CAST(NULL AS LONG)", "text", "lang", "source", "n_chars"))
    rows = [(r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(rows, key=str) == [(9, text.encode()), (None, b"!"), (None, b"")]
