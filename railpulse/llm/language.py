"""Language of web pages by Bayesian fusion of evidence.

Four kinds of evidence add up as log-odds: the visible text (naive Bayes over hashed letter
triples), the language that the markup declares, the address (a language code as a path part
or as the domain's suffix) and the host's other pages.  How far a declaration or an address
can be trusted is counted against what the texts say, over all pages.  The host's prior is
smoothed hierarchically: towards its domain, and the domain towards all pages.

Edge cases: a page without text, markup or address goes by what is left, down to the share
of all pages, and has no ``text_language`` without text; a null url has no host of its own; repeated pages count each; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, in_slices, labelled_sample, stored

MAX_LABELLED = 20_000
BUCKETS = 1 << 15
# Pages' worth of trust in the level above: all pages for a domain, the domain for a host.
DOMAIN_WEIGHT, HOST_WEIGHT = 20.0, 10.0
# A text's letter triples depend on each other; more than this many count as so many.
MOST_TRIPLES = 60.0
# An element or comment that is never closed hides the rest, as in a browser.
HIDDEN = re.compile(rb"(?is)<(script|style|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&#?\w+;")
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b"


def _triples(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    mixed = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(17)).astype(np.int64)


def letter_model(docs: DataFrame, languages: list[str], id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Log-probability of each hashed letter triple (columns) in each language (rows).

    Learnt from at most ``max_labelled`` texts of known language.
    """
    known = docs.filter(F.col(lang_col).isin(languages)).select(id_col, F.col(lang_col).alias("_lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for part in in_slices(batches, "_text"):
            for text, lang in zip(byte_texts(part["_text"]), part["_lang"].to_pylist()):
                counts[languages.index(lang)] += np.bincount(_triples(text), minlength=BUCKETS)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])],
                                         ["lang", "bucket", "n"])

    sample = labelled_sample(docs.select(id_col, F.col(text_col).alias("_text")), known, id_col, max_labelled)
    found = (sample.select("_text", "_lang").mapInArrow(run, "lang long, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(counts, (found["lang"].to_numpy(int), found["bucket"].to_numpy(int)), found["n"].to_numpy(float))
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, model: np.ndarray, html_col: str) -> DataFrame:
    """``pages`` with ``text_logs``: the text's log-likelihood under each language, best one 0."""
    shared = pages.sparkSession.sparkContext.broadcast(model.astype(np.float32))  # languages x BUCKETS

    @F.arrow_udf("array<double>")
    def logs(html: pa.Array) -> pa.Array:
        out = []
        for text in byte_texts(html):
            triples = _triples(HIDDEN.sub(b" ", text))
            total = shared.value[:, triples].sum(axis=1, dtype=float) * min(1.0, MOST_TRIPLES / max(1, len(triples)))
            out.append(total - total.max())
        return pa.array(out, pa.list_(pa.float64()))

    return pages.withColumn("text_logs", logs(F.col(html_col)))


def _normalised(logs: Column) -> Column:
    """Probabilities from log-odds."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, model: np.ndarray, languages: list[str], id_col: str = "page_id",
             url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's ``language``, its ``probability`` and the single kinds of evidence.

    Columns: ``id_col``, ``language``, ``probability``, ``text_language``, ``declared``,
    ``address`` and ``host_share`` (the host's smoothed share of that language).
    """
    codes = F.array(*[F.lit(c) for c in languages])
    known = lambda c: F.when(F.array_contains(codes, F.lower(c)), F.lower(c))
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?i)^[a-z]+://([^/:?#]+)", 1))
    part = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?i)^[a-z]+://[^/?#]+/([a-z]{2,3})(?:[/?#]|$)", 1)
    read = stored(text_evidence(pages.select(
        F.col(id_col).alias("_id"), F.col(html_col).alias("_html"), host.alias("host"),
        known(F.regexp_extract(F.coalesce(html_col, F.lit("")), DECLARED, 1)).alias("declared"),
        F.coalesce(known(part), known(F.substring_index(host, ".", -1))).alias("address")), model, "_html")
        .drop("_html").withColumns({"domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
                                    "shares": _normalised(F.col("text_logs"))}), "language")

    n = len(languages)
    sums = [F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(n)]
    total = read.agg(*sums).first()
    everywhere = np.array([total[i] or 0.0 for i in range(n)]) + 1.0
    everywhere = everywhere / everywhere.sum()
    by_host = read.groupBy("host", "domain").agg(*sums)
    by_domain = by_host.groupBy("domain").agg(*[F.sum(f"s{i}").alias(f"d{i}") for i in range(n)])
    size = lambda p: sum((F.col(f"{p}{i}") for i in range(1, n)), F.col(f"{p}0"))
    domain = [(F.col(f"d{i}") + DOMAIN_WEIGHT * float(everywhere[i])) / (size("d") + DOMAIN_WEIGHT) for i in range(n)]
    prior = F.array(*[(F.col(f"s{i}") + HOST_WEIGHT * domain[i]) / (size("s") + HOST_WEIGHT) for i in range(n)])
    priors = by_host.join(by_domain, "domain").select("host", prior.alias("prior"))

    def trust(column: str) -> Column:
        """Log-likelihood of what ``column`` says under each language, counted over all pages."""
        table = np.full((n, n), 0.5) + 2.0 * np.eye(n)  # rows: said, columns: language of the text
        for row in read.filter(F.col(column).isNotNull()).groupBy(column).agg(*sums).collect():
            table[languages.index(row[0])] += np.array(row[1:], float)
        logs = np.log(table / table.sum(axis=0))
        lines = [x for i, c in enumerate(languages) for x in (F.lit(c), F.array(*map(F.lit, logs[i].tolist())))]
        return F.coalesce(F.create_map(*lines)[F.col(column)], F.array(*[F.lit(0.0)] * n))

    logs = F.col("text_logs")
    for more in (trust("declared"), trust("address"), F.transform("prior", lambda x: F.log(x))):
        logs = F.zip_with(logs, more, lambda a, b: a + b)
    best = F.array_position("fused", F.array_max("fused")).cast("int")
    return (read.join(priors, "host").withColumn("fused", _normalised(logs))
            .select(F.col("_id").alias(id_col), F.element_at(codes, best).alias("language"),
                    F.array_max("fused").alias("probability"),
                    F.when(F.exists("text_logs", lambda x: x < 0), F.element_at(
                        codes, F.array_position("text_logs", F.array_max("text_logs")).cast("int"))).alias("text_language"), "declared", "address", F.element_at("prior", best).alias("host_share")))
