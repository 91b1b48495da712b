"""The corpus operators applied to stored tables.

Every function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, runs one operator over the whole table with
production settings, and returns a row per document (or per piece) with short digests
of the operator's outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (fertility, grading, importance, jaccard, language, mixing, ngrams, packing, passages,
                           simhash, toxicity)
from railpulse.llm.common import stored
from railpulse.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of three-word shingles and the group of each document, at most 3 bits apart."""
    groups = simhash.near_duplicates(documents(spark, base_dir), shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    sizes = stored(mixing.sized(documents(spark, base_dir)).select("_doc.doc_id", "_row", "_order", "_source", "_size"), "sizes")
    pieces, sources = mixing.mixture(sizes)
    return (mixing.taken_words(sizes, pieces, sources)
            .select("doc_id", F.col("_size").alias("size"), "source_size", "target", "taken"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain counts, tokeniser measures and the verdict on each document."""
    return fertility.judge(documents(spark, base_dir)).select(
        "doc_id", *fertility.COUNTS, "base_failed", "kept", *fertility.MEASURES, "band")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 2048 tokens."""
    return packing.packed(documents(spark, base_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; a fixed quarter of the documents is never learnt from."""
    docs, labels = documents(spark, base_dir), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, labels.filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of each document: 0 poor, 1 good but toxic, 2 good; kept if likely 1 or more."""
    docs, labels = documents(spark, base_dir), read_table(spark, base_dir, "labels")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = grading.fit(docs, labels.select("doc_id", rating.alias("grade")))
    return grading.grade(docs, model).select(
        "doc_id", "expected_grade", F.get("at_least", F.lit(0)).alias("at_least_1"),
        F.get("at_least", F.lit(1)).alias("at_least_2"), (F.get("at_least", F.lit(0)) >= 0.5).alias("kept"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each web page, among the languages of the documents that the letter model is learnt from."""
    docs = documents(spark, base_dir)
    known = docs.filter(F.col("lang").rlike(r"^[a-z]{2,3}\z")).select("lang").distinct().collect()
    languages = sorted(r[0] for r in known) or ["und"]
    model = language.letter_model(docs, languages)
    return language.identify(read_table(spark, base_dir, "pages"), model, languages)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """N-gram scores of each document; a fixed fifth of the documents is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ngrams.score(documents(spark, base_dir), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without runs of 50 bytes that an earlier document has."""
    return passages.remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
        .alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def target_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn towards the word distribution of the benchmark texts."""
    return importance.resample(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 in a hundred of their four-word shingles."""
    return jaccard.near_duplicates(documents(spark, base_dir), shingle=4, percent=85)
