"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and the folder with
the source tables; its result is written as Parquet and read again by the next one.  All but
the last return the columns of ``documents``.

1. ``quality_rules`` drops documents that fail the plain counts or the tokeniser's bands.
2. ``near_duplicates`` keeps the document with the least id of each SimHash group.
3. ``repeated_passages`` cuts passages that an earlier document has; emptied documents go.
4. ``mix_sources`` repeats or shortens sources towards their weights; a document may come up
   to three times.
5. ``pack_sequences`` cuts the tokens of all documents into sequences of 2048.

Every row is a document of its own, also without an id or with one that others have: it is
kept, dropped or cut by its text like any other.  An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import fertility, mixing, packing, passages, simhash
from railpulse.llm.common import stored
from railpulse.session import scratch_path
from railpulse.sources.tables import read_table


# Added to the documents while a stage works; their own columns keep other names.
KEY = "_pipeline_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``KEY`` in the order of ``doc_id``, rows without an id last.

    Only where ids are missing or repeated are the documents sorted and written to number them.
    """
    unclear = docs.groupBy("doc_id").count().filter(F.col("doc_id").isNull() | (F.col("count") > 1))
    if unclear.isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    ordered = (docs.withColumn("_pipeline_at", F.monotonically_increasing_id())
               .orderBy(F.col("doc_id").asc_nulls_last(), "_pipeline_at").drop("_pipeline_at"))
    return stored(ordered.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _only(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose key is among ``chosen``."""
    return keyed.join(chosen.select(KEY), KEY, "left_semi").drop(KEY)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    keyed = _keyed(docs)
    return _only(keyed, fertility.judge(keyed, id_col=KEY).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col=KEY, shingle=3, radius=3)
    return _only(keyed, groups.filter(F.col(KEY) == F.col("component_id")))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    keyed = _keyed(docs)
    cut = (passages.remove_repeats(keyed, id_col=KEY).filter(F.size("removed") > 0)
           .select(KEY, passages.whole_characters("kept").alias("_pipeline_left")))
    text = F.when(F.col("_pipeline_left").isNull(), F.col("text")).otherwise(F.col("_pipeline_left"))
    return (keyed.join(cut, KEY, "left")
            .filter(F.col("_pipeline_left").isNull() | F.col("_pipeline_left").rlike(mixing.WORD))
            .withColumns({"text": text, "n_chars": F.length(text).cast("long")})
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "llm", "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
