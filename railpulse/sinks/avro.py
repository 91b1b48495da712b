"""Typed Avro datasets of any of the logs or outputs.

The short format name ``avro`` needs the external Avro module on the class path;
where only the built-in file format class is present, its class name is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _try_formats(action):
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return action(fmt)
        except Exception as err:  # the short name is missing without the Avro module
            if "avro" not in str(err).lower() and "data source" not in str(err).lower():
                raise
            last = err
    raise last


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Avro files; returns the format name that worked."""
    def action(fmt):
        df.write.format(fmt).mode(mode).save(path)
        return fmt
    return _try_formats(action)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro dataset written by ``write_avro``."""
    return _try_formats(lambda fmt: spark.read.format(fmt).load(path))
