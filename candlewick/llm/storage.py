"""Reading corpus tables and writing intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import work_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the shared work folder (``spark.checkpoint.dir``)."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result no longer depends on the executors that computed it, and using
    it several times does not compute it again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
