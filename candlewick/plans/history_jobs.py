"""Run-history jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import run_dir
from candlewick.sources import run_history as rh
from candlewick.sources.tables import read_table


def run_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the stored run summaries to a run history and reads it back typed and de-duplicated."""
    path = os.path.join(run_dir(spark, "run_history"), "runs")
    rh.append_runs(spark, path, read_table(spark, data_dir, "run_log"))
    return rh.read_history(spark, path)


def top_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best three past runs per pair by profit percent."""
    runs = read_table(spark, data_dir, "run_log").dropDuplicates(["run_id"])
    return rh.top_runs(runs, 3)
