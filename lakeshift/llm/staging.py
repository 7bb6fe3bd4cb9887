"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from lakeshift.session import work_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for ``purpose`` below ``spark.checkpoint.dir``.

    Only a local session that names no such folder gets one of its own.
    """
    sc = spark.sparkContext
    unset = not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())
    if unset and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshift-"))
    return work_dir(spark, f"llm/{purpose}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back: later steps start from the files, so a lost
    executor costs a reread and nothing upstream runs twice."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
