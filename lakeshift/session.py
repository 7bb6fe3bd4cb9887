"""Session helpers: the shared working folder and settings the jobs rely on."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming progress, staged tables and published results below it, never
    in a machine-local temporary folder, so a lost executor or a restarted application
    finds them again. The configured folder is used as it is: Spark's own checkpoint
    data (``DataFrame.checkpoint``) goes to a per-application subfolder of it, which a
    restarted application would not see.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str, unique: bool = True) -> str:
    """A folder below the shared root for one job; a fresh one per call if ``unique``."""
    base = f"{shared_root(spark)}/lakeshift/{purpose}"
    return f"{base}/{uuid.uuid4().hex[:12]}" if unique else base


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable folder of one job over one source (a lake root): its published output,
    staged data and streaming progress. Keyed by the source so that the same job over
    another lake never overwrites it."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return work_dir(spark, f"{job}/{key}", unique=False)
