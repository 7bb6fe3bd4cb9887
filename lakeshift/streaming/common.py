"""Stream sources, job folders and stores that take each micro-batch once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeshift.session import job_dir as session_job_dir
from lakeshift.session import path_exists


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream with the table's own schema.

    ``path`` is a directory that receives new files, or a single file (streamed from its
    folder with a name filter). New files are picked up as they appear.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable folder of one streaming job over one source: checkpoint and outputs."""
    return session_job_dir(spark, f"streams/{job}", source)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None):
    """Start the query with an ``availableNow`` trigger and wait until it has drained."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to a folder of its own below ``path``.

    No batch touches what another one wrote: a stop while writing costs that batch alone,
    and its replay replaces it.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has stored at ``path`` so far, without rows if that is nothing."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
