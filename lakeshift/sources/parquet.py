"""Parquet datasets addressed by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str, glob: str | None = None, schema=None) -> DataFrame:
    """Scan a directory (or one file) of Parquet data.

    ``glob`` keeps only matching file names, such as ``*.parquet``; ``schema`` skips
    footer inference and fixes the column types.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _norm(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    while p.startswith("//"):
        p = p[1:]
    return p.rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any input file of ``df`` lies below ``path``."""
    target = _norm(path) + "/"
    return any((_norm(f) + "/").startswith(target) for f in df.inputFiles())


def write_parquet(df: DataFrame, path: str, n_files: int | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``, spread evenly over ``n_files`` files.

    Writing over a path that the same plan reads would delete its input before it is
    read, so that is refused.
    """
    from lakeshift.session import path_exists

    if path_exists(df.sparkSession, path) and reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")
    out = df.repartition(n_files) if n_files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
