"""Table jobs: registration, adoption and evolution, point-in-time reads and upserts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.operators import evolve
from lakeshift.session import job_dir
from lakeshift.sources.catalog import publish_table, register_external_table, quote_name
from lakeshift.sources.lake import load
from lakeshift.sources.listing import file_column_stats, list_files

DEFAULT_AS_OF = dt.datetime(2026, 5, 23, 0, 0, 0)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """The append-only customer table: adopted rows plus every appended batch row."""
    return evolve.append_only_table(load(spark, root, "shoppers"), load(spark, root, "shopper_batches"))


def read_as_of(spark: SparkSession, root: str, ts: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The append-only customer table as it stood at ``ts``."""
    return evolve.read_as_of(customer_history(spark, root), ts)


READ_AS_OF_SQL = """
SELECT customer_id, name, email, segment, CAST(NULL AS VARCHAR) AS country,
       CAST(NULL AS TIMESTAMP) AS loaded_at
FROM shoppers
UNION ALL
SELECT customer_id, name, email, segment, country, loaded_at
FROM shopper_batches WHERE loaded_at <= TIMESTAMP '2026-05-23 00:00:00'
"""


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the append-only customer table after each batch load."""
    return evolve.snapshot_row_counts(load(spark, root, "shoppers"),
                                      load(spark, root, "shopper_batches"))


SNAPSHOT_ROW_COUNTS_SQL = """
SELECT l.loaded_at,
       (SELECT count(*) FROM shoppers)
       + (SELECT count(*) FROM shopper_batches b WHERE b.loaded_at <= l.loaded_at) AS n_rows
FROM (SELECT DISTINCT loaded_at FROM shopper_batches) l
"""


def customer_upsert(spark: SparkSession, root: str, table: str = "lake_current.customers",
                    location: str | None = None) -> DataFrame:
    """Merge the appended batches into the customer table, the latest load winning.

    The merged table replaces the current one; a rerun with the same batches writes
    the same rows.
    """
    merged = evolve.latest_per_key(load(spark, root, "shoppers"),
                                   load(spark, root, "shopper_batches"))
    return publish_table(merged, table, location or job_dir(spark, "customer_upsert", root))


CUSTOMER_UPSERT_SQL = """
WITH u AS (
  SELECT customer_id, name, email, segment, CAST(NULL AS VARCHAR) AS country,
         CAST(NULL AS TIMESTAMP) AS loaded_at, 0 AS from_batch FROM shoppers
  UNION ALL
  SELECT customer_id, name, email, segment, country, loaded_at, 1 FROM shopper_batches),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY from_batch DESC, loaded_at DESC NULLS LAST, segment DESC NULLS LAST,
             email DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM u)
SELECT customer_id, name, email, segment, country, loaded_at FROM r WHERE rn = 1
"""


def customer_changes_between_loads(spark: SparkSession, root: str, t1: dt.datetime | None = None,
                                   t2: dt.datetime | None = None) -> DataFrame:
    """Customers that loads added or changed between two points in time; by default, since the
    first batch load."""
    batches = load(spark, root, "shopper_batches")
    if t1 is None or t2 is None:
        first, last = batches.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        t1, t2 = t1 or first, t2 or last
    return evolve.changes_between(load(spark, root, "shoppers"), batches, t1, t2)


CUSTOMER_CHANGES_BETWEEN_LOADS_SQL = """
WITH u AS (
  SELECT customer_id, name, email, segment, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS TIMESTAMP) AS loaded_at, 0 AS from_batch
  FROM shoppers
  UNION ALL SELECT customer_id, name, email, segment, country, loaded_at, 1 FROM shopper_batches),
times AS (SELECT 1 AS point, min(loaded_at) AS t FROM shopper_batches UNION ALL SELECT 2, max(loaded_at) FROM shopper_batches),
r AS (
  SELECT times.point, u.*, row_number() OVER (
    PARTITION BY times.point, customer_id
    ORDER BY from_batch DESC, loaded_at DESC NULLS LAST, segment DESC NULLS LAST, email DESC NULLS LAST,
             name DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM u JOIN times ON from_batch = 0 OR loaded_at <= t)
SELECT n.customer_id, CASE WHEN o.customer_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.name AS old_name, n.name AS new_name, o.email AS old_email, n.email AS new_email,
       o.segment AS old_segment, n.segment AS new_segment, o.country AS old_country, n.country AS new_country, n.loaded_at
FROM (SELECT * FROM r WHERE point = 2 AND rn = 1) n
LEFT JOIN (SELECT * FROM r WHERE point = 1 AND rn = 1) o ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL
   OR (o.name, o.email, o.segment, o.country) IS DISTINCT FROM (n.name, n.email, n.segment, n.country)
"""


def customer_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per customer in the appended batches: the number of loads, and the first and last."""
    return (load(spark, root, "shopper_batches").groupBy("customer_id")
            .agg(F.count_distinct("loaded_at").alias("n_loads"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")))


CUSTOMER_HISTORY_AUDIT_SQL = """
SELECT customer_id, count(DISTINCT loaded_at) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM shopper_batches GROUP BY customer_id
"""


@dataclass
class TableSpec:
    """A table to register: its name, its files, and declared columns (or None to infer)."""

    name: str
    path: str
    schema: StructType | str | None = None


def register_tables(spark: SparkSession, namespace: str, specs: list[TableSpec]) -> DataFrame:
    """Register Parquet directories as external tables of ``namespace`` and read them back.

    Creates the namespace when missing; an existing table name is left unchanged. Returns
    one row per table: name, rows read back by name, and column count.
    """
    rows = []
    for spec in specs:
        full = f"{namespace}.{spec.name}"
        register_external_table(spark, full, spec.path, spec.schema)
        rows.append(spark.table(full)
                    .agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(spec.name).alias("table_name"), "n_rows",
                            F.lit(len(spark.table(full).columns)).cast("int").alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


@dataclass
class EvolutionStep:
    step: str
    rows_before: int
    rows_after: int


def adopt_and_evolve(spark: SparkSession, name: str, files_path: str, empty_path: str,
                     batches_without_column: DataFrame, new_column: str, new_type: str,
                     batches_with_column: DataFrame) -> tuple[DataFrame, list[EvolutionStep]]:
    """Adopt existing Parquet files as table ``name``, append, add a column, append again.

    1. create an empty external table with the files' schema at ``empty_path``;
    2. adopt the files at ``files_path`` without rewriting them;
    3. append ``batches_without_column`` (matched by name);
    4. add the nullable ``new_column``;
    5. append ``batches_with_column``.
    Returns the final table and the row counts before and after each step.
    """
    steps = []
    source = spark.read.parquet(files_path)
    table = evolve.create_empty_like(spark, source, name, empty_path)
    steps.append(EvolutionStep("create_empty", 0, table.count()))
    before, after = evolve.adopt_files(spark, name, files_path)
    if after != source.count():
        raise RuntimeError(f"adopted {after} rows but the files hold {source.count()}")
    steps.append(EvolutionStep("adopt_files", before, after))
    n = evolve.append_rows(spark, name, batches_without_column)
    steps.append(EvolutionStep("append", after, n))
    evolve.add_column(spark, name, new_column, new_type)
    steps.append(EvolutionStep(f"add_column {new_column}", n, spark.table(name).count()))
    n2 = evolve.append_rows(spark, name, batches_with_column)
    steps.append(EvolutionStep("append", n, n2))
    return spark.table(quote_name(name)), steps


def file_stats(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per data file of the table at ``path``: rows and min/max of ``columns``, from the files'
    footers. The types are those of one of the files."""
    files = list_files(spark, path).where("endswith(path, '.parquet')").select("path").checkpoint()
    one = files.first()
    if one is None:
        raise FileNotFoundError(f"no Parquet files below {path}")
    types = spark.read.parquet(one.path).schema
    return file_column_stats(files, StructType([types[column] for column in columns]))


def read_layouts(spark: SparkSession, roots: list[str], schema: StructType) -> DataFrame:
    """One table over roots written in different layouts (plain and partitioned)."""
    return evolve.read_mixed_layouts(spark, roots, schema)
