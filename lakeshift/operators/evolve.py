"""Adopting existing Parquet files as a table and evolving it in place.

Tables are external Parquet tables in the session catalog. Adoption points an empty
table at the existing files (no byte is rewritten); appends add files beside them;
new columns are nullable, so old files read NULL. Without a table format there are no
atomic multi-writer commits: each table must have one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.sources.catalog import namespace_of, sql_string, ensure_namespace, quote_name


def _is_external(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType.upper() == "EXTERNAL"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create_empty_like(spark: SparkSession, source: DataFrame, name: str, path: str) -> DataFrame:
    """Create table ``name`` at ``path`` with the columns of ``source`` and no rows.

    An earlier external table of that name is dropped first (its files stay); a managed
    one is refused, because dropping it would delete its data.
    """
    ns = namespace_of(name)
    if ns:
        ensure_namespace(spark, ns)
    if spark.catalog.tableExists(name):
        if not _is_external(spark, name):
            raise ValueError(f"{name} is a managed table; refusing to drop it")
        spark.sql(f"DROP TABLE {quote_name(name)}")
    source.limit(0).write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(name)
    return spark.table(name)


def adopt_files(spark: SparkSession, name: str, path: str) -> tuple[int, int]:
    """Make the Parquet files at ``path`` the contents of the empty table ``name``.

    Checks that the table is external and empty and that the files' schema matches,
    then moves the table's location to ``path``: the files are adopted as they are.
    Returns the row counts (before, after).
    """
    if not _is_external(spark, name):
        raise ValueError(f"{name} is a managed table; only external tables adopt files")
    before = spark.table(name).count()
    if before != 0:
        raise ValueError(f"{name} is not empty ({before} rows)")
    files_schema = spark.read.parquet(path).schema
    if _shape(files_schema) != _shape(spark.table(name).schema):
        raise ValueError(f"schema of files at {path} differs from table {name}")
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(name)
    return before, spark.table(name).count()


def append_rows(spark: SparkSession, name: str, rows: DataFrame, loaded_at=None) -> int:
    """Append ``rows`` to table ``name``, matching columns by name; returns the new count.

    Names match as everywhere in the session: whatever their case, unless it is set to be
    case-sensitive. Columns the table has and the rows lack are written as NULL; a column
    the table lacks, or a name that fits twice, is refused, so that no value gets lost.
    ``loaded_at`` stamps the rows with their load time, which point-in-time reads go by.
    """
    if loaded_at is not None:
        rows = rows.withColumn("loaded_at", F.lit(loaded_at))
    exact = spark.conf.get("spark.sql.caseSensitive") == "true"
    key = (lambda c: c) if exact else str.lower
    fields = {key(f.name): f for f in spark.table(name).schema.fields}
    given = [key(c) for c in rows.columns]
    unknown = [c for c in rows.columns if key(c) not in fields]
    if unknown or len(set(given)) < len(given):
        raise ValueError(f"table {name} cannot take the columns {unknown or rows.columns}")
    rows.select(*[(F.col(quote_name(f.name)) if c in given else F.lit(None)).cast(f.dataType).alias(f.name)
                  for c, f in fields.items()]) \
        .write.format("parquet").mode("append").saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


def add_column(spark: SparkSession, name: str, column: str, data_type: str) -> DataFrame:
    """Add a nullable column; existing files read it as NULL."""
    spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({quote_name(column)} {data_type})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_only_table(base: DataFrame, batches: DataFrame) -> DataFrame:
    """The adopted rows (no load time, no country) followed by every appended batch row."""
    adopted = base.select(*base.columns, F.lit(None).cast("string").alias("country"),
                          F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    return adopted.unionByName(batches.select(*adopted.columns))


def read_as_of(table: DataFrame, ts) -> DataFrame:
    """An append-only table as it stood at ``ts``: adopted rows plus rows loaded by then."""
    cutoff = F.lit(ts).cast("timestamp_ntz")
    return table.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= cutoff))


def snapshot_row_counts(base: DataFrame, batches: DataFrame) -> DataFrame:
    """Row count of the append-only table after each distinct load time.

    Batch rows are counted per load time by a hash aggregate. The running count is a
    two-level prefix sum: within each day of load times (a window per day), plus the
    totals of earlier days from a table with one row per day, so no single task ever
    holds every load time.
    """
    n_base = base.count()
    per_load = (batches.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_day", F.to_date("loaded_at")))
    in_day = Window.partitionBy("_day").orderBy("loaded_at") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.orderBy(F.col("_day").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = (per_load.groupBy("_day").agg(F.sum("_n").alias("_d"))
                   .select(F.col("_day").alias("_o_day"),
                           F.coalesce(F.sum("_d").over(earlier_days), F.lit(0)).alias("_offset")))
    local = per_load.select("loaded_at", "_day", F.sum("_n").over(in_day).alias("_local"))
    return (local.join(day_offsets, local["_day"].eqNullSafe(day_offsets["_o_day"]))
            .select("loaded_at",
                    (F.col("_local") + F.col("_offset") + F.lit(n_base)).cast("bigint").alias("n_rows")))


UPSERT_TIEBREAK = ["segment", "email", "name", "country"]


CURRENT_COLUMNS = ["customer_id", "name", "email", "segment", "country", "loaded_at"]


def customer_candidates(base: DataFrame | None, batches: DataFrame | None) -> DataFrame:
    """Rows competing to be a customer's current row, flagged by where they come from.

    Base rows get no country and no load time; batch rows keep theirs.
    """
    parts = []
    if base is not None:
        parts.append(base.select("customer_id", "name", "email", "segment",
                                 F.lit(None).cast("string").alias("country"),
                                 F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                                 F.lit(0).alias("_from_batch")))
    if batches is not None:
        parts.append(batches.select(*CURRENT_COLUMNS, F.lit(1).alias("_from_batch")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pick_latest(candidates: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per key: a batch row before a base row, then the latest load time, then
    the greatest segment, email, name and country, NULL lowest.

    A single hash aggregate of a struct maximum; its partial step runs before the
    shuffle, so a key with many rows costs one row per task.
    """
    order = F.struct("_from_batch", "loaded_at", *UPSERT_TIEBREAK)
    rest = [c for c in CURRENT_COLUMNS if c != key]
    best = (candidates.groupBy(key)
            .agg(F.max(F.struct(order.alias("o"), F.struct(*rest).alias("row"))).alias("_w")))
    return best.select(key, *[F.col(f"_w.row.{c}").alias(c) for c in rest])


def latest_per_key(base: DataFrame, batches: DataFrame, key: str = "customer_id") -> DataFrame:
    """One current row per key: the latest batch row, else the base row."""
    return pick_latest(customer_candidates(base, batches), key)


def changes_between(base: DataFrame, batches: DataFrame, t1, t2, key: str = "customer_id") -> DataFrame:
    """Keys whose current row at ``t2`` is new since ``t1`` or holds other values: the change, the
    old and new values, and the new row's load time.

    Both rows of a key are maxima of one aggregation, the earlier over the rows loaded up to
    ``t1`` only, so a single shuffle gives both points in time. A newer load of the same values
    is no change.
    """
    values = [c for c in CURRENT_COLUMNS if c not in (key, "loaded_at")]
    order = F.struct("_from_batch", "loaded_at", *UPSERT_TIEBREAK)
    row = F.struct(order.alias("o"), F.struct(*values, "loaded_at").alias("row"))
    until = lambda t: (F.col("_from_batch") == 0) | (F.col("loaded_at") <= F.lit(t).cast("timestamp_ntz"))
    both = (customer_candidates(base, batches).where(until(t2)).groupBy(key)
            .agg(F.max(F.when(until(t1), row)).alias("old"), F.max(row).alias("new")))
    same = F.struct(*[F.col(f"old.row.{c}") for c in values]).eqNullSafe(F.struct(*[F.col(f"new.row.{c}") for c in values]))
    return (both.where(F.col("old").isNull() | ~same)
            .select(key, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                    *[F.col(f"{side}.row.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")],
                    F.col("new.row.loaded_at").alias("loaded_at")))


def read_mixed_layouts(spark: SparkSession, roots: list[str], schema: StructType) -> DataFrame:
    """Read several roots of one table, each in its own layout, as one DataFrame.

    Each root is read with the table's schema (partition columns come from folder
    names where a root is partitioned) and the parts are unioned by name, so nothing
    is rewritten when the layout changes.
    """
    parts = [spark.read.schema(schema).parquet(r).select(*schema.fieldNames()) for r in roots]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
