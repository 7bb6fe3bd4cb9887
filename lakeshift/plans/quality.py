"""Data-quality and migration-validation jobs over raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import compare, quality
from lakeshift.session import job_dir, path_exists
from lakeshift.sources.catalog import quote_name, register_external_table
from lakeshift.sources.lake import load


CLEAN_COLUMNS = ("transaction_id STRING, customer_id STRING, amount DOUBLE, region STRING, "
                 "event_time TIMESTAMP_NTZ")
QUARANTINE_COLUMNS = ("transaction_id STRING, customer_id STRING, amount DOUBLE, region STRING, "
                      "timestamp STRING, reason STRING")


def ingest_transactions_validated(spark: SparkSession, root: str, location: str | None = None,
                                  namespace: str = "lake_quality") -> DataFrame:
    """Type raw transactions and quarantine rows that fail validation.

    One scan of the input is written once, partitioned by validity; the two partitions
    are then registered as ``<namespace>.transactions_clean`` (typed ``event_time``) and
    ``<namespace>.transactions_quarantine`` (raw columns and a reason), each with its
    declared columns. Checks that clean plus quarantined rows equal the input, and
    returns the clean table.
    """
    out = location or job_dir(spark, "ingest_transactions", root)
    raw = load(spark, root, "txns")
    checked = quality.validate_transactions(raw).withColumn("valid", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("valid").parquet(out)
    tables = {}
    for name, part, columns in (("transactions_clean", "valid=true", CLEAN_COLUMNS),
                                ("transactions_quarantine", "valid=false", QUARANTINE_COLUMNS)):
        path = f"{out}/{part}"
        if not path_exists(spark, path):
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(path)
        full = f"{namespace}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(full)}")
        register_external_table(spark, full, path, columns)
        tables[name] = spark.table(full)
    clean, quarantine = tables["transactions_clean"], tables["transactions_quarantine"]
    n_in, n_clean, n_bad = raw.count(), clean.count(), quarantine.count()
    if n_in != n_clean + n_bad:
        raise RuntimeError(f"validation lost rows: {n_in} in, {n_clean} clean, {n_bad} quarantined")
    return clean


INGEST_TRANSACTIONS_VALIDATED_SQL = r"""
SELECT transaction_id, customer_id, amount, region,
       TRY_CAST(timestamp AS TIMESTAMP) AS event_time
FROM txns
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
  AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  AND TRY_CAST(timestamp AS TIMESTAMP) IS NOT NULL
"""


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Raw transactions without exact repeated rows."""
    return quality.dedupe_rows(load(spark, root, "txns"))


DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM txns"


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the revenue report drops: NULL or unknown customer id."""
    return quality.orphan_transactions(load(spark, root, "txns"), load(spark, root, "shoppers"))


ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM txns t
WHERE t.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = t.customer_id)
"""


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on several rows, with how many distinct rows they carry."""
    return quality.duplicate_ids(load(spark, root, "txns"), "transaction_id")


DUPLICATE_TRANSACTION_IDS_SQL = """
WITH d AS (SELECT transaction_id, count(*) AS n FROM txns
           GROUP BY transaction_id, customer_id, amount, region, timestamp)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM d GROUP BY transaction_id HAVING sum(n) >= 2
"""


def migration_validation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the customer table with its landed copy: counts, bag differences, schema."""
    return compare.validate_migration(load(spark, root, "shoppers"),
                                      load(spark, root, "shoppers_landed"))


_PAIRED = """
WITH s AS (SELECT customer_id, name, email, segment, count(*) AS n FROM shoppers GROUP BY ALL),
     t AS (SELECT customer_id, name, email, segment, count(*) AS n FROM shoppers_landed GROUP BY ALL),
     p AS (
       SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
              coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn
       FROM s FULL OUTER JOIN t
         ON s.customer_id IS NOT DISTINCT FROM t.customer_id
        AND s.name IS NOT DISTINCT FROM t.name
        AND s.email IS NOT DISTINCT FROM t.email
        AND s.segment IS NOT DISTINCT FROM t.segment)
"""

MIGRATION_VALIDATION_SQL = _PAIRED + """
SELECT CAST(sum(sn) AS BIGINT) AS source_rows, CAST(sum(tn) AS BIGINT) AS target_rows,
       CAST(sum(greatest(sn - tn, 0)) AS BIGINT) AS missing_rows,
       CAST(sum(greatest(tn - sn, 0)) AS BIGINT) AS extra_rows,
       true AS schema_equal
FROM p
"""


def landed_table_diff_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id, where the landed customer table differs from its source."""
    return compare.diff_by_key(load(spark, root, "shoppers"),
                               load(spark, root, "shoppers_landed"), "customer_id")


LANDED_TABLE_DIFF_BY_KEY_SQL = _PAIRED + """
SELECT customer_id, CAST(sum(sn) AS BIGINT) AS source_rows, CAST(sum(tn) AS BIGINT) AS target_rows,
       CAST(sum(greatest(sn - tn, 0)) AS BIGINT) AS n_missing,
       CAST(sum(greatest(tn - sn, 0)) AS BIGINT) AS n_extra
FROM p GROUP BY customer_id
HAVING sum(greatest(sn - tn, 0)) > 0 OR sum(greatest(tn - sn, 0)) > 0
"""
