"""Lake transfer planning and discovery jobs over file listings.

A listing table holds one row per file and side (``source`` or ``target``) with size,
checksum and footer row count, as ``operators.sync.listing_of`` produces for real roots.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import sync
from lakeshift.session import job_dir
from lakeshift.sources.catalog import publish_table, register_inferred_table
from lakeshift.sources.lake import load
from lakeshift.sources.listing import footer_rows, list_files
from lakeshift.sources.warehouse import WarehouseSource


def incremental_lake_sync(spark: SparkSession, root: str) -> DataFrame:
    """Transfer plan of an incremental sync: copy, overwrite, skip or keep per file."""
    return sync.plan_incremental(load(spark, root, "lake_files")).select("rel_path", "action")


_DATA = r"""n_bytes > 0 AND NOT regexp_matches(rel_path, '(^|/)[._]')"""

INCREMENTAL_LAKE_SYNC_SQL = f"""
WITH s AS (SELECT * FROM lake_files WHERE side = 'source' AND {_DATA}),
     t AS (SELECT * FROM lake_files WHERE side = 'target' AND {_DATA})
SELECT coalesce(s.rel_path, t.rel_path) AS rel_path,
       CASE WHEN t.rel_path IS NULL THEN 'copy'
            WHEN s.rel_path IS NULL THEN 'keep'
            WHEN s.n_bytes = t.n_bytes AND s.checksum = t.checksum THEN 'skip'
            ELSE 'overwrite' END AS action
FROM s FULL OUTER JOIN t ON s.rel_path = t.rel_path
"""


def mirror_lake_sync(spark: SparkSession, root: str) -> DataFrame:
    """Transfer plan of a mirror: copy, overwrite or delete per file."""
    return sync.plan_mirror(load(spark, root, "lake_files")).select("rel_path", "action")


MIRROR_LAKE_SYNC_SQL = f"""
WITH s AS (SELECT * FROM lake_files WHERE side = 'source' AND {_DATA}),
     t AS (SELECT * FROM lake_files WHERE side = 'target' AND {_DATA})
SELECT coalesce(s.rel_path, t.rel_path) AS rel_path,
       CASE WHEN t.rel_path IS NULL THEN 'copy'
            WHEN s.rel_path IS NULL THEN 'delete'
            ELSE 'overwrite' END AS action
FROM s FULL OUTER JOIN t ON s.rel_path = t.rel_path
"""


def sync_volume_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes an incremental sync would move, per table directory."""
    return sync.transfer_volume_by_table(load(spark, root, "lake_files"))


SYNC_VOLUME_BY_TABLE_SQL = f"""
WITH s AS (SELECT * FROM lake_files WHERE side = 'source' AND {_DATA}),
     t AS (SELECT * FROM lake_files WHERE side = 'target' AND {_DATA}),
     m AS (
       SELECT s.rel_path, s.n_bytes,
              CASE WHEN t.rel_path IS NULL THEN 'copy'
                   WHEN s.n_bytes = t.n_bytes AND s.checksum = t.checksum THEN 'skip'
                   ELSE 'overwrite' END AS action
       FROM s LEFT JOIN t ON s.rel_path = t.rel_path)
SELECT split_part(rel_path, '/', 2) AS table_name,
       count(*) FILTER (WHERE action = 'copy') AS n_copy,
       count(*) FILTER (WHERE action = 'overwrite') AS n_overwrite,
       CAST(sum(n_bytes) AS BIGINT) AS bytes
FROM m WHERE action <> 'skip'
GROUP BY 1
"""


def glob_to_regex(pattern: str) -> str:
    """An include pattern (``*`` within one folder, ``?`` one character) as an anchored
    regular expression matching paths that start with it."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out)


def is_included(patterns: tuple[str, ...]) -> Column:
    """Whether ``rel_path`` starts with one of the include ``patterns``."""
    return F.col("rel_path").rlike("|".join(map(glob_to_regex, patterns)))


def discovered_tables(listing: DataFrame, include: tuple[str, ...] = ("data/*/",)) -> DataFrame:
    """Table directories of a source listing: data files and footer rows per table.

    A data file is non-empty, ends in ``.parquet`` and has no hidden path component; it
    belongs to the table named by the second path component, also from deeper
    partition folders.
    """
    files = sync.data_files(listing.where(F.col("side") == "source")) \
        .where(F.col("rel_path").endswith(".parquet"))
    return (files.where(is_included(include))
            .groupBy(F.element_at(F.split("rel_path", "/"), 2).alias("table_name"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum(F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows")))


def lake_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Tables discovered in the source listing, with files scanned and footer rows."""
    return discovered_tables(load(spark, root, "lake_files"))


LAKE_DISCOVERY_SQL = f"""
SELECT split_part(rel_path, '/', 2) AS table_name, count(*) AS n_files,
       CAST(sum(coalesce(n_rows, 0)) AS BIGINT) AS n_rows
FROM lake_files
WHERE side = 'source' AND {_DATA} AND ends_with(rel_path, '.parquet')
  AND regexp_matches(rel_path, '^data/[^/]*/')
GROUP BY 1
"""


DISCOVERY_LABEL = {"lakeshift.managed_by": "discovery"}


def table_name_of(directory: str) -> str:
    """A name the catalog accepts for a table directory. Names that have to change get a
    checksum of the original, so that directories differing only in case stay apart."""
    plain = re.sub("[^a-z0-9_]", "_", directory.lower())
    return plain if plain == directory else f"{plain}_{hashlib.sha1(directory.encode()).hexdigest()[:8]}"


def discover_tables(spark: SparkSession, root: str, namespace: str,
                    include: tuple[str, ...] = ("data/*/",)) -> DataFrame:
    """Scan a real lake root, register one labelled table per table directory, report.

    Tasks list the root and read the files' footers, no data. Each directory
    ``data/<table>`` holding data files becomes an external table of ``namespace`` with
    the schema read from its files and the property ``lakeshift.managed_by=discovery``.
    Partition folders are recovered so partitioned tables show their rows, on later runs
    too. Returns ``table_name, n_files, n_rows``: the directory's name as stored (see
    ``table_name_of``), and its files and their rows. The plan is the same for any number of
    tables; the driver sees their names, to register them.
    """
    files = list_files(spark, root)
    files = files.withColumn("rel_path", F.substring("path", len(root.rstrip("/")) + 2, 1 << 30)).where("n_bytes > 0 AND endswith(rel_path, '.parquet')").where(is_included(include))
    listing = footer_rows(files.select("path", "rel_path", "n_bytes")).withColumn("side", F.lit("source"))
    found = discovered_tables(listing, include).checkpoint()
    for (directory,) in found.select("table_name").collect():
        register_inferred_table(spark, f"{namespace}.{table_name_of(directory)}", f"{root.rstrip('/')}/data/{directory}", DISCOVERY_LABEL)
    return found


def warehouse_table_load(spark: SparkSession, root: str, connector: str | None = None, path: str | None = None,
                         table: str = "deliveries", **options: str) -> DataFrame:
    """Replace warehouse table ``table`` with the lake's deliveries, through the connector of that
    name and its options, and read it back. By default the table is kept in a folder of this lake's
    own, by the connector that comes with the library."""
    if connector is None:
        spark.dataSource.register(WarehouseSource)
        connector, path = WarehouseSource.name(), path or job_dir(spark, "warehouse", root)
    return publish_table(load(spark, root, "deliveries"), path=path, format=connector, options={"table": table, **options})


WAREHOUSE_TABLE_LOAD_SQL = "SELECT * FROM deliveries"
