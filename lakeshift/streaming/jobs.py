"""Streaming jobs over the lake's tables; each returns its result once the input drains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.numbers import as_money
from lakeshift.operators import evolve, governance, reports, sync
from lakeshift.sources.lake import load, table_path
from lakeshift.streaming.common import job_dir, read_stored, run_available, store_batch, stream_parquet


def _run_totals(totals: DataFrame, folder: str) -> DataFrame:
    """Run a streaming aggregation whose every micro-batch replaces the result table with the
    current totals; a replayed batch leaves the same table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/result")

    run_available(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{folder}/checkpoint")
    return read_stored(totals.sparkSession, f"{folder}/result", totals.schema)


def _run_feed(rows: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet file sink, whose commit log makes every row appear once
    even when a batch is retried."""
    run_available(rows.writeStream.format("parquet").option("path", f"{folder}/feed").outputMode("append"),
                  f"{folder}/checkpoint")
    return read_stored(rows.sparkSession, f"{folder}/feed", rows.schema)


def streaming_region_counts(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of transactions per region over the transaction stream."""
    source = stream_parquet(spark, table_path(root, "txns"), max_files_per_trigger)
    return _run_totals(reports.count_by(source, "region"), job_dir(spark, "region_counts", root))


def streaming_revenue_by_segment(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per segment kept current as transactions arrive, joined to the customers.

    The stream's state is one exact sum (DECIMAL) per segment, so a batch costs what it
    brings. Transactions without a known customer drop out.
    """
    source = stream_parquet(spark, table_path(root, "txns"), max_files_per_trigger)
    totals = (reports.enrich_transactions(source.select("customer_id", "amount"),
                                          load(spark, root, "shoppers").select("customer_id", "segment"))
              .groupBy("segment").agg(F.sum(as_money("amount")).cast("double").alias("total_revenue")))
    return _run_totals(totals, job_dir(spark, "revenue_by_segment/v2", root))


def streaming_governed_transactions(spark: SparkSession, root: str, user: str = "analyst_emea",
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A continuous transaction feed for ``user`` with the user's source row filter.

    The access check runs before the stream starts.
    """
    txns = load(spark, root, "txns")
    access = governance.resolve_access(load(spark, root, "policy_docs"),
                                       load(spark, root, "memberships"),
                                       user, "retail_lake", "txns", txns.columns).require()
    source = stream_parquet(spark, table_path(root, "txns"), max_files_per_trigger)
    return _run_feed(governance.filter_rows(source, access.row_filter),
                     job_dir(spark, f"governed_transactions/{user}", root))


def streaming_dedupe_transactions(spark: SparkSession, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver each distinct transaction row once, however far apart repeats arrive.

    Streaming deduplication over all columns keeps one state entry per distinct row
    (NULL equal to NULL); for very large histories run it with the RocksDB state store.
    """
    source = stream_parquet(spark, table_path(root, "txns"), max_files_per_trigger)
    return _run_feed(source.dropDuplicates(), job_dir(spark, "dedupe_transactions", root))


def streaming_customer_upsert(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The current customer table, kept up to date as customer batches arrive.

    A micro-batch stores one row per customer id it brings; the table merges them with the
    base customers when it is read. The winner is a maximum (latest load, then the
    tie-break), so neither replays nor the order of arrival change it.
    """
    changes = f"{job_dir(spark, 'customer_upsert/v2', root)}/changes"
    source = stream_parquet(spark, table_path(root, "shopper_batches"), max_files_per_trigger)

    def keep(batch: DataFrame, batch_id: int) -> None:
        store_batch(evolve.pick_latest(evolve.customer_candidates(None, batch)), changes, batch_id)

    run_available(source.writeStream.foreachBatch(keep), f"{changes.removesuffix('/changes')}/checkpoint")
    return evolve.latest_per_key(load(spark, root, "shoppers"),
                                 read_stored(spark, changes, source.select(*evolve.CURRENT_COLUMNS).schema))


def streaming_running_deliveries(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running delivered quantity per centre and product, exact whatever the order in which
    deliveries arrive, late ones included.

    A late delivery changes every later total of its pair. Micro-batches therefore only
    append their deliveries, and totals are computed once, over the whole feed.
    """
    source = stream_parquet(spark, table_path(root, "deliveries"), max_files_per_trigger)
    return reports.running_deliveries(
        _run_feed(reports.positive_deliveries(source), job_dir(spark, "running_deliveries/v3", root)))


def streaming_lake_sync(spark: SparkSession, root: str, src_root: str | None = None,
                        dst_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Periodic incremental transfer driven by a stream of listing entries.

    A micro-batch stores its entries. Once the input has drained, the latest entry of each
    side and path is planned. With ``src_root`` and ``dst_root`` the files planned as copy or
    overwrite are then copied, less those that the copy log holds with the same size and
    checksum. A run stopped before it wrote the log copies nothing twice either: the copy
    skips files that have already arrived whole.
    """
    folder = job_dir(spark, "lake_sync/v3", root)
    columns = ["side", "rel_path", "n_bytes", "checksum"]
    source = stream_parquet(spark, table_path(root, "lake_files"), max_files_per_trigger).select(*columns)
    run_available(source.writeStream.foreachBatch(
        lambda batch, batch_id: store_batch(batch, f"{folder}/entries", batch_id)), f"{folder}/checkpoint")
    entries = read_stored(spark, f"{folder}/entries", StructType([*source.schema]).add("batch_id", "long"))
    latest = (entries.groupBy("side", "rel_path").agg(F.max(F.struct("batch_id", "n_bytes", "checksum")).alias("e"))
              .select("side", "rel_path", "e.n_bytes", "e.checksum"))
    plan = sync.plan_incremental(latest)
    if src_root and dst_root:
        wanted = plan.where(F.col("action").isin(sync.COPY, sync.OVERWRITE)).select("rel_path", "src_bytes", "src_checksum", "action")
        done = read_stored(spark, f"{folder}/copied", wanted.schema)
        same = [wanted[c].eqNullSafe(done[c]) for c in ("rel_path", "src_bytes", "src_checksum")]
        todo = wanted.join(done, same, "left_anti")
        sync.copy_planned(todo, src_root, dst_root, resume=True).count()
        todo.write.mode("append").parquet(f"{folder}/copied")
    return plan.select("rel_path", "action")
