"""Data-quality operators for raw transaction exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.timestamps import ISO_LOCAL_PATTERN, strict_iso_timestamp

TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "region", "timestamp"]


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Every input row with ``event_time`` and ``reason`` (NULL when the row is valid).

    A row is valid when it has a customer, an amount and a time text of the accepted
    ISO shape naming a real calendar time. The first failing check names the reason.
    """
    ts = F.col("timestamp")
    event_time = strict_iso_timestamp(ts)
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
              .when(F.col("amount").isNull(), F.lit("missing amount"))
              .when(ts.isNull(), F.lit("missing timestamp"))
              .when(~ts.rlike(ISO_LOCAL_PATTERN), F.lit("malformed timestamp"))
              .when(event_time.isNull(), F.lit("impossible timestamp")))
    return transactions.select("*", event_time.alias("event_time"), reason.alias("reason"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (clean, quarantine) halves of ``validate_transactions`` output.

    Clean rows carry the typed ``event_time`` instead of the time text; quarantined
    rows keep the raw columns and the reason.
    """
    clean = checked.where(F.col("reason").isNull()).select(
        "transaction_id", "customer_id", "amount", "region", "event_time")
    quarantine = checked.where(F.col("reason").isNotNull()).select(*TRANSACTION_COLUMNS, "reason")
    return clean, quarantine


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL.

    Runs as a hash aggregate with a map-side partial step, so repeats collapse before
    the shuffle.
    """
    return df.dropDuplicates()


def orphan_transactions(transactions: DataFrame, customers: DataFrame,
                        on: str = "customer_id") -> DataFrame:
    """Transactions whose customer key is NULL or matches no customer exactly.

    The customers are not reduced to distinct keys first: an aggregate beneath the join would
    keep adaptive execution from splitting a customer with a large share of the rows.
    """
    known = customers.select(on).where(F.col(on).isNotNull())
    return transactions.join(known, on, "left_anti").select(*transactions.columns)


def duplicate_ids(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Key values on two or more rows: their row count and distinct-row count.

    Rows are shuffled once, by key; distinct rows with their multiplicity and then keys are
    counted where they lie.
    """
    distinct_rows = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") >= 2))
