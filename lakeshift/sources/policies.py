"""Policy documents in JSON, the form in which policy servers exchange them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_RESOURCE = "STRUCT<values: ARRAY<STRING>, is_excludes: BOOLEAN, is_recursive: BOOLEAN>"
_ITEM = "users: ARRAY<STRING>, groups: ARRAY<STRING>, accesses: ARRAY<STRUCT<type: STRING, is_allowed: BOOLEAN>>"
POLICY_COLUMNS = f"""
    policy_id BIGINT, name STRING, service STRING, policy_type INT, is_enabled BOOLEAN,
    is_deny_all_else BOOLEAN, validity_schedules ARRAY<STRING>,
    resources STRUCT<database: {_RESOURCE}, table: {_RESOURCE}, column: {_RESOURCE}>,
    policy_items ARRAY<STRUCT<{_ITEM}>>,
    row_filter_policy_items ARRAY<STRUCT<{_ITEM}, row_filter_info: STRUCT<filter_expr: STRING>>>,
    data_mask_policy_items ARRAY<STRUCT<{_ITEM}, data_mask_info: STRUCT<data_mask_type: STRING>>>"""


def json_name(column: str) -> str:
    """The JSON field of a policy column: ``is_enabled`` is isEnabled, ``policy_id`` is id."""
    return "id" if column == "policy_id" else re.sub("_(.)", lambda m: m[1].upper(), column)


def _json_type(kind: DataType) -> DataType:
    if isinstance(kind, ArrayType):
        return ArrayType(_json_type(kind.elementType))
    if isinstance(kind, StructType):
        return StructType([StructField(json_name(f.name), _json_type(f.dataType)) for f in kind])
    return kind


def parse_policies(documents: DataFrame, text: str = "document") -> tuple[DataFrame, DataFrame]:
    """(policies, quarantine) from ``documents``, one policy in JSON per row of column ``text``.

    Policies have the columns that the policy operators take; absent fields are NULL, others are
    ignored. A document that is no JSON object, or holds a field of another kind than expected,
    is in the quarantine alone, with its whole text.
    """
    columns = StructType.fromDDL(POLICY_COLUMNS)
    expected = _json_type(columns).add("_broken", "string")
    parsed = documents.select(text, F.from_json(text, expected, {"columnNameOfCorruptRecord": "_broken"}).alias("_policy"))
    broken = F.col("_policy").isNull() | F.col("_policy._broken").isNotNull()
    return (parsed.where(~broken).select(*[F.col(f"_policy.{json_name(c.name)}").cast(c.dataType).alias(c.name) for c in columns]),
            parsed.where(broken).select(text))


def read_policy_documents(spark: SparkSession, path: str, per_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(policies, quarantine) from the files below ``path``, which hold a document on each line or,
    without ``per_line``, one each; see parse_policies(). Blank lines are no documents."""
    texts = spark.read.text(path, wholetext=not per_line).withColumnRenamed("value", "document")
    return parse_policies(texts.where(r"document RLIKE '\\S'"))


def read_policy_json(spark: SparkSession, path: str) -> DataFrame:
    """Policy documents from JSON files, each holding one document or a list of them, with the
    columns that the policy operators take. Absent fields are NULL, others are ignored. Fails on
    a file that is not valid JSON; read_policy_documents() sets such ones apart."""
    columns = StructType.fromDDL(POLICY_COLUMNS)
    raw = spark.read.schema(_json_type(columns)).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return raw.select(*[F.col(json_name(c.name)).cast(c.dataType).alias(c.name) for c in columns])
