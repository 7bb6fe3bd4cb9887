"""Analysis of the source lake's access policy documents.

A policy document names databases, table patterns and columns, and carries items that
grant an access (access policies), mask a column (mask policies) or filter rows
(row-filter policies) for users and groups. ``policy_items`` flattens the documents to
one row per (policy, database, table pattern, column, item, principal, access); the
other operators are joins of that table with the catalog listing and group memberships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.patterns import literal_prefix, matches_pattern, name_prefixes

ACCESS, MASK, ROW_FILTER = "access", "mask", "row_filter"

# Policy features the migration does not implement; a policy using any is quarantined.
UNSUPPORTED_FEATURES = ["is_excludes", "is_recursive", "is_deny_all_else", "validity_schedules"]

RULE_COLUMNS = ["policy_name", "kind", "item_order", "schema_name", "table_name", "column_name",
                "principal_type", "principal", "access", "filter_expr", "mask_type"]

#: Catalog tables whose readers one task gathers.
TABLES_PER_TASK = 50


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def policy_kind() -> Column:
    """'access' for type 0 or NULL, 'mask' for 1, 'row_filter' for 2; NULL otherwise."""
    t = F.coalesce(F.col("policy_type"), F.lit(0))
    return (F.when(t == 0, F.lit(ACCESS)).when(t == 1, F.lit(MASK))
            .when(t == 2, F.lit(ROW_FILTER)))


def is_enabled() -> Column:
    """A policy is enabled unless ``is_enabled`` is false (NULL means enabled)."""
    return F.coalesce(F.col("is_enabled"), F.lit(True))


def _items_of(docs: DataFrame, kind: str, array: str, filter_expr: str | None,
              mask_type: str | None) -> DataFrame:
    null = F.lit(None).cast("string")
    exploded = docs.where(policy_kind() == kind).select(
        "policy_id", F.col("name").alias("policy_name"), F.lit(kind).alias("kind"), "resources",
        F.posexplode(array).alias("item_order", "item"))
    return exploded.select(
        "policy_id", "policy_name", "kind", "resources", "item_order",
        F.col("item.users").alias("users"), F.col("item.groups").alias("groups"),
        F.col("item.accesses").alias("accesses"),
        (F.col(f"item.{filter_expr}") if filter_expr else null).alias("filter_expr"),
        (F.col(f"item.{mask_type}") if mask_type else null).alias("mask_type"))


def policy_items(policy_docs: DataFrame, enabled_only: bool = True) -> DataFrame:
    """Flatten policy documents to one row per policy, database, table pattern, column,
    item, principal and access.

    ``item_order`` is the 0-based item position; ``column_name`` is NULL for row filters
    and for policies without a column resource. Items without users and groups name
    nobody and give no rows; an item without accesses gives one row with NULL access.
    """
    docs = policy_docs.where(is_enabled()) if enabled_only else policy_docs
    items = (_items_of(docs, ACCESS, "policy_items", None, None)
             .unionByName(_items_of(docs, MASK, "data_mask_policy_items", None,
                                    "data_mask_info.data_mask_type"))
             .unionByName(_items_of(docs, ROW_FILTER, "row_filter_policy_items",
                                    "row_filter_info.filter_expr", None)))
    columns = F.when(F.col("kind") == ROW_FILTER, F.array(F.lit(None).cast("string"))) \
        .otherwise(F.col("resources.column.values"))
    principals = F.concat(
        F.transform(F.coalesce("users", _no_strings()),
                    lambda u: F.struct(F.lit("user").alias("t"), u.alias("p"))),
        F.transform(F.coalesce("groups", _no_strings()),
                    lambda g: F.struct(F.lit("group").alias("t"), g.alias("p"))))
    step = items.select("*", F.explode(F.col("resources.database.values")).alias("schema_name"))
    step = step.select("*", F.explode(F.col("resources.table.values")).alias("table_name"))
    step = step.select("*", F.explode_outer(columns).alias("column_name"))
    step = step.select("*", F.explode(principals).alias("_who"))
    step = step.select("*", F.explode_outer("accesses").alias("_acc"))
    return step.select(
        "policy_id", "policy_name", "kind", F.col("item_order").cast("int").alias("item_order"),
        "schema_name", "table_name", "column_name",
        F.col("_who.t").alias("principal_type"), F.col("_who.p").alias("principal"),
        F.col("_acc.type").alias("access"), F.col("_acc.is_allowed").alias("is_allowed"),
        "filter_expr", "mask_type")


def _flag(resource: str, field: str) -> Column:
    return F.coalesce(F.col(f"resources.{resource}.{field}"), F.lit(False))


def _features() -> Column:
    def any_resource(field: str) -> Column:
        return _flag("database", field) | _flag("table", field) | _flag("column", field)

    checks = [
        F.when(any_resource("is_excludes"), F.lit("is_excludes")),
        F.when(any_resource("is_recursive"), F.lit("is_recursive")),
        F.when(F.coalesce(F.col("is_deny_all_else"), F.lit(False)), F.lit("is_deny_all_else")),
        F.when(F.coalesce(F.size("validity_schedules"), F.lit(0)) > 0, F.lit("validity_schedules")),
    ]
    return F.filter(F.array(*checks), lambda f: f.isNotNull())


def unsupported_policy_features(policy_docs: DataFrame) -> DataFrame:
    """One row per policy (enabled or not) and unsupported feature it uses."""
    return policy_docs.select("policy_id", "name", F.explode(_features()).alias("feature"))


def flatten_policies(policy_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (rules, quarantine) pair of the policy migration.

    Rules: one distinct row per enabled, supported policy, database, table pattern,
    column, item, principal and allowed access. Quarantine: enabled policies that use
    an unsupported feature, with the features as the reason; they give no rules.
    """
    features = _features()
    enabled = policy_docs.where(is_enabled())
    quarantine = (enabled.where(F.size(features) > 0)
                  .select("policy_id", F.col("name").alias("policy_name"),
                          F.array_join(features, ",").alias("reason")))
    supported = enabled.where(F.size(features) == 0)
    rules = (policy_items(supported).where(F.col("is_allowed") == F.lit(True))
             .select(*RULE_COLUMNS).distinct())
    return rules, quarantine


def match_tables(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Join rules holding a table pattern in ``table_name`` to the catalog tables it names.

    ``tables`` has ``schema_name`` and ``table_name``. Each pattern joins on (schema,
    literal prefix before the first ``*``, or the whole value when there is none)
    against every prefix of every table name, and matches are then checked against the
    whole pattern: an equi-join whose fan-out is bounded by name length, never a
    comparison of all pairs. The result has the rule's columns with ``table_name``
    replaced by the matched table's name.
    """
    r = (rules.withColumnRenamed("table_name", "_pattern")
         .withColumn("_prefix", literal_prefix("_pattern")))
    prefixes = (tables.select("schema_name", "table_name").distinct()
                .select("schema_name", "table_name",
                        F.explode(name_prefixes("table_name")).alias("_prefix")))
    return (r.join(prefixes, ["schema_name", "_prefix"])
            .where(matches_pattern(F.col("table_name"), F.col("_pattern")))
            .drop("_prefix", "_pattern"))


def catalog_tables(hive_tables: DataFrame) -> DataFrame:
    return hive_tables.select("schema_name", "table_name").distinct()


def policy_coverage_report(policy_docs: DataFrame, hive_tables: DataFrame) -> DataFrame:
    """Per catalog table, the number of enabled access, row-filter and mask policies
    covering it (each policy once), including tables no policy covers."""
    kind = policy_kind()
    targets = (policy_docs.where(is_enabled() & kind.isNotNull())
               .select("policy_id", kind.alias("kind"),
                       F.explode(F.col("resources.database.values")).alias("schema_name"),
                       F.col("resources.table.values").alias("_tables"))
               .select("policy_id", "kind", "schema_name",
                       F.explode("_tables").alias("table_name")))
    tables = catalog_tables(hive_tables)
    covered = (match_tables(targets, tables)
               .select("schema_name", "table_name", "policy_id", "kind").distinct()
               .groupBy("schema_name", "table_name")
               .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(n) for k, n in
                      ((ACCESS, "n_access"), (ROW_FILTER, "n_row_filter"), (MASK, "n_mask"))]))
    return (tables.join(covered, ["schema_name", "table_name"], "left")
            .select("schema_name", "table_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_access", "n_row_filter", "n_mask")]))


def select_grants(items: DataFrame) -> DataFrame:
    """Access items granting an allowed ``select``."""
    return items.where((F.col("kind") == ACCESS) & (F.col("access") == "select")
                       & (F.col("is_allowed") == F.lit(True)))


def effective_table_access(policy_docs: DataFrame, memberships: DataFrame,
                           hive_tables: DataFrame) -> DataFrame:
    """Which users may read which catalog tables, and whether directly or via a group.

    Wide patterns and large groups make far more pairs than there are policies, so the pairs
    are dealt out by table, over as many tasks as the catalog's size asks for.
    """
    grants = (select_grants(policy_items(policy_docs))
              .select("schema_name", "table_name", "principal_type", "principal").distinct())
    tables = catalog_tables(hive_tables)
    n_tasks = max(1, -(-tables.count() // TABLES_PER_TASK))
    by_table = lambda df: df.repartition(n_tasks, "schema_name", "table_name")
    matched = by_table(match_tables(grants, tables)).distinct()
    direct = (matched.where(F.col("principal_type") == "user")
              .select("schema_name", "table_name", F.col("principal").alias("user_name"),
                      F.lit(True).alias("_direct")))
    members = (memberships.where(F.col("user_name").isNotNull())
               .select("user_name", F.col("group_name").alias("principal")).distinct())
    via_group = (matched.where(F.col("principal_type") == "group")
                 .join(members, "principal")
                 .select("schema_name", "table_name", "user_name", F.lit(False).alias("_direct")))
    return (by_table(direct.unionByName(via_group))
            .groupBy("schema_name", "table_name", "user_name")
            .agg(F.max("_direct").alias("_direct"))
            .select("schema_name", "table_name", "user_name",
                    F.when(F.col("_direct"), F.lit("user")).otherwise(F.lit("group")).alias("via")))


def principal_reconciliation(memberships: DataFrame, principals: DataFrame) -> DataFrame:
    """Users named in memberships that the principal list does not know, with the number
    of distinct groups listed for each."""
    known = (principals.where(F.col("principal_type") == "user")
             .select(F.col("name").alias("user_name")).distinct())
    pairs = (memberships.where(F.col("user_name").isNotNull())
             .select("user_name", "group_name").distinct())
    return (pairs.join(known, "user_name", "left_anti")
            .groupBy("user_name").agg(F.count("group_name").alias("n_groups")))


def unknown_policy_principals(policy_docs: DataFrame, principals: DataFrame,
                              source: str = "ranger") -> DataFrame:
    """Users and groups named by enabled policy items that the principal list of
    ``source`` does not know (exact names): their grants would be skipped on migration.

    One row per (policy, principal type, principal) with the kinds of item naming it,
    comma-separated.
    """
    named = (policy_items(policy_docs)
             .select("policy_id", "policy_name", "principal_type", "principal", "kind"))
    known = (principals.where(F.col("source") == F.lit(source))
             .select("principal_type", F.col("name").alias("principal")).distinct())
    return (named.join(known, ["principal_type", "principal"], "left_anti")
            .groupBy("policy_id", "policy_name", "principal_type", "principal")
            .agg(F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds")))


def policy_inventory(policy_docs: DataFrame) -> DataFrame:
    """What each policy covers and whom the items of its kind name, enabled or not: one row per
    document, each list distinct and in ascending order."""
    sorted_set = lambda values: F.array_sort(F.array_distinct(F.array_compact(F.coalesce(values, _no_strings()))))
    kind = policy_kind()
    who = lambda items, field: F.flatten(F.transform(items, lambda item: F.coalesce(item[field], _no_strings())))
    named = lambda field: (F.when(kind == ACCESS, who("policy_items", field)).when(kind == MASK, who("data_mask_policy_items", field))
                           .when(kind == ROW_FILTER, who("row_filter_policy_items", field)))
    return policy_docs.select(
        "policy_id", "name", "service", kind.alias("kind"), is_enabled().alias("is_enabled"),
        *[sorted_set(F.col(f"resources.{part}.values")).alias(f"{part}s") for part in ("database", "table", "column")],
        sorted_set(named("users")).alias("users"), sorted_set(named("groups")).alias("groups"))


def location_conflicts(hive_tables: DataFrame) -> DataFrame:
    """Catalog tables listed with more than one location, ignoring trailing slashes.

    Migration keeps one location per table; these rows show where the listing
    disagrees with itself, with the sorted locations comma-separated. Views (no
    location) are not counted.
    """
    located = (hive_tables.where(F.col("location").isNotNull())
               .select("schema_name", "table_name",
                       F.regexp_replace("location", "/+$", "").alias("location")))
    return (located.groupBy("schema_name", "table_name")
            .agg(F.countDistinct("location").alias("n_locations"),
                 F.array_join(F.array_sort(F.collect_set("location")), ",").alias("locations"))
            .where(F.col("n_locations") > 1))
