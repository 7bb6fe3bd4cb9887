"""Governed reads and policy migration jobs.

Source-side reads resolve one user's policy items on the driver (small metadata) and
apply them to the data as filters, masks and projections. Migration jobs are joins of
the policy documents with the principal list and the catalog listing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import governance, migration, policies, reports
from lakeshift.session import job_dir
from lakeshift.sources.lake import load
from lakeshift.sources.policies import read_policy_documents

SOURCE_DATABASE = "retail_lake"
DEFAULT_USER = "analyst_emea"
TARGET_PROJECT = "lake-project-01"


def _access(spark: SparkSession, root: str, user: str, table: str, df: DataFrame):
    return governance.resolve_access(load(spark, root, "policy_docs"),
                                     load(spark, root, "memberships"),
                                     user, SOURCE_DATABASE, table, df.columns)


def region_count_as_user(spark: SparkSession, root: str, user: str = DEFAULT_USER) -> DataFrame:
    """Transactions per region as ``user`` sees them under access and row-filter policies."""
    txns = load(spark, root, "txns")
    access = _access(spark, root, user, "txns", txns).require()
    visible = governance.filter_rows(txns, access.row_filter)
    return reports.count_by(visible, "region")


def customers_as_user(spark: SparkSession, root: str, user: str = DEFAULT_USER) -> DataFrame:
    """Every row of the customer table with the columns that ``user`` may read, masks applied. Row
    filters are left out: this shows what column grants and masks do."""
    shoppers = load(spark, root, "shoppers")
    access = _access(spark, root, user, "shoppers", shoppers)
    return governance.governed_read(shoppers, replace(access, row_filter=None))


def governed_revenue_by_segment(spark: SparkSession, root: str,
                                user: str = DEFAULT_USER) -> DataFrame:
    """Revenue per segment over the transactions and customers ``user`` may see."""
    txns = load(spark, root, "txns")
    shoppers = load(spark, root, "shoppers")
    access = governance.resolve_accesses(load(spark, root, "policy_docs"),
                                         load(spark, root, "memberships"), user, SOURCE_DATABASE,
                                         {"txns": txns.columns, "shoppers": shoppers.columns})
    t_access = access["txns"].require(["customer_id", "amount"])
    s_access = access["shoppers"].require(["customer_id", "segment"])
    return reports.revenue_by_segment(governance.filter_rows(txns, t_access.row_filter),
                                      governance.filter_rows(shoppers, s_access.row_filter))


def effective_table_access(spark: SparkSession, root: str) -> DataFrame:
    """Users who may read each catalog table, directly or through a group."""
    return policies.effective_table_access(load(spark, root, "policy_docs"),
                                           load(spark, root, "memberships"),
                                           load(spark, root, "hive_tables"))


def policy_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Enabled access, row-filter and mask policies covering each catalog table."""
    return policies.policy_coverage_report(load(spark, root, "policy_docs"),
                                           load(spark, root, "hive_tables"))


UNSUPPORTED_POLICY_FEATURES_SQL = r"""
SELECT policy_id, name, feature FROM (
  SELECT policy_id, name, 'is_excludes' AS feature FROM policy_docs
  WHERE coalesce(resources."database".is_excludes, false) OR coalesce(resources."table".is_excludes, false)
     OR coalesce(resources."column".is_excludes, false)
  UNION ALL
  SELECT policy_id, name, 'is_recursive' FROM policy_docs
  WHERE coalesce(resources."database".is_recursive, false) OR coalesce(resources."table".is_recursive, false)
     OR coalesce(resources."column".is_recursive, false)
  UNION ALL
  SELECT policy_id, name, 'is_deny_all_else' FROM policy_docs WHERE coalesce(is_deny_all_else, false)
  UNION ALL
  SELECT policy_id, name, 'validity_schedules' FROM policy_docs WHERE coalesce(len(validity_schedules), 0) > 0)
"""
POLICY_COVERAGE_REPORT_SQL = r"""
WITH tables AS (SELECT DISTINCT schema_name, table_name FROM hive_tables),
targets AS (
  SELECT policy_id,
         CASE coalesce(policy_type, 0) WHEN 0 THEN 'access' WHEN 1 THEN 'mask' WHEN 2 THEN 'row_filter' END AS kind,
         unnest(resources."database"."values") AS db, resources."table"."values" AS tbls
  FROM policy_docs WHERE is_enabled IS DISTINCT FROM false AND coalesce(policy_type, 0) IN (0, 1, 2)),
flat AS (SELECT policy_id, kind, db, unnest(tbls) AS pattern FROM targets),
covered AS (
  SELECT DISTINCT t.schema_name, t.table_name, f.policy_id, f.kind
  FROM tables t JOIN flat f ON f.db = t.schema_name
   AND t.table_name LIKE replace(replace(replace(replace(f.pattern, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') ESCAPE '\')
SELECT t.schema_name, t.table_name,
       count(c.policy_id) FILTER (WHERE c.kind = 'access') AS n_access,
       count(c.policy_id) FILTER (WHERE c.kind = 'row_filter') AS n_row_filter,
       count(c.policy_id) FILTER (WHERE c.kind = 'mask') AS n_mask
FROM tables t LEFT JOIN covered c USING (schema_name, table_name)
GROUP BY t.schema_name, t.table_name
"""
EFFECTIVE_TABLE_ACCESS_SQL = r"""
WITH tables AS (SELECT DISTINCT schema_name, table_name FROM hive_tables),
docs AS (SELECT * FROM policy_docs WHERE is_enabled IS DISTINCT FROM false AND coalesce(policy_type, 0) = 0),
items AS (SELECT resources, unnest(policy_items) AS it FROM docs),
grants AS (
  SELECT resources, it FROM items
  WHERE len(list_filter(it.accesses, lambda a: a."type" = 'select' AND a.is_allowed)) > 0),
who AS (
  SELECT resources, unnest(it.users) AS principal, 'user' AS ptype FROM grants
  UNION ALL SELECT resources, unnest(it."groups"), 'group' FROM grants),
scoped AS (
  SELECT principal, ptype, unnest(resources."database"."values") AS db, resources."table"."values" AS tbls FROM who),
flat AS (SELECT principal, ptype, db, unnest(tbls) AS pattern FROM scoped),
matched AS (
  SELECT DISTINCT t.schema_name, t.table_name, f.principal, f.ptype
  FROM tables t JOIN flat f ON f.db = t.schema_name
   AND t.table_name LIKE replace(replace(replace(replace(f.pattern, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') ESCAPE '\'),
users AS (
  SELECT schema_name, table_name, principal AS user_name, 1 AS direct FROM matched WHERE ptype = 'user'
  UNION ALL
  SELECT m.schema_name, m.table_name, ms.user_name, 0 FROM matched m
  JOIN memberships ms ON ms.group_name = m.principal AND ms.user_name IS NOT NULL
  WHERE m.ptype = 'group')
SELECT schema_name, table_name, user_name, CASE WHEN max(direct) = 1 THEN 'user' ELSE 'group' END AS via
FROM users GROUP BY ALL
"""

POLICY_EXTRACT_SQL = r"""
WITH docs AS (
  SELECT * FROM policy_docs
  WHERE is_enabled IS DISTINCT FROM false
    AND NOT (coalesce(resources."database".is_excludes, false) OR coalesce(resources."table".is_excludes, false)
             OR coalesce(resources."column".is_excludes, false)
             OR coalesce(resources."database".is_recursive, false) OR coalesce(resources."table".is_recursive, false)
             OR coalesce(resources."column".is_recursive, false)
             OR coalesce(is_deny_all_else, false) OR coalesce(len(validity_schedules), 0) > 0)),
items AS (
  SELECT name, 'access' AS kind, resources, pos - 1 AS item_order, policy_items[pos].users AS users,
         policy_items[pos]."groups" AS grps, policy_items[pos].accesses AS accesses,
         CAST(NULL AS VARCHAR) AS filter_expr, CAST(NULL AS VARCHAR) AS mask_type
  FROM (SELECT *, unnest(generate_series(1, len(policy_items))) AS pos FROM docs
        WHERE coalesce(policy_type, 0) = 0)
  UNION ALL
  SELECT name, 'mask', resources, pos - 1, data_mask_policy_items[pos].users,
         data_mask_policy_items[pos]."groups", data_mask_policy_items[pos].accesses,
         NULL, data_mask_policy_items[pos].data_mask_info.data_mask_type
  FROM (SELECT *, unnest(generate_series(1, len(data_mask_policy_items))) AS pos FROM docs
        WHERE policy_type = 1)
  UNION ALL
  SELECT name, 'row_filter', resources, pos - 1, row_filter_policy_items[pos].users,
         row_filter_policy_items[pos]."groups", row_filter_policy_items[pos].accesses,
         row_filter_policy_items[pos].row_filter_info.filter_expr, NULL
  FROM (SELECT *, unnest(generate_series(1, len(row_filter_policy_items))) AS pos FROM docs
        WHERE policy_type = 2)),
dbs AS (SELECT *, unnest(resources."database"."values") AS schema_name FROM items),
tbls AS (SELECT *, unnest(resources."table"."values") AS table_name FROM dbs),
cols AS (
  SELECT *, unnest(CASE WHEN kind = 'row_filter' OR resources."column" IS NULL
                          OR coalesce(len(resources."column"."values"), 0) = 0
                        THEN [CAST(NULL AS VARCHAR)] ELSE resources."column"."values" END) AS column_name
  FROM tbls),
who AS (
  SELECT *, unnest(list_concat(
           list_transform(coalesce(users, []), lambda u: {'t': 'user', 'p': u}),
           list_transform(coalesce(grps, []), lambda g: {'t': 'group', 'p': g}))) AS w
  FROM cols),
acc AS (SELECT *, unnest(accesses) AS a FROM who)
SELECT DISTINCT name AS policy_name, kind, CAST(item_order AS INTEGER) AS item_order, schema_name,
       table_name, column_name, w.t AS principal_type, w.p AS principal, a."type" AS access,
       filter_expr, mask_type
FROM acc WHERE a.is_allowed
"""


def principal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Users in group memberships that the principal list does not know."""
    return policies.principal_reconciliation(load(spark, root, "memberships"),
                                             load(spark, root, "principals"))


PRINCIPAL_RECONCILIATION_SQL = """
SELECT user_name, count(DISTINCT group_name) AS n_groups
FROM memberships m
WHERE user_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM principals p
                  WHERE p.principal_type = 'user' AND p.name = m.user_name)
GROUP BY user_name
"""


def policy_unknown_principals(spark: SparkSession, root: str) -> DataFrame:
    """Principals named in enabled policies but absent from the policy store's list."""
    return policies.unknown_policy_principals(load(spark, root, "policy_docs"),
                                              load(spark, root, "principals"))


def table_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables registered with several different locations."""
    return policies.location_conflicts(load(spark, root, "hive_tables"))


TABLE_LOCATION_CONFLICTS_SQL = r"""
WITH l AS (SELECT schema_name, table_name, regexp_replace(location, '/+$', '') AS location
           FROM hive_tables WHERE location IS NOT NULL)
SELECT schema_name, table_name, count(DISTINCT location) AS n_locations,
       array_to_string(list_sort(list(DISTINCT location)), ',') AS locations
FROM l GROUP BY schema_name, table_name HAVING count(DISTINCT location) > 1
"""


def unsupported_policy_features(spark: SparkSession, root: str) -> DataFrame:
    """Policies using features the migration does not implement, one row per feature."""
    return policies.unsupported_policy_features(load(spark, root, "policy_docs"))


def policy_extract(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Flatten policy documents into rule rows; quarantine unsupported policies.

    Writes the rules and the quarantine (with reasons) below ``location`` and returns
    the rules read back.
    """
    out = location or job_dir(spark, "policy_extract", root)
    rules, quarantine = policies.flatten_policies(load(spark, root, "policy_docs"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rules.write.mode("overwrite").parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def principal_mapping(spark: SparkSession, root: str, domain: str = "example.org",
                      group_emails: dict[str, str] | None = None) -> DataFrame:
    """Target identities of the source users and groups that the rules map."""
    return migration.map_principals(load(spark, root, "principals"), domain, group_emails)


PRINCIPAL_MAPPING_SQL = """
SELECT DISTINCT source, principal_type, name,
       CASE WHEN principal_type = 'user' THEN 'user' ELSE 'group' END AS target_type,
       CASE WHEN principal_type = 'user' THEN name || '@example.org'
            WHEN name = 'analyst_amer' THEN 'data_analysts_amer@example.org'
            ELSE 'data_analysts_emea@example.org' END AS target_email
FROM principals
WHERE source = 'ranger'
  AND ((principal_type = 'user' AND starts_with(name, 'analyst_'))
       OR (principal_type = 'group' AND name IN ('analyst_amer', 'analyst_emea')))
"""


def table_mapping(spark: SparkSession, root: str, project: str = TARGET_PROJECT,
                  moved_schema: str = SOURCE_DATABASE, name_regex: str = ".*",
                  target_root: str = "objstore://target-lake") -> DataFrame:
    """Target name and location of every catalog table."""
    return migration.map_tables(load(spark, root, "hive_tables"), project, moved_schema,
                                name_regex, target_root)


TABLE_MAPPING_SQL = """
SELECT schema_name, table_name,
       CASE WHEN schema_name = 'retail_lake'
            THEN 'lake-project-01.' || schema_name || '.' || table_name
            ELSE schema_name || '.' || table_name END AS target_table,
       'objstore://target-lake/data/' || table_name AS target_location
FROM hive_tables GROUP BY schema_name, table_name
"""


_NULL = "CAST(NULL AS VARCHAR)"

PERMISSIONS_BUILD_SQL = (
    "WITH rules AS (" + POLICY_EXTRACT_SQL + "),\npmap AS (" + PRINCIPAL_MAPPING_SQL + ")," + r"""
tables AS (SELECT DISTINCT schema_name, table_name FROM hive_tables),
tmap AS (
  SELECT schema_name, table_name,
         CASE WHEN schema_name = 'retail_lake'
              THEN 'lake-project-01.' || schema_name || '.' || table_name
              ELSE schema_name || '.' || table_name END AS target_table
  FROM tables),
expanded AS (
  SELECT r.*, t.table_name AS tname FROM rules r JOIN tables t
    ON t.schema_name = r.schema_name
   AND t.table_name LIKE replace(replace(replace(replace(r.table_name, '\', '\\'), '%', '\%'),
                                         '_', '\_'), '*', '%') ESCAPE '\'),
base AS (
  SELECT e.*, m.target_table,
         CASE WHEN p.target_email IS NOT NULL THEN p.target_type || ':' || p.target_email
              ELSE e.principal END AS who,
         CASE WHEN p.target_email IS NOT NULL THEN 'mapped' ELSE 'skipped' END AS status
  FROM expanded e
  JOIN tmap m ON m.schema_name = e.schema_name AND m.table_name = e.tname
  LEFT JOIN pmap p ON p.principal_type = e.principal_type AND p.name = e.principal),
planned AS (
  SELECT NULL_ AS policy_name, 'grant' AS kind, target_table, NULL_ AS column_name,
         who AS principal, 'roles/dataViewer' AS role, NULL_ AS filter_expr, NULL_ AS tag,
         NULL_ AS mask_type, status
  FROM base WHERE kind = 'access' AND access = 'select'
  UNION
  SELECT policy_name || '_' || item_order, 'row_policy', target_table, NULL_, who, NULL_,
         filter_expr, NULL_, NULL_, status
  FROM base WHERE kind = 'row_filter'
  UNION
  SELECT NULL_, 'tag', target_table, column_name, who, NULL_, NULL_, 'pii_' || column_name,
         mask_type, status
  FROM base WHERE kind = 'mask'),
defaults AS (
  SELECT g.target_table || '_all_rows', 'row_policy', g.target_table, NULL_, g.principal, NULL_,
         'TRUE', NULL_, NULL_, 'mapped'
  FROM planned g
  WHERE g.kind = 'grant' AND g.status = 'mapped'
    AND EXISTS (SELECT 1 FROM planned r WHERE r.kind = 'row_policy' AND r.target_table = g.target_table)
    AND NOT EXISTS (SELECT 1 FROM planned r WHERE r.kind = 'row_policy'
                    AND r.target_table = g.target_table AND r.principal = g.principal))
SELECT * FROM planned UNION SELECT * FROM defaults
""".replace("NULL_", _NULL))

PERMISSIONS_APPLY_SQL = (
    "WITH plan AS (SELECT DISTINCT * FROM (" + PERMISSIONS_BUILD_SQL + ") WHERE status = 'mapped')," + """
cur AS (SELECT DISTINCT policy_name, kind, target_table, column_name, principal, role,
               filter_expr, tag, mask_type, status FROM target_grants)
SELECT * FROM cur c
WHERE NOT EXISTS (
  SELECT 1 FROM plan p
  WHERE (c.kind = 'row_policy' AND p.kind = 'row_policy'
         AND p.target_table IS NOT DISTINCT FROM c.target_table
         AND p.policy_name IS NOT DISTINCT FROM c.policy_name)
     OR (c.kind <> 'row_policy' AND p.kind = c.kind
         AND p.target_table IS NOT DISTINCT FROM c.target_table
         AND p.column_name IS NOT DISTINCT FROM c.column_name
         AND p.principal IS NOT DISTINCT FROM c.principal
         AND p.role IS NOT DISTINCT FROM c.role))
UNION ALL
SELECT * FROM plan
""")


def policy_json_inventory(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """List what the policy documents in JSON below ``documents`` cover and whom they name.

    Also writes, below ``output``: the rules they hold (``rules``) and the documents that can't be
    read, with their text (``quarantine``).
    """
    docs, broken = read_policy_documents(spark, documents)
    policies.flatten_policies(docs)[0].write.mode("overwrite").parquet(f"{output}/rules")
    broken.write.mode("overwrite").parquet(f"{output}/quarantine")
    return policies.policy_inventory(docs)


def _planned(spark: SparkSession, root: str) -> DataFrame:
    rules, _ = policies.flatten_policies(load(spark, root, "policy_docs"))
    return migration.build_permissions(
        rules,
        migration.map_principals(load(spark, root, "principals")),
        migration.map_tables(load(spark, root, "hive_tables")),
        load(spark, root, "hive_tables"))


def permissions_build(spark: SparkSession, root: str) -> DataFrame:
    """Planned target permissions: viewer grants, row access policies, column tags."""
    return _planned(spark, root)


def permissions_apply(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Apply the planned permissions to the target's current ones and store the result.

    The new permissions table replaces the one at ``location``; it is computed from the
    current grants before anything is written, then read back.
    """
    out = location or job_dir(spark, "target_permissions", root)
    result = migration.apply_permissions(load(spark, root, "target_grants"), _planned(spark, root))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def target_transactions_as_user(spark: SparkSession, root: str,
                                table: str = f"{TARGET_PROJECT}.{SOURCE_DATABASE}.txns",
                                identities: tuple[str, ...] | None = None) -> DataFrame:
    """Transactions as the target's grants and row access policies show them to
    ``identities`` (a user's and its groups' principal strings); by default, to the first
    principal holding a grant on the table."""
    grants = load(spark, root, "target_grants")
    who = migration.first_grantee(grants, table) if identities is None else list(identities)
    return migration.target_read_rows(load(spark, root, "txns"), grants, table, who)


def target_customers_as_user(spark: SparkSession, root: str,
                             table: str = f"{TARGET_PROJECT}.{SOURCE_DATABASE}.shoppers",
                             identities: tuple[str, ...] | None = None) -> DataFrame:
    """Customers as the target shows them to ``identities``: tagged columns masked for
    their readers and withheld from others; by default, as the first principal holding
    a grant on the table sees them."""
    grants = load(spark, root, "target_grants")
    who = migration.first_grantee(grants, table) if identities is None else list(identities)
    return migration.target_read_tagged(load(spark, root, "shoppers"), grants, table, who)
