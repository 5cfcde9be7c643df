"""Access review: validate requested role assignments and expand them to grants.

The rules of the access-rule modules are evaluated here as relational jobs
over tables that cover any number of securables:

* ``assignments``: one row per (securable, principal, role) request;
* ``directory``: service display names and application ids;
* ``securables``: existing catalogs (null schema) and schemas;
* ``extras``: extra privileges per principal on a schema;
* ``matrix``: privileges each role confers, by level, kind and catalog family;
* ``rules``: naming rules, regular expressions with an environment slot.

The jobs return tables; they neither apply nor enforce permissions.  Joins to
the small fixed rule tables are left to Spark's planner, which broadcasts a
side only when its measured size is under ``autoBroadcastJoinThreshold`` and
falls back to a shuffle join beyond it.  Securables are compared null-safely,
since schema and object names are null above their level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import context

SECURABLE = ["level", "catalog_name", "schema_name", "object_name"]
ASSIGNMENT = SECURABLE + ["principal", "principal_kind", "role"]
GRANT = ASSIGNMENT + ["privilege"]
PRIVILEGE = SECURABLE + ["grantee", "principal_kind", "privilege"]

# Extra privileges a schema role may carry; anything else is rejected.
ALLOWED_EXTRAS = [
    "APPLY_TAG",
    "CREATE_FUNCTION",
    "CREATE_MATERIALIZED_VIEW",
    "CREATE_TABLE",
    "EXECUTE",
    "READ_VOLUME",
    "SELECT",
]


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def catalog_family(catalog_name: Column) -> Column:
    """First two ``_``-separated tokens; ``default`` when there is no ``_``."""
    tokens = F.split(catalog_name, "_", -1)
    return F.when(F.size(tokens) < 2, F.lit("default")).otherwise(
        F.array_join(F.slice(tokens, 1, 2), "_")
    )


def is_sensitive(level: Column, catalog_name: Column, schema_name: Column) -> Column:
    """Catalogs containing ``_sec_``; schemas and their objects ending in ``sec``."""
    return F.coalesce(
        F.when(level == "catalog", catalog_name.contains("_sec_")).otherwise(
            schema_name.endswith("sec")
        ),
        F.lit(False),
    )


# ---------------------------------------------------------------- checks


def principal_resolve(assignments: DataFrame, directory: DataFrame) -> DataFrame:
    """Groups pass through; services map by lower-cased name to one application id."""
    principals = assignments.select("principal_kind", "principal").distinct()
    ids = directory.groupBy("display_name").agg(
        F.count_distinct("application_id").alias("_ids"),
        F.min("application_id").alias("_id"),
    )
    service = F.col("principal_kind") == "service"
    keyed = principals.withColumn(
        "principal_key", F.when(service, F.lower("principal"))
    )
    joined = keyed.join(ids, keyed["principal_key"] == ids["display_name"], "left")
    status = (
        F.when(~service, F.lit("group"))
        .when(F.col("_ids").isNull(), F.lit("missing"))
        .when(F.col("_ids") == 1, F.lit("resolved"))
        .otherwise(F.lit("ambiguous"))
    )
    return joined.select(
        "principal_kind",
        "principal",
        "principal_key",
        F.when(~service, F.col("principal"))
        .when(F.col("_ids") == 1, F.col("_id"))
        .alias("grantee"),
        status.alias("status"),
    )


def securable_missing(assignments: DataFrame, securables: DataFrame) -> DataFrame:
    """Assignments whose catalog, or else schema, does not exist."""
    targets = assignments.select(*SECURABLE).distinct()
    catalogs = (
        securables.where(F.col("schema_name").isNull())
        .select(F.col("catalog_name").alias("_c"))
        .distinct()
        .withColumn("_cat", F.lit(True))
    )
    schemas = (
        securables.where(F.col("schema_name").isNotNull())
        .select(F.col("catalog_name").alias("_sc"), F.col("schema_name").alias("_ss"))
        .distinct()
        .withColumn("_sch", F.lit(True))
    )
    j = targets.join(catalogs, targets["catalog_name"] == catalogs["_c"], "left").join(
        schemas,
        (F.col("catalog_name") == F.col("_sc")) & (F.col("schema_name") == F.col("_ss")),
        "left",
    )
    missing = F.when(F.col("_cat").isNull(), F.lit("catalog")).when(
        (F.col("level") != "catalog") & F.col("_sch").isNull(), F.lit("schema")
    )
    return j.select(*SECURABLE, missing.alias("missing")).where(F.col("missing").isNotNull())


def grants_expand(assignments: DataFrame, matrix: DataFrame) -> DataFrame:
    """Every distinct assignment times the privileges its role confers."""
    distinct = assignments.select(*ASSIGNMENT).distinct().withColumn(
        "_family", catalog_family(F.col("catalog_name"))
    )
    families = matrix.select(
        F.col("level").alias("_fl"),
        F.col("role").alias("_fr"),
        F.col("principal_kind").alias("_fk"),
        F.col("family").alias("_known"),
    ).distinct()
    fam = distinct.join(
        families,
        (F.col("level") == F.col("_fl"))
        & (F.col("role") == F.col("_fr"))
        & (F.col("principal_kind") == F.col("_fk"))
        & (F.col("_family") == F.col("_known")),
        "left",
    ).select(*ASSIGNMENT, F.coalesce(F.col("_known"), F.lit("default")).alias("_effective"))
    m = matrix.select(
        F.col("level").alias("_ml"),
        F.col("role").alias("_mr"),
        F.col("principal_kind").alias("_mk"),
        F.col("family").alias("_mf"),
        "privilege",
    ).distinct()
    return fam.join(
        m,
        (F.col("level") == F.col("_ml"))
        & (F.col("role") == F.col("_mr"))
        & (F.col("principal_kind") == F.col("_mk"))
        & (F.col("_effective") == F.col("_mf")),
        "inner",
    ).select(*GRANT).distinct()


def grants_with_extras(
    assignments: DataFrame, matrix: DataFrame, extras: DataFrame
) -> DataFrame:
    """Expanded grants plus each principal's extras on its schema roles."""
    base = grants_expand(assignments, matrix)
    schema_roles = (
        assignments.where(
            (F.col("level") == "schema") & F.col("role").isin("modify", "readonly")
        )
        .select(*ASSIGNMENT)
        .distinct()
    )
    e = extras.select(
        F.col("catalog_name").alias("_ec"),
        F.col("schema_name").alias("_es"),
        F.col("principal").alias("_ep"),
        "privilege",
    ).distinct()
    added = schema_roles.join(
        e,
        (F.col("catalog_name") == F.col("_ec"))
        & (F.col("schema_name") == F.col("_es"))
        & (F.col("principal") == F.col("_ep")),
        "inner",
    ).select(*GRANT)
    return base.unionByName(added).distinct()


def audit_naming(assignments: DataFrame, rules: DataFrame) -> DataFrame:
    """Assignments whose principal breaks a naming rule, one row per rule."""
    a = assignments.select(*ASSIGNMENT, "environment").distinct()
    a = a.withColumn(
        "_sensitive", is_sensitive(F.col("level"), F.col("catalog_name"), F.col("schema_name"))
    )
    r = rules.select(
        F.col("level").alias("_rl"),
        F.col("role").alias("_rr"),
        F.col("principal_kind").alias("_rk"),
        "scope",
        "patterns",
        "expectation",
        "rule_id",
    )
    j = a.join(
        r,
        (F.col("level") == F.col("_rl"))
        & (F.col("role") == F.col("_rr"))
        & (F.col("principal_kind") == F.col("_rk"))
        & ((F.col("scope") == "always") | ((F.col("scope") == "sensitive") & F.col("_sensitive"))),
        "inner",
    )
    literal_env = F.concat(F.lit("\\Q"), F.col("environment"), F.lit("\\E"))
    found = F.exists(
        "patterns",
        lambda p: F.regexp_like(
            F.col("principal"), F.replace(p, F.lit("{environment}"), literal_env)
        ),
    )
    violated = ((F.col("expectation") == "match") & ~found) | (
        (F.col("expectation") == "no_match") & found
    )
    return j.where(violated).select(*ASSIGNMENT, "rule_id").distinct()


def audit_role_overlap(assignments: DataFrame) -> DataFrame:
    """Principals holding two or more roles on one securable.

    Schemas, tables and volumes report distinct roles.  Catalog lists also
    count repeats, so their roles are rebuilt from per-role counts: the rows
    are counted before the shuffle and never collected one by one.
    """
    key = SECURABLE + ["principal", "principal_kind"]
    lvl, kind = F.col("level"), F.col("principal_kind")
    below = assignments.where(
        ((lvl == "schema") & kind.isin("group", "service"))
        | (lvl.isin("table", "volume") & (kind == "service"))
    )
    distinct_roles = (
        below.select(*key, "role")
        .distinct()
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("role")).alias("roles"))
        .where(F.size("roles") >= 2)
    )
    catalog_rows = (
        assignments.where((lvl == "catalog") & (kind == "group"))
        .groupBy(*key, "role")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct("role", "_n"))).alias("_per_role"),
            F.sum("_n").alias("_rows"),
        )
        .where(F.col("_rows") >= 2)
        .select(
            *key,
            F.flatten(F.transform("_per_role", lambda x: F.array_repeat(x["role"], x["_n"].cast("int")))).alias(
                "roles"
            ),
        )
    )
    return distinct_roles.unionByName(catalog_rows)


def audit_extras(extras: DataFrame) -> DataFrame:
    """Extras outside the allow-list, or held by a read-only principal."""
    e = extras.select("catalog_name", "schema_name", "principal", "privilege").distinct()
    reasons = F.array_compact(
        F.array(
            F.when(~F.col("privilege").isin(*ALLOWED_EXTRAS), F.lit("privilege_not_allowed")),
            F.when(F.col("principal").endswith("Readonly"), F.lit("readonly_holder")),
        )
    )
    return e.select("*", F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------- reports


def principal_access_summary(grants: DataFrame) -> DataFrame:
    """Per principal: securables, catalogs, privileges and any ALL_PRIVILEGES."""
    return grants.groupBy("principal_kind", "principal").agg(
        F.count_distinct(F.struct(*SECURABLE)).alias("securables"),
        F.count_distinct("catalog_name").alias("catalogs"),
        F.count_distinct(F.struct(*SECURABLE, "privilege")).alias("privileges"),
        F.max(F.col("privilege") == "ALL_PRIVILEGES").alias("has_all_privileges"),
    )


def sensitive_access(grants: DataFrame) -> DataFrame:
    """Who holds which privileges on sensitive securables; roles dropped."""
    return (
        grants.where(is_sensitive(F.col("level"), F.col("catalog_name"), F.col("schema_name")))
        .select(*SECURABLE, "principal", "principal_kind", "privilege")
        .distinct()
    )


def securables_by_prefix(securables: DataFrame, prefix: str) -> DataFrame:
    """Securables whose catalog name starts with ``prefix`` as literal text."""
    return securables.where(F.col("catalog_name").startswith(prefix)).select(
        "catalog_name", "schema_name"
    )


# ---------------------------------------------------------------- whole review


def rejected_units(
    assignments: DataFrame, resolved: DataFrame, securables: DataFrame, extras: DataFrame, rules: DataFrame
) -> DataFrame:
    """Units that break any rule, with every reason.

    A unit is a catalog, a schema (with its extras) or a table or volume;
    ``resolved`` comes from ``principal_resolve``.
    """
    reason = lambda rows, text: rows.select(*SECURABLE, text.alias("reason"))
    unresolved = resolved.where((F.col("principal_kind") == "service") & (F.col("status") != "resolved"))
    of_unresolved = assignments.join(unresolved.select("principal_kind", "principal", "status"), ["principal_kind", "principal"])
    of_extras = audit_extras(extras).select(F.lit("schema").alias("level"), "catalog_name", "schema_name", F.lit(None).cast("string").alias("object_name"))
    reasons = (
        reason(securable_missing(assignments, securables), F.lit("securable_missing"))
        .unionByName(reason(audit_naming(assignments, rules), F.lit("naming_rule")))
        .unionByName(reason(audit_role_overlap(assignments), F.lit("role_overlap")))
        .unionByName(reason(of_extras, F.lit("extra_privilege")))
        .unionByName(reason(of_unresolved, F.concat(F.lit("principal_"), F.col("status"))))
    )
    return reasons.groupBy(*SECURABLE).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))


def accepted_grants(
    assignments: DataFrame, resolved: DataFrame, extras: DataFrame, matrix: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Privileges to apply on every unit that is not in ``rejected``."""
    kept = assignments.join(rejected, null_safe_on(assignments, rejected, SECURABLE), "left_anti")
    return granted_to(grants_with_extras(kept, matrix, extras), resolved)


def granted_to(grants: DataFrame, resolved: DataFrame) -> DataFrame:
    """Distinct privileges by grantee; services without one application id have none."""
    known = resolved.where(F.col("grantee").isNotNull()).select("principal_kind", "principal", "grantee")
    return grants.join(known, ["principal_kind", "principal"]).select(*PRIVILEGE).distinct()


def review(
    assignments: DataFrame,
    directory: DataFrame,
    securables: DataFrame,
    extras: DataFrame,
    matrix: DataFrame,
    rules: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Validate every unit first, then expand the accepted ones.

    Returns (accepted grants, rejected units with every reason).  What both
    need is written once and read back, so no check runs twice.
    """
    spark = assignments.sparkSession
    resolved = context.stored(spark, principal_resolve(assignments, directory), "access_principals")
    rejected = context.stored(spark, rejected_units(assignments, resolved, securables, extras, rules), "access_rejected_units")
    return accepted_grants(assignments, resolved, extras, matrix, rejected), rejected


def privilege_changes(wanted: DataFrame, in_force: DataFrame) -> DataFrame:
    """What to grant and to revoke so that ``in_force`` becomes ``wanted``.

    Both are sets of privileges, nulls equal.  They meet in one aggregation, and
    privileges in both give no row.
    """
    sides = wanted.select(*PRIVILEGE, F.lit("grant").alias("action")).unionByName(in_force.select(*PRIVILEGE, F.lit("revoke").alias("action")))
    met = sides.groupBy(*PRIVILEGE).agg(F.min("action").alias("action"), F.max("action").alias("_other"))
    return met.where(F.col("action") == F.col("_other")).select("action", *PRIVILEGE)


def access_gaps(in_force: DataFrame) -> DataFrame:
    """Privileges without effect, since their holder may not use the catalog or schema above.

    One row per holder, place and privilege missing there; ``blocked`` counts the holder's rows
    below that place.  Use of a catalog comes from the catalog itself, use of a schema from
    the schema or its catalog.  Rows are counted per schema before they are joined, and missing
    privileges do not hide each other: granting all that is listed leaves no gap.
    """
    holder = ["catalog_name", "grantee", "principal_kind"]
    privilege, on_catalog = F.col("privilege"), F.col("level") == "catalog"

    def held(where: Column, name: str) -> Column:
        return F.coalesce(F.bool_or(where & privilege.isin(name, "ALL_PRIVILEGES")), F.lit(False))

    schemas = in_force.groupBy(*holder, "schema_name").agg(
        F.count(F.when(~on_catalog, 1)).alias("blocked"),
        held(on_catalog, "USE_CATALOG").alias("catalog_used"),
        held(on_catalog, "USE_SCHEMA").alias("schemas_used"),
        held(F.col("level") == "schema", "USE_SCHEMA").alias("schema_used"),
    )
    catalogs = schemas.groupBy(*holder).agg(
        F.sum("blocked").alias("blocked"), F.bool_or("catalog_used").alias("catalog_used"), F.bool_or("schemas_used").alias("schemas_used")
    )
    no_catalog = catalogs.where("blocked > 0 AND NOT catalog_used").withColumns({"schema_name": F.lit(None).cast("string"), "missing": F.lit("USE_CATALOG")})
    users = catalogs.where("schemas_used").select(*holder)
    closed = schemas.where("blocked > 0 AND NOT schema_used")
    no_schema = closed.join(users, null_safe_on(closed, users, holder), "left_anti").withColumn("missing", F.lit("USE_SCHEMA"))
    columns = ["catalog_name", "schema_name", "grantee", "principal_kind", "missing", "blocked"]
    return no_catalog.select(*columns).unionByName(no_schema.select(*columns))


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return context.read_table(spark, tables_dir, name)


def principal_resolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return principal_resolve(_t(spark, tables_dir, "access_assignments"), _t(spark, tables_dir, "principal_directory"))


def securable_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return securable_missing(_t(spark, tables_dir, "access_assignments"), _t(spark, tables_dir, "securables"))


def grants_expand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_expand(_t(spark, tables_dir, "access_assignments"), _t(spark, tables_dir, "privilege_matrix"))


def grants_with_extras_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_with_extras(
        _t(spark, tables_dir, "access_assignments"),
        _t(spark, tables_dir, "privilege_matrix"),
        _t(spark, tables_dir, "extra_grants"),
    )


def audit_naming_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_naming(_t(spark, tables_dir, "access_assignments"), _t(spark, tables_dir, "naming_rules"))


def audit_role_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_role_overlap(_t(spark, tables_dir, "access_assignments"))


def audit_extras_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_extras(_t(spark, tables_dir, "extra_grants"))


def principal_access_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return principal_access_summary(grants_with_extras_job(spark, tables_dir))


def sensitive_access_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensitive_access(grants_with_extras_job(spark, tables_dir))


def securables_by_prefix_job(spark: SparkSession, tables_dir: str, prefix: str = "westeurope_test") -> DataFrame:
    return securables_by_prefix(_t(spark, tables_dir, "securables"), prefix)


def access_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, write rejected units to a side table, write and return the grants."""
    accepted, rejected = review(
        _t(spark, tables_dir, "access_assignments"),
        _t(spark, tables_dir, "principal_directory"),
        _t(spark, tables_dir, "securables"),
        _t(spark, tables_dir, "extra_grants"),
        _t(spark, tables_dir, "privilege_matrix"),
        _t(spark, tables_dir, "naming_rules"),
    )
    where = context.run_dir(spark, "access_review")
    rejected.write.parquet(f"{where}/rejected_units")
    accepted.write.parquet(f"{where}/grants")
    return spark.read.parquet(f"{where}/grants")


def access_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted privileges that need another one to take effect."""
    return access_gaps(access_review_job(spark, tables_dir))


# ---------------------------------------------------------------- check queries in DuckDB SQL

# Extras outside the allow-list, or held by a read-only principal.
AUDIT_EXTRAS_SQL = """
WITH e AS (SELECT DISTINCT catalog_name, schema_name, principal, privilege FROM extra_grants)
SELECT *, 'privilege_not_allowed' AS reason FROM e
WHERE privilege NOT IN ('APPLY_TAG', 'CREATE_FUNCTION', 'CREATE_MATERIALIZED_VIEW', 'CREATE_TABLE',
                        'EXECUTE', 'READ_VOLUME', 'SELECT')
UNION ALL
SELECT *, 'readonly_holder' AS reason FROM e WHERE suffix(principal, 'Readonly')
"""

# Assignments whose catalog, or else schema, does not exist.
SECURABLE_MISSING_SQL = """
WITH t AS (SELECT DISTINCT level, catalog_name, schema_name, object_name FROM access_assignments),
c AS (SELECT DISTINCT catalog_name FROM securables WHERE schema_name IS NULL),
s AS (SELECT DISTINCT catalog_name, schema_name FROM securables WHERE schema_name IS NOT NULL),
m AS (
  SELECT t.*, CASE WHEN c.catalog_name IS NULL THEN 'catalog'
                   WHEN t.level <> 'catalog' AND s.catalog_name IS NULL THEN 'schema' END AS missing
  FROM t LEFT JOIN c ON t.catalog_name = c.catalog_name
         LEFT JOIN s ON t.catalog_name = s.catalog_name AND t.schema_name = s.schema_name)
SELECT * FROM m WHERE missing IS NOT NULL
"""

# Securables whose catalog starts with the literal prefix.
SECURABLES_BY_PREFIX_SQL = """
SELECT catalog_name, schema_name FROM securables WHERE starts_with(catalog_name, 'westeurope_test')
"""
