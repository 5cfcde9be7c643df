from lakeloom.plans import access
from conftest import rounded

A = "level string, catalog_name string, schema_name string, object_name string, environment string, principal string, principal_kind string, role string"


def assignments(spark, rows):
    return spark.createDataFrame(rows, A)


def matrix(spark, sf001):
    return spark.read.parquet(f"{sf001}/privilege_matrix.parquet")


def test_family_and_default(spark, sf001):
    rows = [
        ("schema", "westeurope_test_prd", "s1", None, "prd", "g-DE", "group", "modify"),
        ("schema", "Westeurope_Test_prd", "s1", None, "prd", "g-DE", "group", "modify"),
        ("schema", "nounderscore", "s1", None, "prd", "g-DE", "group", "modify"),
        ("schema", "nounderscore", "s1", None, "prd", "g-DE", "group", "modify"),
    ]
    out = access.grants_expand(assignments(spark, rows), matrix(spark, sf001)).collect()
    per = {}
    for r in out:
        per.setdefault(r.catalog_name, set()).add(r.privilege)
    assert len(per["westeurope_test_prd"]) == 11
    assert per["Westeurope_Test_prd"] == {"SELECT", "USE_SCHEMA"}
    assert per["nounderscore"] == {"SELECT", "USE_SCHEMA"}


def test_extras_added_to_schema_roles_only(spark, sf001):
    rows = [
        ("schema", "c_x_y", "s", None, "prd", "g-DE", "group", "modify"),
        ("schema", "c_x_y", "s", None, "prd", "g-Admin", "group", "elevated"),
    ]
    extras = spark.createDataFrame(
        [("c_x_y", "s", "g-DE", "EXECUTE"), ("c_x_y", "s", "g-Admin", "EXECUTE"), ("c_x_y", "s", "g-DE", "SELECT")],
        "catalog_name string, schema_name string, principal string, privilege string",
    )
    out = access.grants_with_extras(assignments(spark, rows), matrix(spark, sf001), extras).collect()
    de = sorted(r.privilege for r in out if r.principal == "g-DE")
    assert de == ["EXECUTE", "SELECT", "USE_SCHEMA"]
    assert sorted(r.privilege for r in out if r.principal == "g-Admin") == ["ALL_PRIVILEGES"]


def test_naming_rules(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/naming_rules.parquet")
    rows = [
        ("catalog", "x_sec_prd", None, None, "prd", "team-Sec-Admin", "group", "all"),
        ("catalog", "x_sec_prd", None, None, "prd", "team-Admin", "group", "all"),
        ("catalog", "x_sec_prd", None, None, "prd", "app_sec_prd", "service", "use"),
        ("catalog", "x_sec_prd", None, None, "prd", "app_sec_dev", "service", "use"),
        ("schema", "c_d_e", "s", None, "prd", "team-Readonly", "group", "modify"),
    ]
    out = {(r.principal, r.rule_id) for r in access.audit_naming(assignments(spark, rows), rules).collect()}
    assert out == {("team-Admin", 2), ("app_sec_dev", 4), ("team-Readonly", 10)}


def test_role_overlap(spark):
    rows = [
        ("catalog", "c", None, None, "prd", "g", "group", "use"),
        ("catalog", "c", None, None, "prd", "g", "group", "use"),
        ("schema", "c", "s", None, "prd", "g", "group", "modify"),
        ("schema", "c", "s", None, "prd", "g", "group", "readonly"),
        ("schema", "c", "s", None, "prd", "g", "group", "readonly"),
        ("table", "c", "s", "t", "prd", "g", "group", "modify"),
        ("table", "c", "s", "t", "prd", "g", "group", "readonly"),
    ]
    out = {(r.level, tuple(r.roles)) for r in access.audit_role_overlap(assignments(spark, rows)).collect()}
    assert out == {("catalog", ("use", "use")), ("schema", ("modify", "readonly"))}


def test_principal_resolve(spark):
    rows = [
        ("catalog", "c", None, None, "prd", "App-One", "service", "use"),
        ("catalog", "c", None, None, "prd", "app-one", "service", "use"),
        ("catalog", "c", None, None, "prd", "two", "service", "use"),
        ("catalog", "c", None, None, "prd", "none", "service", "use"),
        ("catalog", "c", None, None, "prd", "G", "group", "use"),
    ]
    directory = spark.createDataFrame(
        [("app-one", "id1"), ("two", "id2"), ("two", "id3"), ("NONE", "id4")], "display_name string, application_id string"
    )
    out = {r.principal: (r.principal_key, r.grantee, r.status) for r in access.principal_resolve(assignments(spark, rows), directory).collect()}
    assert out == {
        "App-One": ("app-one", "id1", "resolved"),
        "app-one": ("app-one", "id1", "resolved"),
        "two": ("two", None, "ambiguous"),
        "none": ("none", None, "missing"),
        "G": (None, "G", "group"),
    }


def test_access_oracles(spark, sf001, duck):
    a = spark.read.parquet(f"{sf001}/access_assignments.parquet")
    s = spark.read.parquet(f"{sf001}/securables.parquet")
    e = spark.read.parquet(f"{sf001}/extra_grants.parquet")
    assert rounded(access.securable_missing(a, s).collect()) == rounded(duck.execute(access.SECURABLE_MISSING_SQL).fetchall())
    assert rounded(access.audit_extras(e).collect()) == rounded(duck.execute(access.AUDIT_EXTRAS_SQL).fetchall())
    assert rounded(access.securables_by_prefix(s, "westeurope_test").collect()) == rounded(
        duck.execute(access.SECURABLES_BY_PREFIX_SQL).fetchall()
    )


def test_review_rejects_whole_units(spark, sf001):
    accepted = access.access_review_job(spark, sf001)
    a = spark.read.parquet(f"{sf001}/access_assignments.parquet")
    bad = access.securable_missing(a, spark.read.parquet(f"{sf001}/securables.parquet")).collect()
    keys = {(r.level, r.catalog_name, r.schema_name, r.object_name) for r in accepted.collect()}
    for r in bad:
        assert (r.level, r.catalog_name, r.schema_name, r.object_name) not in keys
