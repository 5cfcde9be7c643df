"""The access review and its changes on a few units with a written-out result."""

from lakeloom.plans import access

ASSIGNED = ", ".join(f"{c} string" for c in [*access.ASSIGNMENT, "environment"])


def test_review_of_known_units(spark):
    def schema_role(name, principal, role, kind="group"):
        return ("schema", "eu_app", name, None, principal, kind, role, "prd")

    assignments = spark.createDataFrame([
        schema_role("good", "Readers", "readonly"), schema_role("good", "Readers", "readonly"), schema_role("good", "Loader", "modify", "service"),
        schema_role("twice", "Readers", "readonly"), schema_role("twice", "Readers", "modify"),
        schema_role("absent", "Readers", "readonly"), schema_role("ghost", "Nobody", "modify", "service"),
        schema_role("named", "xReaders", "readonly"), schema_role("extra", "Readers", "readonly"),
    ], ASSIGNED)
    directory = spark.createDataFrame([("loader", "id-1")], "display_name string, application_id string")
    securables = spark.createDataFrame([("eu_app", s) for s in (None, "good", "twice", "ghost", "named", "extra")], "catalog_name string, schema_name string")
    extras = spark.createDataFrame([("eu_app", "good", "Readers", "EXECUTE"), ("eu_app", "extra", "Readers", "OWN")], "catalog_name string, schema_name string, principal string, privilege string")
    matrix = spark.createDataFrame(
        [("schema", "readonly", "group", "default", "SELECT"), ("schema", "modify", "service", "default", "MODIFY"), ("schema", "modify", "group", "default", "MODIFY")],
        "level string, role string, principal_kind string, family string, privilege string",
    )
    rules = spark.createDataFrame([(1, "schema", "readonly", "group", "always", ["^x"], "no_match")], "rule_id long, level string, role string, principal_kind string, scope string, patterns array<string>, expectation string")
    accepted, rejected = access.review(assignments, directory, securables, extras, matrix, rules)
    assert {(r.schema_name, r.grantee, r.privilege) for r in accepted.collect()} == {("good", "Readers", "SELECT"), ("good", "Readers", "EXECUTE"), ("good", "id-1", "MODIFY")}
    assert accepted.count() == 3
    assert {r.schema_name: r.reasons for r in rejected.collect()} == {
        "twice": ["role_overlap"], "absent": ["securable_missing"], "ghost": ["principal_missing"], "named": ["naming_rule"], "extra": ["extra_privilege"],
    }


def test_changes_turn_one_set_into_the_other(spark):
    columns = ", ".join(f"{c} string" for c in access.PRIVILEGE)
    row = lambda schema, privilege: ("schema", "c", schema, None, "G", "group", privilege)
    wanted = spark.createDataFrame([row("a", "SELECT"), row(None, "USE")], columns)
    in_force = spark.createDataFrame([row("a", "MODIFY"), row(None, "USE"), row("a", "MODIFY")], columns)
    changes = access.privilege_changes(wanted, in_force)
    assert sorted((r.action, r.privilege) for r in changes.collect()) == [("grant", "SELECT"), ("revoke", "MODIFY")]
    assert access.privilege_changes(wanted, wanted).count() == 0


def test_gaps_are_closed_by_what_is_listed(spark):
    columns = ", ".join(f"{c} string" for c in access.PRIVILEGE)
    rows = [
        ("schema", "c", "open", None, "A", "group", "USE_SCHEMA"), ("table", "c", "open", "t", "A", "group", "SELECT"),
        ("table", "c", "shut", "t", "A", "group", "ALL_PRIVILEGES"), ("volume", "c", "shut", "v", "A", "group", "READ_VOLUME"),
        ("catalog", "c", None, None, "B", "group", "ALL_PRIVILEGES"), ("table", "c", "shut", "t", "B", "group", "SELECT"),
        ("catalog", "c", None, None, "C", "group", "USE_CATALOG"), ("schema", "c", "open", None, "C", "group", "SELECT"),
        ("schema", "c", "open", None, "C", "service", "ALL_PRIVILEGES"),
    ]
    in_force = spark.createDataFrame(rows, columns)
    gaps = access.access_gaps(in_force)
    assert {tuple(r) for r in gaps.collect()} == {
        ("c", None, "A", "group", "USE_CATALOG", 4), ("c", "shut", "A", "group", "USE_SCHEMA", 2),
        ("c", "open", "C", "group", "USE_SCHEMA", 1), ("c", None, "C", "service", "USE_CATALOG", 1),
    }
    closing = gaps.selectExpr(
        "CASE missing WHEN 'USE_CATALOG' THEN 'catalog' ELSE 'schema' END AS level", "catalog_name", "schema_name",
        "CAST(NULL AS string) AS object_name", "grantee", "principal_kind", "missing AS privilege",
    )
    assert access.access_gaps(in_force.unionByName(closing)).count() == 0
