"""Tests for the access audits, using a synthetic role hierarchy small enough to verify by hand."""

from datetime import datetime

import pytest

from ridelake.governance import access
from ridelake.schemas import ACCESS_GRANTS, CATALOG_OBJECTS
from tests.support import assert_same_rows, make_df

BEFORE, GRANTED, AFTER = (datetime(2024, 1, day) for day in (1, 2, 3))

MEMBERSHIPS = [
    ("kim", "USER", "TEAM"),
    ("kim", "USER", "OPS"),
    ("kim", "USER", "GOLD_RO"),
    ("TEAM", "ROLE", "OPS"),
    ("OPS", "ROLE", "TEAM"),
    ("OPS", "ROLE", "MASKING_ADMIN"),
    ("GOLD_RO", "ROLE", "WRITER"),
]
PRIVILEGES = [
    ("GOLD_RO", "ALL", "SELECT", None, "gold", "TABLE"),
    ("GOLD_RO", "OBJECT", "SELECT", 1, None, None),
    ("WRITER", "FUTURE", "ALL", None, "gold", "TABLE"),
    ("WRITER", "OBJECT", "INSERT", 99, None, None),
]


@pytest.fixture
def grants(spark):
    rows = [
        (grantee, grantee_type, "ROLE", role, None, None, None, None, GRANTED)
        for grantee, grantee_type, role in MEMBERSHIPS
    ]
    rows += [
        (grantee, "ROLE", scope, None, *target, GRANTED)
        for grantee, scope, *target in PRIVILEGES
    ]
    return make_df(spark, ACCESS_GRANTS, rows * 2)


@pytest.fixture
def objects(spark):
    creation_times = enumerate((BEFORE, GRANTED, AFTER), start=1)
    return make_df(
        spark,
        CATALOG_OBJECTS,
        [
            (object_id, "gold", "TABLE", "t", created_at)
            for object_id, created_at in creation_times
        ],
    )


def test_roles_in_cycle_inherit_each_other_but_not_themselves(grants):
    inherited_df = access.resolve_role_inheritance(grants).where("grantee = 'TEAM'")
    assert_same_rows(
        inherited_df, [("TEAM", "OPS", 1, True), ("TEAM", "MASKING_ADMIN", 2, False)]
    )


def test_future_grant_excludes_object_created_at_grant_time(grants, objects):
    privileges_df = access.effective_privileges(grants, objects).where(
        "grantee = 'kim'"
    )
    expected = [(1, "SELECT", 1), (2, "SELECT", 1), (3, "ALL", 2)]
    assert_same_rows(
        privileges_df.select("object_id", "privilege_name", "depth"), expected
    )


def test_read_only_violation_reports_source_role(grants, objects):
    assert_same_rows(
        access.find_read_only_violations(grants, objects),
        [("GOLD_RO", "WRITER", "ALL", "gold", 1)],
    )


def test_new_tables_lack_read_grant_when_future_grant_is_missing(grants, objects):
    assert_same_rows(
        access.find_objects_without_read_grant(grants, objects),
        [(3, "gold", "TABLE", "t", AFTER, 1)],
    )


def test_counts_all_paths_to_masking_exempt_role(grants):
    assert_same_rows(
        access.find_users_who_can_unmask(grants),
        [("kim", "MASKING_ADMIN", 2, "OPS", 2)],
    )


def test_stale_grants_are_classified_by_reason(grants, objects):
    stale_df = access.find_stale_grants(grants, objects).select(
        "object_id", "grants", "reason"
    )
    assert_same_rows(stale_df, [(1, 2, "COVERED_BY_SCHEMA"), (99, 2, "OBJECT_DROPPED")])
