from decimal import Decimal

import pytest

from ridelake.governance.leaks import find_mask_leaks
from ridelake.governance.masking import (
    TagMismatchWarning,
    apply_masking,
    export_masked,
    register_sql_masks,
)
from ridelake.governance.stored_tags import TagChange, apply_tag_changes, read_tagged
from ridelake.governance.tags import (
    NUMERIC_INFO,
    PII_INFO,
    SENSITIVITY,
    STRING_INFO,
    tag_columns,
)
from ridelake.marts.gold import (
    CITY_MART,
    EXECUTIVE_MART,
    PASSENGER_MART,
    STANDARD_MARTS,
    build_gold,
)
from ridelake.plans.deployment import create_tables, read_layer_tables
from ridelake.schemas import AUDIT, BRONZE, GOLD, TAG_HISTORY, TRIPS
from ridelake.sources.snapshot import create_sandbox
from tests.support import assert_same_rows, list_data_files, make_df
from tests.tiny import TINY_TABLES

UNMASKED_ROWS = [("x", 5, Decimal("1.50"), 1), (None, None, None, None)]
MASKED_ROWS = [
    ("**MASKED**", -1, Decimal("-1.00"), 1),
    ("**MASKED**", -1, Decimal("-1.00"), None),
]


@pytest.fixture
def tagged(spark):
    df = spark.createDataFrame(
        UNMASKED_ROWS, "name string, fare bigint, tip decimal(5, 2), open int"
    )
    df = tag_columns(df, SENSITIVITY, {"open": "anything at all", "fare": "FINANCIAL"})
    return tag_columns(
        df, PII_INFO, {"NAME": STRING_INFO, "fare": NUMERIC_INFO, "tip": NUMERIC_INFO}
    )


@pytest.mark.parametrize("role", ["ANALYST", "SYSADMIN", "accountadmin", "", None])
def test_non_exempt_roles_see_masked_values_including_nulls(tagged, role):
    masked_df = apply_masking(tagged, role)
    assert masked_df.dtypes == tagged.dtypes
    assert_same_rows(masked_df, MASKED_ROWS)
    assert_same_rows(apply_masking(masked_df, role), MASKED_ROWS)


@pytest.mark.parametrize("role", ["MASKING_ADMIN", "ACCOUNTADMIN"])
def test_exempt_roles_see_unmasked_values(tagged, role):
    assert_same_rows(apply_masking(tagged, role), UNMASKED_ROWS)


def test_tag_type_mismatch_warns_and_skips_masking(tagged):
    mismatched_df = tag_columns(
        tagged, PII_INFO, {"name": NUMERIC_INFO, "fare": STRING_INFO}
    )
    with pytest.warns(TagMismatchWarning, match="name, fare"):
        assert_same_rows(apply_masking(mismatched_df, "ANALYST"), UNMASKED_ROWS)


@pytest.mark.parametrize(
    "tag, values",
    [(PII_INFO, {"name": "OTHER"}), (PII_INFO, {"no": STRING_INFO}), ("HUE", {})],
)
def test_rejects_unknown_tags_values_and_columns(tagged, tag, values):
    with pytest.raises(ValueError):
        tag_columns(tagged, tag, values)


def test_export_preserves_tags_and_does_not_overwrite(spark, tagged, tmp_path):
    export_dir = str(tmp_path / "export")
    export_masked(tagged, None, export_dir)
    exported_df = spark.read.parquet(export_dir)
    assert_same_rows(exported_df, MASKED_ROWS)
    assert exported_df.schema["fare"].metadata == {
        PII_INFO: NUMERIC_INFO,
        SENSITIVITY: "FINANCIAL",
    }
    with pytest.raises(Exception, match="already exists"):
        export_masked(tagged, None, export_dir)


def test_masking_functions_are_available_in_sql(spark):
    register_sql_masks(spark)
    result_df = spark.sql("""
        SELECT role, mask_numeric(5, 'NUMERIC_INFO', role), mask_string('x', 'STRING_INFO', role),
               mask_string('x', 'NUMERIC_INFO', role)
        FROM VALUES ('ANALYST'), ('ACCOUNTADMIN'), (NULL) AS readers(role)
    """)
    masked = (-1, "**MASKED**", "x")
    assert_same_rows(
        result_df,
        [("ANALYST", *masked), ("ACCOUNTADMIN", 5, "x", "x"), (None, *masked)],
    )


def test_sql_masks_do_not_truncate_fractional_values(spark):
    register_sql_masks(spark)
    masks = "mask_numeric(8.75, tag, role), mask_double(1 / 3, tag, role), mask_bigint(9007199254740993, tag, role)"
    readers = "VALUES ('NUMERIC_INFO', 'BI'), ('NUMERIC_INFO', 'ACCOUNTADMIN') AS readers(tag, role)"
    result_df = spark.sql(f"SELECT {masks} FROM {readers}")
    assert_same_rows(
        result_df, [(Decimal(-1), -1.0, -1), (Decimal("8.75"), 1 / 3, 9007199254740993)]
    )
    with pytest.raises(Exception, match="takes no fractions"):
        spark.sql("SELECT mask_bigint(0.93, NULL, 'BI')").collect()


def test_tag_changes_persist_across_writes_and_do_not_rewrite_data_files(
    spark, warehouse
):
    trips_table = warehouse.table(BRONZE, TRIPS)
    trips_df = make_df(spark, TRIPS, TINY_TABLES[TRIPS])
    trips_table.append(tag_columns(trips_df, PII_INFO, {"trip_id": STRING_INFO}))
    original_files = list_data_files(trips_table)
    valid = [
        ("FARE_AMOUNT", PII_INFO, NUMERIC_INFO),
        ("trip_id", PII_INFO, None),
        ("date", SENSITIVITY, "any"),
    ]
    invalid = [
        ("city_id", PII_INFO, "SECRET"),
        ("absent", PII_INFO, None),
        ("city_id", "HUE", "red"),
    ]

    rejected = apply_tag_changes(
        warehouse, [TagChange(BRONZE, TRIPS, *change) for change in invalid + valid]
    )

    assert [change[2:] for change in rejected] == invalid and list_data_files(
        trips_table
    ) == original_files
    for write in (
        lambda _: None,
        trips_table.append,
        trips_table.overwrite,
        lambda _: trips_table.rewrite(trips_table.read),
    ):
        write(trips_df)
        tags = {
            field.name: field.metadata
            for field in read_tagged(warehouse, BRONZE, TRIPS).schema
            if field.metadata
        }
        assert tags == {
            "fare_amount": {PII_INFO: NUMERIC_INFO},
            "date": {SENSITIVITY: "any"},
        }


def test_tag_changes_are_audited_and_latest_takes_precedence(
    spark, warehouse, tmp_path
):
    for layer in (BRONZE, GOLD):
        warehouse.table(layer, TRIPS).append(make_df(spark, TRIPS, TINY_TABLES[TRIPS]))
    changes = [
        TagChange(BRONZE, TRIPS, "fare_amount", PII_INFO, STRING_INFO),
        TagChange(BRONZE, TRIPS, "fare_amount", PII_INFO, NUMERIC_INFO),
        TagChange(GOLD, TRIPS, "fare_amount", PII_INFO, STRING_INFO),
        TagChange(GOLD, TRIPS, "fare_amount", SENSITIVITY, "any"),
        TagChange(GOLD, TRIPS, "fare_amount", PII_INFO, None),
    ]

    assert not apply_tag_changes(
        warehouse, [change._replace(table=TRIPS.upper()) for change in changes]
    )
    create_tables(warehouse, replace=True)

    assert not list(tmp_path.rglob("*.json"))
    assert_same_rows(
        warehouse.read(AUDIT, TAG_HISTORY),
        [(n, *change) for n, change in enumerate(changes, 1)],
    )
    tags = [
        read_layer_tables(warehouse, layer)[TRIPS].schema["fare_amount"].metadata
        for layer in (BRONZE, GOLD)
    ]
    assert tags == [{PII_INFO: NUMERIC_INFO}, {SENSITIVITY: "any"}]


def test_leaks_are_detected_until_source_column_is_tagged(spark, tiny_snapshot):
    warehouse = create_sandbox(spark, tiny_snapshot, silver=TINY_TABLES)
    build_gold(warehouse)
    marts = {mart.name: mart.table(warehouse).read() for mart in STANDARD_MARTS}

    def collect_leaks():
        return {
            (row.table_name, row.derived_as): (
                row.derived_values,
                row.exact_values,
                row.verdict,
            )
            for row in find_mask_leaks(marts).collect()
        }

    reported_df = find_mask_leaks(marts).select("table_name", "column_name").distinct()
    assert_same_rows(
        reported_df,
        [
            (mart.name, column)
            for mart in STANDARD_MARTS
            for column in mart.sensitive_columns
        ],
    )
    leaks = collect_leaks()
    assert leaks[EXECUTIVE_MART.name, "city_view.total_distance_km"] == (3, 3, "EXACT")
    assert leaks[EXECUTIVE_MART.name, "distance_km_new + distance_km_repeated"] == (
        2,
        2,
        "EXACT",
    )
    assert leaks[PASSENGER_MART.name, "new_passengers + repeat_passengers"] == (
        2,
        2,
        "EXACT",
    )
    assert leaks[PASSENGER_MART.name, "executive_view.avg_driver_rating"] == (
        2,
        0,
        "WEAK",
    )

    marts[CITY_MART.name] = tag_columns(
        marts[CITY_MART.name], PII_INFO, EXECUTIVE_MART.tags
    )
    leaks = collect_leaks()
    assert leaks[EXECUTIVE_MART.name, "city_view.total_distance_km"] == (0, 0, "NONE")
    assert leaks[CITY_MART.name, "NULL"] == (0, 0, "NOT_EXAMINED")
