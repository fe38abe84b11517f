import pytest

from ridelake.quality.checks import QualityError, check_table, enforce_checks, validate
from ridelake.quality.profile import profile_columns
from ridelake.quality.rules import COUNT, NULL, UNIQUE, Check, RuleError, parse_checks
from ridelake.schemas import TRIPS
from ridelake.sources.snapshot import create_sandbox
from tests.support import assert_same_rows


@pytest.fixture
def bronze(spark, tiny_snapshot):
    return create_sandbox(spark, tiny_snapshot, bronze=[TRIPS])


def test_names_are_case_insensitive_and_all_failures_are_reported(bronze):
    checks = parse_checks("""
        data_quality_checks:
          null_checks: [{table: BRONZE.FACT_TRIPS, columns: [Passenger_Type, TRIP_ID]}]
          unique_checks: [{table: fact_trips, columns: [trip_id, city_id, CITY_ID]}]
    """)
    results_df = validate(bronze, checks)
    assert_same_rows(
        results_df.drop("table_name", "threshold"),
        [
            ("null", "passenger_type", 1, False),
            ("null", "trip_id", 0, True),
            ("unique", "trip_id", 0, True),
            ("unique", "city_id", 4, False),
        ],
    )
    with pytest.raises(
        QualityError,
        match=r"(?s)2 quality checks.*fact_trips\.passenger_type.*fact_trips\.city_id",
    ):
        enforce_checks(results_df)
    enforce_checks(results_df.where("passed"))


def test_empty_rule_set_returns_empty_report(bronze):
    assert validate(bronze, parse_checks("data_quality_checks:")).isEmpty()


@pytest.mark.parametrize(
    "rules",
    [
        "null_checks: [{table: fact_trips, columns: [month]}]",
        "count_checks: [{table: fact_refunds, min_count: 1}]",
        "count_checks: [{table: raw.fact_trips, min_count: 1}]",
        "count_checks: [{table: fact_trips}]",
        "nul_checks: []",
    ],
)
def test_invalid_rule_raises_rule_error(bronze, rules):
    with pytest.raises(RuleError):
        validate(bronze, parse_checks(f"data_quality_checks: {{{rules}}}"))


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], [(NULL, 0, True), (UNIQUE, 0, True), (COUNT, 0, False)]),
        (["a", None], [(NULL, 1, False), (UNIQUE, 1, False), (COUNT, 2, True)]),
        (["a", "A", "a ", ""], [(NULL, 0, True), (UNIQUE, 0, True), (COUNT, 4, True)]),
    ],
)
def test_check_table_edge_cases(spark, values, expected):
    df = spark.createDataFrame([(value,) for value in values], "v string")
    results_df = check_table(
        df,
        [
            Check(NULL, "t", "v"),
            Check(UNIQUE, "t", "v"),
            Check(COUNT, "t", threshold=2),
        ],
    )
    assert_same_rows(results_df.select("check_type", "observed", "passed"), expected)


def test_profile_min_and_max_use_native_column_type(spark):
    df = spark.createDataFrame(
        [(9, "9", None), (10, "10", None), (-100, "", None)],
        "n bigint, t string, d date",
    )
    profiles_df = profile_columns({"full": df, "empty": df.select("n").limit(0)})
    assert_same_rows(
        profiles_df,
        [
            ("full", "n", 1, 3, 0, 3, "-100", "10", "-100", 1, 4),
            ("full", "t", 2, 3, 0, 3, "", "9", "", 1, 2),
            ("full", "d", 3, 3, 3, 0, None, None, None, 0, None),
            ("empty", "n", 1, 0, 0, 0, None, None, None, 0, None),
        ],
    )
