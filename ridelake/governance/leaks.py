"""Masking audit that detects which masked gold values a non-exempt reader can infer.

Each inference rule is evaluated on the masked marts, and only then compared with the unmasked values.
Tagging the columns that a rule depends on therefore drops its match counts to zero. The report
contains only counts, never the values themselves.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import weighted_mean
from ridelake.governance.masking import is_masked
from ridelake.governance.tags import get_tag_value
from ridelake.marts.gold import CITY_MART, EXECUTIVE_MART, PASSENGER_MART
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY
from ridelake.operators.bags import union_all
from ridelake.operators.joins import skew_aware_join

# An estimate within this relative tolerance of the unmasked value counts as a leak.
MATCH_TOLERANCE = 0.05


@dataclass(frozen=True)
class InferenceRule:
    """A rule that infers ``column`` from the SQL expression ``estimate`` on rows matching ``condition``."""

    column: str
    estimate: str
    condition: str | None = None

    @property
    def applies(self) -> str:
        return self.condition or f"({self.estimate}) IS NOT NULL"


_EMPTY_SPLIT_RULES = (
    *(
        InferenceRule(f"revenue_{split}", "0", f"trips_{split} = 0")
        for split in ("new", "repeated", "weekday", "weekend")
    ),
    InferenceRule("avg_fare_per_km_new", "NULL", "distance_km_new = 0"),
    InferenceRule("avg_fare_per_km_repeat", "NULL", "distance_km_repeated = 0"),
)
_REVENUE_TOTAL_RULES = (
    InferenceRule("total_revenue", "revenue_new + revenue_repeated"),
    InferenceRule("total_revenue", "revenue_weekday + revenue_weekend"),
)
_NEW_PASSENGER_TARGET_SQL = "try_cast(target_new_passengers AS BIGINT)"

# Inference rules by mart. A qualified name such as city_view.x refers to the matching row of that mart.
INFERENCE_RULES = {
    EXECUTIVE_MART.name: (
        InferenceRule("total_distance_km", "city_view.total_distance_km"),
        InferenceRule(
            "total_distance_km",
            "distance_km_new + distance_km_repeated",
            "trips_new + trips_repeated = total_trips",
        ),
        *_REVENUE_TOTAL_RULES,
        *_EMPTY_SPLIT_RULES,
    ),
    CITY_MART.name: (*_REVENUE_TOTAL_RULES, *_EMPTY_SPLIT_RULES),
    PASSENGER_MART.name: (
        InferenceRule(
            "total_passengers",
            "rint(try_divide(repeat_passengers, repeat_passenger_rate))",
        ),
        InferenceRule("total_passengers", "new_passengers + repeat_passengers"),
        InferenceRule(
            "total_passengers",
            "executive_view.total_passengers * try_divide(new_passengers, executive_view.new_passengers)",
        ),
        InferenceRule("avg_passenger_rating", "executive_view.avg_passenger_rating"),
        InferenceRule("avg_driver_rating", "executive_view.avg_driver_rating"),
        InferenceRule(
            "target_avg_passenger_rating",
            "try_cast(target_avg_passenger_rating AS DOUBLE)",
        ),
        InferenceRule("target_new_passengers", _NEW_PASSENGER_TARGET_SQL),
        InferenceRule(
            "new_pax_target_delta", f"new_passengers - {_NEW_PASSENGER_TARGET_SQL}"
        ),
        InferenceRule(
            "new_pax_target_attainment",
            f"try_divide(new_passengers, {_NEW_PASSENGER_TARGET_SQL})",
        ),
    ),
}


def find_mask_leaks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the derived values, exact matches and close matches for each tagged column and inference rule.

    ``marts`` holds the three standard marts, unmasked and tagged. The ``verdict`` is NONE if no values
    are derived, EXACT if all match exactly, LIKELY if most do, APPROXIMATE if most are within tolerance,
    and WEAK otherwise. A tagged column with no inference rule is NOT_EXAMINED.
    """
    executive_df, city_df, passenger_df = (
        _build_masked_view(marts[mart.name])
        for mart in (EXECUTIVE_MART, CITY_MART, PASSENGER_MART)
    )
    grain = [*CITY_MONTH_KEY, "city_name", "month_name", "day_type"]
    monthly_aggs = {
        name: F.max(name) for name in ("total_passengers", "new_passengers")
    }
    for rating_col in ("avg_passenger_rating", "avg_driver_rating"):
        monthly_aggs[rating_col] = weighted_mean(
            F.col(rating_col), F.col("total_trips")
        )
    views = {
        EXECUTIVE_MART.name: _join_mart_aggregates(
            executive_df,
            city_df,
            CITY_MART.name,
            grain,
            {"total_distance_km": F.max("total_distance_km")},
        ),
        CITY_MART.name: city_df,
        PASSENGER_MART.name: _join_mart_aggregates(
            passenger_df,
            executive_df,
            EXECUTIVE_MART.name,
            CITY_MONTH_KEY,
            monthly_aggs,
        ),
    }
    scores_df = union_all(
        _score_inferences(name, view_df, marts[name]) for name, view_df in views.items()
    )

    derived_count = F.col("derived_values")
    exact_count = F.col("exact_values")
    close_count = F.col("close_values")
    verdict = (
        F.when(F.col("on_rows_where") == "false", "NOT_EXAMINED")
        .when(derived_count == 0, "NONE")
        .when(exact_count == derived_count, "EXACT")
        .when(2 * exact_count > derived_count, "LIKELY")
        .when(2 * close_count > derived_count, "APPROXIMATE")
        .otherwise("WEAK")
    )
    return scores_df.withColumns(
        {
            "exposed_share": F.try_divide(exact_count, "tagged_values"),
            "verdict": verdict,
        }
    )


def _build_masked_view(mart_df: DataFrame) -> DataFrame:
    """Replace masked columns with nulls, keeping the original values in the ``clear`` struct."""
    projection = [
        F.lit(None).cast(f.dataType).alias(f.name) if is_masked(f) else f.name
        for f in mart_df.schema
    ]
    return mart_df.select(*projection, F.struct(*mart_df.columns).alias("clear"))


def _join_mart_aggregates(
    view_df: DataFrame,
    other_df: DataFrame,
    name: str,
    join_keys: list[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``other_df`` by ``join_keys`` and left join the result as the struct column ``name``."""
    join_key = F.struct(*join_keys).alias("_key")
    aggregated_df = other_df.groupBy(join_key).agg(
        F.struct(*(agg.alias(alias) for alias, agg in aggs.items())).alias(name)
    )
    return skew_aware_join(view_df.select("*", join_key), aggregated_df, "_key", "left")


def _score_inferences(name: str, view_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    def score_rule(rule: InferenceRule) -> Column:
        applies = F.expr(rule.applies)
        estimate = F.expr(rule.estimate).cast("double")
        actual = F.col(f"clear.{rule.column}").cast("string").try_cast("double")

        def count_matches(tolerance: float) -> Column:
            is_match = estimate.eqNullSafe(actual) | (
                F.abs(estimate - actual) <= tolerance * F.abs(actual)
            )
            return F.count_if(applies & is_match)

        return F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.estimate).alias("derived_as"),
            F.lit(rule.condition).cast("string").alias("on_rows_where"),
            F.count("*").alias("tagged_values"),
            F.count_if(applies).alias("derived_values"),
            count_matches(1e-12).alias("exact_values"),
            count_matches(MATCH_TOLERANCE).alias("close_values"),
        )

    tagged_columns = [field.name for field in mart_df.schema if get_tag_value(field)]
    examined_columns = {rule.column for rule in INFERENCE_RULES[name]}
    placeholder_rules = [
        InferenceRule(column, "NULL", "false")
        for column in tagged_columns
        if column not in examined_columns
    ]
    scores_df = view_df.agg(
        F.array(*map(score_rule, [*INFERENCE_RULES[name], *placeholder_rules])).alias(
            "scores"
        )
    )
    return scores_df.select(F.lit(name).alias("table_name"), F.inline("scores")).where(
        F.col("column_name").isin(tagged_columns)
    )
