"""Column expressions for KPI aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that meet the condition; other rows contribute 0."""
    return F.sum(F.when(condition, value).otherwise(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def growth_rate(value: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline`` to ``value``, or null if the baseline is 0 or null."""
    return F.try_divide(value - baseline, baseline)


def target_variance(actual: Column, target: Column) -> tuple[Column, Column]:
    """Return the delta (actual - target) and attainment (actual / target, null if the target is 0)."""
    return actual - target, F.try_divide(actual, target)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` between ``lower_bound`` and ``upper_bound``, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
