"""Column expressions for classifying and validating trip attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW, REPEATED, OTHER = "new", "repeated", "other"
WEEKDAY, WEEKEND = "Weekday", "Weekend"
LOWEST_RATING, HIGHEST_RATING = 1, 10


def passenger_class(passenger_type: Column, otherwise: str | None = OTHER) -> Column:
    """Normalize a passenger type to ``new`` or ``repeated`` by its case-insensitive prefix, "new" or "rep"."""
    return (
        F.when(passenger_type.ilike("new%"), NEW)
        .when(passenger_type.ilike("rep%"), REPEATED)
        .otherwise(otherwise)
    )


def valid_rating_or_null(rating: Column) -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return F.when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)


def falls_on_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday, for jobs that don't join the calendar table."""
    return F.weekday(date) >= 5
