"""Strict parsers for the numbers and dates that bronze stores as strings.

Spark's built-in casts are too lenient: they accept ``2024-3`` as a date and ignore tabs.
These parsers ignore only leading and trailing spaces, and return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def whole_number(text: Column | str) -> Column:
    """Parse an optional sign followed by 1 to 18 ASCII digits as BIGINT."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def decimal_number(text: Column | str) -> Column:
    """Parse an integer with an optional fractional part as DOUBLE."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def iso_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as DATE."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given data type."""
    parsers = {
        LongType(): whole_number,
        DoubleType(): decimal_number,
        DateType(): iso_date,
    }
    if isinstance(data_type, StringType):
        return text
    if data_type not in parsers:
        raise TypeError(f"text can't be read as {data_type.simpleString()}")
    return parsers[data_type](text)


def _cast_if_matches(text: Column | str, pattern: str, type_name: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(pattern), text.try_cast(type_name))
