"""Parsers for the two CSV feed formats, implemented as column expressions over Spark's text source.

Spark's CSV reader is not suitable here: it applies one header to all files in a scan, and it exposes
neither record numbers nor field counts. Fields never span lines, so files of any size are read
in parallel splits.

``CSV_FORMAT``
    The header is ignored and fields are mapped by position. Every comma is a delimiter, and quotes
    and spaces are preserved.
``CSV_FORMAT_WITH_HEADER``
    Fields are mapped by each file's own header names, regardless of order or case. They may be
    enclosed in double quotes, and spaces outside the quotes are trimmed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ridelake.functions.measures import or_zero
from ridelake.functions.text import parse_as
from ridelake.sources.location import Location
from ridelake.sources.scratch import materialize

POSITIONAL = "CSV_FORMAT"
BY_HEADER = "CSV_FORMAT_WITH_HEADER"

# Error codes in the ``fault`` column. Any other value is the 1-based position of the first unparseable column.
NO_FAULT, WRONG_FIELD_COUNT = 0, -1

_BLOCK_KEY = ["file_uri", "block_start"]
_LINE_KEY = [*_BLOCK_KEY, "line_id"]
_CSV_FIELD_PATTERN = r'( *"(?:[^"]++|"")*+" *|[^,]*),'


def read_csv_positional(
    raw_df: DataFrame, schema: StructType, scratch: Location | None = None
) -> DataFrame:
    """Parse lines in the positional format. ``scratch`` is unused. See :func:`_cast_and_validate_fields` for the output."""
    return _parse_by_position(
        _clean_lines(raw_df).withColumn("header", F.lit(None).cast("string")),
        schema,
        _LINE_KEY,
    )


def read_csv_by_header(
    raw_df: DataFrame, schema: StructType, scratch: Location | None = None
) -> DataFrame:
    """Parse lines in the header format. Unknown columns are ignored and missing columns are null.

    Each block's header layout is materialized in ``scratch`` first, so Spark knows the size of the layouts and
    can broadcast them. Otherwise it shuffles the lines by block, so a large file never becomes a single hot key.
    """
    layouts_df = materialize(
        _with_header_layout(get_block_headers(raw_df), schema), scratch
    )
    return _parse_by_name(
        _clean_lines(raw_df).join(layouts_df, _BLOCK_KEY), schema, _LINE_KEY
    )


READERS = {POSITIONAL: read_csv_positional, BY_HEADER: read_csv_by_header}


def parse_single_lines(
    df: DataFrame, schema: StructType, file_format: str
) -> DataFrame:
    """Parse each ``line`` as a record using that row's ``header``, passing the other columns through.

    Rows are dropped if their line is null, blank or contains a line break.
    """
    lines_df = df.where((F.trim("line") != "") & ~F.col("line").rlike(r"[\r\n]"))
    passthrough_columns = df.drop("line", "header").columns
    if file_format == BY_HEADER:
        return _parse_by_name(
            _with_header_layout(lines_df, schema), schema, passthrough_columns
        )
    return _parse_by_position(lines_df, schema, passthrough_columns)


def get_block_headers(raw_df: DataFrame) -> DataFrame:
    """Return one row per non-empty block, with the first line of its file as ``header``."""
    first_lines_df = (
        _clean_lines(raw_df)
        .groupBy(_BLOCK_KEY)
        .agg(F.min_by("line", "line_id").alias("line"))
    )
    header = F.min_by("line", "block_start").over(Window.partitionBy("file_uri"))
    return first_lines_df.select(*_BLOCK_KEY, header.alias("header"))


def parse_header_names(line: Column) -> Column:
    """Parse a header line of the header format into an array of lowercase column names."""
    return F.transform(
        _split_quoted_fields(line), lambda field: F.lower(_unquote(F.trim(field)))
    )


def summarize_file_blocks(parsed_df: DataFrame) -> DataFrame:
    """Return the record count and record number offset of each block (a file split read by one task).

    Line IDs are consecutive within a block, so a record's number is its ID minus the block's first ID,
    plus the line count of the file's preceding blocks. IDs must be stable, so ``parsed_df`` must be materialized.
    """
    preceding_window = (
        Window.partitionBy("file_uri")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_lines = or_zero(F.sum("lines").over(preceding_window))
    blocks_df = parsed_df.groupBy(_BLOCK_KEY).agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("lines")
    )
    return blocks_df.select(
        *_BLOCK_KEY,
        (F.col("lines") - (preceding_lines == 0).cast("int")).alias("records"),
        (preceding_lines - F.col("first_id")).alias("id_to_number"),
    )


def assign_record_numbers(parsed_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add a 1-based ``file_row_num`` to the parsed lines of the given blocks and drop the header lines.

    ``blocks_df`` comes from :func:`summarize_file_blocks`. No file is sorted or moved to a single partition,
    regardless of its size.
    """
    numbered_df = parsed_df.join(blocks_df, _BLOCK_KEY).withColumn(
        "file_row_num", F.col("line_id") + F.col("id_to_number")
    )
    return numbered_df.where(F.col("file_row_num") > 0)


def _clean_lines(raw_df: DataFrame) -> DataFrame:
    """Drop blank lines, strip a trailing CR and replace invalid UTF-8. The text source already strips any BOM."""
    valid_utf8 = F.make_valid_utf8("value")
    line = F.when(
        F.col("value").endswith("\r"), F.left(valid_utf8, F.length(valid_utf8) - 1)
    ).otherwise(valid_utf8)
    return raw_df.where(~F.ltrim("value").isin("", "\r")).select(
        *_BLOCK_KEY,
        F.monotonically_increasing_id().alias("line_id"),
        line.alias("line"),
    )


def _parse_by_position(
    lines_df: DataFrame, schema: StructType, passthrough_columns: list[str]
) -> DataFrame:
    split_df = lines_df.withColumns(
        {"fields": F.split("line", ","), "expected_fields": F.lit(len(schema))}
    )
    return _cast_and_validate_fields(
        split_df,
        schema,
        {name: F.get("fields", index) for index, name in enumerate(schema.names)},
        passthrough_columns,
    )


def _with_header_layout(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the expected field count and the position of each schema column, both derived from ``header``."""
    positions = {
        f"{name}_at": F.nullifzero(F.array_position("names", name)).cast("int")
        for name in schema.names
    }
    with_names_df = df.withColumn("names", parse_header_names(F.col("header")))
    return with_names_df.withColumns(
        {"expected_fields": F.size("names"), **positions}
    ).drop("names")


def _parse_by_name(
    lines_df: DataFrame, schema: StructType, passthrough_columns: list[str]
) -> DataFrame:
    split_df = lines_df.withColumn("fields", _split_quoted_fields(F.col("line")))
    split_df = split_df.withColumns(
        {
            name: F.trim(F.try_element_at("fields", f"{name}_at"))
            for name in schema.names
        }
    )
    return _cast_and_validate_fields(
        split_df,
        schema,
        {name: _unquote(F.col(name)) for name in schema.names},
        passthrough_columns,
    )


def _split_quoted_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _cast_and_validate_fields(
    split_df: DataFrame,
    schema: StructType,
    raw_values: dict[str, Column],
    passthrough_columns: list[str],
) -> DataFrame:
    """Cast each line's fields to the schema types and flag malformed records.

    Returns the passthrough and typed columns, ``fault``, ``field_count``, ``raw_line`` and ``header``.
    The last two are populated only for malformed records.
    """
    raw_fields_df = split_df.select(
        *passthrough_columns,
        "line",
        "header",
        F.size("fields").alias("field_count"),
        "expected_fields",
        *(
            F.nullif(raw_value, F.lit("")).alias(f"{name}_text")
            for name, raw_value in raw_values.items()
        ),
    )
    typed_df = raw_fields_df.withColumns(
        {
            field.name: parse_as(F.col(f"{field.name}_text"), field.dataType)
            for field in schema
        }
    )

    error_code = F.when(
        F.col("field_count") != F.col("expected_fields"), WRONG_FIELD_COUNT
    )
    for position, field in enumerate(schema, start=1):
        if not isinstance(field.dataType, StringType):
            error_code = error_code.when(
                F.isnull(field.name) & F.isnotnull(f"{field.name}_text"), position
            )
    raw_line, header = (
        F.when(F.col("fault") != NO_FAULT, F.col(name)) for name in ("line", "header")
    )
    return typed_df.withColumn("fault", error_code.otherwise(NO_FAULT)).select(
        *passthrough_columns,
        *schema.names,
        "fault",
        "field_count",
        raw_line.alias("raw_line"),
        header.alias("header"),
    )
