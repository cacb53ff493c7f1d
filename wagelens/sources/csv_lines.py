"""Header-aware parsing of CSV files loaded as a DataFrame of ``(line_id, file_name, line)``.

Exports vary in their columns and column order, and headers can repeat within a file. Spark's CSV
reader assumes a single layout and silently misaligns such data. This module parses each file's
header once and joins it to the file's lines, so files of any size can be read in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from wagelens.functions.csv_fields import (
    drop_quotes,
    has_valid_quoting,
    split_lenient,
    split_strict,
    unquote,
)
from wagelens.functions.numbers import parse_as
from wagelens.functions.text import strip
from wagelens.operators.checkpoints import measure
from wagelens.operators.joins import lookup


def get_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``file_name``, ``header`` (the line with the lowest ID) and ``layout``.

    ``layout`` is a hash of the header. The lowest IDs are computed without reading the line text.
    """
    first_ids_df = lines_df.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    flagged_df = lookup(
        lines_df,
        first_ids_df.select("line_id", lit(True).alias("is_first")),
        ["line_id"],
    )
    headers_df = flagged_df.filter("is_first").select(
        "file_name", "line", xxhash64("line")
    )
    return headers_df.toDF("file_name", "header", "layout")


def with_headers(
    lines_df: DataFrame,
    headers_df: DataFrame,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join each line to its file's ``header``, ``layout`` and any columns derived from the header.

    If there are too many files to broadcast a header for each, headers are joined by layout
    instead, and the per-file lookup covers only files that differ from the most common layout.
    """
    file_headers = measure(headers_df.withColumns(derived_columns or {}))
    if file_headers.fits_broadcast:
        return lookup(lines_df, file_headers, ["file_name"])
    layout_headers_df = file_headers.rows.drop("file_name")
    layouts = measure(layout_headers_df.groupBy(*layout_headers_df.columns).count())
    default_layout = layouts.rows.agg(max_by("layout", "count")).first()[0]
    overrides_df = file_headers.rows.filter(col("layout") != default_layout).select(
        "file_name", "layout"
    )
    joined_df = lookup(lines_df, overrides_df, ["file_name"])
    joined_df = joined_df.withColumn("layout", coalesce("layout", lit(default_layout)))
    return lookup(joined_df, layouts.part(layouts.rows.drop("count")), ["layout"])


def repartition_for_parsing(lines_df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has too few partitions, as with compressed files.

    Parsing a line costs several times as much as shuffling it. Large inputs are left unchanged.
    """
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = lines_df.rdd.getNumPartitions() * 2 < parallelism
    return (
        lines_df.repartition(parallelism, "line_id") if has_few_partitions else lines_df
    )


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Remove every line that matches its file's header."""
    return (
        with_headers(lines_df, get_file_headers(lines_df))
        .filter(is_data_line())
        .select(*lines_df.columns)
    )


def is_data_line() -> Column:
    """Return whether ``line`` differs from ``header``."""
    return col("line") != col("header")


def get_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, derived_columns: Mapping[str, Column]
) -> DataFrame:
    """Repartition for parsing, apply ``with_headers`` and filter out header lines."""
    return with_headers(
        repartition_for_parsing(lines_df), headers_df, derived_columns
    ).filter(is_data_line())


def stripped_value(field: Column) -> Column:
    """Remove quotes and surrounding whitespace from a leniently split field."""
    return strip(drop_quotes(field))


def verbatim_value(field: Column) -> Column:
    """Remove quotes from a leniently split field, preserving whitespace; return null if empty."""
    return nullif(drop_quotes(field), lit(""))


def get_header_positions(
    names: Sequence[str], clean_field: Callable[[Column], Column]
) -> dict[str, Column]:
    """Build columns for ``header_width`` and each name's 0-based header position (-1 if missing)."""
    header_names = transform(split_lenient("header"), clean_field)
    requested_names = lit(list(names))
    positions = transform(
        requested_names,
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )
    return {"header_width": size(header_names), "_positions": positions}


def _get_field(index: int) -> Column:
    return get("_fields", get("_positions", index))


def _parse_columns_permissive(
    lines_df: DataFrame,
    headers_df: DataFrame,
    aliases: Mapping[str, str],
    clean_field: Callable[[Column], Column],
) -> DataFrame:
    data_df = get_data_lines(
        lines_df, headers_df, get_header_positions(list(aliases), clean_field)
    )
    values = [
        clean_field(_get_field(index)).alias(alias)
        for index, alias in enumerate(aliases.values())
    ]
    # The generator blocks predicate pushdown. With a plain projection, a downstream filter would
    # be pushed below it and repeat the split expression for every field reference.
    split_df = data_df.withColumn("_fields", explode(array(split_lenient("line"))))
    field_count = size("_fields").alias("field_count")
    return split_df.select("line_id", "line", "header", field_count, *values)


def parse_stripped_columns(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named columns of every data line as trimmed strings. No line is rejected.

    A column is null if it is missing from the header or the line has too few fields. The output
    starts with ``line_id``, ``line``, ``header`` and the line's ``field_count``.
    """
    aliases = {name: name for name in names}
    return _parse_columns_permissive(
        lines_df, get_file_headers(lines_df), aliases, stripped_value
    )


def parse_raw_columns(
    lines_df: DataFrame,
    names: Sequence[str] | Mapping[str, str],
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Parse columns like ``parse_stripped_columns``, but preserve whitespace.

    Empty fields become null and empty lines are dropped. ``names`` may map header names to output
    column names. Pass a precomputed ``get_file_headers`` result as ``headers_df`` to save a scan.
    """
    aliases = names if isinstance(names, Mapping) else {name: name for name in names}
    headers_df = get_file_headers(lines_df) if headers_df is None else headers_df
    return _parse_columns_permissive(
        lines_df, headers_df, aliases, verbatim_value
    ).filter(col("line") != "")


def parse_and_validate_by_position(
    lines_df: DataFrame, schema: StructType
) -> DataFrame:
    """Strictly parse every line, including headers, matching fields to ``schema`` by position.

    Adds the typed columns and three validation columns: ``is_well_quoted``, ``field_count`` and
    ``has_bad_value``, which flags values that cannot be cast to their type.
    """
    fields = [get("_fields", index) for index in range(len(schema))]
    return _cast_and_validate(
        repartition_for_parsing(lines_df), schema, fields, padded=False
    )


def parse_and_validate_by_name(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse like ``parse_and_validate_by_position``, but match fields using each file's header.

    Header lines are dropped, columns missing from the header are null, numbers may be padded, and
    ``header_width`` is added.
    """
    data_df = get_data_lines(
        lines_df,
        get_file_headers(lines_df),
        get_header_positions(schema.names, unquote),
    )
    fields = [_get_field(index) for index in range(len(schema))]
    return _cast_and_validate(data_df, schema, fields, padded=True).drop("_positions")


def _cast_and_validate(
    lines_df: DataFrame, schema: StructType, fields: Sequence[Column], padded: bool
) -> DataFrame:
    # Use a separate projection per step so each runs once per line, however often it is referenced.
    split_df = lines_df.withColumn("_fields", split_strict("line"))
    unquoted_df = split_df.withColumns(
        {
            "is_well_quoted": has_valid_quoting("line", "_fields"),
            "field_count": size("_fields"),
            "_fields": transform("_fields", unquote),
        }
    )
    numeric_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    raw_names = {field.name: f"_text_{field.name}" for field in numeric_fields}
    raw_df = unquoted_df.withColumns(dict(zip(schema.names, fields, strict=True)))
    typed_df = raw_df.withColumnsRenamed(raw_names).withColumns(
        {
            field.name: parse_as(raw_names[field.name], field.dataType, padded)
            for field in numeric_fields
        }
    )
    cast_failures = [
        isnotnull(raw_name) & isnull(name) for name, raw_name in raw_names.items()
    ]
    has_bad_value = array_contains(array(lit(False), *cast_failures), True)
    return typed_df.withColumn("has_bad_value", has_bad_value).drop(
        "_fields", *raw_names.values()
    )
