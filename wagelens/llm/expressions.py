"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    when,
)

from wagelens.functions.columns import ColumnOrName, as_column


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit(""))).cast(
        "binary"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name = f"_{name}"
    return name


def unpack_struct(
    df: DataFrame, struct_col: str, new_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of ``struct_col``, then ``new_cols``, which replace same-named fields.

    Operators pack the caller's columns into a struct to avoid collisions with temporary columns.
    """
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in new_cols
    ]
    return df.select(
        *[col(struct_col)[name].alias(name) for name in fields],
        *[column.alias(name) for name, column in new_cols.items()],
    )


def constant_array(values: Sequence[int | str], element_type: str = "long") -> Column:
    """Return an array literal that is cheap to build and plan, even with thousands of elements."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(
    sorted_values: Sequence[int | str], value: Column, element_type: str = "long"
) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``value``, using binary search."""
    constants = constant_array(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        return when(get(constants, acc + step - 1) < value, acc + step).otherwise(acc)

    return aggregate(constant_array(steps, "int"), lit(0), advance)
