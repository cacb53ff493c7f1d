"""Helpers for referencing, aliasing and quoting columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def record(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
