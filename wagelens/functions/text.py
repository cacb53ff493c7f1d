"""Column expressions for trimming text, filling missing labels and tokenising."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    explode,
    least,
    lit,
    lower,
    nullif,
    split,
    substring,
    when,
)

from wagelens.functions.columns import ColumnOrName, as_column

UNKNOWN = "Unknown"

# Exports pad values with tabs and line breaks as well as spaces, so trim everything up to U+0020.
_FIRST_VISIBLE = "!"
_BLANK_CHARS = "".join(map(chr, range(ord(_FIRST_VISIBLE))))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and control characters from ``text``."""
    text = as_column(text)
    # Fast path: trimming a character set costs ten times as much as checking both ends.
    encoded = text.cast("binary")
    is_trimmed = least(encoded, substring(encoded, -1, 1)) >= lit(
        _FIRST_VISIBLE.encode()
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(_BLANK_CHARS)))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether trimmed ``text`` is empty. Usually short-circuits on the first character."""
    return (as_column(text) < _FIRST_VISIBLE) & (btrim(text, lit(_BLANK_CHARS)) == "")


def clean_label(text: ColumnOrName, default: str = UNKNOWN) -> Column:
    """Trim ``text``, replacing null or blank values with ``default``."""
    return coalesce(nullif(strip(text), lit("")), lit(default))


def each_phrase(text: ColumnOrName, separator: str = ",") -> Column:
    """Explode a delimited string into one row per lowercase phrase, without trimming."""
    return explode(split(lower(text), re.escape(separator)))
