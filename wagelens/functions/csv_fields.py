"""Split CSV text that may have malformed quoting.

``from_csv`` silently repairs malformed quotes and hides the field count, so it cannot distinguish
a valid record from one with shifted columns. These patterns can. They use only possessive
quantifiers, so matching is linear in record length and long fields do not increase stack depth.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from wagelens.functions.columns import ColumnOrName, as_column

_LENIENT_FIELD_PATTERN = r',([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'
_STRICT_FIELD_PATTERN = r'\G,((?:"[^"]*+")++|[^",]*+)(?=,|\z)'


def _split(text: ColumnOrName, field_pattern: str) -> Column:
    return regexp_extract_all(concat(lit(","), text), lit(field_pattern), 1)


def split_lenient(text: ColumnOrName) -> Column:
    """Split ``text`` on commas outside double quotes, preserving the quotes.

    Accepts any input: an unclosed quote extends to the end of the text.
    """
    return _split(text, _LENIENT_FIELD_PATTERN)


def drop_quotes(field: ColumnOrName) -> Column:
    """Remove all double quotes from a field returned by ``split_lenient``."""
    return replace(field, lit('"'))


def split_strict(text: ColumnOrName) -> Column:
    """Split ``text``, preserving quotes and stopping at the first field that violates RFC 4180."""
    return _split(text, _STRICT_FIELD_PATTERN)


def has_valid_quoting(text: ColumnOrName, fields: ColumnOrName) -> Column:
    """Check whether the ``fields`` returned by ``split_strict`` cover all of ``text``."""
    return octet_length(concat_ws(",", fields)) == octet_length(text)


def unquote(field: ColumnOrName) -> Column:
    """Strip a ``split_strict`` field's outer quotes, unescape inner ones and map empty to null."""
    field = as_column(field)
    inner = substring(field.cast("binary"), 2, octet_length(field) - 2).cast("string")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
        .otherwise(field)
    )
