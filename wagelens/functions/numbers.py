"""Parse numbers from strings and compute reproducible means of monetary amounts."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from wagelens.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts "NaN", "Infinity", "1d" and hexadecimal floats, none of which is a valid
# salary. The quantifiers are possessive so that a long run of digits is matched in linear time.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
_PADDING_PATTERN = r"[\x00-\x20]*+"

# Above this amount a double lacks the precision to represent cents.
_MAX_CENT_PRECISION_AMOUNT = 1e13
_DIGIT_SPLIT = 1_000_000


def parse_double(text: ColumnOrName, padded: bool = True) -> Column:
    """Parse a finite decimal number such as ``-5``, ``.5`` or ``8.4E4``; return null otherwise."""
    text = as_column(text)
    padding = _PADDING_PATTERN if padded else ""
    value = when(text.rlike(rf"^{padding}{DECIMAL_PATTERN}{padding}\z"), text).try_cast(
        "double"
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN. Unlike a
    # comparison, this references the expression only once, so the text is parsed only once.
    return nanvl(value % math.inf, lit(None))


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(rf"^{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_as(text: ColumnOrName, data_type: DataType, padded: bool = True) -> Column:
    """Parse ``text`` as a string, double or integer; return null if it is invalid for the type."""
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, DoubleType):
        return parse_double(text, padded)
    return parse_integer(text, data_type)


def money_mean(amount: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Aggregate non-null amounts into a mean, avoiding order-dependent floating-point error.

    Means are ranked and rounded to cents, so the last bit matters: with a plain ``avg``, two groups
    containing only the same imputed value can differ. Whole cents sum exactly in any order, so
    they are summed separately from the sub-cent residuals. Two 64-bit sums, for the high and low
    digits, can accumulate trillions of salaries and are much cheaper than one decimal sum.
    """
    amount, weight = as_column(amount), lit(1) if weight is None else as_column(weight)
    has_cent_precision = F.abs(amount) < _MAX_CENT_PRECISION_AMOUNT
    cents = when(has_cent_precision, rint(amount * 100)).otherwise(0).cast("bigint")
    high_sum, low_sum = (
        F.sum(part * weight)
        for part in (_div(cents, _DIGIT_SPLIT), cents % _DIGIT_SPLIT)
    )
    total_cents = high_sum.cast("decimal(20,0)") * _DIGIT_SPLIT + low_sum
    count = F.sum(when(amount.isNotNull(), weight))

    fraction = ((total_cents % count).cast("double") / count).cast("decimal(19,18)")
    mean_cents = _div(total_cents, count).cast("decimal(16,0)") + fraction
    residual_sum = F.sum((amount - cents / 100) * weight)
    return (mean_cents * Decimal("0.01")).cast("double") + residual_sum / count


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0.0 on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or 0.0 on null input or division by zero."""
    return safe_ratio(as_column(numerator) * 100.0, denominator)
