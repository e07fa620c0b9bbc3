"""Numeric helpers that use null as the only representation of a missing value."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

# Results smaller than this are floating-point noise.
EPSILON = 1e-9

_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with exactly zero."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null or non-finite input gives null rather than a bound."""
    return when(is_finite(value), greatest(lit(low), least(lit(high), value)))
