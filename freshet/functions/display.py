"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_format,
    floor,
    format_string,
    get,
    lit,
    minute,
    pmod,
    to_date,
    when,
)

# The 16 compass points, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()

DISPLAY_ZONE = "Asia/Kolkata"

# Enough optional decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def compass_index(degrees: Column) -> Column:
    """Return the nearest `COMPASS_POINTS` index. Ties round clockwise; degrees wrap at 360."""
    num_points = len(COMPASS_POINTS)
    return pmod(floor(degrees % 360 / (360 / num_points) + 0.5), lit(num_points)).cast(
        "int"
    )


def compass_point(degrees: Column) -> Column:
    """Return the name of the nearest compass point."""
    return get(lit(COMPASS_POINTS), compass_index(degrees))


def format_with_unit(value: Column, unit: str) -> Column:
    """Format as the shortest plain decimal that round-trips, plus the unit. Null stays null."""
    text = call_function(
        "format_number", _normalize_negative_zero(value), lit(_PLAIN_DECIMAL_FORMAT)
    )
    return concat(text, lit(unit))


def format_two_decimals(value: Column, unit: str) -> Column:
    """Format with exactly two decimal places, plus the unit. Null stays null."""
    text = format_string("%.2f", _normalize_negative_zero(value))
    return when(value.isNotNull(), concat(text, lit(unit)))


def local_time_text(time: Column, zone: str = DISPLAY_ZONE) -> Column:
    """A UTC time as a clock in `zone` shows it, such as ``5 Jun 2024, 04:30 pm``."""
    local_time = convert_timezone(lit("UTC"), lit(zone), time)
    hour = F.hour(local_time)
    am_pm = when(hour < 12, "am").otherwise("pm")
    time_text = format_string(
        ", %02d:%02d %s", (hour + 11) % 12 + 1, minute(local_time), am_pm
    )
    return concat(date_format(to_date(local_time), "d MMM yyyy"), time_text)


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
