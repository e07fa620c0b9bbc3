"""Flood alert levels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from freshet.functions.numbers import is_finite

NORMAL = "normal"
ALERT_LEVELS = (NORMAL, "watch", "warning", "critical")


class Thresholds(NamedTuple):
    """Minimum water level, in metres, for each alert level above normal."""

    watch: float
    warning: float
    critical: float


# Observed water levels use the stricter thresholds; forecasts use the looser ones.
DASHBOARD_THRESHOLDS = Thresholds(watch=3.0, warning=4.0, critical=5.0)
FORECAST_THRESHOLDS = Thresholds(watch=5.0, warning=6.0, critical=9.0)


def alert_rank(water_level: Column, thresholds: Thresholds) -> Column:
    """Return the alert rank from 0 (normal) to 3 (critical); null for null or non-finite input."""
    return when(
        is_finite(water_level),
        sum((water_level >= threshold).cast("int") for threshold in thresholds),
    )


def alert_level(water_level: Column, thresholds: Thresholds) -> Column:
    """Return the alert level name. Thresholds are inclusive lower bounds."""
    return get(lit(list(ALERT_LEVELS)), alert_rank(water_level, thresholds))
