"""Long-term trend estimates that are robust to outlier days."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    median,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)

from freshet.functions.numbers import snap_to_zero
from freshet.functions.times import day_of
from freshet.operators.slopes import median_slope
from freshet.operators.tasks import repartition_by_keys
from freshet.operators.weather import CHART_METRICS
from freshet.sources.schemas import METRICS


def compute_climate_trends(
    corrected_observations: DataFrame, metrics: Sequence[str] = CHART_METRICS
) -> DataFrame:
    """Compute the median daily mean and the Theil-Sen slope per day for each station and metric.

    The Theil-Sen slope is the median slope over all pairs of days (Sen, 1968). Observations are
    first aggregated to daily means, so a task gets one value per calendar day regardless of
    reporting frequency. For long series, the full set of pairs is never materialized.
    """
    daily_means = corrected_observations.groupBy(
        "station_id", day_of("ts").alias("day")
    ).agg(*(avg(METRICS[name]).alias(name) for name in metrics))
    unpivoted_means = daily_means.unpivot(
        ["station_id", "day"], list(metrics), "metric", "mean"
    ).dropna()

    @pandas_udf("double")
    def theil_sen_udf(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(map(median_slope, days, values), dtype=float)

    points = sort_array(collect_list(struct(unix_date("day").alias("day"), "mean")))
    return (
        repartition_by_keys(unpivoted_means, "station_id", "metric")
        .groupBy("station_id", "metric")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            snap_to_zero(median("mean")).alias("typical_value"),
            points.alias("points"),
        )
        .withColumn(
            "trend_per_day", snap_to_zero(theil_sen_udf("points.day", "points.mean"))
        )
        .drop("points")
    )
