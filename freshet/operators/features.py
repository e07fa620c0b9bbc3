"""Compute the forecasting model's 29 features.

All functions expect clean readings: one row per ``station_id`` and ``ts``, with a finite
``level`` and ``rain``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, year

from freshet.functions.alerts import FORECAST_THRESHOLDS
from freshet.model import spec
from freshet.model.spec import FEATURE_LOOKBACK, FEATURES, DEFAULT_SAMPLING, Sampling
from freshet.operators.gauges import add_reading_numbers
from freshet.operators.joins import lookup_join
from freshet.operators.series import (
    BLOCK_WINDOW_SPEC,
    BLOCK_ROWS,
    split_into_blocks,
    get_latest_n_rows,
)
from freshet.sources.scratch import checkpoint_dataframe

READING_COLUMNS = ("station_id", "ts", "level", "rain")
MATRIX_COLUMNS = READING_COLUMNS + FEATURES

# Spark recomputes a sliding window sum for every row. All window sizes are multiples of this
# stride, so we sum one short window and build the longer ones from its lagged values.
_STRIDE = 6


def build_feature_matrix(
    readings: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute all features for every reading. Features are never null."""
    numbered = add_reading_numbers(readings.select(*READING_COLUMNS))
    return build_feature_blocks(numbered, 0, block_rows).select(*MATRIX_COLUMNS)


def build_feature_blocks(
    numbered_readings: DataFrame, overlap: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute features for numbered readings in blocks that include `overlap` preceding rows."""
    blocks = split_into_blocks(
        numbered_readings, overlap + FEATURE_LOOKBACK, block_rows
    )
    return add_flag_features(
        _add_window_features(blocks).filter(f"place >= {-overlap}")
    )


def add_flag_features(readings: DataFrame) -> DataFrame:
    """Add the threshold, calendar and interaction features, which depend only on the current row."""
    is_heavy_rain = f"rain > {spec.HEAVY_RAIN}"
    is_monsoon = f"month(CAST(ts AS DATE)) IN {spec.MONSOON_MONTHS}"
    return readings.selectExpr(
        "*",
        f"int({is_heavy_rain}) AS is_heavy_rain",
        f"int(rain > {spec.EXTREME_RAIN}) AS is_extreme_rain",
        "hour(ts) AS hour",
        "month(CAST(ts AS DATE)) AS month",
        f"int({is_monsoon}) AS is_monsoon",
        f"IF(level > {spec.HIGH_WATER}, rain, 0) AS rain_when_high",
        f"int({is_heavy_rain} AND {is_monsoon}) AS heavy_rain_monsoon",
        f"int(level > {FORECAST_THRESHOLDS.watch}) AS is_above_normal",
        f"int(level > {FORECAST_THRESHOLDS.warning}) AS is_above_watch",
    )


def get_latest_features(
    readings: DataFrame, sampling: Sampling = DEFAULT_SAMPLING
) -> DataFrame:
    """Return each station's latest full input sequence, if any, with steps numbered oldest first.

    Only the readings needed for that sequence are sorted. Lags are imputed with the series mean
    only when the series is short enough for these readings to cover all of it.
    """
    station_window = Window.partitionBy("station_id")
    recent_readings = get_latest_n_rows(
        readings.select(*READING_COLUMNS), sampling.context_readings
    ).withColumns(
        {
            "readings": count("*").over(station_window),
            "mean_level": avg("level").over(station_window),
        }
    )
    block = recent_readings.filter(
        col("readings") >= sampling.sequence_length
    ).selectExpr(
        "*", "0 AS block", "-recency AS place", "readings - recency + 1 AS reading_no"
    )
    step = (sampling.sequence_length + 1 - col("recency")).alias("step")
    features = add_flag_features(_add_window_features(block)).select(
        "station_id", step, *MATRIX_COLUMNS[1:]
    )
    return features.filter("step >= 1")


def recompute_affected_features(
    readings: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Recompute the feature rows affected by `new_readings`, a subset of `readings`.

    For each station with a new or corrected reading, this covers all rows from the earliest such
    reading onward, plus the initial rows, whose lags are imputed with the updated series mean.
    """
    readings = readings.select(*READING_COLUMNS)
    start_times = checkpoint_dataframe(
        new_readings.groupBy("station_id").agg(F.min("ts").alias("first_new"))
    )
    numbered = add_reading_numbers(
        lookup_join(readings, start_times, salt_on="ts"),
        unchanged=F.expr("int(ts < first_new)"),
    )
    is_imputed = col("reading_no") <= max(spec.LEVEL_LAGS)
    change_offset = col("reading_no") - col("unchanged")
    required_readings = numbered.filter(
        is_imputed | (change_offset > -FEATURE_LOOKBACK)
    )
    return (
        build_feature_blocks(required_readings)
        .filter(is_imputed | (change_offset > 0))
        .select(*MATRIX_COLUMNS)
    )


def summarize_seasons(readings: DataFrame) -> DataFrame:
    """Aggregate rain and level statistics by station, year and monsoon flag."""
    return (
        add_flag_features(readings)
        .groupBy("station_id", year(to_date("ts")).alias("year"), "is_monsoon")
        .agg(
            count("*").alias("readings"),
            avg("rain").alias("rain_mean"),
            F.max("rain").alias("rain_max"),
            avg("level").alias("level_mean"),
            F.max("level").alias("level_max"),
            F.sum("is_heavy_rain").alias("heavy_rain_readings"),
            F.sum("is_extreme_rain").alias("extreme_rain_readings"),
            F.sum("is_above_normal").alias("above_normal_readings"),
            F.sum("is_above_watch").alias("above_watch_readings"),
        )
    )


def _add_window_features(blocks: DataFrame) -> DataFrame:
    def lag_sql(column: str, k: int) -> str:
        return f"lag({column}, {k}) OVER ({BLOCK_WINDOW_SPEC})"

    def stride_sum_sql(column: str) -> str:
        return f"sum({column}) OVER ({BLOCK_WINDOW_SPEC} ROWS {_STRIDE - 1} PRECEDING) AS _{column}_sum"

    def rolling_sum_sql(column: str, k: int) -> str:
        lagged_sums = (
            f"coalesce({lag_sql(f'_{column}_sum', j)}, 0)"
            for j in range(_STRIDE, k, _STRIDE)
        )
        return f"({' + '.join([f'_{column}_sum', *lagged_sums])})"

    feature_exprs = (
        *(f"coalesce({lag_sql('level', k)}, mean_level)" for k in spec.LEVEL_LAGS),
        *(f"coalesce(level - {lag_sql('level', k)}, 0)" for k in spec.LEVEL_CHANGES),
        *(
            f"{rolling_sum_sql('level', k)} / least(reading_no, {k})"
            for k in spec.LEVEL_MEANS
        ),
        *(f"coalesce({lag_sql('rain', k)}, 0)" for k in spec.RAIN_LAGS),
        *(rolling_sum_sql("rain", k) for k in spec.RAIN_SUMS),
    )
    named_exprs = zip(
        feature_exprs, spec.LEVEL_FEATURES + spec.RAIN_FEATURES, strict=True
    )
    return (
        blocks.selectExpr("*", stride_sum_sql("level"), stride_sum_sql("rain"))
        .selectExpr("*", *(f"{expr} AS {name}" for expr, name in named_exprs))
        .drop("_level_sum", "_rain_sum")
    )
