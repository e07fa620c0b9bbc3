"""DuckDB SQL equivalents of the feature queries, using views named after the raw tables."""

from freshet.model.spec import FEATURES, FLAG_FEATURES, LEVEL_FEATURES, RAIN_FEATURES
from freshet.plans.gauges_sql import CLEAN_READINGS, EXTENDED_HISTORY
from freshet.plans.models_sql import CURRENT_MODELS

FEATURES_TEMPLATE = """
SELECT station_id, ts, level, rain,
    coalesce(lag(level, 1) OVER w, avg(level) OVER whole) AS level_lag_1h,
    coalesce(lag(level, 2) OVER w, avg(level) OVER whole) AS level_lag_2h,
    coalesce(lag(level, 3) OVER w, avg(level) OVER whole) AS level_lag_3h,
    coalesce(lag(level, 6) OVER w, avg(level) OVER whole) AS level_lag_6h,
    coalesce(lag(level, 12) OVER w, avg(level) OVER whole) AS level_lag_12h,
    coalesce(lag(level, 24) OVER w, avg(level) OVER whole) AS level_lag_24h,
    coalesce(level - lag(level, 1) OVER w, 0) AS level_change_1h,
    coalesce(level - lag(level, 6) OVER w, 0) AS level_change_6h,
    coalesce(level - lag(level, 24) OVER w, 0) AS level_change_24h,
    avg(level) OVER (w ROWS 11 PRECEDING) AS level_mean_12h,
    avg(level) OVER (w ROWS 23 PRECEDING) AS level_mean_24h,
    lag(rain, 1, 0) OVER w AS rain_lag_1h,
    lag(rain, 3, 0) OVER w AS rain_lag_3h,
    lag(rain, 6, 0) OVER w AS rain_lag_6h,
    lag(rain, 12, 0) OVER w AS rain_lag_12h,
    lag(rain, 24, 0) OVER w AS rain_lag_24h,
    sum(rain) OVER (w ROWS 5 PRECEDING) AS rain_sum_6h,
    sum(rain) OVER (w ROWS 11 PRECEDING) AS rain_sum_12h,
    sum(rain) OVER (w ROWS 23 PRECEDING) AS rain_sum_24h,
    sum(rain) OVER (w ROWS 47 PRECEDING) AS rain_sum_48h,
    (rain > 10)::int AS is_heavy_rain,
    (rain > 25)::int AS is_extreme_rain,
    hour(ts)::int AS hour,
    month(ts)::int AS month,
    (month(ts) BETWEEN 6 AND 9)::int AS is_monsoon,
    if(level > 3, rain, 0) AS rain_when_high,
    is_heavy_rain * is_monsoon AS heavy_rain_monsoon,
    (level > 5)::int AS is_above_normal,
    (level > 6)::int AS is_above_watch
FROM ({}) WINDOW whole AS (PARTITION BY station_id), w AS (PARTITION BY station_id ORDER BY ts)"""

FEATURE_MATRIX = FEATURES_TEMPLATE.format(CLEAN_READINGS)

LEVEL_FEATURE_ROWS = f"""
SELECT station_id, ts, level, {", ".join(LEVEL_FEATURES)} FROM ({FEATURE_MATRIX})"""

RAIN_FEATURE_ROWS = f"""
SELECT station_id, ts, rain, {", ".join(RAIN_FEATURES)} FROM ({FEATURE_MATRIX})"""

FLAG_FEATURE_ROWS = (
    f"SELECT station_id, ts, {', '.join(FLAG_FEATURES)} FROM ({FEATURE_MATRIX})"
)

UPDATED_HISTORIES = f"""
SELECT station_id, ts, level, coalesce(rain, 0) AS rain FROM ({EXTENDED_HISTORY})
QUALIFY bool_or(origin = 'feed') OVER (PARTITION BY station_id)"""

REFRESHED_FEATURES = FEATURES_TEMPLATE.format(UPDATED_HISTORIES)

LATEST_FEATURES = f"""
SELECT station_id, (73 - row_number() OVER (PARTITION BY station_id ORDER BY ts DESC))::int AS step,
    * EXCLUDE (station_id)
FROM ({FEATURE_MATRIX}) QUALIFY step >= 1 AND count(*) OVER (PARTITION BY station_id) >= 72"""

SPLIT_SAMPLES = f"""
WITH samples AS (
    SELECT *, reading_no - 72 AS sample_no, (count(*) OVER (PARTITION BY station_id))::double AS m
    FROM ({CLEAN_READINGS}) WHERE reading_no > 72
)
SELECT station_id, sample_no, ts, level AS target,
    CASE WHEN sample_no <= floor(m * 0.7) THEN 'train'
        WHEN sample_no <= floor(m * 0.7) + floor(m * 0.15) THEN 'validation'
        ELSE 'test'
    END AS split
FROM samples"""

FITTED_SCALERS = f"""
WITH cells AS (
    UNPIVOT ({FEATURE_MATRIX}) ON {", ".join(FEATURES)}, level INTO NAME feature VALUE value
),
train_ends AS (
    SELECT station_id, max(ts) AS train_end FROM ({SPLIT_SAMPLES})
    WHERE split = 'train' GROUP BY station_id
),
fits AS (
    SELECT 'all' AS fit_on, * FROM cells
    UNION ALL
    SELECT 'train', cells.* FROM cells JOIN train_ends USING (station_id) WHERE ts <= train_end
)
SELECT station_id, fit_on, feature, count(*) AS rows_used,
    if(abs(avg(value)) <= 1e-9, 0, avg(value)) AS mean_value,
    if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale_value
FROM fits GROUP BY ALL"""

SCALED_COLUMNS = ", ".join(
    f"({name} - x_mean[{index}]) / x_scale[{index}] AS {name}"
    for index, name in enumerate(FEATURES, 1)
)

STANDARDIZED_FEATURES = f"""
WITH scaled AS (
    SELECT station_id, ts, (level - y_mean) / y_scale AS level_scaled,
        level_scaled * y_scale + y_mean AS level_restored, {SCALED_COLUMNS}
    FROM ({FEATURE_MATRIX}) JOIN ({CURRENT_MODELS}) USING (station_id)
)
SELECT station_id, ts,
    if(abs(COLUMNS(* EXCLUDE (station_id, ts))) <= 1e-9, 0, COLUMNS(* EXCLUDE (station_id, ts)))
FROM scaled"""

SAMPLE_CHECKSUMS = f"""
SELECT station_id, row_number() OVER w - 72 AS sample_no, ts, level AS target,
    lag(ts, 72) OVER w AS first_ts, lag(ts) OVER w AS last_ts,
    list_sum(list_transform(
        list({" + ".join(FEATURES)}) OVER (w ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING),
        lambda row_sum, place: row_sum * place
    )) AS input_checksum
FROM ({FEATURE_MATRIX}) WINDOW w AS (PARTITION BY station_id ORDER BY ts) QUALIFY sample_no > 0"""
