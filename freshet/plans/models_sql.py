"""DuckDB SQL model queries that run no neural network, over views named after the raw tables."""

from freshet.plans.gauges_sql import CLEAN_READINGS

VALIDATED_MODELS = """
SELECT *,
    row_number() OVER (PARTITION BY station_id ORDER BY trained_at DESC, model_id DESC) AS recency,
    len(feature_cols) = 29 AND len(x_mean) = 29 AND len(x_scale) = 29
    AND len(list_filter(x_mean || [y_mean], lambda x: isfinite(x))) = 30
    AND len(list_filter(x_scale || [y_scale], lambda x: isfinite(x) AND x > 0)) = 30
    AND network_id IN (
        SELECT network_id FROM networks
        WHERE len(weights) = 38081 AND len(list_filter(weights, lambda x: isfinite(x))) = 38081
    ) AS is_complete
FROM gauge_models"""

CURRENT_MODELS = f"""
SELECT * FROM ({VALIDATED_MODELS}) WHERE is_complete
QUALIFY recency = min(recency) OVER (PARTITION BY station_id)"""

LOADED_MODELS = f"""
SELECT station_id, model_id, trained_at, data_count, network_id, y_mean, y_scale,
    recency - 1 AS newer_incomplete
FROM ({CURRENT_MODELS})"""

LAST_RUNS = f"""
SELECT station_id, trained_at, model_id, data_count, sequence_length, feature_count,
    max(last_forecast_time) AS last_forecast_time
FROM (FROM ({VALIDATED_MODELS}) WHERE recency = 1) FULL JOIN forecast_runs USING (station_id)
GROUP BY ALL"""

RETRAIN_DECISIONS = f"""
WITH counts AS (
    SELECT station_id, count(DISTINCT ts) FILTER (isfinite(level)) AS readings,
        station_id IN (SELECT station_id FROM ({CURRENT_MODELS})) AS has_model
    FROM gauge_readings GROUP BY station_id
)
SELECT station_id, readings,
    (epoch_us(TIMESTAMP '2024-06-12 12:00:00') - epoch_us(trained_at)) / 3.6e9 AS age_hours,
    if(model_id IS NULL, NULL, readings - coalesce(data_count, 0)) AS new_readings,
    readings >= 122 AND (model_id IS NULL OR age_hours >= 6 AND new_readings >= 10)
        AS retrain_wanted,
    has_model,
    CASE WHEN has_model AND NOT retrain_wanted THEN 'reuse' WHEN readings >= 172 THEN 'train'
        ELSE 'insufficient_data' END AS decision
FROM counts LEFT JOIN (FROM ({VALIDATED_MODELS}) WHERE recency = 1) USING (station_id)"""

RETRAIN_SCHEDULE = f"""
WITH RECURSIVE readings AS MATERIALIZED ({CLEAN_READINGS}),
linked AS MATERIALIZED (
    SELECT r.station_id, r.ts, r.reading_no,
        greatest(r.reading_no + 10, later.reading_no) AS next_no
    FROM readings r ASOF JOIN readings later
        ON later.station_id = r.station_id AND r.ts + INTERVAL 6 HOUR <= later.ts
),
trainings(station_id, reading_no) AS (
    SELECT DISTINCT station_id, 172::bigint FROM readings
    UNION ALL
    SELECT station_id, next_no FROM trainings JOIN linked USING (station_id, reading_no)
)
SELECT station_id, row_number() OVER w AS training_no, ts AS trained_at, reading_no AS data_count,
    reading_no - lag(reading_no) OVER w AS new_readings,
    (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 3.6e9 AS hours_since
FROM trainings JOIN readings USING (station_id, reading_no)
WINDOW w AS (PARTITION BY station_id ORDER BY ts)"""
