"""DuckDB SQL equivalents of the stored forecast queries, using views named after the raw tables."""

from freshet.plans.gauges_sql import DASHBOARD_ALERT, FORECAST_ALERT, STORED_READINGS

PREDICTIONS = """
SELECT station_id, generated_at, hour_ahead, based_on_latest,
    based_on_latest + to_hours(hour_ahead) AS ts,
    if(isfinite(forecast_value), forecast_value, NULL) AS forecast_value,
    if(isfinite(latest_actual), latest_actual, NULL) AS latest_actual
FROM stored_forecasts
QUALIFY seq = max(seq) OVER (PARTITION BY station_id, generated_at, hour_ahead)"""

COMPLETE_RUNS = f"""
SELECT station_id, generated_at, list(forecast_value ORDER BY hour_ahead) AS levels,
    list(based_on_latest ORDER BY hour_ahead) AS bases,
    first(latest_actual ORDER BY hour_ahead) AS latest_actual,
    generated_at = max(generated_at) OVER (PARTITION BY station_id) AS is_current
FROM ({PREDICTIONS}) WHERE hour_ahead BETWEEN 1 AND 6
GROUP BY station_id, generated_at HAVING count(forecast_value) = 6"""

CURRENT_RUNS = f"SELECT * FROM ({COMPLETE_RUNS}) WHERE is_current"

RIVER_STATUS = f"""
WITH latest AS (
    SELECT * FROM ({STORED_READINGS}) QUALIFY ts = max(ts) OVER (PARTITION BY station_id)
),
wet AS (
    SELECT * FROM gauge_readings WHERE isfinite(rain)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1
)
SELECT station_id, latest.level, latest.ts AS level_ts,
    {DASHBOARD_ALERT.format("latest.level")} AS alert, coalesce(wet.rain, 0) AS rain,
    if(wet.rain IS NULL, latest.ts, wet.rain_ts) AS rain_ts,
    levels[1] AS forecast_1, levels[2] AS forecast_2, levels[3] AS forecast_3,
    levels[4] AS forecast_4, levels[5] AS forecast_5, levels[6] AS forecast_6,
    TIMESTAMP '2024-06-12 12:00:00' AS server_time
FROM latest LEFT JOIN wet USING (station_id) LEFT JOIN ({CURRENT_RUNS}) USING (station_id)"""

# Add an epsilon so ties round away from zero, matching Spark's formatting.
TWO_DECIMALS = "printf('%.2f', {0} + sign({0}) * 1e-12)"

RIVER_REPORT = f"""
SELECT station_id,
    'Water Level: ' || {TWO_DECIMALS.format("level")} || 'm - Status: ' || upper(alert) AS banner,
    strftime(level_ts + INTERVAL 330 MINUTE, '%-d %b %Y, %I:%M ')
        || lower(strftime(level_ts + INTERVAL 330 MINUTE, '%p')) AS level_time_text,
    {TWO_DECIMALS.format("forecast_1")} || ' mtrs' AS next_hour_text,
    CASE WHEN forecast_1 IS NOT NULL THEN array_to_string(list_transform(
        [forecast_1, forecast_2, forecast_3, forecast_4, forecast_5, forecast_6],
        lambda value: {TWO_DECIMALS.format("value")} || ' m'
    ), ', ') END AS forecast_text
FROM ({RIVER_STATUS})"""

RIVER_ALERTS = f"""
SELECT station_id, level, level_ts, alert, forecast_1 AS next_hour,
    greatest(forecast_1, forecast_2, forecast_3, forecast_4, forecast_5, forecast_6)
        AS forecast_peak
FROM ({RIVER_STATUS})"""

DUE_FORECASTS = """
SELECT station_id, max(last_run) AS last_forecast_time,
    (epoch_us(TIMESTAMP '2024-06-12 12:00:00') - epoch_us(max(last_run))) / 3.6e9 AS hours_since,
    coalesce(hours_since >= 6, true) AS is_due, if(is_due, 0, 6 - hours_since) AS hours_left
FROM (
    SELECT station_id, last_forecast_time AS last_run FROM forecast_runs
    UNION ALL
    SELECT station_id, NULL FROM gauge_readings
) GROUP BY station_id"""

FORECAST_FILE = f"""
SELECT station_id, hour_ahead,
    CASE WHEN p.forecast_value < 0.1 THEN 0.1 WHEN p.forecast_value > 12 THEN 12
        ELSE p.forecast_value END AS forecast_value,
    ts AS forecast_datetime, {FORECAST_ALERT.format("p.forecast_value")} AS alert_level,
    'Dynamic LSTM' AS model_type, 'High' AS confidence, generated_at, based_on_latest,
    latest_actual, {FORECAST_ALERT.format("latest_actual")} AS current_alert,
    strftime(based_on_latest, '%Y-%m-%dT%H:%M:%S') AS forecast_base_time
FROM ({PREDICTIONS}) p"""

CURRENT_FORECASTS = f"""
SELECT station_id, unnest([1, 2, 3, 4, 5, 6]) AS hour_ahead, generated_at,
    unnest(bases) AS based_on_latest, unnest(levels) AS forecast_value,
    (
        SELECT count(DISTINCT generated_at) FROM stored_forecasts s
        WHERE s.station_id = c.station_id AND s.generated_at > c.generated_at
    ) AS skipped_runs
FROM ({CURRENT_RUNS}) c"""

RUN_SUMMARIES = f"""
SELECT station_id, generated_at, bases[1] AS based_on_latest, latest_actual,
    {FORECAST_ALERT.format("latest_actual")} AS current_alert, levels[1] AS next_hour,
    list_min(levels) AS min_value, list_max(levels) AS max_value
FROM ({COMPLETE_RUNS})"""

EARLY_WARNINGS = f"""
WITH runs AS (
    SELECT *, list_min(list_filter([5, 6, 9], lambda bound: bound > latest_actual)) AS next_bound,
        list_position(list_transform(levels, lambda v: v >= next_bound), true)::int AS first_hour
    FROM ({COMPLETE_RUNS})
)
SELECT station_id, generated_at, {FORECAST_ALERT.format("latest_actual")} AS current_alert,
    first_hour, bases[first_hour] + to_hours(first_hour) AS expected_at,
    list_max(levels) AS peak_value, {FORECAST_ALERT.format("peak_value")} AS peak_alert, is_current
FROM runs WHERE first_hour IS NOT NULL"""

SCORED_PREDICTIONS = f"""
SELECT station_id, generated_at, hour_ahead, ts, forecast_value, level AS actual,
    forecast_value - level AS error
FROM ({PREDICTIONS}) JOIN ({STORED_READINGS}) USING (station_id, ts)
WHERE forecast_value IS NOT NULL"""

FORECAST_ACCURACY = f"""
WITH scores AS (
    SELECT station_id, hour_ahead, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
        sqrt(avg(error * error)) AS rmse,
        if(min(actual) = max(actual), (mae = 0)::double, 1 - avg(error * error) / var_pop(actual))
            AS r2
    FROM ({SCORED_PREDICTIONS}) GROUP BY station_id, hour_ahead
)
SELECT station_id, hour_ahead, pairs,
    if(abs(COLUMNS('bias|mae|rmse|r2')) <= 1e-9, 0, COLUMNS('bias|mae|rmse|r2'))
FROM scores"""

ALERT_OUTCOMES = f"""
SELECT hour_ahead, {FORECAST_ALERT.format("forecast_value")} AS forecast_alert,
    {FORECAST_ALERT.format("actual")} AS actual_alert, count(*) AS pairs,
    count(DISTINCT station_id) AS gauges,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_ahead, actual_alert) AS share
FROM ({SCORED_PREDICTIONS}) GROUP BY hour_ahead, forecast_alert, actual_alert"""

WARNING_LEADS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (level < 3) OVER (PARTITION BY station_id ORDER BY ts) AS episode
    FROM ({STORED_READINGS})
)
SELECT station_id, min(ts) AS start_ts, max(level) AS peak_level,
    count(forecast_value) AS predictions,
    min(generated_at) FILTER (forecast_value >= 3) AS warned_at,
    (epoch_us(start_ts) - epoch_us(warned_at)) / 3.6e9 AS lead_hours,
    CASE WHEN predictions = 0 THEN 'not_forecast' WHEN warned_at IS NULL THEN 'missed'
        WHEN warned_at < start_ts THEN 'warned' ELSE 'late' END AS outcome
FROM marked LEFT JOIN ({PREDICTIONS}) USING (station_id, ts)
WHERE level >= 3 GROUP BY station_id, episode"""

FORECAST_BANDS = f"""
WITH margins AS (
    SELECT station_id, hour_ahead, count(*) AS pairs,
        list(abs(error) ORDER BY abs(error))[(80 * (count(*) + 1) + 99) // 100] AS margin
    FROM ({SCORED_PREDICTIONS}) past JOIN ({CURRENT_FORECASTS}) run USING (station_id, hour_ahead)
    WHERE past.ts <= run.generated_at AND past.generated_at < run.generated_at
    GROUP BY station_id, hour_ahead
)
SELECT station_id, hour_ahead, generated_at, forecast_value, coalesce(pairs, 0) AS pairs,
    forecast_value - margin AS low, forecast_value + margin AS high,
    {FORECAST_ALERT.format("high")} AS high_alert
FROM ({CURRENT_FORECASTS}) LEFT JOIN margins USING (station_id, hour_ahead)"""
