"""The weather queries in DuckDB SQL, over views named after the raw tables."""

METRICS = """temperature, humidity, air_pressure, rainfall_1h, rainfall_24h, wind_direction,
    wind_speed_avg, wind_speed_max"""

PADDING = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

ITEMS = rf"""
SELECT seq, device_id, trim(device_id, {PADDING}) AS station_id, received_at, extra, deliveries,
    p IS NULL AS no_payload, p.date AS date_text, p.time AS time_text,
    CASE WHEN regexp_full_match(p.date, '\d{{4}}-\d\d-\d\d') AND p.date >= '0001'
        THEN try_cast(p.date AS date) END AS obs_date,
    CASE WHEN regexp_full_match(p.time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN obs_date + try_cast(p.time AS time) END AS ts,
    if(isfinite(p.temperature), p.temperature, NULL) AS temperature,
    if(isfinite(p.humidity), p.humidity, NULL) AS humidity,
    if(isfinite(p.airPressure), p.airPressure, NULL) AS air_pressure,
    if(isfinite(p.rainfall1h), p.rainfall1h, NULL) AS rainfall_1h,
    if(isfinite(p.rainfall24h), p.rainfall24h, NULL) AS rainfall_24h,
    if(isfinite(p.windDirection), p.windDirection, NULL) AS wind_direction,
    if(isfinite(p.WindSpeedAvg), p.WindSpeedAvg, NULL) AS wind_speed_avg,
    if(isfinite(p.windSpeedMax), p.windSpeedMax, NULL) AS wind_speed_max
FROM (
    SELECT *, data.decoded_payload AS p, count(*) OVER (PARTITION BY seq) AS deliveries
    FROM telemetry QUALIFY row_number() OVER (PARTITION BY seq) = 1
)"""

OBSERVATIONS = f"SELECT * FROM ({ITEMS}) WHERE ts IS NOT NULL"

DEDUPLICATED_OBSERVATIONS = (
    f"{OBSERVATIONS} QUALIFY seq = max(seq) OVER (PARTITION BY station_id, ts)"
)

NUMERIC_KEYS = f"""
WITH observations AS ({OBSERVATIONS}),
members AS (
    SELECT seq, member.key, member.type, try_cast(member.value::varchar AS double) AS number
    FROM observations, json_each(if(json_valid(extra), extra, NULL)) AS member
    WHERE regexp_matches(extra, '^\\s*[{{]')
    QUALIFY member.id = max(member.id) OVER (PARTITION BY seq, member.key)
),
declared AS (
    SELECT seq, unnest([{METRICS}]) AS number, unnest(['temperature', 'humidity', 'airPressure',
        'rainfall1h', 'rainfall24h', 'windDirection', 'WindSpeedAvg', 'windSpeedMax']) AS key
    FROM observations
)
SELECT seq, key AS metric, number AS metric_value, true AS declared
FROM declared WHERE number IS NOT NULL
UNION ALL
SELECT seq, key, number, false FROM members
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(number)
    AND key NOT IN ('date', 'time') AND key NOT IN (SELECT key FROM declared)"""

COMPASS = """['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW',
    'NW', 'NNW'][(floor(wind_direction / 22.5 + 0.5)::bigint % 16 + 16) % 16 + 1]"""

IS_ACTIVE = "station_id IN (SELECT station_id FROM stations WHERE status = 'active')"

LOADED_OBSERVATIONS = (
    f"SELECT seq, station_id, ts, received_at, {METRICS} FROM ({OBSERVATIONS})"
)

UNREADABLE_ITEMS = f"""
SELECT seq, device_id, received_at, date_text, time_text,
    CASE WHEN no_payload THEN 'no_payload' WHEN obs_date IS NULL THEN 'unreadable_date'
        ELSE 'unreadable_time' END AS reason
FROM ({ITEMS}) WHERE ts IS NULL"""

DELIVERY_QUALITY = f"""
SELECT station_id, sum(deliveries)::bigint AS deliveries, count(*) AS distinct_items,
    count(*) FILTER (no_payload) AS no_payload,
    count(*) FILTER (NOT no_payload AND ts IS NULL) AS unreadable_time,
    count(ts) AS observations, count(ts) - count(DISTINCT ts) AS resent,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late,
    count(ts) FILTER (list_count([{METRICS}]) < 8) AS incomplete
FROM ({ITEMS}) GROUP BY station_id"""

LATEST_OBSERVATIONS = f"""
SELECT station_id, seq, ts, {METRICS} FROM ({OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) = 1"""

THREE_DAY_HISTORY = f"""
WITH points AS (
    SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) AS point_no,
        seq, date_text || 'T' || time_text AS iso_time
    FROM ({OBSERVATIONS}) WHERE obs_date BETWEEN '2024-06-10' AND '2024-06-12'
)
SELECT points.*, coalesce(metric, '') AS metric, metric_value
FROM points LEFT JOIN ({NUMERIC_KEYS}) USING (seq)"""

STATION_STATUS = f"""
SELECT s.station_id, name, location, coordinates[1] AS latitude, coordinates[2] AS longitude,
    status, ts AS last_ts, temperature,
    if(status = 'active' AND ts IS NOT NULL, 'Live', 'Offline') AS link_state
FROM stations s LEFT JOIN ({LATEST_OBSERVATIONS}) o
    ON o.station_id = s.station_id AND status IS DISTINCT FROM 'development'"""

CONDITION_CARDS = rf"""
SELECT station_id, ts,
    regexp_replace(temperature::varchar, '\.0$', '') || '°C' AS temperature_text,
    regexp_replace(humidity::varchar, '\.0$', '') || '%' AS humidity_text,
    regexp_replace(air_pressure::varchar, '\.0$', '') || ' hPa' AS pressure_text,
    regexp_replace(wind_speed_avg::varchar, '\.0$', '') || ' m/s' AS wind_text,
    regexp_replace(wind_direction::varchar, '\.0$', '') || '°' AS direction_text,
    {COMPASS} AS compass,
    regexp_replace(coalesce(rainfall_1h, 0)::varchar, '\.0$', '') || ' mm' AS rain_text
FROM ({LATEST_OBSERVATIONS}) WHERE {IS_ACTIVE}"""

CHART_SERIES = f"""
SELECT station_id, metric,
    row_number() OVER (PARTITION BY station_id, metric ORDER BY ts, seq) AS point_no,
    ts, metric_value
FROM ({OBSERVATIONS}) JOIN ({NUMERIC_KEYS}) USING (seq)
WHERE declared AND metric NOT IN ('windDirection', 'windSpeedMax') AND {IS_ACTIVE}
    AND obs_date BETWEEN '2024-05-14' AND '2024-06-12'"""

POINTS_PER_RANGE = f"""
WITH ranges AS (SELECT station_id, unnest([1, 3, 7, 15, 30]) AS days FROM stations)
SELECT r.station_id, days, DATE '2024-06-12' - (days - 1) AS start_date, count(seq) AS points,
    count(seq) > 0 AS has_data
FROM ranges r LEFT JOIN ({OBSERVATIONS}) o
    ON o.station_id = r.station_id AND DATE '2024-06-12' - obs_date BETWEEN 0 AND days - 1
GROUP BY r.station_id, days"""

METRIC_CENSUS = f"""
SELECT station_id, metric, declared, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
    min(metric_value) AS min_value, max(metric_value) AS max_value
FROM ({OBSERVATIONS}) JOIN ({NUMERIC_KEYS}) USING (seq) GROUP BY ALL"""

WIND_ROSE = f"""
SELECT station_id, {COMPASS} AS compass, count(*) AS observations,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
    avg(wind_speed_avg) AS wind_mean, max(wind_speed_max) AS wind_max
FROM ({DEDUPLICATED_OBSERVATIONS}) WHERE wind_direction IS NOT NULL GROUP BY 1, 2"""

DAILY_SUMMARY = f"""
SELECT station_id, obs_date, count(*) AS observations, min(temperature) AS temperature_min,
    avg(temperature) AS temperature_mean, max(temperature) AS temperature_max,
    avg(humidity) AS humidity_mean, avg(air_pressure) AS pressure_mean,
    avg(wind_speed_avg) AS wind_mean, max(wind_speed_max) AS wind_max,
    arg_max(rainfall_24h, ts) AS rainfall_24h
FROM ({DEDUPLICATED_OBSERVATIONS}) GROUP BY ALL"""

HOURLY_SUMMARY = f"""
SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS observations,
    avg(temperature) AS temperature_mean, avg(humidity) AS humidity_mean,
    avg(air_pressure) AS pressure_mean, avg(wind_speed_avg) AS wind_mean,
    max(rainfall_1h) AS rainfall_1h_max, max(rainfall_24h) AS rainfall_24h_max
FROM ({DEDUPLICATED_OBSERVATIONS}) GROUP BY ALL"""

CLIMATE_TRENDS = f"""
WITH means AS (
    UNPIVOT (
        SELECT station_id, obs_date, avg(temperature) AS temperature, avg(humidity) AS humidity,
            avg(air_pressure) AS airPressure, avg(wind_speed_avg) AS WindSpeedAvg,
            avg(rainfall_1h) AS rainfall1h, avg(rainfall_24h) AS rainfall24h
        FROM ({DEDUPLICATED_OBSERVATIONS}) GROUP BY station_id, obs_date
    ) ON COLUMNS(* EXCLUDE (station_id, obs_date)) INTO NAME metric VALUE mean
),
slopes AS (
    SELECT station_id, metric, median((b.mean - a.mean) / (b.obs_date - a.obs_date)) AS slope
    FROM means a JOIN means b USING (station_id, metric)
    WHERE a.obs_date < b.obs_date GROUP BY station_id, metric
)
SELECT station_id, metric, count(*) AS days, min(obs_date) AS first_date,
    max(obs_date) AS last_date, if(abs(median(mean)) <= 1e-9, 0, median(mean)) AS typical_value,
    if(abs(slope) <= 1e-9, 0, slope) AS trend_per_day
FROM means LEFT JOIN slopes USING (station_id, metric) GROUP BY station_id, metric, slope"""
