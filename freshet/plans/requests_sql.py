"""The request queries in DuckDB SQL, over views named after the raw tables."""

from freshet.plans.weather_sql import ITEMS, METRICS, OBSERVATIONS, PADDING

FORM_ERRORS = r"""
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN try_cast(start_date AS date) END AS first_day,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN try_cast(end_date AS date) END AS last_day
    FROM request_forms
),
errors AS (
    SELECT form_id,
        CASE WHEN coalesce(email, '') = '' THEN 'Email is required' END AS email_error,
        CASE WHEN first_day IS NULL THEN 'Start date is required' END AS start_date_error,
        CASE WHEN last_day IS NULL THEN 'End date is required'
            WHEN first_day > last_day THEN 'End date must be after start date'
        END AS end_date_error,
        CASE WHEN coalesce(purpose, '') = '' THEN 'Purpose is required' END AS purpose_error
    FROM dated
)
SELECT form_id,
    coalesce(email_error, start_date_error, end_date_error, purpose_error) IS NULL AS is_valid,
    * EXCLUDE (form_id)
FROM errors"""

HEADER = """array_to_string(['date', 'time'] || list_filter(
    ['temperature', 'humidity', 'airPressure', 'rainfall1h', 'rainfall24h', 'windDirection',
        'WindSpeedAvg', 'windSpeedMax'],
    lambda name: coalesce(len(data_parameters), 0) = 0 OR list_contains(data_parameters, name)
), ',')"""

REQUEST_ITEMS = f"""
SELECT request_id, i.* EXCLUDE (station_id)
FROM data_requests r JOIN ({ITEMS}) i
    ON i.station_id = trim(r.station_id, {PADDING}) AND obs_date BETWEEN start_date AND end_date"""

EXTRACT_PREVIEWS = f"""
SELECT request_id, status, count(seq) AS records, min(obs_date) AS first_date,
    max(obs_date) AS last_date, any_value({HEADER}) AS header
FROM data_requests LEFT JOIN ({REQUEST_ITEMS}) USING (request_id) GROUP BY request_id, status"""

DELIVERIES = f"""
SELECT request_id, min(call_id) AS call_id, arg_min(called_at, call_id) AS approved_at,
    email AS recipient, records AS records_sent, count(*) - 1 AS repeat_calls
FROM approval_calls
JOIN data_requests USING (request_id)
JOIN ({EXTRACT_PREVIEWS}) USING (request_id, status)
WHERE request_id <> '' AND status <> 'approved' AND records > 0
GROUP BY request_id, email, records"""

CALL_OUTCOMES = f"""
SELECT c.call_id, c.request_id,
    CASE WHEN coalesce(c.request_id, '') = '' THEN 'missing_id'
        WHEN r.request_id IS NULL THEN 'not_found'
        WHEN status = 'approved' OR d.call_id < c.call_id THEN 'already_approved'
        WHEN d.call_id IS NULL THEN 'no_data'
        ELSE 'approved'
    END AS outcome,
    if(outcome = 'approved', d.records_sent, NULL) AS records_sent,
    if(outcome = 'approved', email, NULL) AS recipient
FROM approval_calls c
LEFT JOIN data_requests r ON r.request_id = c.request_id
LEFT JOIN ({DELIVERIES}) d ON d.request_id = c.request_id"""

EXTRACT_RECORDS = f"""
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY obs_date, coalesce(time_text, ''), seq
    ) AS line_no,
    'weather_data_' || start_date || '_to_' || end_date || '.csv' AS file_name,
    {HEADER} AS header, date_text AS obs_date, nullif(time_text, '') AS obs_time,
    if(contains(header, 'temperature'), temperature, NULL) AS temperature,
    if(contains(header, 'humidity'), humidity, NULL) AS humidity,
    if(contains(header, 'airPressure'), air_pressure, NULL) AS air_pressure,
    if(contains(header, 'rainfall1h'), rainfall_1h, NULL) AS rainfall_1h,
    if(contains(header, 'rainfall24h'), rainfall_24h, NULL) AS rainfall_24h,
    if(contains(header, 'windDirection'), wind_direction, NULL) AS wind_direction,
    if(contains(header, 'WindSpeedAvg'), wind_speed_avg, NULL) AS wind_speed_avg,
    if(contains(header, 'windSpeedMax'), wind_speed_max, NULL) AS wind_speed_max
FROM data_requests JOIN ({REQUEST_ITEMS}) USING (request_id)
WHERE request_id IN (SELECT request_id FROM ({DELIVERIES}))"""

MERGED_STATUSES = f"""
SELECT request_id, email, station_id, request_timestamp, status AS previous_status,
    if(call_id IS NULL, status, 'approved') AS status, call_id, approved_at
FROM data_requests LEFT JOIN ({DELIVERIES}) USING (request_id)"""

STATION_RESPONSES = f"""
WITH named AS (
    SELECT device_id AS id, NULL::bigint AS records_sent, false AS is_pending FROM telemetry
    UNION ALL SELECT station_id, NULL, false FROM stations
    UNION ALL SELECT station_id, NULL, is_valid
        FROM request_forms JOIN ({FORM_ERRORS}) USING (form_id)
    UNION ALL SELECT station_id, records_sent, status = 'pending' AND records_sent IS NULL
        FROM data_requests LEFT JOIN ({DELIVERIES}) USING (request_id)
),
handled AS (
    SELECT trim(id, {PADDING}) AS station_id, count(records_sent) AS extracts,
        coalesce(sum(records_sent), 0)::bigint AS records_sent,
        count(*) FILTER (is_pending) AS pending_requests
    FROM named WHERE id IS NOT NULL GROUP BY 1
),
hidden AS (SELECT station_id FROM stations WHERE status = 'development'),
shown AS (
    SELECT *, count(*) FILTER (obs_date BETWEEN '2024-06-10' AND '2024-06-12')
        OVER (PARTITION BY station_id) AS history_points
    FROM ({OBSERVATIONS}) ANTI JOIN hidden USING (station_id)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT station_id,
    CASE WHEN station_id IN (FROM hidden) THEN 'under_development'
        WHEN ts IS NULL THEN 'no_data' ELSE 'ok' END AS outcome,
    ts, {METRICS}, history_points, extracts, records_sent, pending_requests
FROM handled LEFT JOIN shown USING (station_id)"""

RESPONSES_FROM_ARCHIVE = f"""
WITH approving AS (
    SELECT call_id, request_id, called_at
    FROM approval_calls JOIN data_requests USING (request_id)
    JOIN (
        SELECT request_id, min(received_at) AS first_arrival FROM ({REQUEST_ITEMS}) GROUP BY 1
    ) USING (request_id)
    WHERE request_id <> '' AND status <> 'approved' AND called_at >= first_arrival
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY called_at, call_id) = 1
),
lines AS (
    SELECT *, received_at <= called_at AS is_sent, {HEADER} AS header,
        list_count(list_where([{METRICS}], list_transform(
            ['temperature', 'humidity', 'airPressure', 'rainfall1h', 'rainfall24h',
                'windDirection', 'WindSpeedAvg', 'windSpeedMax'],
            lambda name: contains({HEADER}, name)
        ))) AS cells
    FROM approving JOIN data_requests USING (request_id) JOIN ({REQUEST_ITEMS}) USING (request_id)
),
files AS (
    SELECT call_id, email AS recipient,
        'weather_data_' || start_date || '_to_' || end_date || '.csv' AS file_name, header,
        count(*) FILTER (is_sent) AS records_sent,
        (sum(cells) FILTER (is_sent))::bigint AS values_sent,
        min(obs_date) FILTER (is_sent) AS first_date, max(obs_date) FILTER (is_sent) AS last_date,
        count(*) FILTER (NOT is_sent) AS later_items
    FROM lines GROUP BY ALL
)
SELECT c.call_id, c.request_id,
    CASE WHEN coalesce(c.request_id, '') = '' THEN 'missing_id'
        WHEN r.request_id IS NULL THEN 'not_found'
        WHEN a.call_id = c.call_id THEN 'approved'
        WHEN status = 'approved' OR a.called_at <= c.called_at THEN 'already_approved'
        ELSE 'no_data'
    END AS outcome,
    files.* EXCLUDE (call_id)
FROM approval_calls c
LEFT JOIN data_requests r ON r.request_id = c.request_id
LEFT JOIN approving a ON a.request_id = c.request_id
LEFT JOIN files ON files.call_id = c.call_id"""
