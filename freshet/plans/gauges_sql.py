"""The feed and gauge queries in DuckDB SQL, over views named after the raw tables."""

DASHBOARD_ALERT = """CASE WHEN {0} < 3 THEN 'normal' WHEN {0} < 4 THEN 'watch'
    WHEN {0} < 5 THEN 'warning' WHEN {0} >= 5 THEN 'critical' END"""

FORECAST_ALERT = """CASE WHEN {0} < 5 THEN 'normal' WHEN {0} < 6 THEN 'watch'
    WHEN {0} < 9 THEN 'warning' WHEN {0} >= 9 THEN 'critical' END"""

DECIMAL = r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast({0} AS double)) THEN try_cast({0} AS double) END"""

TIMESTAMP = r"""CASE WHEN {0} >= '0001'
    AND regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d[{1}]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_cast({0} AS timestamp) END"""

STORED_READINGS = """
SELECT station_id, ts, seq, level, if(isfinite(rain), rain, NULL) AS rain, rain_ts
FROM gauge_readings WHERE ts IS NOT NULL AND isfinite(level)
QUALIFY seq = max(seq) OVER (PARTITION BY station_id, ts)"""

CLEAN_READINGS = f"""
SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS reading_no,
    seq, level, coalesce(rain, 0) AS rain, rain_ts
FROM ({STORED_READINGS})"""

POLLS = r"""
SELECT *, coalesce(http_status >= 400, true) AS failed,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
        THEN json_extract(body, '$[*]') END AS elements,
    coalesce(len(list_filter(elements, lambda e: e IS NULL OR json_type(e) <> 'OBJECT')) > 0, true)
        AS broken
FROM feed_polls"""

FEED_ENTRIES = rf"""
WITH elements AS (
    SELECT *, unnest(elements) AS entry, generate_subscripts(elements, 1)::int AS entry_no
    FROM ({POLLS}) WHERE NOT failed AND NOT broken
),
texts AS (
    SELECT *, entry ->> '$.id.dataTime' AS time_text, entry ->> '$.dataValue' AS value_text
    FROM elements
)
SELECT poll_id, entry_no, station_id, polled_at, entry ->> '$.id.stationCode' AS station_code,
    entry ->> '$.id.datatypeCode' AS datatype_code,
    CASE WHEN regexp_full_match(time_text, '\d{{11,13}}')
        THEN make_timestamp(time_text::bigint // 1000 * 1000000)
        ELSE {TIMESTAMP.format("time_text[:19]", "T")}
    END AS ts,
    {DECIMAL.format("value_text")} AS level
FROM texts"""

LEVEL_ENTRIES = f"""
SELECT * FROM ({FEED_ENTRIES}) WHERE station_code = station_id AND datatype_code = 'HHS'"""

USABLE_ENTRIES = f"{LEVEL_ENTRIES} AND ts IS NOT NULL AND level IS NOT NULL"

FIRST_ARRIVALS = f"""{USABLE_ENTRIES}
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY poll_id, entry_no) = 1"""

NEW_ENTRIES = (
    f"FROM ({FIRST_ARRIVALS}) ANTI JOIN ({STORED_READINGS}) USING (station_id, ts)"
)

APPENDED_READINGS = (
    f"SELECT station_id, ts, level, poll_id, polled_at FROM ({NEW_ENTRIES})"
)

ADMISSIONS = f"""
SELECT poll_id, entry_no, e.station_id, e.ts, e.level, n.ts IS NOT NULL AS should_append,
    CASE WHEN e.station_code IS DISTINCT FROM e.station_id
            OR e.datatype_code IS DISTINCT FROM 'HHS' THEN 'filtered_out'
        WHEN e.ts IS NULL OR e.level IS NULL THEN 'no_valid_data'
        WHEN n.ts IS NULL THEN 'duplicate_timestamp'
        ELSE 'new_timestamp'
    END AS reason
FROM ({FEED_ENTRIES}) e LEFT JOIN ({NEW_ENTRIES}) n USING (poll_id, entry_no)"""

LATEST_TWO_ENTRIES = f"""
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC)::int AS recency,
    ts, level, poll_id
FROM ({FIRST_ARRIVALS}) QUALIFY recency <= 2"""

FIRST_ENTRIES = f"""
SELECT poll_id, station_id, coalesce(e.ts, date_trunc('second', polled_at)) AS ts,
    nullif(level, 0) AS level, e.ts IS NULL AS time_guessed,
    (count(*) OVER (PARTITION BY poll_id) - 1)::int AS entries_ignored
FROM ({LEVEL_ENTRIES}) e QUALIFY entry_no = min(entry_no) OVER (PARTITION BY poll_id)"""

REVISED_ENTRIES = f"""
SELECT station_id, ts, count(*) AS deliveries,
    first(level ORDER BY poll_id, entry_no) AS first_level,
    last(level ORDER BY poll_id, entry_no) AS last_level,
    last(polled_at ORDER BY poll_id, entry_no) AS last_polled_at, max(level) - min(level) AS spread
FROM ({USABLE_ENTRIES}) GROUP BY station_id, ts HAVING count(DISTINCT level) > 1"""

POLL_HEALTH = f"""
WITH gains AS (
    SELECT poll_id, count(*) AS gained,
        max(floor((epoch_us(polled_at) - epoch_us(ts)) / 1e6))::bigint AS delay
    FROM ({NEW_ENTRIES}) GROUP BY poll_id
),
endings AS (
    SELECT *,
        CASE WHEN failed THEN 'failed' WHEN broken THEN 'broken' WHEN len(elements) = 0 THEN 'empty'
            WHEN gained > 0 THEN 'fresh' ELSE 'stale' END AS ending
    FROM ({POLLS}) LEFT JOIN gains USING (poll_id)
)
SELECT station_id, polled_at::date AS poll_date, count(*) AS polls,
    count(*) FILTER (ending = 'failed') AS failed_polls,
    count(*) FILTER (ending = 'broken') AS broken_polls,
    count(*) FILTER (ending = 'empty') AS empty_polls,
    count(*) FILTER (ending = 'fresh') AS fresh_polls,
    count(*) FILTER (ending = 'stale') AS stale_polls,
    coalesce(sum(gained), 0)::bigint AS new_readings, max(delay) AS max_delay_seconds
FROM endings GROUP BY ALL"""

EXTENDED_HISTORY = f"""
SELECT station_id, ts, level, rain, rain_ts, 'history' AS origin FROM ({STORED_READINGS})
UNION ALL
SELECT station_id, ts, level, NULL, NULL, 'feed' FROM ({NEW_ENTRIES})"""

CORRECTED_HISTORY = f"""
WITH last_arrivals AS ({USABLE_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY poll_id DESC, entry_no DESC) = 1
)
SELECT station_id, ts, coalesce(e.level, r.level) AS level, r.level AS previous_level, rain,
    CASE WHEN r.level IS NULL THEN 'inserted' WHEN e.level <> r.level THEN 'corrected'
        ELSE 'unchanged' END AS change
FROM ({STORED_READINGS}) r FULL JOIN last_arrivals e USING (station_id, ts)"""

CSV_LINES = r"""
WITH files AS (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n'),
        lambda line: line <> ''
    ) AS lines
    FROM gauge_files
)
SELECT file_id, station_id, generate_subscripts(lines, 1) - 1 AS record_no,
    list_transform(
        regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda cell: regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1')
    ) AS cells
FROM files"""

CSV_RECORDS = f"""
WITH records AS ({CSV_LINES}),
named AS (
    SELECT r.*, trim(r.cells[list_position(h.cells, 'date_level')], ' ') AS ts_text,
        trim(r.cells[list_position(h.cells, 'date_rain')], ' ') AS rain_ts_text,
        r.cells[list_position(h.cells, 'level')] AS level_text,
        r.cells[list_position(h.cells, 'rain')] AS rain_text
    FROM records r JOIN records h ON h.file_id = r.file_id AND h.record_no = 0 AND r.record_no > 0
)
SELECT file_id, record_no, station_id, {TIMESTAMP.format("ts_text", " T")} AS ts,
    {DECIMAL.format("level_text")} AS level, coalesce({DECIMAL.format("rain_text")}, 0) AS rain,
    {TIMESTAMP.format("rain_ts_text", " T")} AS rain_ts
FROM named WHERE ts IS NOT NULL AND level IS NOT NULL"""

FILE_CONTENTS = f"""
WITH files AS (
    SELECT file_id, max(record_no) AS records, arg_min(cells, record_no) AS header
    FROM ({CSV_LINES}) GROUP BY file_id
),
readable AS (
    SELECT file_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({CSV_RECORDS}) GROUP BY file_id
)
SELECT file_id, station_id,
    nullif(concat_ws(',', if(list_contains(header, 'level'), NULL, 'level'),
        if(list_contains(header, 'date_level'), NULL, 'date_level')), '') AS missing_columns,
    coalesce(n, 0) AS readable_records,
    if(missing_columns IS NULL, records - readable_records, 0) AS unreadable_records,
    first_ts, last_ts
FROM gauge_files LEFT JOIN files USING (file_id) LEFT JOIN readable USING (file_id)"""

BACKFILLED_READINGS = f"""
SELECT station_id, ts, level, rain, rain_ts, file_id, record_no
FROM ({CSV_RECORDS}) ANTI JOIN ({STORED_READINGS}) USING (station_id, ts)
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY file_id, record_no) = 1"""

DATASET_SUMMARY = """
SELECT station_id, count(*) AS total_rows, count(*) FILTER (isfinite(level)) AS level_rows,
    last(level ORDER BY seq) FILTER (isfinite(level)) AS last_level,
    last(ts ORDER BY seq) FILTER (isfinite(level)) AS last_level_ts,
    coalesce(last(rain ORDER BY seq) FILTER (isfinite(rain)), 0) AS last_rain,
    if(bool_or(isfinite(rain)), last(rain_ts ORDER BY seq) FILTER (isfinite(rain)), last_level_ts)
        AS last_rain_ts
FROM gauge_readings GROUP BY station_id"""

SERIES_PROFILES = f"""
SELECT station_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS latest_ts,
    min(level) AS min_level, max(level) AS max_level, arg_max(level, ts) AS latest_level,
    {FORECAST_ALERT.format("latest_level")} AS alert
FROM ({STORED_READINGS}) GROUP BY station_id"""

GAPS = f"""
SELECT station_id, lag(ts) OVER w AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 3.6e9 AS gap_hours,
    lag(level) OVER w AS level_before, level AS level_after
FROM ({STORED_READINGS}) WINDOW w AS (PARTITION BY station_id ORDER BY ts) QUALIFY gap_hours > 1"""

ALERT_LEVELS = f"""
SELECT *, {DASHBOARD_ALERT.format("level")} AS dashboard_alert,
    {FORECAST_ALERT.format("level")} AS forecast_alert
FROM (SELECT seq, station_id, ts, if(isfinite(level), level, NULL) AS level FROM gauge_readings)"""

FLOOD_SNAPSHOT = f"""
SELECT station_id, ts, level, {DASHBOARD_ALERT.format("level")} AS alert,
    coalesce(level - lag(level, 6) OVER w, 0) AS level_change_6h,
    sum(rain) OVER (w ROWS 23 PRECEDING) AS rain_sum_24h
FROM ({CLEAN_READINGS})
WINDOW w AS (PARTITION BY station_id ORDER BY ts) QUALIFY lead(ts) OVER w IS NULL"""

FLOOD_EPISODES = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (level < 3) OVER w AS episode, lead(ts) OVER w AS next_ts
    FROM ({STORED_READINGS}) WINDOW w AS (PARTITION BY station_id ORDER BY ts)
)
SELECT station_id, min(ts) AS start_ts, max(ts) AS last_ts,
    last(next_ts ORDER BY ts) AS cleared_ts, count(*) AS readings, max(level) AS peak_level,
    first(ts ORDER BY level DESC, ts) AS peak_ts,
    {DASHBOARD_ALERT.format("peak_level")} AS peak_alert
FROM marked WHERE level >= 3 GROUP BY station_id, episode"""

ALERT_CHANGES = f"""
WITH live AS (
    SELECT *, {DASHBOARD_ALERT.format("level")} AS alert
    FROM gauge_readings WHERE ts IS NOT NULL AND isfinite(level)
    QUALIFY ts = max(ts) OVER (PARTITION BY station_id ORDER BY seq)
)
SELECT seq, station_id, ts, level,
    lag(alert, 1, 'normal') OVER (PARTITION BY station_id ORDER BY seq) AS previous_alert, alert
FROM live QUALIFY alert <> previous_alert"""

SEASON_SUMMARY = f"""
SELECT station_id, year(ts)::int AS year, (month(ts) BETWEEN 6 AND 9)::int AS is_monsoon,
    count(*) AS readings, avg(rain) AS rain_mean, max(rain) AS rain_max,
    avg(level) AS level_mean, max(level) AS level_max,
    count(*) FILTER (rain > 10) AS heavy_rain_readings,
    count(*) FILTER (rain > 25) AS extreme_rain_readings,
    count(*) FILTER (level > 5) AS above_normal_readings,
    count(*) FILTER (level > 6) AS above_watch_readings
FROM ({CLEAN_READINGS}) GROUP BY ALL"""

RAIN_RESPONSE = f"""
WITH hourly AS (
    SELECT station_id, date_trunc('hour', ts) AS start, arg_max(level, ts) AS level,
        avg(rain) AS rain
    FROM ({STORED_READINGS}) GROUP BY ALL
),
lagged AS (
    SELECT own.station_id, date_diff('hour', wet.start, own.start)::int AS lag_hours,
        own.level - previous.level AS rise, wet.rain
    FROM hourly own
    JOIN hourly previous
        ON previous.station_id = own.station_id AND previous.start = own.start - INTERVAL 1 HOUR
    JOIN hourly wet ON wet.station_id = own.station_id
        AND wet.start BETWEEN own.start - INTERVAL 24 HOUR AND own.start AND wet.rain IS NOT NULL
)
SELECT station_id, lag_hours, count(*) AS hours, corr(rise, rain) AS correlation,
    regr_slope(rise, rain) AS rise_per_mm
FROM lagged GROUP BY station_id, lag_hours
HAVING count(*) >= 24 AND least(stddev_pop(rain), stddev_pop(rise)) > 1e-9
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY round(correlation, 9) DESC, lag_hours
) = 1"""

FLATLINED_LEVELS = f"""
WITH standing AS (
    SELECT * FROM ({STORED_READINGS})
    QUALIFY count(DISTINCT level) OVER (PARTITION BY station_id ORDER BY ts DESC) = 1
),
spells AS (
    SELECT station_id, level, min(ts) AS unchanged_since,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS hours, count(*) AS readings,
        count(*) FILTER (rain > 0) AS rainy_readings
    FROM standing GROUP BY station_id, level
)
SELECT *, if(hours >= 24 AND readings >= 12, if(level = 0, 'dry', 'stuck'), 'moving') AS state
FROM spells"""
