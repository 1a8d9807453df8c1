"""SQL statements (DuckDB dialect) that state what some jobs return.

They run over the same Parquet tables registered as views under their table
names and serve as independent checks of the DataFrame plans.  Each constant
is named for what it computes.
"""

# Device records once per log position, parsed; readings are the usable ones.
_MESSAGES = """
WITH rec AS (
    SELECT msg_offset, any_value(t) AS t, any_value(v) AS v
    FROM lamp_messages WHERE topic = 'ods_lamp_log' GROUP BY msg_offset
), obj AS (
    SELECT msg_offset, t, v,
           CASE WHEN v IS NOT NULL AND json_valid(v) AND try(json_type(v)) = 'OBJECT' THEN v::JSON END AS j
    FROM rec
), txt AS (
    SELECT msg_offset, t, v, j IS NOT NULL AS is_object, CAST(timezone('UTC', t) AS DATE) AS dt,
           json_extract_string(j, '$.device_id') AS device_id,
           json_extract_string(j, '$.road_id') AS road_text,
           json_extract_string(j, '$.type_id') AS type_text,
           json_extract_string(j, '$.error_code') AS code_text,
           json_extract_string(j, '$.timestamp') AS ts_text
    FROM obj
), p AS (
    SELECT msg_offset, t, v, is_object, dt, device_id,
           CASE WHEN regexp_full_match(road_text, '-?[0-9]+') THEN TRY_CAST(road_text AS INTEGER) END AS road_id,
           CASE WHEN regexp_full_match(type_text, '-?[0-9]+') THEN TRY_CAST(type_text AS INTEGER) END AS type_id,
           CASE WHEN regexp_full_match(code_text, '-?[0-9]+') THEN TRY_CAST(code_text AS INTEGER) END AS error_code,
           CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_s
    FROM txt
), pr AS (
    SELECT *, coalesce(is_object AND device_id IS NOT NULL AND road_id IS NOT NULL AND type_id IS NOT NULL
                       AND error_code IS NOT NULL, false) AS is_reading
    FROM p
), r AS (SELECT * FROM pr WHERE is_reading)
"""

_GEOGRAPHY = """
, geo AS (
    SELECT rd.id AS road_id, rd.name AS road_name, rd.city_name, pv.id AS province_id, pv.name AS province_name,
           pv.area_code, pv.iso_code, rg.id AS region_id, rg.region_name
    FROM base_road rd
    JOIN base_province pv ON rd.province_id = pv.id
    JOIN base_region rg ON rg.id = TRY_CAST(pv.region_id AS BIGINT)
)
"""

MESSAGE_TOTALS = _MESSAGES + """
SELECT CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE is_reading) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_reading AND error_code = 1) AS BIGINT) AS faulty,
       CAST(count(*) - count(*) FILTER (WHERE is_reading) AS BIGINT) AS dirty
FROM pr
"""

DIRTY_SPLIT = _MESSAGES + "SELECT msg_offset, NOT is_reading AS dirty, v AS raw FROM pr"

RAW_ARCHIVE = _MESSAGES + "SELECT msg_offset, dt, road_id, v AS lines FROM pr WHERE v IS NOT NULL"

ROUTE_TO_TOPICS = _MESSAGES + """
SELECT msg_offset, CASE WHEN error_code = 1 THEN 'dwd_error_device' ELSE 'dwd_normal_device' END AS topic,
       device_id AS key, v AS value
FROM r
"""

INGEST_ROUTES = _MESSAGES + """
SELECT msg_offset, dt,
       CASE WHEN NOT is_reading THEN 'dirty' WHEN error_code = 1 THEN 'dwd_error_device' ELSE 'dwd_normal_device' END AS route,
       CASE WHEN is_reading THEN device_id END AS device_id,
       CASE WHEN is_reading THEN road_id END AS road_id
FROM pr WHERE v IS NOT NULL
"""

_FLAGS = """
, f AS (
    SELECT road_id, dt, device_id, bool_or(error_code <> 1) AS in_n,
           arg_max(error_code, (t, msg_offset)) = 1 AS in_e
    FROM r GROUP BY road_id, dt, device_id
)
"""

DAILY_CENSUS = _MESSAGES + _FLAGS + """
, d AS (
    SELECT road_id, dt, CAST(count(*) FILTER (WHERE in_n) AS BIGINT) AS normal_count,
           CAST(count(*) FILTER (WHERE in_e) AS BIGINT) AS abnormal_count,
           CAST(count(*) FILTER (WHERE in_n <> in_e) AS BIGINT) AS device_total,
           CAST(count(*) FILTER (WHERE in_n OR in_e) AS BIGINT) AS device_distinct
    FROM f GROUP BY road_id, dt
), ty AS (
    SELECT road_id, dt, CAST(count(DISTINCT type_id) AS BIGINT) AS type_count, CAST(count(*) AS BIGINT) AS readings
    FROM r GROUP BY road_id, dt
)
SELECT d.road_id, d.dt, normal_count, abnormal_count, device_total, device_distinct, type_count, readings
FROM d JOIN ty USING (road_id, dt)
"""

DEVICE_SET_SIZES = _MESSAGES + _FLAGS + """
SELECT road_id, dt, CAST(count(*) FILTER (WHERE in_n OR in_e) AS BIGINT) AS union_size,
       CAST(count(*) FILTER (WHERE in_n AND in_e) AS BIGINT) AS intersection_size,
       CAST(count(*) FILTER (WHERE in_n AND NOT in_e) AS BIGINT) AS normal_only,
       CAST(count(*) FILTER (WHERE in_e AND NOT in_n) AS BIGINT) AS faulty_only
FROM f GROUP BY road_id, dt
"""

NATIONAL_DEVICE_COUNT = _MESSAGES + _GEOGRAPHY + """
SELECT CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM r JOIN geo USING (road_id) WHERE error_code <> 1
"""

ROAD_GEOGRAPHY = "WITH x AS (SELECT 1)" + _GEOGRAPHY + "SELECT * FROM geo"

ROAD_MANAGER_VIEW = "WITH x AS (SELECT 1)" + _GEOGRAPHY + """
, m AS (
    SELECT road_name, arg_max(id, (start_time, id)) AS manager_id
    FROM base_management
    WHERE start_time <= TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-15 00:00:00' < end_time
    GROUP BY road_name
)
SELECT g.road_id, g.road_name, g.city_name, bm.name AS manager, bm.id AS manager_id, bm.start_time, bm.end_time,
       g.province_name, g.area_code, g.iso_code, g.region_name
FROM geo g LEFT JOIN m ON m.road_name = g.road_name LEFT JOIN base_management bm ON bm.id = m.manager_id
"""

KNOWN_ROAD_CHECK = _MESSAGES + """
SELECT road_id, road_id IN (SELECT CAST(id AS INTEGER) FROM base_road) AS known, CAST(count(*) AS BIGINT) AS readings
FROM pr WHERE is_object AND road_id IS NOT NULL GROUP BY road_id
"""

ROAD_STREAM_ENRICH = _MESSAGES + """
SELECT msg_offset, device_id, road_id, rd.name AS road_name, rd.city_name, rd.province_id
FROM pr JOIN base_road rd ON rd.id = pr.road_id
WHERE is_object AND device_id IS NOT NULL AND road_id IS NOT NULL
"""

DEVICE_STATUS = _MESSAGES + """
SELECT device_id, arg_max(msg_offset, (t, msg_offset)) AS msg_offset, arg_max(road_id, (t, msg_offset)) AS road_id,
       arg_max(type_id, (t, msg_offset)) AS type_id, arg_max(error_code, (t, msg_offset)) AS error_code,
       arg_max(ts_s, (t, msg_offset)) AS timestamp,
       CASE WHEN arg_max(error_code, (t, msg_offset)) = 1 THEN 'fault' ELSE 'normal' END AS status,
       max(t) AS updated_at
FROM r GROUP BY device_id
"""

# Sensor lines once per line number; clean ones parsed.
_SENSORS = """
WITH l AS (
    SELECT line_no, any_value(value) AS value, any_value(t) AS t FROM sensor_lines GROUP BY line_no
), s AS (
    SELECT line_no, value, t, string_split(value, ' ') AS parts FROM l
), c AS (
    SELECT line_no, value, t,
           coalesce(len(parts) = 3 AND length(parts[1]) > 0 AND regexp_full_match(parts[2], '-?[0-9]+(\\.[0-9]+)?')
                    AND regexp_full_match(parts[3], '-?[0-9]+'), false) AS clean, parts
    FROM s
), rd AS (
    SELECT line_no, t, parts[1] AS sensor_id, CAST(parts[2] AS DOUBLE) AS temperature,
           CAST(parts[3] AS BIGINT) AS event_ms, make_timestamp(CAST(parts[3] AS BIGINT) * 1000) AS event_time
    FROM c WHERE clean
)
"""

SENSOR_PARSE = _SENSORS + """
SELECT line_no, NOT clean AS dirty,
       CASE WHEN clean THEN parts[1] END AS sensor_id,
       CASE WHEN clean THEN CAST(parts[2] AS DOUBLE) END AS temperature,
       CASE WHEN clean THEN make_timestamp(CAST(parts[3] AS BIGINT) * 1000) END AS event_time,
       CASE WHEN clean THEN t END AS arrival,
       CASE WHEN NOT clean THEN value END AS raw
FROM c
"""

KEYED_PROFILE = _SENSORS + """
SELECT sensor_id, arg_max(temperature, (t, line_no)) AS last_temp, CAST(count(*) AS BIGINT) AS readings,
       min(temperature) AS min_temp, max(event_time) AS max_event_time
FROM rd GROUP BY sensor_id
"""

EVENT_TIMER = _SENSORS + """
SELECT DISTINCT sensor_id, event_time, event_time + INTERVAL 10 SECOND AS fire_at FROM rd
"""

WEIGHTED_AVG = _SENSORS + """
SELECT sensor_id, CASE WHEN sum(1) = 0 THEN 0.0 ELSE sum(temperature * 1) / sum(1) END AS avg_temp
FROM rd GROUP BY sensor_id
"""

THRESHOLD_TAGGING = _SENSORS + """
SELECT line_no, sensor_id, CASE WHEN temperature > 20 THEN temperature END AS temperature,
       CASE WHEN temperature > 20 THEN 'warning' ELSE 'healthy' END AS status
FROM rd
"""

RUNNING_MIN = _SENSORS + """
SELECT line_no, sensor_id, event_time,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY t, line_no ROWS UNBOUNDED PRECEDING) AS min_so_far
FROM rd
"""

RUNNING_SUM = _SENSORS + """
SELECT line_no, sensor_id,
       first_value(event_time) OVER (PARTITION BY sensor_id ORDER BY t, line_no ROWS UNBOUNDED PRECEDING) AS first_event_time,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY t, line_no ROWS UNBOUNDED PRECEDING) AS running_sum
FROM rd
"""

JUMP_ALERT = _SENSORS + """
, j AS (
    SELECT line_no, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY t, line_no) AS previous,
           temperature AS current
    FROM rd
)
SELECT * FROM j WHERE previous IS NOT NULL AND abs(current - previous) >= 1.0
"""

CUMULATIVE_STATS = _SENSORS + """
SELECT line_no, sensor_id, event_time,
       CAST(count(*) OVER w AS BIGINT) AS cnt, avg(temperature) OVER w AS avg_temp
FROM rd
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TRAILING_ROWS = _SENSORS + """
SELECT line_no, sensor_id, CAST(count(*) OVER w AS BIGINT) AS cnt, avg(temperature) OVER w AS avg_temp
FROM rd
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, line_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TUMBLING_STATS = _SENSORS + """
SELECT sensor_id, make_timestamp(CAST((floor(event_ms / 10000) + 1) * 10000 * 1000 AS BIGINT)) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt, avg(temperature) AS avg_temp
FROM rd GROUP BY sensor_id, floor(event_ms / 10000)
"""

COUNT_WINDOW_MIN = _SENSORS + """
, n AS (
    SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY t, line_no) AS rn FROM rd
)
SELECT sensor_id, CAST((rn - 1) // 14 + 1 AS BIGINT) AS group_no, min(temperature) AS min_temp
FROM n GROUP BY sensor_id, (rn - 1) // 14 HAVING count(*) = 14
"""

WORD_COUNT = """
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

MANAGER_CDC_APPLY = """
WITH e AS (
    SELECT log_pos, any_value(topic) AS topic, any_value(v) AS v FROM management_changes
    WHERE v IS NOT NULL GROUP BY log_pos
), m AS (
    SELECT log_pos, lower(json_extract_string(v, '$.op')) AS op,
           json_extract(v, '$.before') AS b, json_extract(v, '$.after') AS a
    FROM e WHERE split_part(topic, '.', 3) = 'base_management'
), k AS (
    SELECT log_pos, op, a, CAST(CASE WHEN op = 'd' THEN json_extract_string(b, '$.id')
                                     ELSE json_extract_string(a, '$.id') END AS BIGINT) AS id
    FROM m
), last AS (
    SELECT id, arg_max(op, log_pos) AS op, arg_max(a, log_pos) AS a FROM k WHERE id IS NOT NULL GROUP BY id
)
SELECT id, json_extract_string(a, '$.name') AS name, json_extract_string(a, '$.sex') AS sex,
       CAST(json_extract_string(a, '$.age') AS INTEGER) AS age, json_extract_string(a, '$.phone') AS phone,
       json_extract_string(a, '$.email') AS email, json_extract_string(a, '$.card_id') AS card_id,
       json_extract_string(a, '$.road_name') AS road_name,
       CAST(make_timestamp(CAST(json_extract_string(a, '$.start_time') AS BIGINT) * 1000) AS TIMESTAMP) AS start_time,
       CAST(make_timestamp(CAST(json_extract_string(a, '$.end_time') AS BIGINT) * 1000) AS TIMESTAMP) AS end_time
FROM last WHERE op <> 'd'
"""
