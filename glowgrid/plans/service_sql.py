"""SQL statements (DuckDB dialect) that state what the service reports return; see :mod:`glowgrid.plans.sql`."""

from glowgrid.plans.sql import _GEOGRAPHY, _MESSAGES

OUTAGES = _MESSAGES + """
, s AS (
    SELECT *, lead(t) OVER w AS next_t,
           sum(CASE WHEN error_code <> 1 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS healthy_before
    FROM r WINDOW w AS (PARTITION BY device_id ORDER BY t, msg_offset)
)
SELECT arg_min(msg_offset, (t, msg_offset)) AS start_offset, device_id, arg_min(road_id, (t, msg_offset)) AS road_id,
       min(t) AS started_at, CASE WHEN bool_or(next_t IS NULL) THEN NULL ELSE max(next_t) END AS ended_at, count(*) AS faults,
       (CASE WHEN bool_or(next_t IS NULL) THEN NULL ELSE epoch_us(max(next_t)) END - epoch_us(min(t))) / 1000000.0 AS duration_s
FROM s WHERE error_code = 1 GROUP BY device_id, healthy_before
"""

SILENCE_ALARMS = _MESSAGES + """
, s AS (SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t, msg_offset) AS next_t FROM r)
SELECT msg_offset AS last_offset, device_id, road_id, t AS last_seen, t + INTERVAL 24 HOUR AS raised_at, next_t AS back_at
FROM s WHERE t + INTERVAL 24 HOUR <= (SELECT max(t) FROM r) AND (next_t IS NULL OR next_t > t + INTERVAL 24 HOUR)
"""

AVAILABILITY = _MESSAGES + """
, s AS (
    SELECT road_id, error_code, epoch_us(t) AS a,
           epoch_us(coalesce(lead(t) OVER (PARTITION BY device_id ORDER BY t, msg_offset), (SELECT max(t) FROM r))) AS b
    FROM r
), d AS (SELECT CAST(i AS BIGINT) * 86400000000 AS lo FROM range(20500, 20600) x(i)
), parts AS (
    SELECT road_id, error_code, lo, greatest(0, least(b, a + 86400000000, lo + 86400000000) - greatest(a, lo)) AS heard,
           least(b, lo + 86400000000) - greatest(a, lo) AS whole
    FROM s JOIN d ON lo < b AND a < lo + 86400000000 WHERE b > a
), g AS (
    SELECT road_id, CAST(make_timestamp(lo) AS DATE) AS dt, coalesce(sum(heard) FILTER (WHERE error_code <> 1), 0) / 1000000.0 AS healthy_s,
           coalesce(sum(heard) FILTER (WHERE error_code = 1), 0) / 1000000.0 AS faulty_s, sum(whole - heard) / 1000000.0 AS silent_s
    FROM parts GROUP BY road_id, lo
)
SELECT *, healthy_s / (healthy_s + faulty_s + silent_s) AS availability FROM g
"""

FAULT_RATES = _MESSAGES + _GEOGRAPHY + """
SELECT r.road_id, r.dt, any_value(g.road_name), any_value(g.city_name), any_value(g.province_name), any_value(g.region_name),
       any_value((SELECT arg_max(name, (start_time, id)) FROM base_management m WHERE m.road_name = g.road_name
                  AND start_time <= TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-15 00:00:00' < end_time)) AS manager,
       count(*) AS readings, count(*) FILTER (WHERE error_code = 1) AS faulty, count(*) FILTER (WHERE error_code = 1) / count(*) AS fault_rate
FROM r JOIN geo g ON g.road_id = r.road_id GROUP BY r.road_id, r.dt
"""

REPEATED_FAULTS = _MESSAGES + """
SELECT road_id, CAST(date_trunc('month', dt) AS DATE) AS month, device_id, count(DISTINCT dt) AS fault_days, count(*) AS faults, max(t) AS last_fault
FROM r WHERE error_code = 1 GROUP BY ALL HAVING count(DISTINCT dt) >= 3
"""

WEEKLY_DEVICES = _MESSAGES + """
SELECT road_id, CAST(date_trunc('week', dt) AS DATE) AS week_start, count(DISTINCT device_id) AS devices FROM r GROUP BY ALL
"""

FAULT_POLLS = _MESSAGES + """
, polls AS (SELECT to_timestamp(i * 180) AS p FROM range(CAST(epoch(TIMESTAMP '2026-02-28') AS BIGINT) // 180, CAST(epoch(TIMESTAMP '2026-04-03') AS BIGINT) // 180) x(i))
, f AS (SELECT msg_offset, device_id, road_id, t, ts_s FROM r WHERE error_code = 1)
SELECT f.msg_offset, any_value(device_id), any_value(road_id), min(p) AS first_poll, count(p) AS polls
FROM f LEFT JOIN polls ON t <= p AND epoch(p) < ts_s + 300 GROUP BY f.msg_offset
"""

DATA_QUALITY = _MESSAGES + """
, m AS (
    SELECT pr.*, epoch_us(t) AS us,
           NOT (""" + " AND ".join(
    f"coalesce(regexp_full_match(json_extract_string(v, '$.values.{m}'), '-?[0-9]+(\\.[0-9]+)?'), false)"
    for m in ("voltage", "temperature", "humidity", "lighting", "PM2_5", "CO_2")) + """) AS bad_measures,
           row_number() OVER (PARTITION BY v ORDER BY t, msg_offset) AS nth
    FROM pr WHERE is_object
), c AS (
    SELECT dt, unnest([
        {'c': 'device_id', 'bad': device_id IS NULL}, {'c': 'road_id', 'bad': road_id IS NULL}, {'c': 'type_id', 'bad': type_id IS NULL},
        {'c': 'error_code', 'bad': error_code IS NULL}, {'c': 'timestamp', 'bad': ts_s IS NULL},
        {'c': 'unknown_road', 'bad': road_id IS NOT NULL AND road_id NOT IN (SELECT id FROM base_road)},
        {'c': 'unknown_type', 'bad': type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM base_device_type)},
        {'c': 'measures', 'bad': bad_measures}, {'c': 'late', 'bad': ts_s IS NOT NULL AND ts_s * 1000000 < us - 60000000},
        {'c': 'clock_ahead', 'bad': ts_s IS NOT NULL AND ts_s * 1000000 > us}, {'c': 'repeated', 'bad': nth > 1}]) AS u
    FROM m
    UNION ALL SELECT dt, {'c': 'payload', 'bad': NOT is_object} FROM pr
), days AS (SELECT dt, count(*) AS records FROM pr GROUP BY dt
), checks AS (SELECT DISTINCT u.c AS name FROM c)
SELECT days.dt, checks.name, records, (SELECT count(*) FROM c WHERE c.dt = days.dt AND u.c = checks.name AND u.bad) AS failed FROM days, checks
"""

_VERSIONS = """
WITH e AS (
    SELECT log_pos, any_value(topic) AS topic, any_value(v) AS v FROM management_changes WHERE v IS NOT NULL GROUP BY log_pos
), k AS (
    SELECT log_pos, json_extract_string(v, '$.op') AS op, json_extract(v, '$.after') AS a,
           make_timestamptz(CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) * 1000) AS ts,
           CAST(coalesce(json_extract_string(v, '$.after.id'), json_extract_string(v, '$.before.id')) AS BIGINT) AS id
    FROM e WHERE split_part(topic, '.', 3) = 'base_management'
), h AS (
    SELECT log_pos, op, id, json_extract_string(a, '$.name') AS name, json_extract_string(a, '$.sex') AS sex,
           CAST(json_extract_string(a, '$.age') AS INTEGER) AS age, json_extract_string(a, '$.phone') AS phone,
           json_extract_string(a, '$.email') AS email, json_extract_string(a, '$.card_id') AS card_id, json_extract_string(a, '$.road_name') AS road_name,
           make_timestamp(CAST(json_extract_string(a, '$.start_time') AS BIGINT) * 1000) AS start_time,
           make_timestamp(CAST(json_extract_string(a, '$.end_time') AS BIGINT) * 1000) AS end_time,
           ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY log_pos) AS valid_to
    FROM k
), ver AS (SELECT * EXCLUDE (op) FROM h WHERE op <> 'd')
"""

MANAGER_HISTORY = _VERSIONS + "SELECT * FROM ver"

MANAGER_FAULTS = _MESSAGES + _VERSIONS.replace("WITH e AS", ", e AS", 1) + """
, f AS (SELECT r.*, b.name AS road FROM r JOIN base_road b ON b.id = r.road_id WHERE error_code = 1)
SELECT ver.id AS manager_id, CAST(date_trunc('week', f.dt) AS DATE) AS week_start,
       any_value((SELECT arg_max(name, log_pos) FROM ver x WHERE x.id = ver.id)) AS manager,
       count(DISTINCT msg_offset) AS faults, count(DISTINCT device_id) AS devices
FROM f JOIN ver ON ver.road_name = f.road AND valid_from <= t AND (valid_to IS NULL OR t < valid_to)
     AND start_time <= timezone('UTC', t) AND timezone('UTC', t) < end_time
GROUP BY ver.id, CAST(date_trunc('week', f.dt) AS DATE)
"""
