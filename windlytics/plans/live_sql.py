"""Reference SQL (DuckDB dialect) stating what the message, response and index jobs return.

Views are named after the landed tables. Streaming jobs are stated by their final result over
the whole topic. The test suite compares each constant with the job of the same name.
"""

from windlytics.plans.archive_sql import READING_CTES, STATION_CTES

DECIMAL = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
INTEGER = r"'\s*[+-]?[0-9]+\s*'"

# Every message of the topic with its fields typed, and the valid ones.
MESSAGE_CTES = f"""
msg AS (
  SELECT "partition", "offset", broker_time, value, string_split(value, ',') AS f FROM wind_messages
), msg_typed AS (
  SELECT "partition", "offset", broker_time, value, f,
         CASE WHEN regexp_full_match(f[1], {DECIMAL}) THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(f[2], {DECIMAL}) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[3], {INTEGER}) THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS wind,
         f[4] AS date, f[5] AS time, f[1] AS lon_text, f[2] AS lat_text,
         CASE WHEN regexp_full_match(f[4], '[0-9]{{8}}') AND regexp_full_match(f[5], '[0-9]{{6}}')
              THEN try_strptime(f[4] || f[5], '%Y%m%d%H%M%S') END AS event_time
  FROM msg
), valid AS (
  SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay_s FROM msg_typed
  WHERE value IS NOT NULL AND len(f) = 5 AND lon IS NOT NULL AND lat IS NOT NULL AND event_time IS NOT NULL
)"""


def _windows(ts: str, length_s: int, slide_s: int) -> str:
    """Window starts of a row: the ``length / slide`` slide-aligned starts covering ``ts``."""
    k = length_s // slide_s
    step = slide_s * 1_000_000
    return (f"make_timestamp((epoch_us({ts}) // {step} - k) * {step}) AS window_start, "
            f"make_timestamp((epoch_us({ts}) // {step} - k) * {step} + {length_s * 1_000_000}) AS window_end "
            f"FROM {{src}} CROSS JOIN range({k}) AS shifts(k)")


STOKE = """CASE WHEN sd_wind IS NULL THEN NULL
            WHEN 0.0625 * mean_wind * mean_wind + 15 * mean_wind - 125 > 0
            THEN (0.0625 * mean_wind * mean_wind + 15 * mean_wind - 125) / (1 + sd_wind)
            ELSE 0.0 END"""


def _sliding_stoke(src: str, ts: str) -> str:
    return f"""
SELECT lon, lat, window_start, window_end, n, mean_wind, sd_wind, {STOKE} AS stoke FROM (
  SELECT lon, lat, window_start, window_end, count(wind) AS n, avg(wind) AS mean_wind, stddev_samp(wind) AS sd_wind
  FROM (SELECT lon, lat, wind, {_windows(ts, 600, 300).format(src=src)})
  GROUP BY lon, lat, window_start, window_end)"""


MESSAGE_PARSE_SQL = "WITH" + MESSAGE_CTES + """
SELECT "partition", "offset", broker_time, lon, lat, wind, date, time, event_time FROM valid"""

MESSAGE_REJECTS_SQL = "WITH" + MESSAGE_CTES + """
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN len(f) <> 5 THEN 'field_count'
            WHEN lon IS NULL OR lat IS NULL THEN 'bad_coordinate' ELSE 'bad_time' END AS reason
FROM msg_typed
WHERE value IS NULL OR len(f) <> 5 OR lon IS NULL OR lat IS NULL OR event_time IS NULL"""

LIVE_OBSERVATION_INGEST_SQL = "WITH" + MESSAGE_CTES + """
SELECT "partition", "offset", [lon, lat] AS location, date, time, wind FROM valid"""

LATE_MESSAGES_SQL = "WITH" + MESSAGE_CTES + """
SELECT "partition", "offset", lon, lat, event_time, broker_time, delay_s FROM valid WHERE delay_s > 600"""

MESSAGE_ARRIVAL_LAG_SQL = "WITH" + MESSAGE_CTES + """
SELECT make_timestamp((epoch_us(broker_time) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS n_messages, count(*) FILTER (WHERE delay_s > 600) AS n_late,
       count(*) FILTER (WHERE delay_s < 0) AS n_early, max(delay_s) AS max_delay_s, avg(delay_s) AS mean_delay_s
FROM valid GROUP BY 1"""

LOCATION_SPELLINGS_SQL = "WITH" + MESSAGE_CTES + """
SELECT lon, lat, list_sort(list_distinct(list(lon_text || ',' || lat_text))) AS spellings, count(*) AS n_messages
FROM valid GROUP BY lon, lat HAVING count(DISTINCT lon_text || ',' || lat_text) >= 2"""

WIND_STATS_BY_LOCATION_SQL = "WITH" + MESSAGE_CTES + """
SELECT lon, lat, count(wind) AS n, sum(wind) AS sum_wind, avg(wind) AS mean_wind, stddev_samp(wind) AS sd_wind
FROM valid GROUP BY lon, lat"""

MIN_SAMPLE_SCORES_SQL = "WITH" + MESSAGE_CTES + f"""
SELECT lon, lat, n, mean_wind, sd_wind, {STOKE} AS stoke FROM (
  SELECT lon, lat, count(wind) AS n, avg(wind) AS mean_wind, stddev_samp(wind) AS sd_wind
  FROM valid GROUP BY lon, lat) WHERE n >= 3"""

WIND_SQUARED_DEVIATIONS_SQL = "WITH" + MESSAGE_CTES + """
, stats AS (SELECT lon, lat, avg(wind) AS mean_wind, count(wind) AS n FROM valid WHERE wind IS NOT NULL GROUP BY lon, lat)
SELECT v."partition", v."offset", v.lon, v.lat, v.wind, s.mean_wind, s.n, (v.wind - s.mean_wind) ^ 2 AS sq_dev
FROM valid v JOIN stats s USING (lon, lat) WHERE v.wind IS NOT NULL"""

LIVE_STOKE_SCORES_SQL = "WITH" + MESSAGE_CTES + _sliding_stoke("valid", "broker_time")

EVENT_TIME_STOKE_SQL = "WITH" + MESSAGE_CTES + ", on_time AS (SELECT * FROM valid WHERE delay_s <= 600)" + \
    _sliding_stoke("on_time", "event_time")

LATEST_SCORE_UPSERT_SQL = "WITH" + MESSAGE_CTES + ", scores AS (" + _sliding_stoke("valid", "broker_time") + """)
SELECT lon, lat, max(window_start) AS window_start, arg_max(window_end, window_start) AS window_end,
       arg_max(stoke, window_start) AS stoke
FROM scores WHERE stoke IS NOT NULL GROUP BY lon, lat"""

SLIDING_WIND_SUM_SQL = "WITH" + MESSAGE_CTES + f"""
SELECT lon, lat, window_start, window_end, count(wind) AS n, sum(wind) AS sum_wind
FROM (SELECT lon, lat, wind, {_windows("broker_time", 60, 10).format(src="valid")})
GROUP BY lon, lat, window_start, window_end"""

SLIDING_WIND_SUM_GLOBAL_SQL = "WITH" + MESSAGE_CTES + f"""
SELECT window_start, window_end, count(wind) AS n, sum(wind) AS sum_wind
FROM (SELECT wind, {_windows("broker_time", 30, 3).format(src="valid")})
GROUP BY window_start, window_end"""

LIVE_DAILY_SUMMARY_SQL = "WITH" + MESSAGE_CTES + """
SELECT [lon, lat] AS location, date, max(wind) AS maxWS,
       list(time ORDER BY time, wind NULLS FIRST) AS times, list(wind ORDER BY time, wind NULLS FIRST) AS winds
FROM valid GROUP BY lon, lat, date"""

# Responses: JSON check, the wind and its JSON type.
RESPONSE_CTES = f"""
resp AS (
  SELECT response_id, lat, lon, fetched_at, http_status, body,
         body IS NOT NULL AND json_valid(body) AS readable,
         CASE WHEN body IS NOT NULL AND json_valid(body)
              THEN json_type(body, '$.currentobservation.Winds') END AS kind,
         CASE WHEN body IS NOT NULL AND json_valid(body)
              THEN json_extract_string(body, '$.currentobservation.Winds') END AS text_value
  FROM api_responses
), resp_wind AS (
  SELECT *,
         CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(text_value AS DOUBLE)) AS INTEGER)
              WHEN kind = 'VARCHAR' AND regexp_full_match(text_value, {INTEGER}) THEN TRY_CAST(trim(text_value) AS INTEGER)
         END AS reported
  FROM resp
)"""

API_RESPONSE_REJECTS_SQL = "WITH" + RESPONSE_CTES + """
SELECT response_id, http_status, CASE WHEN body IS NULL THEN 'no_body' ELSE 'not_json' END AS reason
FROM resp_wind WHERE NOT readable"""

API_WIND_EXTRACT_SQL = "WITH" + RESPONSE_CTES + """
SELECT response_id, lon, lat, coalesce(reported, 0) AS wind, strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS date,
       strftime(fetched_at AT TIME ZONE 'UTC', '%H%M%S') AS time,
       CAST(lon AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ',' || CAST(coalesce(reported, 0) AS VARCHAR) || ','
         || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') || ',' || strftime(fetched_at AT TIME ZONE 'UTC', '%H%M%S') AS value
FROM resp_wind WHERE readable"""

STATION_DOWN_REPORT_SQL = "WITH" + RESPONSE_CTES + """
SELECT lat, lon, count(*) AS n_responses, count(*) FILTER (WHERE NOT readable) AS n_rejected,
       count(*) FILTER (WHERE readable AND reported IS NULL) AS n_defaulted
FROM resp_wind GROUP BY lat, lon"""

# Distinct documents of the observation index, typed.
DOCUMENT_CTES = f"""
hits AS (
  SELECT _id, _source.location AS location, _source.date AS date, _source.time AS time, _source.wind AS wind
  FROM observation_hits QUALIFY row_number() OVER (PARTITION BY _id) = 1
), docs AS (
  SELECT _id,
         CASE WHEN regexp_full_match(location[1], {DECIMAL}) THEN TRY_CAST(trim(location[1]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(location[2], {DECIMAL}) THEN TRY_CAST(trim(location[2]) AS DOUBLE) END AS lat,
         date, time, wind
  FROM hits
), located_docs AS (SELECT * FROM docs WHERE lon IS NOT NULL AND lat IS NOT NULL)"""

OBSERVATION_DOC_SCAN_SQL = "WITH" + DOCUMENT_CTES + "\nSELECT _id, lon, lat, date, time, wind FROM located_docs"

DUPLICATE_OBSERVATION_DOCS_SQL = "WITH" + DOCUMENT_CTES + """
SELECT location, date, time, wind, count(*) AS n_ids FROM hits
GROUP BY location, date, time, wind HAVING count(*) >= 2"""

OBSERVATION_COMPACTION_SQL = "WITH" + DOCUMENT_CTES + """
SELECT [lon, lat] AS location, date, max(wind) AS maxWS,
       list(time ORDER BY time, wind NULLS FIRST) AS times, list(CAST(wind AS INTEGER) ORDER BY time, wind NULLS FIRST) AS winds
FROM located_docs WHERE length(date) > 5 GROUP BY lon, lat, date"""

STORED_OBSERVATION_STOKE_SQL = "WITH" + DOCUMENT_CTES + """
, timed AS (
  SELECT *, try_strptime(date || time, '%Y%m%d%H%M%S') AS event_time FROM located_docs
  WHERE regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{6}')
), instants AS (SELECT * FROM timed WHERE event_time IS NOT NULL)""" + _sliding_stoke("instants", "event_time")

# Archive readings (time extended to HHmmss) together with the distinct located documents.
ALL_SOURCE_DAILY_SUMMARY_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + "," + DOCUMENT_CTES + """
, readings_all AS (
  SELECT c.lon, c.lat, r.date, r.time || '00' AS time, r.wind FROM readings r JOIN catalog c USING (wban) WHERE length(r.date) > 5
  UNION ALL
  SELECT lon, lat, date, time, CAST(wind AS INTEGER) FROM located_docs WHERE length(date) > 5
)
SELECT [lon, lat] AS location, date, max(wind) AS maxWS, list(time ORDER BY time, wind NULLS FIRST) AS times,
       list(wind ORDER BY time, wind NULLS FIRST) AS winds
FROM readings_all GROUP BY lon, lat, date""")

GRID_EXPAND_SQL = "WITH" + MESSAGE_CTES + """
SELECT "partition", "offset", CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       lon + CAST(0.05 AS DOUBLE) * i AS cell_lon, lat + CAST(0.05 AS DOUBLE) * j AS cell_lat, wind
FROM valid CROSS JOIN range(-20, 21) AS a(i) CROSS JOIN range(-20, 21) AS b(j) WHERE wind IS NOT NULL"""

GRID_CELL_STOKE_SQL = "WITH" + MESSAGE_CTES + f"""
, homed AS (
  SELECT broker_time, wind, CAST(floor(lon * 20 + 0.5) AS INTEGER) AS x0, CAST(floor(lat * 20 + 0.5) AS INTEGER) AS y0
  FROM valid WHERE wind IS NOT NULL
), spread AS (
  SELECT x0 + i AS x, y0 + j AS y, wind, {_windows("broker_time", 600, 300).format(src="homed")}
  CROSS JOIN range(-20, 21) AS a(i) CROSS JOIN range(-20, 21) AS b(j)
), stats AS (
  SELECT window_start, x, y, count(*) AS n, avg(wind) AS mean_wind, stddev_samp(wind) AS sd_wind
  FROM spread GROUP BY window_start, x, y
)
SELECT window_start, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, x / 20.0 AS cell_lon, y / 20.0 AS cell_lat,
       n, mean_wind, sd_wind, {STOKE} AS stoke
FROM stats"""

LIVE_LOCATION_STATIONS_SQL = "WITH" + STATION_CTES + "," + MESSAGE_CTES + """
, counts AS (SELECT lon, lat, count(*) AS n_messages FROM valid GROUP BY lon, lat)
, positions AS (SELECT lon, lat, list_sort(list(wban)) AS wbans FROM catalog GROUP BY lon, lat)
SELECT c.lon, c.lat, c.n_messages, coalesce(p.wbans, []) AS wbans FROM counts c LEFT JOIN positions p USING (lon, lat)"""

LATEST_STATION_SCORES_SQL = "WITH" + STATION_CTES + "," + MESSAGE_CTES + ", scores AS (" + \
    _sliding_stoke("valid", "broker_time") + """)
, latest AS (
  SELECT lon, lat, max(window_start) AS window_start, arg_max(window_end, window_start) AS window_end,
         arg_max(stoke, window_start) AS stoke
  FROM scores WHERE stoke IS NOT NULL GROUP BY lon, lat
)
, positions AS (SELECT lon, lat, list_sort(list(wban)) AS wbans FROM catalog GROUP BY lon, lat)
SELECT l.lon, l.lat, coalesce(p.wbans, []) AS wbans, l.window_start, l.window_end, l.stoke
FROM latest l LEFT JOIN positions p USING (lon, lat)"""


STOKE_ALERTS_SQL = f"""WITH scores AS (
  SELECT *, sum((stoke = 0)::INT) OVER place AS run
  FROM ({LIVE_STOKE_SCORES_SQL}) WHERE stoke IS NOT NULL
  WINDOW place AS (PARTITION BY lon, lat ORDER BY window_start)
)
SELECT s.lon, s.lat, min(s.window_start) AS started_at,
       (SELECT min(o.window_start) FROM scores o WHERE o.lon = s.lon AND o.lat = s.lat AND o.stoke = 0 AND o.run = s.run + 1) AS ended_at,
       count(*) AS n_windows, max(s.stoke) AS peak_stoke
FROM scores s WHERE s.stoke > 0 GROUP BY s.lon, s.lat, s.run"""
