"""Reference SQL (DuckDB dialect) stating what the station and archive jobs return.

Each constant is a complete query over views named after the landed tables. The test suite
runs them with DuckDB and compares the result with the Spark job of the same name.
"""

# Accepted snapshot lines and the catalog merged over 2007-06..2017-01.
STATION_CTES = r"""
station_files AS (
  SELECT file_name, line_no, line, substr(file_name, 1, 6) AS month
  FROM station_lines WHERE regexp_full_match(file_name, '[0-9]{6}station\.txt')
), station_heads AS (
  SELECT file_name, list_transform(string_split(line, '|'),
                                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
  FROM station_files WHERE line_no = 1
), station_layouts AS (
  SELECT file_name,
         coalesce(nullif(list_position(names, 'WBAN'), 0), nullif(list_position(names, 'Wban Number'), 0),
                  nullif(list_position(names, 'wban'), 0)) AS id_pos,
         coalesce(nullif(list_position(names, 'Latitude'), 0), nullif(list_position(names, 'latitude'), 0)) AS lat_pos,
         coalesce(nullif(list_position(names, 'Longitude'), 0), nullif(list_position(names, 'longitude'), 0)) AS lon_pos
  FROM station_heads
), station_fields AS (
  SELECT f.file_name, f.month, f.line_no,
         string_split(regexp_replace(f.line, '\r$', ''), '|') AS fields, l.id_pos, l.lat_pos, l.lon_pos
  FROM station_files f JOIN station_layouts l USING (file_name) WHERE f.line_no > 1
), station_values AS (
  SELECT file_name, month, line_no, fields[id_pos] AS wban,
         CASE WHEN regexp_full_match(fields[lat_pos], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(fields[lat_pos]) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(fields[lon_pos], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(fields[lon_pos]) AS DOUBLE) END AS lon,
         len(fields) >= greatest(id_pos, lat_pos, lon_pos) AS wide
  FROM station_fields
), station_rows AS (
  SELECT file_name, month, line_no, wban, lat, lon FROM station_values
  WHERE wide AND wban <> '' AND lat IS NOT NULL AND lon IS NOT NULL
), station_last AS (
  SELECT file_name, month, wban, max(line_no) AS line_no, arg_max(lat, line_no) AS lat, arg_max(lon, line_no) AS lon
  FROM station_rows GROUP BY file_name, month, wban
), catalog AS (
  SELECT wban, arg_max(lat, month) AS lat, arg_max(lon, month) AS lon, max(month) AS month
  FROM station_last WHERE month BETWEEN '200706' AND '201701' GROUP BY wban
)"""

# Archive layouts from each object's line 1, and the typed readings of its data lines.
READING_CTES = r"""
hourly_heads AS (
  SELECT file_name,
         CASE WHEN len(string_split(line, ', ')) > 5 THEN ', ' WHEN len(string_split(line, ',')) > 5 THEN ',' END AS sep,
         line
  FROM hourly_lines WHERE line_no = 1
), hourly_names AS (
  SELECT file_name, sep, list_transform(string_split(line, sep), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
  FROM hourly_heads
), hourly_layouts AS (
  SELECT file_name, sep AS header_sep,
         coalesce(nullif(list_position(names, 'WBAN'), 0), nullif(list_position(names, 'Wban Number'), 0),
                  nullif(list_position(names, 'wban'), 0)) AS wban_pos,
         coalesce(nullif(list_position(names, 'Date'), 0), nullif(list_position(names, 'YearMonthDay'), 0)) AS date_pos,
         nullif(list_position(names, 'Time'), 0) AS time_pos,
         coalesce(nullif(list_position(names, 'WindSpeed'), 0), nullif(list_position(names, 'Wind Speed (kt)'), 0)) AS wind_pos
  FROM hourly_names
), hourly_body AS (
  SELECT h.file_name, h.line_no, h.line, string_split(regexp_replace(h.line, '\r$', ''), ',') AS fields,
         l.wban_pos, l.date_pos, l.time_pos, l.wind_pos
  FROM hourly_lines h JOIN hourly_layouts l USING (file_name)
  WHERE split_part(h.line, ',', 1) NOT IN ('WBAN', 'wban', 'Wban', ' WBAN', ' wban', 'Wban Number')
), readings AS (
  SELECT file_name, line_no, fields[wban_pos] AS wban, fields[date_pos] AS date, fields[time_pos] AS time,
         CASE WHEN regexp_full_match(fields[wind_pos], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(fields[wind_pos]) AS INTEGER) END AS wind,
         fields[wind_pos] AS wind_raw
  FROM hourly_body WHERE len(fields) >= greatest(wban_pos, date_pos, time_pos, wind_pos)
)"""

STATION_CATALOG_BUILD_SQL = "WITH" + STATION_CTES + "\nSELECT wban, lat, lon, month FROM catalog"

STATION_SNAPSHOT_PARSE_SQL = "WITH" + STATION_CTES + "\nSELECT file_name, month, line_no, wban, lat, lon FROM station_rows"

SNAPSHOT_LAST_LINE_WINS_SQL = "WITH" + STATION_CTES + "\nSELECT file_name, month, wban, line_no, lat, lon FROM station_last"

ARCHIVE_HOURLY_READINGS_SQL = "WITH" + READING_CTES + "\nSELECT file_name, line_no, wban, date, time, wind FROM readings"

ARCHIVE_FILE_LAYOUTS_SQL = ("WITH" + READING_CTES +
                            "\nSELECT file_name, header_sep, wban_pos, date_pos, time_pos, wind_pos FROM hourly_layouts")

ARCHIVE_KNOWN_STATION_READINGS_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT r.file_name, r.line_no, r.wban, r.date, r.time, r.wind, c.lat, c.lon
FROM readings r JOIN catalog c USING (wban)""")

ARCHIVE_UNKNOWN_STATION_READINGS_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT r.file_name, r.line_no, r.wban, r.date, r.time, r.wind
FROM readings r ANTI JOIN catalog c USING (wban)""")

ARCHIVE_DAILY_SUMMARY_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT [c.lon, c.lat] AS location, r.date, max(r.wind) AS maxWS,
       list(r.time ORDER BY r.time, r.wind NULLS FIRST) AS times,
       list(r.wind ORDER BY r.time, r.wind NULLS FIRST) AS winds
FROM readings r JOIN catalog c USING (wban)
WHERE length(r.date) > 5
GROUP BY c.lon, c.lat, r.date""")

DAILY_MAX_WIND_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT c.lon, c.lat, r.date, max(r.wind) AS maxWS, count(*) AS n_readings, count(r.wind) AS n_winds
FROM readings r JOIN catalog c USING (wban)
GROUP BY c.lon, c.lat, r.date""")

ARCHIVE_DAILY_STOKE_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
, stats AS (
  SELECT c.lon, c.lat, r.date, count(r.wind) AS n, avg(r.wind) AS mean_wind, stddev_samp(r.wind) AS sd_wind
  FROM readings r JOIN catalog c USING (wban) WHERE length(r.date) > 5
  GROUP BY c.lon, c.lat, r.date
)
SELECT lon, lat, date, n, mean_wind, sd_wind,
       CASE WHEN sd_wind IS NULL THEN NULL
            WHEN 0.0625 * mean_wind * mean_wind + 15 * mean_wind - 125 > 0
            THEN (0.0625 * mean_wind * mean_wind + 15 * mean_wind - 125) / (1 + sd_wind)
            ELSE 0.0 END AS stoke
FROM stats""")

MONTHLY_WIND_ROLLUP_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
, days AS (
  SELECT c.lon, c.lat, r.date, max(r.wind) AS maxWS, count(*) AS n
  FROM readings r JOIN catalog c USING (wban) WHERE length(r.date) > 5
  GROUP BY c.lon, c.lat, r.date
)
SELECT lon, lat, substr(date, 1, 6) AS month, count(*) AS n_days, max(maxWS) AS max_wind,
       avg(maxWS) AS mean_daily_max, sum(n) AS n_readings
FROM days GROUP BY lon, lat, substr(date, 1, 6)""")

STATION_DAILY_COVERAGE_SQL = ("WITH" + READING_CTES + """
SELECT wban, date, count(*) AS n_lines, count(wind) AS n_winds, count(DISTINCT time) AS n_times,
       min(time) AS first_time, max(time) AS last_time
FROM readings WHERE regexp_full_match(date, '[0-9]{8}')
GROUP BY wban, date""")

ARCHIVE_DUPLICATE_READINGS_SQL = ("WITH" + READING_CTES + """
SELECT wban, date, time, count(*) AS n_rows, list(wind ORDER BY wind NULLS FIRST) AS winds
FROM readings GROUP BY wban, date, time HAVING count(*) >= 2""")


ARCHIVE_DAILY_UPSERT_SQL = ARCHIVE_DAILY_SUMMARY_SQL

SNAPSHOT_FILE_LAYOUTS_SQL = "WITH" + STATION_CTES + """
SELECT l.file_name, substr(l.file_name, 1, 6) AS month,
       CASE WHEN list_contains(h.names, 'WBAN') THEN 'WBAN' WHEN list_contains(h.names, 'Wban Number') THEN 'Wban Number'
            WHEN list_contains(h.names, 'wban') THEN 'wban' END AS id_name,
       l.id_pos, l.lat_pos, l.lon_pos, len(h.names) AS n_fields
FROM station_layouts l JOIN station_heads h USING (file_name)"""

STATION_SNAPSHOT_REJECTS_SQL = "WITH" + STATION_CTES + """
SELECT v.file_name, v.line_no, f.line,
       CASE WHEN NOT v.wide THEN 'too_few_fields' WHEN v.wban = '' THEN 'empty_id' ELSE 'bad_coordinate' END AS reason
FROM station_values v JOIN station_files f USING (file_name, line_no)
WHERE NOT v.wide OR v.wban = '' OR v.lat IS NULL OR v.lon IS NULL"""

SNAPSHOT_MONTH_GAPS_SQL = "WITH" + STATION_CTES + """
SELECT strftime(m, '%Y%m') AS month FROM generate_series(DATE '2007-06-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(m)
WHERE strftime(m, '%Y%m') NOT IN (SELECT month FROM station_files)"""

STATION_COUNT_SQL = "WITH" + STATION_CTES + """
SELECT count(DISTINCT wban) AS n_stations FROM station_rows WHERE month BETWEEN '200706' AND '201701'"""

STATIONS_PER_MONTH_SQL = "WITH" + STATION_CTES + """
SELECT month, count(*) AS n_lines,
       count(*) FILTER (WHERE wide AND wban <> '' AND lat IS NOT NULL AND lon IS NOT NULL) AS n_accepted,
       count(DISTINCT wban) FILTER (WHERE wide AND wban <> '' AND lat IS NOT NULL AND lon IS NOT NULL) AS n_stations
FROM station_values GROUP BY month"""

_MONTH_PAIRS = """
, range_rows AS (SELECT DISTINCT month, wban FROM station_rows WHERE month BETWEEN '200706' AND '201701')
, file_months AS (SELECT DISTINCT month FROM station_files WHERE month BETWEEN '200706' AND '201701')
, pairs AS (SELECT month AS earlier_month, lead(month) OVER (ORDER BY month) AS later_month FROM file_months)"""

RETIRED_STATIONS_SQL = "WITH" + STATION_CTES + _MONTH_PAIRS + """
SELECT p.earlier_month, p.later_month, r.wban FROM pairs p JOIN range_rows r ON r.month = p.earlier_month
WHERE p.later_month IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM range_rows x WHERE x.month = p.later_month AND x.wban = r.wban)"""

NEW_STATIONS_SQL = "WITH" + STATION_CTES + _MONTH_PAIRS + """
SELECT p.earlier_month, p.later_month, r.wban FROM pairs p JOIN range_rows r ON r.month = p.later_month
WHERE p.later_month IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM range_rows x WHERE x.month = p.earlier_month AND x.wban = r.wban)"""

STATION_RELOCATIONS_SQL = "WITH" + STATION_CTES + """
, ordered AS (
  SELECT wban, month, lat, lon, lag(month) OVER w AS from_month, lag(lat) OVER w AS old_lat, lag(lon) OVER w AS old_lon
  FROM station_last WHERE month BETWEEN '200706' AND '201701' WINDOW w AS (PARTITION BY wban ORDER BY month)
)
SELECT wban, from_month, month AS to_month, old_lat, old_lon, lat AS new_lat, lon AS new_lon
FROM ordered WHERE from_month IS NOT NULL AND (lat <> old_lat OR lon <> old_lon)"""

STATION_CATALOG_HISTORY_SQL = "WITH" + STATION_CTES + """
, ordered AS (
  SELECT wban, month, lat, lon,
         CASE WHEN lag(month) OVER w IS NULL OR lag(lat) OVER w <> lat OR lag(lon) OVER w <> lon THEN 1 ELSE 0 END AS starts
  FROM station_last WHERE month BETWEEN '200706' AND '201701' WINDOW w AS (PARTITION BY wban ORDER BY month)
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY wban ORDER BY month) AS run FROM ordered)
SELECT wban, any_value(lat) AS lat, any_value(lon) AS lon, min(month) AS first_month, max(month) AS last_month,
       count(*) AS n_months
FROM runs GROUP BY wban, run"""

CO_LOCATED_STATIONS_SQL = "WITH" + STATION_CTES + """
SELECT lat, lon, count(*) AS n_stations, list_sort(list(wban)) AS wbans FROM catalog GROUP BY lat, lon HAVING count(*) >= 2"""

ARCHIVE_DROP_HEADERS_SQL = """
SELECT file_name, line_no, line FROM hourly_lines
WHERE split_part(line, ',', 1) NOT IN ('WBAN', 'wban', 'Wban', ' WBAN', ' wban', 'Wban Number')"""

ARCHIVE_LINE_REJECTS_SQL = "WITH" + READING_CTES + """
SELECT file_name, line_no, line FROM hourly_body WHERE len(fields) < greatest(wban_pos, date_pos, time_pos, wind_pos)"""

ARCHIVE_OBJECT_INVENTORY_SQL = "WITH" + READING_CTES + """
, classified AS (
  SELECT h.file_name, l.header_sep,
         split_part(h.line, ',', 1) IN ('WBAN', 'wban', 'Wban', ' WBAN', ' wban', 'Wban Number') AS is_header,
         len(string_split(regexp_replace(h.line, '\r$', ''), ',')) >= greatest(l.wban_pos, l.date_pos, l.time_pos, l.wind_pos) AS complete,
         suffix(h.line, chr(13)) AS crlf
  FROM hourly_lines h JOIN hourly_layouts l USING (file_name)
)
SELECT file_name, any_value(header_sep) AS header_sep, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_headers,
       count(*) FILTER (WHERE NOT is_header AND complete) AS n_readings,
       count(*) FILTER (WHERE NOT is_header AND NOT complete) AS n_rejects, count(*) FILTER (WHERE crlf) AS n_crlf
FROM classified GROUP BY file_name"""

ARCHIVE_LATE_ROWS_SQL = "WITH" + READING_CTES + """
SELECT file_name, line_no, wban, date, substr(file_name, 1, 6) AS file_month FROM readings
WHERE regexp_full_match(date, '[0-9]{8}') AND substr(date, 1, 6) <> substr(file_name, 1, 6)"""

WIND_TOKEN_PROFILE_SQL = "WITH" + READING_CTES + """
SELECT wind_raw AS raw, any_value(wind) AS wind, count(*) AS n FROM readings GROUP BY wind_raw"""

DAILY_WIND_SERIES_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT [c.lon, c.lat] AS location, r.date, list(r.time ORDER BY r.time, r.wind NULLS FIRST) AS times,
       list(r.wind ORDER BY r.time, r.wind NULLS FIRST) AS winds
FROM readings r JOIN catalog c USING (wban) GROUP BY c.lon, c.lat, r.date""")

WINDIEST_LOCATION_DAYS_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
, days AS (
  SELECT c.lon, c.lat, r.date, max(r.wind) AS maxWS FROM readings r JOIN catalog c USING (wban)
  WHERE length(r.date) > 5 GROUP BY c.lon, c.lat, r.date
)
SELECT CAST(row_number() OVER (ORDER BY maxWS DESC, lon, lat, date) AS INTEGER) AS rank, [lon, lat] AS location, date, maxWS
FROM days WHERE maxWS IS NOT NULL ORDER BY maxWS DESC, lon, lat, date LIMIT 100""")

UNKNOWN_STATION_SUMMARY_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT wban, count(*) AS n_readings, count(DISTINCT file_name) AS n_objects, count(DISTINCT date) AS n_days,
       min(date) FILTER (WHERE regexp_full_match(date, '[0-9]{8}')) AS first_date,
       max(date) FILTER (WHERE regexp_full_match(date, '[0-9]{8}')) AS last_date
FROM readings WHERE wban NOT IN (SELECT wban FROM catalog) GROUP BY wban""")

STATIONS_WITHOUT_READINGS_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
SELECT wban, lat, lon FROM catalog WHERE wban NOT IN (SELECT wban FROM readings)""")

ARCHIVE_DAILY_SUMMARY_ASOF_SQL = ("WITH" + STATION_CTES + "," + READING_CTES + """
, in_range AS (SELECT * FROM station_last WHERE month BETWEEN '200706' AND '201701')
, dated AS (SELECT *, substr(date, 1, 6) AS month FROM readings WHERE length(date) > 5)
SELECT [s.lon, s.lat] AS location, r.date, max(r.wind) AS maxWS,
       list(r.time ORDER BY r.time, r.wind NULLS FIRST) AS times, list(r.wind ORDER BY r.time, r.wind NULLS FIRST) AS winds
FROM dated r ASOF JOIN in_range s ON s.wban = r.wban AND s.month <= r.month
GROUP BY s.lon, s.lat, r.date""")

CATALOG_CTES = r"""
catalog_entries AS (
  SELECT file_name, written_at, k AS wban,
         json_extract_string(content, '$."' || k || '"[0]') AS lat_text,
         json_extract_string(content, '$."' || k || '"[1]') AS lon_text
  FROM (SELECT file_name, written_at, content, unnest(json_keys(content)) AS k FROM catalog_files)
), catalog_rows AS (
  SELECT file_name, written_at, wban,
         CASE WHEN regexp_full_match(lat_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(lat_text) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(lon_text) AS DOUBLE) END AS lon
  FROM catalog_entries
), newest AS (
  SELECT * FROM catalog_rows WHERE file_name = (SELECT arg_max(file_name, written_at) FROM catalog_files)
)"""

CATALOG_FILE_READ_SQL = "WITH" + CATALOG_CTES + "\nSELECT file_name, written_at, wban, lat, lon FROM catalog_rows"

CATALOG_VS_SNAPSHOTS_DIFF_SQL = "WITH" + STATION_CTES + "," + CATALOG_CTES + """
SELECT coalesce(f.wban, c.wban) AS wban,
       CASE WHEN c.wban IS NULL THEN 'only_in_file' WHEN f.wban IS NULL THEN 'only_in_snapshots'
            WHEN f.lat IS NULL OR f.lon IS NULL THEN 'no_position' ELSE 'moved' END AS status,
       f.lat AS file_lat, f.lon AS file_lon, c.lat, c.lon
FROM newest f FULL OUTER JOIN catalog c ON f.wban = c.wban
WHERE c.wban IS NULL OR f.wban IS NULL OR f.lat IS NULL OR f.lon IS NULL
   OR abs(f.lat - c.lat) > 0.01 OR abs(f.lon - c.lon) > 0.01"""

ARCHIVE_DAILY_FROM_CATALOG_FILE_SQL = "WITH" + CATALOG_CTES + "," + READING_CTES + """
SELECT [c.lon, c.lat] AS location, r.date, max(r.wind) AS maxWS,
       list(r.time ORDER BY r.time, r.wind NULLS FIRST) AS times, list(r.wind ORDER BY r.time, r.wind NULLS FIRST) AS winds
FROM readings r JOIN (SELECT * FROM newest WHERE lat IS NOT NULL AND lon IS NOT NULL) c USING (wban)
WHERE length(r.date) > 5 GROUP BY c.lon, c.lat, r.date"""


# The readings of the text objects and those of the landed lines, by the same rules.
ARCHIVE_TEXT_OBJECTS_SQL = "WITH" + READING_CTES + ", landed AS (SELECT * FROM readings), text AS (WITH text_lines AS (" + """
  SELECT file_name, unnest(range(1, len(lines) + 1))::INT AS line_no, unnest(lines) AS line
  FROM (SELECT file_name, string_split(regexp_replace(content, '\\n$', ''), chr(10)) AS lines FROM text_objects
        WHERE content <> '' AND NOT regexp_full_match(file_name, '[0-9]{6}station.txt'))
),""" + READING_CTES.replace("hourly_lines", "text_lines") + """ SELECT * FROM readings)
SELECT file_name, line_no, if(t.file_name IS NULL, l.wban, t.wban) AS wban, if(t.file_name IS NULL, l.date, t.date) AS date,
       if(t.file_name IS NULL, l.time, t.time) AS time, if(t.file_name IS NULL, l.wind, t.wind) AS wind,
       CASE WHEN t.file_name IS NULL THEN 'landed_only' WHEN l.file_name IS NULL THEN 'text_only'
            WHEN (t.wban, t.date, t.time, t.wind) IS NOT DISTINCT FROM (l.wban, l.date, l.time, l.wind) THEN 'same' ELSE 'changed' END AS status
FROM text t FULL OUTER JOIN landed l USING (file_name, line_no)"""

# The archive's lines after its text objects have taken the place of landed objects of the same name.
_LINES_IN_FORCE = """WITH lines_in_force AS (
  SELECT file_name, line_no, line FROM hourly_lines WHERE file_name NOT IN (SELECT file_name FROM text_objects)
  UNION ALL SELECT file_name, unnest(range(1, len(lines) + 1))::INT, unnest(lines)
  FROM (SELECT file_name, string_split(regexp_replace(content, '\\n$', ''), chr(10)) AS lines FROM text_objects
        WHERE content <> '' AND NOT regexp_full_match(file_name, '[0-9]{6}station.txt'))
)"""

CORRECTED_ARCHIVE_REFRESH_SQL = f"""WITH old AS ({ARCHIVE_DAILY_SUMMARY_SQL})
, new AS ({_LINES_IN_FORCE}, {ARCHIVE_DAILY_SUMMARY_SQL.removeprefix("WITH").replace("hourly_lines", "lines_in_force")})
SELECT location, date, CASE WHEN o.times IS NULL THEN 'added' WHEN n.times IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.maxWS AS old_max, n.maxWS AS new_max, coalesce(len(o.times), 0) AS n_old, coalesce(len(n.times), 0) AS n_new
FROM old o FULL OUTER JOIN new n USING (location, date)
WHERE o.times IS DISTINCT FROM n.times OR o.winds IS DISTINCT FROM n.winds"""

GAP_FREE_HOURLY_WIND_SQL = "WITH" + STATION_CTES + "," + READING_CTES + """
, timed AS (
  SELECT lon, lat, wind, try_strptime(date || time, '%Y%m%d%H%M') AS instant FROM readings JOIN catalog USING (wban)
  WHERE wind IS NOT NULL AND regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{4}')
), hours AS (
  SELECT lon, lat, date_trunc('hour', instant) AS hour, count(*) AS n, avg(wind) AS wind FROM timed WHERE instant IS NOT NULL GROUP BY ALL
), ahead AS (
  SELECT *, lead(wind) OVER w AS next_wind, date_diff('hour', hour, lead(hour) OVER w) AS steps FROM hours
  WINDOW w AS (PARTITION BY lon, lat ORDER BY hour)
)
SELECT lon, lat, hour AS hour_start, n AS n_readings, wind FROM ahead
UNION ALL SELECT lon, lat, hour + to_hours(k::INT), 0, wind + (next_wind - wind) * k / steps FROM ahead JOIN range(1, 7) r(k) ON k < steps AND steps <= 7"""

SEASONAL_WIND_ROSE_SQL = "WITH" + STATION_CTES + "," + READING_CTES + r"""
, located AS (
  SELECT lon, lat, substr(date, 5, 2) AS month, wind, nullif(list_position(names, 'WindDirection'), 0) AS p, nullif(list_position(names, 'Wind Direction'), 0) AS q,
         fields[coalesce(p, q)] AS raw
  FROM readings JOIN hourly_body USING (file_name, line_no) JOIN hourly_names USING (file_name) JOIN catalog ON catalog.wban = readings.wban
  WHERE wind IS NOT NULL AND regexp_full_match(date, '[0-9]{8}')
), directed AS (
  SELECT lon, lat, month, wind, CASE WHEN regexp_full_match(raw, '\s*[0-9]+\s*') THEN TRY_CAST(trim(raw) AS INTEGER) END AS degrees,
         CASE WHEN wind = 0 THEN 'calm' WHEN degrees <= 360 THEN
           string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ')[CAST(round(degrees / 22.5) AS INTEGER) + 1] ELSE 'unknown' END AS direction
  FROM located
)
SELECT lon, lat, month, direction, count(*) AS n, avg(wind) AS mean_wind, max(wind) AS max_wind,
       count(*) / sum(count(*)) OVER (PARTITION BY lon, lat, month) AS share
FROM directed GROUP BY lon, lat, month, direction"""
