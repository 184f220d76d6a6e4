"""DuckDB reference SQL for the reports that combine places, days and sources."""

from windlytics.plans.archive_sql import ARCHIVE_DAILY_STOKE_SQL, ARCHIVE_DAILY_SUMMARY_SQL
from windlytics.plans.live_sql import API_WIND_EXTRACT_SQL, LATEST_SCORE_UPSERT_SQL, LIVE_DAILY_SUMMARY_SQL, MESSAGE_CTES

# Every pair of places of a day, which is fine for small tables only.
NEIGHBOUR_WIND_CHECK_SQL = f"""WITH days AS (SELECT lon, lat, date, mean_wind FROM ({ARCHIVE_DAILY_STOKE_SQL}) WHERE mean_wind IS NOT NULL)
, pairs AS (
  SELECT a.*, b.lon AS near_lon, b.lat AS near_lat, b.mean_wind AS near_wind,
         2 * 6371 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) AS distance_km
  FROM days a JOIN days b ON a.date = b.date AND (a.lon, a.lat) <> (b.lon, b.lat)
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY lon, lat, date ORDER BY round(distance_km, 6), near_lon, near_lat) = 1
)
SELECT d.*, near_lon, near_lat, near_wind, distance_km, d.mean_wind / nullif(near_wind, 0) AS ratio
FROM days d LEFT JOIN nearest n USING (lon, lat, date)"""

LIVE_DAY_IN_HISTORY_SQL = f"""WITH past AS (SELECT * FROM ({ARCHIVE_DAILY_SUMMARY_SQL}) WHERE maxWS IS NOT NULL)
, today AS (SELECT * FROM ({LIVE_DAILY_SUMMARY_SQL}) WHERE maxWS IS NOT NULL)
SELECT t.location[1] AS lon, t.location[2] AS lat, t.date, t.maxWS AS max_wind, count(p.maxWS) AS n_days,
       count(p.maxWS) FILTER (p.maxWS < t.maxWS) AS n_lower, max(p.maxWS) AS record_wind,
       count(p.maxWS) FILTER (p.maxWS < t.maxWS) / nullif(count(p.maxWS), 0) AS share_lower
FROM today t LEFT JOIN past p USING (location) GROUP BY t.location, t.date, t.maxWS"""

API_TOPIC_RECONCILIATION_SQL = f"""WITH expected AS (
  SELECT value, list(response_id ORDER BY response_id) AS ids FROM ({API_WIND_EXTRACT_SQL}) GROUP BY value
), arrived AS (SELECT value, count(*) AS n FROM published_messages GROUP BY value)
SELECT coalesce(e.value, a.value) AS value, coalesce(ids, []) AS response_ids, coalesce(n, 0) AS n_messages,
       CASE WHEN n IS NULL THEN 'unpublished' WHEN ids IS NULL THEN 'unbacked' ELSE 'published' END AS status
FROM expected e FULL OUTER JOIN arrived a ON e.value IS NOT DISTINCT FROM a.value"""

PEAK_DAYS_SQL = f"""WITH days AS (
  SELECT location[1] AS lon, location[2] AS lat, date, maxWS AS max_wind FROM ({ARCHIVE_DAILY_SUMMARY_SQL})
  WHERE maxWS IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}')
)
SELECT * FROM (SELECT *, lag(max_wind) OVER (PARTITION BY lon, lat ORDER BY date) AS last_wind FROM days)
WHERE date >= '20160101' AND last_wind IS NOT NULL"""

_KM = """2 * 6371 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))"""

# Every location with every one that is on, which is fine for small tables only.
NEAREST_GOOD_WIND_SQL = f"""WITH scores AS ({LATEST_SCORE_UPSERT_SQL})
SELECT a.lon, a.lat, a.stoke, b.lon AS on_lon, b.lat AS on_lat, b.stoke AS on_stoke, {_KM} AS distance_km
FROM scores a LEFT JOIN scores b ON b.stoke > 0
QUALIFY row_number() OVER (PARTITION BY a.lon, a.lat ORDER BY (a.lon, a.lat) = (b.lon, b.lat) DESC, round(distance_km, 6), b.lon, b.lat) = 1"""

EARLY_WARNING_PLACES_SQL = f"""WITH{MESSAGE_CTES}
, hours AS (SELECT lon, lat, date_trunc('hour', event_time) AS hour, avg(wind) AS wind FROM valid WHERE wind IS NOT NULL GROUP BY ALL)
, changes AS (
  SELECT a.lon, a.lat, a.hour, a.wind - b.wind AS change FROM hours a JOIN hours b ON a.lon = b.lon AND a.lat = b.lat AND b.hour = a.hour - INTERVAL 1 HOUR
), places AS (SELECT DISTINCT lon, lat FROM hours)
, near AS (
  SELECT a.lon, a.lat, b.lon AS near_lon, b.lat AS near_lat, {_KM} AS km FROM places a JOIN places b ON (a.lon, a.lat) <> (b.lon, b.lat)
  QUALIFY row_number() OVER (PARTITION BY a.lon, a.lat ORDER BY round(km, 6), b.lon, b.lat) <= 5
), paired AS (
  SELECT n.*, lag_hours::INT AS lag_hours, c.change AS own, d.change AS other
  FROM near n CROSS JOIN range(7) l(lag_hours) LEFT JOIN changes c ON c.lon = n.lon AND c.lat = n.lat
  LEFT JOIN changes d ON d.lon = near_lon AND d.lat = near_lat AND d.hour = c.hour - to_hours(lag_hours::INT)
)
SELECT lon, lat, near_lon, near_lat, lag_hours, count(other) AS n_hours,
       CASE WHEN count(other) >= 3 AND max(other) - min(other) > 1e-9 AND max(own) FILTER (other IS NOT NULL) - min(own) FILTER (other IS NOT NULL) > 1e-9
            THEN corr(own, other) END AS correlation
FROM paired GROUP BY lon, lat, near_lon, near_lat, lag_hours"""
