"""Reference DuckDB SQL that the tests use to verify the trip query results."""

from tillway.functions.sql import (
    EVENT_TIME,
    bucket_start,
    format_thousands,
    gap_filled_series,
    select_with_parsed_timestamps,
)

PARSED_TRIPS = select_with_parsed_timestamps("trips")
TIMED_TRIPS = f'SELECT * FROM ({PARSED_TRIPS}) WHERE "timestamp" IS NOT NULL'
FARE_SUM = "coalesce(sum(fare), 0)::BIGINT"

_WITH_TIMED = f"WITH timed AS ({TIMED_TRIPS})"
_NEWEST_FIRST = '"timestamp" DESC, trip_id, vehicle_type, location, distance, fare'


def build_overview_query(trips_query: str) -> str:
    """Build a query that computes the KPIs and anomaly count over ``trips_query``."""
    return f"""
    WITH counted AS ({trips_query})
    SELECT count(*) AS total_trips, {FARE_SUM} AS total_fare,
           count(*) FILTER (fare > 80000) AS anomalies,
           coalesce((SELECT location FROM counted WHERE location IS NOT NULL GROUP BY location
                     ORDER BY {FARE_SUM} DESC, location LIMIT 1), '-') AS top_location,
           (SELECT hour("timestamp")::INT AS hour_of_day FROM counted GROUP BY hour_of_day
            ORDER BY count(*) DESC, hour_of_day LIMIT 1) AS peak_hour
    FROM counted"""


def _build_latest_query(n: int, condition: str = "true") -> str:
    return f"""
    SELECT (count(*) OVER () + 1 - row_number() OVER (ORDER BY {_NEWEST_FIRST}))::INT AS row_no, *
    FROM (SELECT * EXCLUDE (arrived_at) FROM ({TIMED_TRIPS}) WHERE {condition}
          ORDER BY {_NEWEST_FIRST} LIMIT {n})"""


def _build_breakdowns_query(trips_query: str) -> str:
    return f"""
    WITH counted AS ({trips_query}),
    amounts AS (
        SELECT 'fare_per_location' AS breakdown, location AS label, {FARE_SUM} AS amount
        FROM counted GROUP BY location
        UNION ALL
        SELECT 'vehicle_distribution', vehicle_type, count(*) FROM counted GROUP BY vehicle_type)
    SELECT *, row_number() OVER (PARTITION BY breakdown ORDER BY amount DESC, label)::INT AS rank_no
    FROM amounts WHERE label IS NOT NULL"""


KPIS = f"SELECT * EXCLUDE (anomalies) FROM ({build_overview_query(TIMED_TRIPS)})"

HEADLINE = f"""
SELECT *, total_trips > 50 AS volume_alert,
       EXISTS (SELECT 1 FROM ({TIMED_TRIPS}) WHERE fare > 100000) AS fare_alert,
       {format_thousands("total_trips")} AS trips_label,
       'Rp ' || {format_thousands("total_fare")} AS fare_label, peak_hour || ':00' AS peak_label
FROM ({KPIS})"""

KPIS_BY_LOCATION = f"""{_WITH_TIMED},
totals AS (
    SELECT location, count(*) AS total_trips, {FARE_SUM} AS total_fare
    FROM timed GROUP BY location),
per_hour AS (
    SELECT location, hour("timestamp")::INT AS peak_hour, count(*) AS peak_hour_trips
    FROM timed GROUP BY location, peak_hour
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, peak_hour) = 1),
per_vehicle AS (
    SELECT location, vehicle_type AS top_vehicle_type
    FROM timed WHERE vehicle_type IS NOT NULL GROUP BY location, vehicle_type
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, vehicle_type) = 1)
SELECT * FROM totals JOIN per_hour USING (location) LEFT JOIN per_vehicle USING (location)"""

PEAK_HOUR_PROFILE = f"""{_WITH_TIMED}
SELECT hour("timestamp")::INT AS hour_of_day, count(*) AS trip_count,
       row_number() OVER (ORDER BY count(*) DESC, hour_of_day) = 1 AS is_peak
FROM timed GROUP BY hour_of_day"""

FARE_PER_LOCATION = f"""{_WITH_TIMED}
SELECT row_number() OVER (ORDER BY {FARE_SUM} DESC, location)::INT AS rank_no, location,
       {FARE_SUM} AS total_fare
FROM timed WHERE location IS NOT NULL GROUP BY location"""

VEHICLE_DISTRIBUTION = f"""{_WITH_TIMED}
SELECT row_number() OVER (ORDER BY count(*) DESC, vehicle_type)::INT AS rank_no, vehicle_type,
       count(*) AS trip_count
FROM timed WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""

BREAKDOWNS = _build_breakdowns_query(TIMED_TRIPS)

TRAFFIC_PER_MINUTE = gap_filled_series(TIMED_TRIPS, 60, "count(*)", "trip_count")

MOBILITY_TREND = gap_filled_series(TIMED_TRIPS, 10, FARE_SUM, "total_fare")

CLOSED_WINDOWS = f"""{_WITH_TIMED},
accepted AS (
    SELECT * FROM timed WHERE arrived_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 600 SECOND)
SELECT {bucket_start(10)} AS bucket_start, count(*) AS trip_count, {FARE_SUM} AS total_fare
FROM accepted GROUP BY bucket_start
HAVING bucket_start + INTERVAL 610 SECOND <= (SELECT max("timestamp") FROM accepted)"""

ALERTS = f"""{_WITH_TIMED}
SELECT * FROM (
    SELECT 1 AS alert_no, 'high_traffic_volume' AS alert_code, count(*) AS observed,
           50::BIGINT AS threshold
    FROM timed
    UNION ALL SELECT 2, 'high_fare', max(fare), 100000 FROM timed)
WHERE observed > threshold"""

_WITH_HOURLY = f"""{_WITH_TIMED},
hourly AS (
    SELECT location, {bucket_start(3600)} AS hour_start, count(*) AS trips, max(fare) AS max_fare
    FROM timed WHERE location IS NOT NULL GROUP BY location, hour_start)"""

LOCATION_HOUR_ALERTS = f"""{_WITH_HOURLY}
SELECT location, hour_start, 'high_traffic_volume' AS alert_code, trips AS observed
FROM hourly WHERE trips > 50
UNION ALL SELECT location, hour_start, 'high_fare', max_fare FROM hourly WHERE max_fare > 100000"""

CONGESTION_EPISODES = f"""{_WITH_HOURLY},
busy AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY location ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM hourly WHERE trips > 50),
episodes AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY hour_start) AS episode FROM busy)
SELECT location, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       sum(trips)::BIGINT AS trip_count, max(trips) AS peak_trips
FROM episodes GROUP BY location, episode"""

LOCATION_STATUS = f"""{_WITH_TIMED}
SELECT location, count(*) AS trip_count, {FARE_SUM} AS total_fare, max("timestamp") AS last_time,
       first(trip_id ORDER BY {_NEWEST_FIRST}) AS last_trip_id,
       first(fare ORDER BY {_NEWEST_FIRST}) AS last_fare
FROM timed WHERE location IS NOT NULL GROUP BY location"""

ARRIVED_ANOMALIES = f"{TIMED_TRIPS} AND fare > 80000"

FARE_ANOMALIES = f"SELECT * EXCLUDE (arrived_at) FROM ({ARRIVED_ANOMALIES})"

ANOMALY_RATES = f"""{_WITH_TIMED}
SELECT location, vehicle_type, count(*) AS trip_count, count(*) FILTER (fare > 80000) AS anomalies,
       count(*) FILTER (fare > 100000) AS high_fares, anomalies / trip_count AS anomaly_rate,
       max(fare) AS max_fare
FROM timed WHERE location IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY location, vehicle_type"""

DISTINCT_TRIPS = f"SELECT DISTINCT * EXCLUDE (arrived_at) FROM ({TIMED_TRIPS})"

RECENT_TRIPS = _build_latest_query(1000)

LATEST_TRIPS = _build_latest_query(50)

LATEST_ANOMALIES = _build_latest_query(10, "fare > 80000")

RECENT_FARE_SERIES = f'SELECT row_no, "timestamp", trip_id, fare FROM ({RECENT_TRIPS})'

RECENT_BREAKDOWNS = _build_breakdowns_query(RECENT_TRIPS)

RECENT_PANELS = f"""
SELECT breakdown AS section, rank_no AS row_no, label, amount FROM ({RECENT_BREAKDOWNS})
UNION ALL BY NAME
SELECT 'anomaly' AS section, row_no, trip_id AS label, fare AS amount,
       vehicle_type, location, distance, "timestamp"
FROM ({LATEST_ANOMALIES})"""

DOWNSAMPLED_FARES = f"""{_WITH_TIMED},
priced AS (
    SELECT floor(epoch("timestamp"))::BIGINT AS moment, fare FROM timed WHERE fare IS NOT NULL),
sliced AS (
    SELECT *, 1000 * (moment - min(moment) OVER ())
              // (max(moment) OVER () - min(moment) OVER () + 1) AS slice
    FROM priced)
SELECT slice::INT AS slice_no, make_timestamp(min(moment) * 1000000) AS first_time,
       make_timestamp(max(moment) * 1000000) AS last_time, count(*) AS trip_count,
       min(fare) AS min_fare, max(fare) AS max_fare, avg(fare) AS mean_fare
FROM sliced GROUP BY slice"""

ID_COLLISIONS = """
SELECT trip_id, count(*) AS row_count,
       count(DISTINCT (vehicle_type, location, distance, fare, "timestamp")) AS versions,
       CASE versions WHEN 1 THEN 'repeated' WHEN row_count THEN 'reused' ELSE 'both' END AS kind
FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING row_count > 1"""

DAILY_SUMMARY = f"""{_WITH_TIMED}
SELECT "timestamp"::DATE AS trip_date, location, count(*) AS trip_count, {FARE_SUM} AS total_fare,
       count(*) FILTER (fare > 80000) AS anomalies,
       CASE count(*) FILTER (arrived_at < TIMESTAMP '2025-12-17 12:00:00')
            WHEN trip_count THEN 'unchanged' WHEN 0 THEN 'inserted' ELSE 'updated'
       END AS change_kind
FROM timed GROUP BY trip_date, location"""

_VALID_TRIPS = f"{TIMED_TRIPS} AND fare > 0 AND distance > 0 AND isfinite(distance)"

FARE_MODELS = f"""
WITH usable AS ({_VALID_TRIPS}),
lines AS (
    SELECT vehicle_type, count(*) AS trip_count, regr_intercept(fare, distance) AS base_fare,
           regr_slope(fare, distance) AS fare_per_km
    FROM usable GROUP BY vehicle_type HAVING trip_count >= 30 AND count(DISTINCT distance) > 1)
SELECT lines.*, sqrt(avg((fare - base_fare - fare_per_km * distance) ^ 2)) AS rmse
FROM lines JOIN usable USING (vehicle_type) GROUP BY ALL"""

OVERPRICED_TRIPS = f"""
SELECT trip_id, vehicle_type, location, distance, fare, "timestamp",
       base_fare + fare_per_km * distance AS expected_fare, (fare - expected_fare) / rmse AS score
FROM ({_VALID_TRIPS}) JOIN ({FARE_MODELS}) USING (vehicle_type)
WHERE rmse >= 1 AND fare - expected_fare > 3 * rmse"""

FARE_THRESHOLDS = f"""
WITH RECURSIVE priced AS ({TIMED_TRIPS} AND fare > 0 AND vehicle_type IS NOT NULL),
clipped AS (
    SELECT vehicle_type, 0 AS rounds, count(*) AS kept_count, avg(fare) AS mean_fare,
           stddev_pop(fare) AS deviation, min(fare) AS lowest, max(fare) AS highest
    FROM priced GROUP BY vehicle_type HAVING count(*) >= 30
    UNION ALL
    SELECT vehicle_type, rounds + 1, count(*), avg(fare), stddev_pop(fare), min(fare), max(fare)
    FROM clipped JOIN priced USING (vehicle_type)
    WHERE fare BETWEEN lowest AND highest AND abs(fare - mean_fare) <= 3 * deviation
    GROUP BY vehicle_type, rounds, kept_count HAVING count(*) < kept_count),
settled AS (
    SELECT *, mean_fare + 3 * deviation AS threshold
    FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY vehicle_type))
SELECT vehicle_type, count(*) AS fare_count, rounds, kept_count, mean_fare, threshold,
       count(*) FILTER (fare > threshold) AS anomalies
FROM settled JOIN priced USING (vehicle_type) GROUP BY ALL"""

MESSAGE_OUTCOMES = rf"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]') THEN body END AS doc
    FROM trip_messages),
fields AS (SELECT *, doc ->> 'timestamp' AS "timestamp" FROM objects)
SELECT message_id, CASE
    WHEN regexp_full_match(body, '\s*') THEN 'blank'
    WHEN doc IS NULL THEN 'broken_json'
    WHEN json_type(doc, 'distance') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
      OR json_type(doc, 'fare') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
      OR ((doc ->> 'fare') IS NOT NULL AND try_cast(doc ->> 'fare' AS INT) IS NULL)
        THEN 'unfit_number'
    WHEN ({EVENT_TIME}) IS NULL THEN 'bad_time'
    ELSE 'accepted' END AS status
FROM fields"""
