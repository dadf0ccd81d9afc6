"""Reference SQL (DuckDB dialect) for the flight and late-arrival jobs.

Each constant states in SQL what the job of the same name returns, over the raw
tables registered as views under their own names.  Tests run both and compare.
"""

from __future__ import annotations


def _int(c: str) -> str:
    """Text to INTEGER when it is an optional minus and digits that fit, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


TYPED_FLIGHTS = f"""
SELECT year, month, day, {_int('dep_time')} AS dep_time, {_int('dep_delay')} AS dep_delay,
       {_int('arr_time')} AS arr_time, {_int('arr_delay')} AS arr_delay, carrier, tailnum, flight,
       origin, dest, {_int('air_time')} AS air_time, distance, {_int('hour')} AS hour,
       {_int('minute')} AS minute
FROM flights"""

FLIGHTS_TYPED_LOAD = TYPED_FLIGHTS
FLIGHTS_PARQUET_FOLDER = TYPED_FLIGHTS
FLIGHTS_COMPACT_FILES = TYPED_FLIGHTS
FLIGHTS_GZIP_CSV_READ = "SELECT * FROM flights"

FLIGHT_ROUTE_COUNTS = "SELECT origin, dest, COUNT(*) AS N FROM flights GROUP BY origin, dest"

FLIGHTS_PER_PLANE = "SELECT tailnum, COUNT(*) AS n_flights FROM flights GROUP BY tailnum"

CARRIER_DISTANCE_TOTALS = """
SELECT carrier, CAST(SUM(distance) AS BIGINT) AS total_distance, COUNT(*) AS n_flights
FROM flights GROUP BY carrier"""

FLIGHT_TOTALS = """
SELECT COUNT(*) AS n_rows, CAST(SUM(distance) AS BIGINT) AS total_distance,
       MIN(distance) AS min_distance, MAX(distance) AS max_distance
FROM flights"""

SHORTEST_FLIGHT_FROM_ORIGIN = """
SELECT 'PDX' AS origin, MIN(distance) AS min_distance, COUNT(*) AS n_flights
FROM flights WHERE origin = 'PDX'"""

LONGEST_FLIGHTS_TOP = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY distance DESC, year, month, day, carrier, flight, tailnum,
                                 origin, dest, dep_time) AS INTEGER) AS rank,
         distance, year, month, day, carrier, flight, tailnum, origin, dest, dep_time
  FROM flights) AS ranked
WHERE rank <= 10"""

FLIGHTS_WITH_AIRPORTS = """
SELECT f.dest, f.year, f.month, f.day, f.carrier, f.tailnum, f.flight, f.origin, f.distance,
       a.name, a.lat, a.lon, a.alt, a.tz, a.dst
FROM flights f LEFT JOIN airports a ON f.dest = a.faa"""

AIRPORT_ARRIVAL_COUNTS = """
SELECT f.dest, a.name, COUNT(*) AS n_flights
FROM flights f LEFT JOIN airports a ON f.dest = a.faa
GROUP BY f.dest, a.name"""

LONG_FLIGHTS = f"""
SELECT year, month, day, carrier, tailnum, flight, origin, dest, distance, air_time,
       CAST(air_time AS DOUBLE) / 60.0 AS duration_hours
FROM ({TYPED_FLIGHTS}) AS t
WHERE distance > 1000"""

LATE_ARRIVAL_TABLE = f"""
SELECT f.tailnum, f.year, f.month, f.day, f.carrier, f.flight, f.origin, f.dest, f.distance,
       f.dep_delay, f.arr_delay, f.air_time, p.plane_year, f.year - p.plane_year AS plane_age,
       CAST(f.arr_delay > 0 AS INTEGER) AS label
FROM ({TYPED_FLIGHTS}) AS f
JOIN (SELECT tailnum, {_int('year')} AS plane_year FROM planes) AS p ON f.tailnum = p.tailnum
WHERE f.arr_delay IS NOT NULL AND f.dep_delay IS NOT NULL AND f.air_time IS NOT NULL
  AND p.plane_year IS NOT NULL"""

LATE_ARRIVAL_SHAPE = f"""
WITH j AS (
  SELECT f.*, p.plane_year FROM ({TYPED_FLIGHTS}) AS f
  LEFT JOIN (SELECT tailnum, {_int('year')} AS plane_year FROM planes) AS p ON f.tailnum = p.tailnum)
SELECT 'joined' AS stage, COUNT(*) AS n_rows, 15 AS n_columns FROM j
UNION ALL
SELECT 'complete', COUNT(*) FILTER (WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL
                                    AND air_time IS NOT NULL AND plane_year IS NOT NULL), 15 FROM j"""

LATE_ARRIVAL_SUMMARY = f"""
SELECT carrier, COUNT(*) AS n_flights, CAST(SUM(label) AS BIGINT) AS n_late, AVG(plane_age) AS avg_plane_age
FROM ({LATE_ARRIVAL_TABLE}) AS t GROUP BY carrier"""


def _rates(keys: str, extra: str = "") -> str:
    return f"""
SELECT {keys}, COUNT(*) AS n_flights, CAST(SUM(label) AS BIGINT) AS n_late,
       CAST(SUM(label) AS DOUBLE) / COUNT(*) AS late_share, AVG(arr_delay) AS avg_arr_delay{extra}
FROM ({LATE_ARRIVAL_TABLE}) AS t GROUP BY {keys}"""


CARRIER_MONTH_LATE_RATES = _rates("carrier, year, month")
PLANE_AGE_DELAY_PROFILE = _rates("plane_age")
ROUTE_DELAY_SUMMARY = _rates("origin, dest", ", AVG(air_time) AS avg_air_time")

LATE_ARRIVAL_FEATURES = f"""
WITH t AS ({LATE_ARRIVAL_TABLE}),
ci AS (SELECT carrier, CAST(row_number() OVER (ORDER BY n DESC, carrier) - 1 AS DOUBLE) AS carrier_index
       FROM (SELECT carrier, COUNT(*) AS n FROM t GROUP BY carrier) AS c),
di AS (SELECT dest, CAST(row_number() OVER (ORDER BY n DESC, dest) - 1 AS DOUBLE) AS dest_index
       FROM (SELECT dest, COUNT(*) AS n FROM t GROUP BY dest) AS d),
SELECT t.carrier, t.dest, ci.carrier_index, di.dest_index,
       list_concat(list_concat(list_concat(
         [CAST(t.month AS DOUBLE), CAST(t.air_time AS DOUBLE)],
         list_transform(range((SELECT COUNT(*) FROM ci) - 1), lambda i: CASE WHEN i = ci.carrier_index THEN 1.0 ELSE 0.0 END::DOUBLE)),
         list_transform(range((SELECT COUNT(*) FROM di) - 1), lambda i: CASE WHEN i = di.dest_index THEN 1.0 ELSE 0.0 END::DOUBLE)),
         [CAST(t.plane_age AS DOUBLE)]) AS features,
       t.label
FROM t JOIN ci ON t.carrier = ci.carrier JOIN di ON t.dest = di.dest"""

DELAY_CARRYOVER = """
WITH flown AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(dep_time, '-?[0-9]+') THEN TRY_CAST(dep_time AS INT) END AS dep_time,
    CASE WHEN regexp_full_match(dep_delay, '-?[0-9]+') THEN TRY_CAST(dep_delay AS INT) END AS dep_delay,
    CASE WHEN regexp_full_match(arr_time, '-?[0-9]+') THEN TRY_CAST(arr_time AS INT) END AS arr_time,
    CASE WHEN regexp_full_match(arr_delay, '-?[0-9]+') THEN TRY_CAST(arr_delay AS INT) END AS arr_delay,
    CASE WHEN regexp_full_match(air_time, '-?[0-9]+') THEN TRY_CAST(air_time AS INT) END AS air_time,
    CASE WHEN regexp_full_match(hour, '-?[0-9]+') THEN TRY_CAST(hour AS INT) END AS hour,
    CASE WHEN regexp_full_match(minute, '-?[0-9]+') THEN TRY_CAST(minute AS INT) END AS minute)
  FROM flights),
legs AS (
  SELECT *, lag(arr_delay) OVER (
    PARTITION BY tailnum, year, month, day
    ORDER BY dep_time, dep_delay NULLS FIRST, arr_time NULLS FIRST, arr_delay NULLS FIRST, carrier, flight,
             origin, dest, air_time NULLS FIRST, distance NULLS FIRST, hour NULLS FIRST, minute NULLS FIRST) AS before
  FROM flown WHERE tailnum <> 'NA' AND dep_time IS NOT NULL)
SELECT carrier, before > 0 AS previous_late, count(*) AS n_flights, count_if(dep_delay >= 15)::BIGINT AS n_late,
       count_if(dep_delay >= 15) / count(*) AS late_share, avg(dep_delay) AS avg_dep_delay
FROM legs WHERE before IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL"""

DAILY_DEPARTURE_BOARD = f"""
SELECT origin, year, month, day, COUNT(*) AS n_flights, COUNT(dep_time) AS n_departed,
       COUNT(*) FILTER (WHERE dep_delay >= 15) AS n_late, AVG(dep_delay) AS avg_dep_delay
FROM (SELECT DISTINCT * FROM ({TYPED_FLIGHTS}) AS t) AS f GROUP BY origin, year, month, day"""
