"""Reference SQL (DuckDB dialect) for zones, visits, trips and statistics.

Built on the silver rows of :mod:`ridetime.operators.cleaning_sql`. Zones
are data: a reading's zone is found with a correlated subquery over the
``zones`` view. Percentiles are nearest-rank values picked by position in
the sorted group, a brute-force statement of the definition.
"""

from ridetime.operators.cleaning_sql import SILVER_CTE


def _haversine(lat: str, lon: str, lat0: str, lon0: str) -> str:
    return (
        f"2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians({lat} - {lat0}) / 2), 2)"
        f" + cos(radians({lat0})) * cos(radians({lat})) * pow(sin(radians({lon} - {lon0}) / 2), 2))))"
    )


HAVERSINE = _haversine("s.lat", "s.lon", "z.lat", "z.lon")

ZONED_CTE = (
    SILVER_CTE
    + f""",
zoned AS (
    SELECT s.line, s.direction, s.vehicle, s.position_at, s.lat, s.lon,
           (SELECT z.name FROM zones z WHERE {HAVERSINE} <= z.radius_m
            ORDER BY z.priority, z.name LIMIT 1) AS zone
    FROM silver s
),
in_zone AS (
    SELECT * FROM zoned WHERE zone IS NOT NULL
)"""
)

PAIRS_CTE = (
    ZONED_CTE
    + """,
nexted AS (
    SELECT line, direction, vehicle, zone, position_at AS departed_at,
           lead(zone) OVER w AS next_zone, lead(position_at) OVER w AS arrived_at
    FROM in_zone
    WINDOW w AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
),
changes AS (
    SELECT *, epoch(arrived_at)::BIGINT - epoch(departed_at)::BIGINT AS gap_seconds
    FROM nexted WHERE next_zone IS NOT NULL AND next_zone <> zone
)"""
)

TRIPS_CTE = (
    PAIRS_CTE
    + """,
trips AS (
    SELECT zone || '_to_' || next_zone AS trip, line, direction, vehicle, departed_at, arrived_at,
           round(gap_seconds::DECIMAL(20, 0) / 60, 1)::DOUBLE AS ride_minutes,
           timezone('America/Sao_Paulo', departed_at::TIMESTAMPTZ)::TIMESTAMP AS departed_local
    FROM changes WHERE gap_seconds BETWEEN 300 AND 7200
)"""
)

TAGGED_READINGS_SQL = "WITH" + ZONED_CTE + "\nSELECT line, direction, vehicle, position_at, lat, lon, zone FROM zoned"

ZONE_DISTANCES_SQL = (
    "WITH"
    + SILVER_CTE
    + f"""
SELECT s.line, s.direction, s.vehicle, s.position_at, z.name AS zone,
       {HAVERSINE} AS distance_m, {HAVERSINE} <= z.radius_m AS inside
FROM silver s, zones z
"""
)

TRIP_ROWS_SQL = "WITH" + TRIPS_CTE + "\nSELECT * FROM trips"

REJECTED_TRIP_PAIRS_SQL = (
    "WITH"
    + PAIRS_CTE
    + """
SELECT zone || '_to_' || next_zone AS trip, line, direction, vehicle, departed_at, arrived_at, gap_seconds,
       CASE WHEN gap_seconds < 300 THEN 'too_short' ELSE 'too_long' END AS reason
FROM changes WHERE gap_seconds < 300 OR gap_seconds > 7200
"""
)

BUCKETED_CTE = (
    TRIPS_CTE
    + """,
bucketed AS (
    SELECT *, CASE WHEN isodow(departed_local) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
           hour(departed_local)::INTEGER AS hour_local,
           row_number() OVER (PARTITION BY trip,
               CASE WHEN isodow(departed_local) IN (6, 7) THEN 'weekend' ELSE 'weekday' END,
               hour(departed_local) ORDER BY ride_minutes) AS rn,
           count(*) OVER (PARTITION BY trip,
               CASE WHEN isodow(departed_local) IN (6, 7) THEN 'weekend' ELSE 'weekday' END,
               hour(departed_local)) AS n
    FROM trips
),
stats AS (
    SELECT trip, day_type, hour_local, count(*) AS trips,
           min(ride_minutes) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_minutes,
           min(ride_minutes) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_minutes
    FROM bucketed GROUP BY trip, day_type, hour_local
)"""
)

RIDE_TIME_STATS_SQL = "WITH" + BUCKETED_CTE + "\nSELECT * FROM stats"

TRIP_SUMMARY_SQL = (
    "WITH"
    + TRIPS_CTE
    + """,
r AS (
    SELECT trip, ride_minutes, row_number() OVER (PARTITION BY trip ORDER BY ride_minutes) AS rn,
           count(*) OVER (PARTITION BY trip) AS n
    FROM trips
)
SELECT trip, count(*) AS trips, min(ride_minutes) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_minutes
FROM r GROUP BY trip
"""
)

DAILY_RIDE_TREND_SQL = (
    "WITH"
    + TRIPS_CTE
    + """,
r AS (
    SELECT trip, departed_local::DATE AS service_date, ride_minutes,
           row_number() OVER (PARTITION BY trip, departed_local::DATE ORDER BY ride_minutes) AS rn,
           count(*) OVER (PARTITION BY trip, departed_local::DATE) AS n
    FROM trips
)
SELECT trip, service_date, count(*) AS trips,
       min(ride_minutes) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_minutes,
       min(ride_minutes) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_minutes,
       avg(ride_minutes) AS mean_minutes
FROM r GROUP BY trip, service_date
"""
)

RIDE_TIME_HISTOGRAM_SQL = (
    "WITH"
    + TRIPS_CTE
    + """
SELECT trip, (5 * floor(ride_minutes / 5))::INTEGER AS bin_start_minutes, count(*) AS trips
FROM trips GROUP BY 1, 2
"""
)

SLOW_TRIPS_SQL = (
    "WITH"
    + BUCKETED_CTE
    + """
SELECT b.trip, b.line, b.direction, b.vehicle, b.departed_at, b.ride_minutes, s.p90_minutes,
       b.ride_minutes - s.p90_minutes AS excess_minutes
FROM bucketed b JOIN stats s USING (trip, day_type, hour_local)
WHERE b.ride_minutes > s.p90_minutes
"""
)

TRIPS_BY_LINE_SQL = (
    "WITH"
    + TRIPS_CTE
    + """,
r AS (
    SELECT *, row_number() OVER (PARTITION BY trip, line, direction ORDER BY ride_minutes) AS rn,
           count(*) OVER (PARTITION BY trip, line, direction) AS n
    FROM trips
)
SELECT trip, line, direction, count(*) AS trips, count(DISTINCT vehicle) AS vehicles,
       min(ride_minutes) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_minutes,
       min(ride_minutes) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_minutes,
       min(ride_minutes) AS min_minutes, max(ride_minutes) AS max_minutes
FROM r GROUP BY trip, line, direction
"""
)

TRIP_FUNNEL_SQL = (
    "WITH"
    + PAIRS_CTE
    + """
SELECT zone || '_to_' || next_zone AS trip, count(*) AS zone_changes,
       count(*) FILTER (WHERE gap_seconds BETWEEN 300 AND 7200) AS trips,
       count(*) FILTER (WHERE gap_seconds < 300) AS too_short,
       count(*) FILTER (WHERE gap_seconds > 7200) AS too_long
FROM changes GROUP BY 1
"""
)

ESTIMATE_BACKTEST_SQL = (
    "WITH"
    + BUCKETED_CTE
    + """,
history AS (
    SELECT r.trip, r.day_type, r.hour_local, r.line, r.direction, r.vehicle, r.departed_at, r.ride_minutes, h.ride_minutes AS known,
           row_number() OVER (PARTITION BY r.trip, r.day_type, r.hour_local, r.rn ORDER BY h.ride_minutes) AS place,
           count(*) OVER (PARTITION BY r.trip, r.day_type, r.hour_local, r.rn) AS size
    FROM bucketed r JOIN bucketed h
      ON h.trip = r.trip AND h.day_type = r.day_type AND h.hour_local = r.hour_local AND h.arrived_at <= r.departed_at
),
judged AS (
    SELECT trip, day_type, hour_local, ride_minutes,
           min(known) FILTER (WHERE place = ceil(0.5 * size)) AS typical,
           min(known) FILTER (WHERE place = ceil(0.9 * size)) AS bad
    FROM history GROUP BY trip, day_type, hour_local, line, direction, vehicle, departed_at, ride_minutes
),
errors AS (
    SELECT trip, day_type, hour_local, count(*) AS judged_trips, avg(abs(ride_minutes - typical)) AS mean_abs_error_minutes,
           avg((ride_minutes <= bad)::INTEGER) AS within_bad_share
    FROM judged GROUP BY trip, day_type, hour_local
)
SELECT trip, day_type, hour_local, s.trips, coalesce(judged_trips, 0) AS judged_trips, mean_abs_error_minutes, within_bad_share
FROM stats s LEFT JOIN errors USING (trip, day_type, hour_local)
"""
)

LIVE_ARRIVALS_SQL = (
    "WITH"
    + BUCKETED_CTE
    + """,
now AS (
    SELECT max(run_at) AS as_of FROM silver
),
last_seen AS (
    SELECT line, direction, vehicle, max(position_at) AS seen_at,
           max(position_at) FILTER (WHERE zone IS NOT NULL) AS left_at,
           arg_max(zone, position_at) FILTER (WHERE zone IS NOT NULL) AS origin
    FROM zoned GROUP BY line, direction, vehicle
),
moving AS (
    SELECT *, timezone('America/Sao_Paulo', left_at::TIMESTAMPTZ)::TIMESTAMP AS left_local
    FROM last_seen, now
    WHERE seen_at > left_at AND seen_at >= as_of - INTERVAL 5 MINUTE AND left_at >= as_of - INTERVAL 120 MINUTE
),
known AS (
    SELECT DISTINCT line, direction, zone AS origin, zone || '_to_' || next_zone AS trip
    FROM changes WHERE gap_seconds BETWEEN 300 AND 7200
)
SELECT m.line, m.direction, m.vehicle, k.trip, m.left_at,
       m.left_at + to_microseconds((s.p50_minutes * 60000000)::BIGINT) AS expected_at,
       m.left_at + to_microseconds((s.p90_minutes * 60000000)::BIGINT) AS bad_day_at
FROM moving m
JOIN known k ON k.line IS NOT DISTINCT FROM m.line AND k.direction IS NOT DISTINCT FROM m.direction AND k.origin = m.origin
LEFT JOIN stats s ON s.trip = k.trip AND s.hour_local = hour(m.left_local)
     AND s.day_type = CASE WHEN isodow(m.left_local) IN (6, 7) THEN 'weekend' ELSE 'weekday' END
"""
)

INDIRECT_CTE = (
    BUCKETED_CTE
    + """,
judged AS (
    SELECT b.*, EXISTS (
        SELECT 1 FROM silver s WHERE s.vehicle = b.vehicle AND s.position_at > b.departed_at AND s.position_at < b.arrived_at
          AND (s.line IS DISTINCT FROM b.line OR s.direction IS DISTINCT FROM b.direction)) AS indirect
    FROM bucketed b
)"""
)

DIRECT_RIDE_STATS_SQL = (
    "WITH"
    + INDIRECT_CTE
    + """,
placed AS (
    SELECT *, row_number() OVER (PARTITION BY trip, day_type, hour_local, indirect ORDER BY ride_minutes) AS place,
           count(*) OVER (PARTITION BY trip, day_type, hour_local, indirect) AS size
    FROM judged
)
SELECT trip, day_type, hour_local, count(*) AS trips, count(*) FILTER (WHERE NOT indirect) AS direct_trips,
       min(ride_minutes) FILTER (WHERE NOT indirect AND place = ceil(0.5 * size)) AS p50_minutes,
       min(ride_minutes) FILTER (WHERE NOT indirect AND place = ceil(0.9 * size)) AS p90_minutes
FROM placed GROUP BY trip, day_type, hour_local
"""
)
