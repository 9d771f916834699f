"""Reference SQL (DuckDB dialect) for the reading-quality and fleet reports."""

from ridetime.operators.cleaning_sql import FLAT_CTE, SILVER_CTE

LOCAL = "timezone('America/Sao_Paulo', position_at::TIMESTAMPTZ)"

READING_AGE_STATS_SQL = (
    "WITH"
    + FLAT_CTE
    + """,
a AS (
    SELECT line, direction, (epoch_us(run_at) - epoch_us(position_at)) / 1e6 AS age_s
    FROM flat WHERE error IS NULL AND position_at IS NOT NULL AND run_at IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY line, direction ORDER BY age_s) AS rn,
           count(*) OVER (PARTITION BY line, direction) AS n
    FROM a
)
SELECT line, direction, count(*) AS readings,
       min(age_s) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_age_s,
       min(age_s) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_age_s,
       count(*) FILTER (WHERE age_s > 300) / count(*) AS stale_share,
       count(*) FILTER (WHERE age_s < -60) / count(*) AS ahead_share
FROM r GROUP BY line, direction
"""
)

REPEATED_READINGS_SQL = (
    "WITH"
    + FLAT_CTE
    + """,
a AS (
    SELECT line, direction, count(*) AS readings, count(DISTINCT (vehicle, position_at)) AS distinct_readings
    FROM flat WHERE error IS NULL AND position_at IS NOT NULL GROUP BY line, direction
)
SELECT line, direction, readings, distinct_readings, readings - distinct_readings AS repeats,
       (readings - distinct_readings) / readings AS repeat_share
FROM a
"""
)

EXACT_VEHICLES_PER_DAY_SQL = (
    "WITH"
    + SILVER_CTE
    + f"""
SELECT line, direction, {LOCAL}::DATE AS service_date, count(DISTINCT vehicle) AS vehicles
FROM silver GROUP BY 1, 2, 3
"""
)

HOURLY_ACTIVE_VEHICLES_SQL = (
    "WITH"
    + SILVER_CTE
    + f"""
SELECT line, direction, date_trunc('hour', {LOCAL}) AS hour_start, count(DISTINCT vehicle) AS vehicles,
       count(*) AS readings
FROM silver GROUP BY 1, 2, 3
"""
)

FLEET_ACTIVITY_SQL = (
    "WITH"
    + SILVER_CTE
    + f"""
SELECT vehicle, {LOCAL}::DATE AS service_date, min(position_at) AS first_seen, max(position_at) AS last_seen,
       count(*) AS readings, count(DISTINCT (line, direction)) AS lines, bool_or(accessible) AS accessible
FROM silver GROUP BY 1, 2
"""
)

ACCESSIBLE_SHARE_SQL = (
    "WITH"
    + SILVER_CTE
    + """,
a AS (
    SELECT line, direction, count(*) AS readings, count(*) FILTER (WHERE accessible) AS accessible_readings,
           count(*) FILTER (WHERE accessible IS NULL) AS unknown_readings
    FROM silver GROUP BY line, direction
)
SELECT *, CASE WHEN readings - unknown_readings > 0
               THEN accessible_readings / (readings - unknown_readings) END AS accessible_share
FROM a
"""
)

POSITIONS_PER_MINUTE_SQL = (
    "WITH"
    + SILVER_CTE
    + """,
m AS (
    SELECT *, date_trunc('minute', position_at) AS minute,
           row_number() OVER (PARTITION BY line, direction, vehicle, date_trunc('minute', position_at)
                              ORDER BY position_at DESC) AS rn,
           count(*) OVER (PARTITION BY line, direction, vehicle, date_trunc('minute', position_at)) AS readings
    FROM silver
)
SELECT line, direction, line_code, vehicle, accessible, position_at, lat, lon, run_at, source_file, minute, readings
FROM m WHERE rn = 1
"""
)
