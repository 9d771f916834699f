"""Reference SQL (DuckDB dialect) for the cleaning operators.

Each constant states, over views named like the input tables, what the
matching operator returns. The tests compare both on the same data.
Instants are parsed with ``TRY_CAST(... AS TIMESTAMPTZ)`` in a UTC session.
"""

# Landed files only: names ending in '.json.gz'.
LANDED_CTE = """
landed AS (
    SELECT * FROM snapshots WHERE ends_with(file_path, '.json.gz')
)"""

# Every vehicle reading of every landed file, before validation.
FLAT_CTE = (
    LANDED_CTE
    + """,
polls AS (
    SELECT file_path AS source_file,
           TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at,
           UNNEST(lines) AS l
    FROM landed
),
vs AS (
    SELECT source_file, run_at, l.line AS line, l.direction AS direction, l.code AS line_code,
           l.error AS error, UNNEST(l.response.vs) AS v
    FROM polls
),
flat AS (
    SELECT line, direction, line_code, error, v.p AS vehicle, v.a AS accessible, v.ta AS ta,
           TRY_CAST(v.ta AS TIMESTAMPTZ)::TIMESTAMP AS position_at, v.py AS lat, v.px AS lon,
           run_at, source_file
    FROM vs
)"""
)

VALID_CTE = (
    FLAT_CTE
    + """,
valid AS (
    SELECT line, direction, line_code, vehicle, accessible, position_at, lat, lon, run_at, source_file
    FROM flat
    WHERE error IS NULL
      AND lat BETWEEN -24.1 AND -23.3 AND lon BETWEEN -47.0 AND -46.3
      AND position_at BETWEEN run_at - INTERVAL 5 MINUTE AND run_at + INTERVAL 1 MINUTE
)"""
)

SILVER_CTE = (
    VALID_CTE
    + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY line, direction, vehicle, position_at
        ORDER BY run_at, line_code NULLS LAST, source_file, lat, lon, accessible NULLS LAST) AS rn
    FROM valid
),
silver AS (
    SELECT line, direction, line_code, vehicle, accessible, position_at, lat, lon, run_at, source_file
    FROM ranked WHERE rn = 1
)"""
)

FLATTENED_READINGS_SQL = "WITH" + FLAT_CTE + "\nSELECT * FROM flat"

SILVER_ROWS_SQL = "WITH" + SILVER_CTE + "\nSELECT * FROM silver"

CLEANING_FUNNEL_SQL = (
    "WITH"
    + SILVER_CTE
    + """
SELECT
    (SELECT count(*) FROM flat) AS raw,
    (SELECT count(*) FROM flat WHERE error IS NULL) AS ok_polls,
    (SELECT count(*) FROM flat WHERE error IS NULL
        AND lat BETWEEN -24.1 AND -23.3 AND lon BETWEEN -47.0 AND -46.3) AS in_box,
    (SELECT count(*) FROM valid) AS fresh,
    (SELECT count(*) FROM silver) AS silver
"""
)

REJECTED_READINGS_SQL = (
    "WITH"
    + FLAT_CTE
    + """,
tagged AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'failed_poll'
        WHEN lat IS NULL OR lon IS NULL OR NOT (lat BETWEEN -24.1 AND -23.3 AND lon BETWEEN -47.0 AND -46.3)
            THEN 'outside_box'
        WHEN position_at IS NULL OR run_at IS NULL THEN 'bad_time'
        WHEN position_at < run_at - INTERVAL 5 MINUTE THEN 'stale'
        WHEN position_at > run_at + INTERVAL 1 MINUTE THEN 'ahead'
    END AS reason
    FROM flat
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY line, direction, vehicle, position_at
        ORDER BY run_at, line_code NULLS LAST, source_file, lat, lon, accessible NULLS LAST) AS rn
    FROM tagged WHERE reason IS NULL
)
SELECT source_file, line, direction, vehicle, ta, run_at, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line, direction, vehicle, ta, run_at, 'duplicate' FROM ranked WHERE rn > 1
"""
)
