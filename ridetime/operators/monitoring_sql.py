"""Reference SQL (DuckDB dialect) for the feed-health and landing reports."""

from ridetime.operators.cleaning_sql import LANDED_CTE

RUNS_CTE = (
    LANDED_CTE
    + """,
runs AS (
    SELECT file_path, source, TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at,
           coalesce(len(lines), 0)::INTEGER AS lines,
           coalesce(list_sum(list_transform(lines, lambda p: coalesce(len(p.response.vs), 0))), 0)::INTEGER
               AS vehicles,
           coalesce(len(list_filter(lines, lambda p: p.error IS NOT NULL)), 0)::INTEGER AS failed
    FROM landed
),
reported AS (
    SELECT *, CASE WHEN lines > 0 AND failed = lines THEN 'fail' ELSE 'ok' END AS status FROM runs
)"""
)

POLLS_CTE = (
    LANDED_CTE
    + """,
polls AS (
    SELECT file_path, poll_index, run_at, l.line AS line, l.direction AS direction, l.code AS code,
           l.requested_at AS requested_at, l.error AS error, l.response AS response
    FROM (
        SELECT file_path, TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at,
               generate_subscripts(lines, 1) AS poll_index, UNNEST(lines) AS l
        FROM landed
    )
)"""
)

ERROR_TYPE = "regexp_replace(split_part(error, ':', 1), '^\\s+|\\s+$', '', 'g')"

RUN_REPORT_SQL = "WITH" + RUNS_CTE + "\nSELECT file_path, run_at, lines, vehicles, failed, status FROM reported"

FEED_HEALTH_HOURLY_SQL = (
    "WITH"
    + RUNS_CTE
    + """
SELECT source, date_trunc('hour', run_at) AS hour_start, count(*) AS runs, sum(lines)::BIGINT AS polls,
       sum(failed)::BIGINT AS failed_polls, count(*) FILTER (WHERE status = 'fail') AS failed_runs,
       sum(vehicles)::BIGINT AS vehicles
FROM reported WHERE run_at IS NOT NULL
GROUP BY source, date_trunc('hour', run_at)
"""
)

POLL_OUTCOMES_SQL = (
    "WITH"
    + POLLS_CTE
    + f"""
SELECT file_path, poll_index::INTEGER AS poll_index, run_at, line, direction, code,
       CASE WHEN error IS NOT NULL THEN 'failed'
            WHEN response IS NULL OR response.vs IS NULL OR len(response.vs) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       coalesce(len(response.vs), 0)::INTEGER AS vehicles,
       {ERROR_TYPE} AS error_type
FROM polls
"""
)

POLL_ERRORS_BY_TYPE_SQL = (
    "WITH"
    + POLLS_CTE
    + f"""
SELECT line, direction, code, {ERROR_TYPE} AS error_type, count(*) AS failed_polls,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM polls WHERE error IS NOT NULL
GROUP BY line, direction, code, {ERROR_TYPE}
"""
)

LINE_AVAILABILITY_SQL = (
    "WITH"
    + POLLS_CTE
    + """
SELECT line, direction, hour(timezone('America/Sao_Paulo', run_at::TIMESTAMPTZ))::INTEGER AS hour_local,
       count(*) AS polls, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE error IS NULL AND coalesce(len(response.vs), 0) > 0) AS with_vehicles,
       count(*) FILTER (WHERE error IS NULL AND coalesce(len(response.vs), 0) > 0) / count(*) AS availability
FROM polls WHERE run_at IS NOT NULL
GROUP BY 1, 2, 3
"""
)

MISFILED_SNAPSHOTS_SQL = (
    "WITH"
    + LANDED_CTE
    + """,
r AS (
    SELECT file_path, TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at FROM landed
),
e AS (
    SELECT file_path, run_at, strftime(run_at, 'dt=%Y-%m-%d/hour=%H/positions_%Y%m%dT%H%M%SZ.json.gz') AS expected
    FROM r WHERE run_at IS NOT NULL
)
SELECT * FROM e WHERE NOT (file_path = expected OR ends_with(file_path, '/' || expected))
"""
)

UNREADABLE_SNAPSHOTS_SQL = (
    "WITH"
    + LANDED_CTE
    + """
SELECT * FROM (
    SELECT file_path, modified_at::TIMESTAMP AS modified_at,
           CASE WHEN run_at IS NULL AND source IS NULL AND lines IS NULL THEN 'no_payload'
                WHEN TRY_CAST(run_at AS TIMESTAMPTZ) IS NULL THEN 'bad_run_at'
                WHEN lines IS NULL THEN 'no_lines' END AS reason
    FROM landed
) WHERE reason IS NOT NULL
"""
)

DUPLICATE_SNAPSHOTS_SQL = """
WITH files AS (
    SELECT * FROM snapshots WHERE NOT (run_at IS NULL AND source IS NULL AND lines IS NULL)
),
grouped AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, source, lines) AS copies,
           min(file_path) OVER (PARTITION BY run_at, source, lines) AS original
    FROM files
)
SELECT file_path, original, copies FROM grouped WHERE copies >= 2
"""

COLLECTOR_TIMING_SQL = (
    "WITH"
    + LANDED_CTE
    + """,
req AS (
    SELECT file_path, max(TRY_CAST(l.requested_at AS TIMESTAMPTZ)::TIMESTAMP) AS last_request
    FROM (SELECT file_path, UNNEST(lines) AS l FROM landed) GROUP BY file_path
),
t AS (
    SELECT split_part(s.file_path, '/', 1) AS collector, s.run_at::DATE AS run_date,
           (epoch_us(s.run_at) - epoch_us(date_trunc('minute', s.run_at))) / 1e6 AS start_delay_s,
           (epoch_us(q.last_request) - epoch_us(s.run_at)) / 1e6 AS poll_span_s
    FROM (SELECT file_path, TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at FROM landed) s
    JOIN req q USING (file_path)
    WHERE s.run_at IS NOT NULL AND q.last_request IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY collector, run_date ORDER BY poll_span_s) AS rn,
           count(*) OVER (PARTITION BY collector, run_date) AS n
    FROM t
)
SELECT collector, run_date, count(*) AS runs, max(start_delay_s) AS max_start_delay_s,
       min(poll_span_s) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_poll_span_s,
       min(poll_span_s) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_poll_span_s
FROM r GROUP BY collector, run_date
"""
)

SYNC_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM bucket_objects) AS seen,
       (SELECT count(*) FROM snapshots) AS existing,
       (SELECT count(*) FROM bucket_objects o
        WHERE starts_with(o.object_key, 'raw/positions/')
          AND NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.file_path = substr(o.object_key, 15))) AS pending
"""

PENDING_OBJECTS_SQL = """
SELECT substr(object_key, 15) AS relative_path, object_key, size_bytes, last_modified::TIMESTAMP AS last_modified
FROM bucket_objects o
WHERE starts_with(o.object_key, 'raw/positions/')
  AND NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.file_path = substr(o.object_key, 15))
"""

RAW_VOLUME_DAILY_SQL = """
SELECT TRY_CAST(nullif(regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS dt,
       count(*) AS objects, sum(size_bytes)::BIGINT AS bytes,
       count(DISTINCT CASE WHEN starts_with(object_key, 'raw/positions/')
                           THEN split_part(substr(object_key, 15), '/', 1) END) AS collectors
FROM bucket_objects GROUP BY 1
"""

RUN_TIME_FROM_NAME = (
    "try_strptime(nullif(regexp_extract({c}, 'positions_(\\d{{8}}T\\d{{6}})Z', 1), ''), '%Y%m%dT%H%M%S')"
)

LATE_FILES_SQL = f"""
WITH o AS (
    SELECT object_key, {RUN_TIME_FROM_NAME.format(c='object_key')} AS run_time,
           last_modified::TIMESTAMP AS last_modified
    FROM bucket_objects
)
SELECT object_key, run_time, last_modified,
       (epoch_us(last_modified) - epoch_us(run_time)) / 1e6 / 60 AS delay_minutes
FROM o WHERE last_modified > run_time + INTERVAL 60 MINUTE
"""

COLLECTION_GAPS_SQL = f"""
WITH paths AS (
    SELECT substr(object_key, 15) AS path FROM bucket_objects WHERE starts_with(object_key, 'raw/positions/')
    UNION ALL
    SELECT file_path FROM snapshots WHERE ends_with(file_path, '.json.gz')
),
m AS (
    SELECT DISTINCT split_part(path, '/', 1) AS collector,
           date_trunc('minute', {RUN_TIME_FROM_NAME.format(c='path')}) AS minute
    FROM paths
),
n AS (
    SELECT collector, minute, lead(minute) OVER (PARTITION BY collector ORDER BY minute) AS next_minute
    FROM m WHERE minute IS NOT NULL
)
SELECT collector, minute + INTERVAL 1 MINUTE AS gap_start, next_minute - INTERVAL 1 MINUTE AS gap_end,
       ((epoch(next_minute) - epoch(minute)) / 60 - 1)::BIGINT AS missed_minutes
FROM n WHERE next_minute > minute + INTERVAL 1 MINUTE
"""

MISSED_MINUTES_DAILY_SQL = f"""
WITH gaps AS ({COLLECTION_GAPS_SQL}),
minutes AS (
    SELECT collector, gap_start, UNNEST(generate_series(gap_start, gap_end, INTERVAL 1 MINUTE)) AS minute FROM gaps
),
per_gap AS (
    SELECT collector, minute::DATE AS gap_date, gap_start, count(*) AS n FROM minutes GROUP BY ALL
)
SELECT collector, gap_date, sum(n)::BIGINT AS missed_minutes, max(n) AS longest_gap_minutes
FROM per_gap GROUP BY collector, gap_date
"""

LISTINGS_CTE = """
objects AS (
    SELECT substr(object_key, 15) AS path, size_bytes FROM bucket_objects WHERE starts_with(object_key, 'raw/positions/')
),
compared AS (
    SELECT coalesce(o.path, l.file_path) AS path, o.size_bytes AS source_bytes, l.size_bytes AS landed_bytes
    FROM objects o FULL JOIN landing_files l ON o.path = l.file_path
)"""

RECONCILED_LANDING_SQL = (
    "WITH"
    + LISTINGS_CTE
    + """
SELECT split_part(path, '/', 1) AS collector,
       TRY_CAST(nullif(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS dt,
       count(landed_bytes) AS landed_files, coalesce(sum(landed_bytes), 0)::BIGINT AS landed_bytes,
       count(*) FILTER (WHERE landed_bytes IS NULL) AS missing_files,
       count(*) FILTER (WHERE source_bytes <> landed_bytes) AS different_files,
       count(*) FILTER (WHERE source_bytes IS NULL) AS landed_only_files
FROM compared GROUP BY 1, 2
"""
)

SIZE_DIFFERENCES_SQL = "WITH" + LISTINGS_CTE + "\nSELECT path, source_bytes, landed_bytes FROM compared WHERE source_bytes <> landed_bytes"

INGEST_LOG_SQL = (
    "WITH"
    + LANDED_CTE
    + """,
taken AS (
    SELECT (SELECT r.run_id FROM bronze_runs r WHERE r.status = 'SUCCESS' AND r.started_at >= l.modified_at
            ORDER BY r.started_at, r.run_id LIMIT 1) AS run_id,
           TRY_CAST(l.run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at
    FROM landed l
)
SELECT r.run_id, r.started_at::TIMESTAMP AS started_at, r.status, count(t.run_id) AS files, count(t.run_id) AS rows,
       min(t.run_at) AS oldest_run_at, max(t.run_at) AS newest_run_at
FROM bronze_runs r LEFT JOIN taken t ON t.run_id = r.run_id
GROUP BY r.run_id, r.started_at, r.status
"""
)

ARCHIVED_HOURS_SQL = (
    "WITH"
    + RUNS_CTE
    + """
SELECT run_at::DATE AS dt, hour(run_at)::INTEGER AS hour, count(*) AS documents, sum(lines)::BIGINT AS polls,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM reported GROUP BY 1, 2
"""
)
