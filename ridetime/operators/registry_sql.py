"""Reference SQL (DuckDB dialect) for the watchlist and registry operators."""

from ridetime.operators.cleaning_sql import LANDED_CTE

SPLIT_CTE = """
names AS (
    SELECT line,
           CASE WHEN strpos(line, '-') > 0 THEN regexp_extract(line, '(?s)^(.*)-([^-]*)$', 1) END AS number,
           CASE WHEN strpos(line, '-') > 0 THEN regexp_extract(line, '(?s)^(.*)-([^-]*)$', 2) END AS suffix
    FROM (SELECT DISTINCT line FROM watchlist)
)"""

MATCH_CTE = (
    SPLIT_CTE
    + """,
matched AS (
    SELECT DISTINCT n.line, r.sl AS direction, r.cl AS code, r.tp AS sign_main, r.ts AS sign_secondary
    FROM names n JOIN registry r
      ON r.term = n.line AND r.lt = n.number AND CAST(r.tl AS VARCHAR) = n.suffix
    WHERE n.number IS NOT NULL
),
resolved AS (
    SELECT * FROM matched m
    WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.line = m.line AND w.direction = m.direction)
)"""
)

WATCHED_PAIRS_SQL = "SELECT DISTINCT line, direction FROM watchlist"

SORTED_LINE_NAMES_SQL = "SELECT DISTINCT line FROM watchlist ORDER BY line"

SPLIT_LINE_NAMES_SQL = "WITH" + SPLIT_CTE + "\nSELECT * FROM names"

REGISTRY_MATCHES_SQL = "WITH" + MATCH_CTE + "\nSELECT * FROM matched"

RESOLVED_LINES_SQL = "WITH" + MATCH_CTE + "\nSELECT * FROM resolved"

MISSING_LINES_SQL = (
    "WITH"
    + MATCH_CTE
    + """
SELECT * FROM (
    SELECT DISTINCT line, direction FROM watchlist
    EXCEPT
    SELECT line, direction FROM resolved
) ORDER BY line, direction NULLS FIRST
"""
)

POLLS_CTE = (
    LANDED_CTE
    + """,
polls AS (
    SELECT l.line AS line, l.direction AS direction, l.code AS code, l.error AS error, run_at
    FROM (SELECT TRY_CAST(run_at AS TIMESTAMPTZ)::TIMESTAMP AS run_at, UNNEST(lines) AS l FROM landed)
),"""
)

POLL_CODE_AUDIT_SQL = (
    "WITH"
    + POLLS_CTE
    + MATCH_CTE
    + """,
seen AS (
    SELECT line, direction, code, count(*) AS polls, min(run_at) AS first_run_at, max(run_at) AS last_run_at
    FROM polls GROUP BY line, direction, code
)
SELECT s.*, EXISTS (
    SELECT 1 FROM resolved r
    WHERE r.line IS NOT DISTINCT FROM s.line AND r.direction IS NOT DISTINCT FROM s.direction
      AND r.code IS NOT DISTINCT FROM s.code) AS resolved
FROM seen s
"""
)

WATCHLIST_STATUS_SQL = (
    "WITH"
    + POLLS_CTE
    + MATCH_CTE
    + """,
wanted AS (SELECT DISTINCT line, direction FROM watchlist),
codes AS (
    SELECT line, direction, list_sort(list(DISTINCT code)) AS codes FROM resolved GROUP BY line, direction
),
pstats AS (
    SELECT line, direction, count(*) AS polls, count(*) FILTER (WHERE error IS NOT NULL) AS failed_polls,
           max(run_at) AS last_run_at
    FROM polls GROUP BY line, direction
)
SELECT w.line, w.direction, coalesce(c.codes, []::INTEGER[]) AS codes,
       len(coalesce(c.codes, []::INTEGER[])) > 0 AS resolved,
       coalesce(p.polls, 0) AS polls, coalesce(p.failed_polls, 0) AS failed_polls, p.last_run_at
FROM wanted w
LEFT JOIN codes c ON c.line IS NOT DISTINCT FROM w.line AND c.direction IS NOT DISTINCT FROM w.direction
LEFT JOIN pstats p ON p.line IS NOT DISTINCT FROM w.line AND p.direction IS NOT DISTINCT FROM w.direction
"""
)
