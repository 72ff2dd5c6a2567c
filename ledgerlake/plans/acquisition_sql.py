"""DuckDB reference queries for the acquisition jobs. SQL can't read ZIPs, so jobs that open them are omitted."""

_PERIOD_ERROR = """
    CASE WHEN period_quarter IS NULL OR period_quarter NOT IN (1, 2, 3, 4) THEN 'quarter'
         WHEN period_year IS NULL OR period_year < 2010 THEN 'year' END"""

PERIOD_VALIDATE = f"""
    SELECT period_year, period_quarter, count(DISTINCT request_id) AS requests, {_PERIOD_ERROR} AS error
    FROM period_requests GROUP BY period_year, period_quarter
"""

PERIOD_MANIFEST = f"""
    SELECT request_id, period_year, period_quarter,
        CASE WHEN error IS NULL THEN period_quarter || 'T' || period_year END AS label,
        base_url || '/' || period_year || '/' || label || '.zip' AS url, error
    FROM (SELECT DISTINCT *, {_PERIOD_ERROR} AS error FROM period_requests)
"""

BACKFILL_PLAN = """
    WITH sources AS (SELECT source_id FROM quarter_archives UNION SELECT source_id FROM period_requests),
    quarters AS (
        SELECT source_id, (2010 + n // 4)::INT AS period_year, (1 + n % 4)::INT AS period_quarter
        FROM (SELECT source_id, unnest(range(60)) AS n FROM sources)
        EXCEPT SELECT source_id, period_year, period_quarter FROM quarter_archives WHERE zip_bytes IS NOT NULL)
    SELECT source_id, period_year, period_quarter, period_quarter || 'T' || period_year AS label,
        count(DISTINCT request_id) AS requests
    FROM quarters LEFT JOIN period_requests USING (source_id, period_year, period_quarter)
    GROUP BY ALL
"""

ARCHIVE_FETCH = f"""
    WITH tries AS (
        SELECT url, unnest(range(1, 7))::INT AS attempts
        FROM (SELECT DISTINCT url FROM ({PERIOD_MANIFEST}) WHERE url IS NOT NULL)),
    replies AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY reply_id) AS attempts FROM http_replies),
    answered AS (
        SELECT url, tries.attempts, archive_id, if(reply_id IS NULL, 404, http_status) AS status,
            status IS NULL OR status IN (429, 500, 502, 503, 504) OR coalesce(elapsed_ms, 0) > 120000 AS again
        FROM tries LEFT JOIN replies USING (url, attempts)),
    endings AS (
        SELECT url, attempts, status AS http_status,
            CASE WHEN again THEN 'retries_exhausted' WHEN status < 400 THEN 'ok' ELSE 'http_error' END AS outcome,
            CASE WHEN outcome = 'ok' THEN archive_id END AS archive_id
        FROM answered WHERE NOT again OR attempts = 6
        QUALIFY attempts = min(attempts) OVER (PARTITION BY url))
    SELECT endings.*, octet_length(zip_bytes) AS size_bytes
    FROM endings LEFT JOIN quarter_archives USING (archive_id)
"""
