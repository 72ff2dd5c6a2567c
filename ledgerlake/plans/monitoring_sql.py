"""DuckDB reference queries for the event log monitoring jobs."""

_SILVER_FILTER = "table_name = 'silver_demonstracoes_contabeis'"
_BRONZE_FILTER = "table_name = 'bronze_demonstracoes_contabeis'"

_PARSED_EVENTS = """(
    SELECT * EXCLUDE (doc), doc ->> '$.update_progress.state' AS state, doc ->> '$.update_progress.error' AS error,
        (doc ->> '$.flow_progress.metrics.num_output_rows')::BIGINT AS output_rows,
        (doc ->> '$.flow_progress.data_quality.dropped_records')::BIGINT AS dropped_rows,
        doc ->> '$.flow_progress.data_quality' AS quality,
        doc ->> '$.flow_progress.data_quality.expectations' AS expectations
    FROM (SELECT *, if(json_valid(details), details, NULL)::JSON AS doc FROM run_events))"""

_DISTINCT_EVENTS = f"(SELECT DISTINCT * FROM {_PARSED_EVENTS})"

QUALITY_HISTORY = f"""
    SELECT event_id, event_time, expectations, rank() OVER (ORDER BY event_time DESC) AS recency_rank
    FROM {_PARSED_EVENTS} WHERE {_SILVER_FILTER} AND quality IS NOT NULL ORDER BY event_time DESC
"""

QUALITY_RULE_ROWS = f"""
    SELECT event_id, (place - 1)::INT AS rule_index, event_time, source_id, table_name,
        entry ->> 'name' AS rule_name, entry ->> 'action' AS rule_action,
        (entry ->> 'passed')::BIGINT AS passed, (entry ->> 'failed')::BIGINT AS failed,
        failed / nullif(passed + failed, 0) AS failure_rate
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (SELECT *, json_extract(expectations, '$[*]') AS entries FROM {_DISTINCT_EVENTS}))
"""

_SILVER_RULE_COUNTS = f"""(
    SELECT * FROM ({QUALITY_RULE_ROWS})
    WHERE {_SILVER_FILTER} AND rule_name IS NOT NULL AND passed IS NOT NULL AND failed IS NOT NULL)"""

RULE_FAILURE_TREND = f"""
    SELECT *, failed / nullif(passed + failed, 0) AS failure_rate,
        sum(failed) OVER week / nullif(sum(passed + failed) OVER week, 0) AS prior_week_rate
    FROM (
        SELECT source_id, rule_name, event_time::DATE AS event_date,
            sum(passed)::BIGINT AS passed, sum(failed)::BIGINT AS failed
        FROM {_SILVER_RULE_COUNTS} GROUP BY ALL)
    WINDOW week AS (
        PARTITION BY source_id, rule_name ORDER BY event_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

UPDATE_RUN_SUMMARY = f"""
    SELECT source_id, update_id, min(event_time) AS started_at, max(event_time) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
        last(state ORDER BY event_time, event_id) FILTER (state IS NOT NULL) AS final_state,
        coalesce(sum(output_rows) FILTER ({_BRONZE_FILTER}), 0)::BIGINT AS bronze_rows,
        coalesce(sum(output_rows) FILTER ({_SILVER_FILTER}), 0)::BIGINT AS silver_rows,
        coalesce(sum(dropped_rows) FILTER ({_SILVER_FILTER}), 0)::BIGINT AS dropped_rows
    FROM {_DISTINCT_EVENTS} GROUP BY source_id, update_id
"""

UPDATE_OUTAGES = f"""
    WITH endings AS (
        SELECT *, min(if(state = 'COMPLETED', {{'time': event_time, 'id': event_id}}, NULL)) OVER (
            PARTITION BY source_id ORDER BY event_time DESC, event_id DESC) AS recovery
        FROM {_DISTINCT_EVENTS} WHERE state IN ('FAILED', 'COMPLETED'))
    SELECT source_id, first(event_id ORDER BY event_time, event_id) AS first_event_id,
        min(event_time) AS started_at, count(*) AS failures, min(recovery['time']) AS recovered_at,
        (epoch_us(recovered_at) - epoch_us(started_at)) // 1000 AS outage_ms
    FROM endings WHERE state = 'FAILED' GROUP BY source_id, recovery
"""

STREAM_QUALITY_ALERTS = f"""
    WITH spread AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM {_SILVER_RULE_COUNTS}),
    windows AS (
        SELECT source_id, rule_name, window_start, bool_or(rule_action = 'fail' AND failed > 0) AS fatal,
            sum(passed)::BIGINT AS passed, sum(failed)::BIGINT AS failed
        FROM spread GROUP BY ALL)
    SELECT * EXCLUDE (fatal), failed / nullif(passed + failed, 0) AS failure_rate,
        if(fatal, 'critical', 'warning') AS severity
    FROM windows WHERE fatal OR failure_rate > 0.05
"""

EVENT_LOG_SCAN = f"SELECT * FROM run_events WHERE {_SILVER_FILTER}"

LATEST_EVENTS = "SELECT DISTINCT * FROM run_events ORDER BY event_time DESC"

EVENT_FACTS = (
    f"SELECT event_id, state, error, output_rows, dropped_rows FROM {_PARSED_EVENTS}"
)
