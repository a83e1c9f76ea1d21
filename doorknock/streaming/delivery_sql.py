"""DuckDB reference queries for the final results of the mailer log streams, after all input is read."""

from doorknock.plans.shared_sql import EMAIL, HAS_EMAIL, RESPONSE_DETAIL

STREAM_HOURLY_OUTCOMES = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', responded_at))) AS hour_start, count(*) AS n_attempts,
       count(*) FILTER (status_code = 202) AS n_sent, count(*) FILTER (status_code <> 202) AS n_failed,
       count(*) FILTER (status_code = 429) AS n_throttled
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1
"""

STREAM_MESSAGE_STATUS = f"""
SELECT recipient_id, if(status_code = 202, 'sent', 'failed') AS status, {RESPONSE_DETAIL} AS detail, response_id,
       responded_at AS decided_at, count(*) OVER (PARTITION BY recipient_id) AS n_attempts
FROM (
    SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY responded_at, response_id) AS attempt_no
    FROM (SELECT DISTINCT * FROM responses)
)
QUALIFY row_number() OVER (
    PARTITION BY recipient_id ORDER BY status_code <> 202, if(status_code = 202, attempt_no, -attempt_no)) = 1
"""

STREAM_SEND_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(responded_at) - lag(epoch_us(responded_at)) OVER in_time > 600000000 AS resumed
    FROM (SELECT DISTINCT * FROM responses) WINDOW in_time AS (PARTITION BY batch_id ORDER BY responded_at)
),
runs AS (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY batch_id ORDER BY responded_at) AS run FROM gaps)
SELECT batch_id, min(responded_at) AS started_at, max(responded_at) AS ended_at, count(*) AS n_attempts,
       count(*) FILTER (status_code = 202) AS n_sent
FROM runs GROUP BY batch_id, run
"""

STREAM_UNANSWERED_MESSAGES = f"""
SELECT recipient_id, batch_id, {EMAIL} AS email, queued_at + INTERVAL 24 HOUR AS deadline
FROM recipients r
WHERE {HAS_EMAIL} AND NOT EXISTS (
    SELECT 1 FROM responses s
    WHERE s.recipient_id = r.recipient_id AND responded_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR)
"""
