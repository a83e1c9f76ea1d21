"""DuckDB reference queries for the final results of the contact and recipient streams, after all input is read."""

from doorknock.plans.shared_sql import EMAIL_KEY, BLOCKED, ELIGIBLE

STREAM_SEGMENT_SELECTION = f"""
WITH {ELIGIBLE}
SELECT segment_id, seq, row_id, email, count(*) OVER (PARTITION BY segment_id) AS n_eligible
FROM eligible QUALIFY seq <= 25
"""

STREAM_OUTBOX_INTAKE = f"""
WITH {BLOCKED}
SELECT recipient_id, batch_id, email_key,
       CASE WHEN email_key IS NULL THEN 'skipped' WHEN n_entries > 0 THEN 'blocked'
            WHEN row_number() OVER (PARTITION BY email_key ORDER BY queued_at, recipient_id) > 1 THEN 'duplicate'
            ELSE 'queued' END AS decision
FROM (SELECT *, {EMAIL_KEY} AS email_key FROM recipients) LEFT JOIN blocked USING (email_key)
"""
