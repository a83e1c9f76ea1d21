"""DuckDB SQL reference queries for the jobs that process the mailer's log."""

from doorknock.plans.shared_sql import (
    BLOCKED,
    EMAIL,
    HAS_EMAIL,
    MAIL_DOMAIN,
    MAILINGS,
    N_ATTACHMENTS,
    RESPONSE_DETAIL,
)

_OUTCOMES = f"""
answers AS (
    SELECT recipient_id, count(DISTINCT response_id) AS n_responses, bool_or(status_code = 202) AS accepted,
           last({RESPONSE_DETAIL} ORDER BY responded_at, response_id) AS last_detail
    FROM responses GROUP BY recipient_id
),
outcomes AS (
    SELECT recipient_id, batch_id, org_name, {EMAIL} AS email,
           CASE WHEN NOT {HAS_EMAIL} THEN 'skipped' WHEN accepted THEN 'sent'
                WHEN NOT accepted THEN 'failed' ELSE 'pending' END AS status,
           CASE status WHEN 'sent' THEN 'Accepted' WHEN 'failed' THEN last_detail END AS detail,
           if(status IN ('sent', 'failed'), n_responses, 0) AS n_attempts
    FROM recipients LEFT JOIN answers USING (recipient_id)
)"""

INGEST_RESPONSES = f"""
SELECT response_id, recipient_id, if(status_code = 202, 'sent', 'failed') AS outcome,
       {RESPONSE_DETAIL} AS detail, count(*) AS n_copies,
       CASE WHEN r.batch_id IS NULL THEN 'unknown_recipient' WHEN r.batch_id <> s.batch_id THEN 'wrong_batch'
            WHEN NOT {HAS_EMAIL} THEN 'not_sendable' END AS problem
FROM responses s LEFT JOIN recipients r USING (recipient_id)
GROUP BY ALL
"""

RECONCILE_OUTCOMES = f"WITH {_OUTCOMES} SELECT * EXCLUDE (org_name) FROM outcomes"

SEND_SUMMARY = f"""
WITH {_OUTCOMES}
SELECT batch_id, count(*) AS n_contacts, count(*) FILTER (status = 'sent') AS n_sent,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'pending') AS n_pending, {N_ATTACHMENTS} AS n_attachments
FROM outcomes GROUP BY batch_id
"""

OUTCOME_ROSTERS = f"""
WITH {_OUTCOMES}
SELECT batch_id, status, row_number() OVER (PARTITION BY batch_id, status ORDER BY recipient_id) AS line_no,
       recipient_id,
       CASE status WHEN 'skipped' THEN coalesce(org_name, '')
                   WHEN 'failed' THEN concat(org_name, ' (', email, ') – ', detail)
                   ELSE concat(org_name, ' (', email, ')') END AS entry
FROM outcomes
"""

DOMAIN_OUTCOMES = f"""
WITH {_OUTCOMES}
SELECT {MAIL_DOMAIN} AS mail_domain, count(*) FILTER (status = 'sent') AS n_sent,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'pending') AS n_pending,
       n_failed / nullif(n_sent + n_failed, 0) AS failure_rate
FROM outcomes WHERE status <> 'skipped' GROUP BY 1
"""

FAILURE_REASONS = """
WITH failures AS (
    SELECT DISTINCT *, if(json_valid(response_text), response_text, '{}') AS body
    FROM responses WHERE status_code <> 202
)
SELECT status_code, if(json_type(body, '$.error.code') = 'VARCHAR', body ->> '$.error.code', '') AS error_code,
       count(*) AS n_responses, count(DISTINCT recipient_id) AS n_recipients,
       count(DISTINCT batch_id) AS n_batches, min(responded_at) AS first_at, max(responded_at) AS last_at
FROM failures GROUP BY 1, 2
"""

PACING_AUDIT = """
WITH attempts AS (SELECT DISTINCT response_id, batch_id, epoch_us(responded_at) AS micros FROM responses),
spans AS (
    SELECT batch_id, (micros - lag(micros) OVER in_time) / 1e6 AS gap_s,
           count(*) OVER (in_time RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM attempts WINDOW in_time AS (PARTITION BY batch_id ORDER BY micros)
)
SELECT batch_id, count(*) AS n_attempts, count(*) FILTER (gap_s < 120) AS n_too_soon, min(gap_s) AS min_gap_s,
       max(in_hour) AS peak_per_hour
FROM spans GROUP BY batch_id
"""

REPEAT_MAILINGS = f"""
WITH {MAILINGS},
gaps AS (
    SELECT *, epoch_us(responded_at) - lag(epoch_us(responded_at)) OVER in_time AS gap
    FROM mailings WINDOW in_time AS (PARTITION BY email_key ORDER BY responded_at)
)
SELECT email_key, count(*) AS n_mailings, count(DISTINCT recipient_id) AS n_recipients,
       count(DISTINCT batch_id) AS n_batches, min(responded_at) AS first_at, max(responded_at) AS last_at,
       min(gap) / 1e6 AS min_gap_s
FROM gaps GROUP BY email_key HAVING count(*) > 1
"""

SENT_WHILE_BLOCKED = f"""
WITH {MAILINGS}, {BLOCKED}
SELECT response_id, recipient_id, batch_id, email_key, blocked_since, responded_at
FROM mailings JOIN blocked USING (email_key) WHERE blocked_since <= responded_at
"""

BLOCKLIST_FEEDBACK = f"""
WITH {MAILINGS}, {BLOCKED},
mailed AS (SELECT email_key, min(responded_at) AS first_sent FROM mailings GROUP BY email_key)
SELECT email_key,
       CASE WHEN first_sent IS NULL THEN 'blocklist' WHEN n_entries IS NULL THEN 'sent' ELSE 'both' END AS origin,
       least(blocked_since, first_sent) AS added_at
FROM blocked FULL JOIN mailed USING (email_key)
"""

SEND_REPORT = f"""
SELECT batch_id, status, line_no, count(*) OVER (PARTITION BY batch_id, status) AS n_lines, recipient_id, entry
FROM ({OUTCOME_ROSTERS})
"""
