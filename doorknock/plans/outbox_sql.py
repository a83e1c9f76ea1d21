"""DuckDB SQL reference queries for the outbox jobs."""

from doorknock.plans.shared_sql import (
    EMAIL_KEY,
    BLOCKED,
    EMAIL,
    HAS_EMAIL,
    N_ATTACHMENTS,
    PDF_FILES,
    START_TIMESTAMP,
    build_send_offset,
)

ENCODE_ATTACHMENTS = f"""
SELECT name, row_number() OVER (ORDER BY name)::INT AS pos, '#mail.fileAttachment' AS odata_type,
       octet_length(content) AS n_bytes, base64(content) AS content_bytes
{PDF_FILES}
"""

COMPOSE_MESSAGES = f"""
WITH bundle AS (
    SELECT list({{'@odata.type': '#mail.fileAttachment', name: name, contentBytes: base64(content)}} ORDER BY name)
    {PDF_FILES}
)
SELECT recipient_id, batch_id, {EMAIL} AS email,
       to_json({{
           message: {{
               subject: 'Offer of help',
               body: {{contentType: 'HTML', content: '<p>May we help?</p>'}},
               toRecipients: [{{emailAddress: {{address: {EMAIL}}}}}],
               importance: 'high',
               attachments: (FROM bundle)
           }},
           saveToSentItems: true
       }})::VARCHAR AS payload
FROM recipients WHERE {HAS_EMAIL} AND {N_ATTACHMENTS} > 0
"""

BUILD_OUTBOX = f"""
SELECT recipient_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY recipient_id) AS seq,
       count(*) OVER (PARTITION BY batch_id) AS batch_size, coalesce(org_name, '') AS org_name,
       {EMAIL} AS email, {HAS_EMAIL} AS sendable,
       if(sendable, 120 * (count(*) FILTER (sendable) OVER (ORDER BY batch_id, recipient_id) - 1), NULL) AS offset_s,
       {START_TIMESTAMP} + to_seconds(offset_s) AS not_before, {N_ATTACHMENTS} AS n_attachments
FROM recipients WHERE {N_ATTACHMENTS} > 0
"""

RESUME_OUTBOX = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY recipient_id) AS seq FROM recipients
)
SELECT recipient_id, batch_id, seq, {EMAIL} AS email, {build_send_offset("batch_id, recipient_id")} AS offset_s,
       (SELECT coalesce(max(responded_at) + INTERVAL 120 SECOND, {START_TIMESTAMP}) FROM responses)
           + to_seconds(offset_s) AS not_before
FROM numbered ANTI JOIN responses USING (recipient_id)
WHERE {HAS_EMAIL}
"""

RETRY_QUEUE = f"""
WITH {BLOCKED},
last_failures AS (
    SELECT recipient_id, last(status_code ORDER BY responded_at, response_id) AS last_status_code,
           max(responded_at) AS last_attempt_at, count(DISTINCT response_id) AS n_attempts
    FROM responses GROUP BY recipient_id HAVING bool_and(status_code <> 202)
)
SELECT recipient_id, batch_id, {EMAIL} AS email, last_status_code, last_attempt_at, n_attempts,
       {build_send_offset("last_attempt_at, recipient_id")} AS offset_s
FROM recipients JOIN last_failures USING (recipient_id) ANTI JOIN blocked ON email_key = {EMAIL_KEY}
WHERE {HAS_EMAIL} AND (last_status_code = 429 OR last_status_code BETWEEN 500 AND 599)
"""

WITHDRAW_BLOCKED_MESSAGES = f"""
WITH {BLOCKED},
waiting AS (
    SELECT recipient_id, batch_id, {EMAIL_KEY} AS email_key
    FROM recipients ANTI JOIN responses USING (recipient_id) WHERE {HAS_EMAIL}
)
SELECT waiting.*, n_entries IS NOT NULL AS withdrawn, blocked_since
FROM waiting LEFT JOIN blocked USING (email_key)
"""

HAND_OVER_OUTBOX = f"""
WITH {BLOCKED}
SELECT recipient_id, batch_id, seq, email, not_before, sha256(payload) AS payload_sha256
FROM ({BUILD_OUTBOX}) JOIN ({COMPOSE_MESSAGES}) USING (recipient_id, batch_id, email)
ANTI JOIN (SELECT recipient_id FROM responses) USING (recipient_id) ANTI JOIN blocked ON email_key = lower(email)
"""

HAND_OVER_REMAINING = f"""
WITH {BLOCKED},
unfinished AS (
    SELECT recipient_id, 1 AS attempt_no, NULL AS last_attempt_at FROM ({RESUME_OUTBOX})
    UNION ALL SELECT recipient_id, n_attempts + 1, last_attempt_at FROM ({RETRY_QUEUE}) WHERE n_attempts < 3
),
planned AS (SELECT recipient_id, batch_id, seq, email FROM ({BUILD_OUTBOX}))
SELECT *, {build_send_offset("last_attempt_at NULLS FIRST, batch_id, seq")} AS offset_s,
       (SELECT greatest(max(responded_at) + INTERVAL 120 SECOND, {START_TIMESTAMP}) FROM responses)
           + to_seconds(offset_s) AS not_before
FROM planned JOIN unfinished USING (recipient_id) ANTI JOIN blocked ON email_key = lower(email)
"""
