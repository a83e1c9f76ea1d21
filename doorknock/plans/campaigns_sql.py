"""DuckDB SQL reference queries for the campaign jobs."""

from doorknock.plans.shared_sql import (
    EMAIL_KEY,
    BLOCKED,
    ELIGIBLE,
    EMAIL,
    HAS_EMAIL,
    MATCHES,
    N_ATTACHMENTS,
    START_TIMESTAMP,
    build_send_offset,
)

PLAN_SEGMENT = f"""
WITH {BLOCKED},
batch AS (
    SELECT * FROM contacts ANTI JOIN blocked ON email_key = {EMAIL_KEY}
    WHERE location ILIKE '%Varnholt%' AND category ILIKE '%Youth & Learning%' AND {HAS_EMAIL}
    ORDER BY row_id LIMIT 25
)
SELECT row_number() OVER (ORDER BY row_id)::INT AS seq, row_id, coalesce(org_name, '') AS org_name,
       {EMAIL} AS email, count(*) OVER ()::INT AS batch_size, {build_send_offset("row_id")} AS offset_s,
       {START_TIMESTAMP} + to_seconds(offset_s) AS not_before, {N_ATTACHMENTS} AS n_attachments
FROM batch WHERE {N_ATTACHMENTS} > 0
"""

PLAN_CAMPAIGN = f"""
WITH {ELIGIBLE}
SELECT segment_id, seq, row_id, {EMAIL} AS email, {build_send_offset("segment_id, seq")} AS offset_s,
       {START_TIMESTAMP} + to_seconds(offset_s) AS not_before, {N_ATTACHMENTS} AS n_attachments
FROM eligible WHERE seq <= 25 AND {N_ATTACHMENTS} > 0
"""

WRITE_SEGMENTS = f"""
WITH {ELIGIBLE}
SELECT *, replace(concat('auto_', location_pattern, '_', category_pattern), ' ', '_') AS slug,
       (SELECT count(*) FROM eligible e WHERE e.segment_id = s.segment_id AND seq <= 25)::INT AS n_rows
FROM segments s
"""

MATCH_SEGMENTS = f"WITH {MATCHES} SELECT segment_id, row_id, location_pattern, category_pattern FROM matches"

SEGMENT_OVERLAP = f"""
WITH {ELIGIBLE},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY segment_id) AS n
    FROM (SELECT DISTINCT segment_id, email_key FROM eligible)
)
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.email_key = b.email_key AND a.segment_id < b.segment_id
GROUP BY a.segment_id, b.segment_id, a.n, b.n
"""

CAMPAIGN_ONE_PER_ADDRESS = f"""
WITH {ELIGIBLE},
survivors AS (
    SELECT segment_id, row_id, email_key FROM eligible
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY segment_id, row_id) = 1
),
batches AS (
    SELECT segment_id, row_number() OVER (PARTITION BY segment_id ORDER BY row_id)::INT AS seq, row_id, email_key
    FROM survivors QUALIFY seq <= 25
)
SELECT *, {build_send_offset("segment_id, seq")} AS offset_s FROM batches
"""

CAMPAIGN_BACKLOG = f"""
WITH {ELIGIBLE},
waves AS (
    SELECT segment_id, row_id, ((seq - 1) // 25 + 1)::BIGINT AS wave, (seq - 1) % 25 + 1 AS seq FROM eligible
)
SELECT *, {build_send_offset("wave, segment_id, seq")} AS offset_s FROM waves
"""

# A newly planned campaign has new message ids, so no logged response matches them.
CAMPAIGN_REPORT = f"""
SELECT segment_id, if(n_rows > 0, slug || '.xlsx', NULL) AS file_name, n_rows::BIGINT AS n_contacts,
       min(not_before) AS starts_at, 0::BIGINT AS n_sent, 0::BIGINT AS n_failed, count(seq) AS n_pending
FROM ({WRITE_SEGMENTS}) LEFT JOIN ({PLAN_CAMPAIGN}) USING (segment_id) GROUP BY ALL
"""
