"""DuckDB SQL equivalents of the selection jobs."""

from doorknock.plans.shared_sql import (
    EMAIL_KEY,
    BATCH_COLUMNS,
    BLOCKED,
    EMAIL,
    HAS_EMAIL,
    KEYWORD_TEXT,
    N_ATTACHMENTS,
    RAW_EMAIL_NOT_BLOCKED,
    START_TIMESTAMP,
    build_send_offset,
)

_REQUEST_MATCHES = f"""
valid_requests AS MATERIALIZED (
    SELECT * FROM contact_requests
    WHERE try(regexp_matches('', location_pattern)) IS NOT NULL
      AND try(regexp_matches('', category_pattern)) IS NOT NULL
      AND try(regexp_matches('', coalesce(keyword, ''))) IS NOT NULL
),
request_locations AS MATERIALIZED (
    SELECT * FROM valid_requests
    JOIN (SELECT DISTINCT location FROM contacts) ON regexp_matches(location, location_pattern, 'i')
),
request_matches AS (
    SELECT *,
           regexp_matches({KEYWORD_TEXT}, coalesce(keyword, ''), 'i') AS by_keyword,
           by_keyword AND regexp_matches(category, category_pattern, 'i') AS by_category,
           by_category AND {HAS_EMAIL} AS by_email,
           by_email AND {RAW_EMAIL_NOT_BLOCKED} AS unblocked
    FROM request_locations JOIN contacts USING (location)
)"""

SELECT_CONTACTS = f"""
SELECT row_id, {BATCH_COLUMNS} FROM contacts
WHERE location ILIKE '%varnholt%' AND category ILIKE '%animal care%'
  AND {HAS_EMAIL} AND {RAW_EMAIL_NOT_BLOCKED}
ORDER BY row_id LIMIT 25
"""

SELECT_FOR_REQUESTS = f"""
WITH {_REQUEST_MATCHES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id)::INT AS seq,
       row_id, {BATCH_COLUMNS}
FROM request_matches WHERE unblocked QUALIFY seq <= 25
"""

PLAN_REQUESTS = f"""
WITH {BLOCKED}, {_REQUEST_MATCHES},
batches AS (
    SELECT * FROM request_matches ANTI JOIN blocked ON email_key = {EMAIL_KEY}
    WHERE by_email AND location_pattern <> '' AND category_pattern <> ''
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_id) <= 25
),
firsts AS (FROM batches QUALIFY row_number() OVER (PARTITION BY {EMAIL_KEY} ORDER BY request_id, row_id) = 1)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id)::INT AS seq, row_id,
       coalesce(org_name, '') AS org_name, {EMAIL} AS email, {build_send_offset("request_id, row_id")} AS offset_s,
       {START_TIMESTAMP} + to_seconds(offset_s) AS not_before, {N_ATTACHMENTS} AS n_attachments
FROM firsts WHERE {N_ATTACHMENTS} > 0
"""

SELECTION_FUNNEL = f"""
WITH {_REQUEST_MATCHES},
counts AS (
    SELECT request_id, count(row_id) AS n_location, count(*) FILTER (by_keyword) AS n_keyword,
           count(*) FILTER (by_category) AS n_category, count(*) FILTER (by_email) AS n_email,
           count(*) FILTER (unblocked) AS n_unblocked, least(n_unblocked, 25) AS n_selected
    FROM valid_requests LEFT JOIN request_matches USING (request_id) GROUP BY request_id
)
SELECT request_id, n_location IS NOT NULL AS valid, counts.* EXCLUDE (request_id)
FROM contact_requests LEFT JOIN counts USING (request_id)
"""

MATCH_REQUESTS = f"WITH {_REQUEST_MATCHES} SELECT request_id, row_id FROM request_matches WHERE by_category"

PATTERN_MATCHES = f"""
WITH {_REQUEST_MATCHES},
patterns AS (
    SELECT axis, term_pattern AS pattern FROM campaign_terms
    UNION SELECT 'location', location_pattern FROM valid_requests
    UNION SELECT 'category', category_pattern FROM valid_requests
),
cells AS (
    SELECT 'location' AS axis, location AS value, count(*) AS n_contacts FROM contacts GROUP BY location
    UNION ALL SELECT 'category', category, count(*) FROM contacts GROUP BY category
)
SELECT axis, pattern, value, n_contacts, n_contacts / sum(n_contacts) OVER (PARTITION BY axis, pattern) AS share
FROM patterns JOIN cells USING (axis) WHERE regexp_matches(value, pattern, 'i')
"""

FILTER_KEYWORD = f"""
SELECT row_id, org_name, location, address FROM contacts
WHERE regexp_matches({KEYWORD_TEXT}, 'club varnholt|érable (road|lane)', 'i')
"""

EXCLUDE_BLOCKED = f"SELECT row_id, {BATCH_COLUMNS} FROM contacts WHERE {HAS_EMAIL} AND {RAW_EMAIL_NOT_BLOCKED}"

BLOCKLIST_KEYS = """
SELECT lower(email) AS email_key, count(*) AS n_entries, min(added_at) AS first_added_at
FROM blocklist WHERE email IS NOT NULL GROUP BY 1
"""

BLOCKLIST_LEAKS = f"""
WITH {BLOCKED}
SELECT row_id, email, email_key, email <> {EMAIL} AS contact_padded, n_entries
FROM contacts JOIN blocked ON email_key = {EMAIL_KEY}
WHERE {RAW_EMAIL_NOT_BLOCKED}
"""
