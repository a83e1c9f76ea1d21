"""DuckDB SQL reference queries for the master list jobs."""

from doorknock.plans.shared_sql import (
    EMAIL_KEY,
    BLOCKED,
    MAILINGS,
    WHITESPACE_PATTERN,
    stripped,
)

_FIRST_NON_BLANK = ", ".join(
    f"first({name} ORDER BY row_id) FILTER ({stripped(name)} <> '') AS {name}"
    for name in ("org_name", "category", "location", "phone", "website", "address")
)

MARK_SENT_CONTACTS = f"""
WITH {MAILINGS},
mailed AS (SELECT email_key, max(responded_at) AS last_sent_at FROM mailings GROUP BY email_key)
SELECT row_id, email, if(last_sent_at IS NULL, c.sent, 'Yes') AS sent, last_sent_at,
       last_sent_at IS NOT NULL AND c.sent IS DISTINCT FROM 'Yes' AS changed
FROM contacts c LEFT JOIN mailed ON email_key = {EMAIL_KEY}
"""

DEDUPE_CONTACTS = f"""
SELECT min(row_id) AS row_id, email_key, count(*) AS n_rows, {_FIRST_NON_BLANK}
FROM (SELECT *, {EMAIL_KEY} AS email_key FROM contacts) c
GROUP BY email_key, if(email_key IS NULL, c.row_id, NULL)
"""

SPLIT_EMAIL_CELLS = f"""
WITH {BLOCKED},
pieces AS (
    SELECT row_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
    FROM (SELECT row_id, regexp_split_to_array(lower(email), '[,;/:<>]|{WHITESPACE_PATTERN}') AS parts FROM contacts)
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY min(place))::INT AS pos, piece AS email_address,
       piece IN (SELECT email_key FROM blocked) AS blocked
FROM pieces WHERE piece LIKE '_%@%.%' AND piece NOT LIKE '%@%@%'
GROUP BY row_id, piece
"""

CONTACT_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT column_name, cell, {stripped("cell")} AS bare
    FROM contacts UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (org_name, category, location, email, phone, website, address, sent))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null, count(*) FILTER (bare = '') AS n_blank,
       count(*) FILTER (bare <> '' AND bare <> cell) AS n_padded, count(DISTINCT cell) AS n_distinct,
       count(DISTINCT lower(bare)) FILTER (bare <> '') AS n_distinct_clean, max(length(cell))::INT AS max_length
FROM cells GROUP BY column_name
"""

COVERAGE_CUBE = f"""
WITH {BLOCKED},
keyed AS (
    SELECT coalesce(lower({stripped("location")}), '') AS place,
           coalesce(lower({stripped("category")}), '') AS kind, {EMAIL_KEY} AS email_key
    FROM contacts
)
SELECT ['pair', 'location', 'category', 'total'][grouping(place, kind) + 1] AS grain,
       coalesce(place, '*') AS location_key, coalesce(kind, '*') AS category_key, count(*) AS n_contacts,
       count(email_key) AS n_with_email, count(email_key) FILTER (n_entries IS NULL) AS n_eligible,
       count(DISTINCT email_key) FILTER (n_entries IS NULL) AS n_addresses
FROM keyed LEFT JOIN blocked USING (email_key) GROUP BY CUBE (place, kind)
"""
