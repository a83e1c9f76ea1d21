"""DuckDB SQL reference queries for the jobs that process extracted listings."""

from doorknock.plans.pages_sql import LISTINGS
from doorknock.plans.shared_sql import (
    EMAIL_KEY,
    BLOCKED,
    HAS_EMAIL,
    N_ATTACHMENTS,
    PHONE_KEY,
    build_send_offset,
    stripped,
)

_LISTINGS_WITH_EMAIL = f"""{LISTINGS},
site_keys AS (
    SELECT website, first({EMAIL_KEY} ORDER BY found_at DESC, {EMAIL_KEY}) AS email_key
    FROM site_emails WHERE {HAS_EMAIL} AND website <> '' GROUP BY website
),
addressed AS (SELECT * FROM listings JOIN site_keys USING (website))"""

LISTING_DIRECTORY = f"""
WITH {LISTINGS}
SELECT org_name, address,
       coalesce(last(phone ORDER BY captured_at, page_id, pos) FILTER (phone <> ''), '') AS phone,
       coalesce(last(website ORDER BY captured_at, page_id, pos) FILTER (website <> ''), '') AS website,
       coalesce(last(category ORDER BY captured_at, page_id, pos) FILTER (category <> ''), '') AS category,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT page_id) AS n_pages, count(DISTINCT search_id) AS n_searches
FROM listings GROUP BY org_name, address
"""

LISTING_HISTORY = f"""
WITH {LISTINGS},
observations AS (SELECT DISTINCT ON (page_id, org_name, address) * FROM listings ORDER BY pos),
changes AS (
    SELECT *, [phone, website] IS DISTINCT FROM lag([phone, website]) OVER in_time AS changed
    FROM observations WINDOW in_time AS (PARTITION BY org_name, address ORDER BY captured_at, page_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER in_time AS version_no
    FROM changes WINDOW in_time AS (PARTITION BY org_name, address ORDER BY captured_at, page_id)
)
SELECT org_name, address, version_no, phone, website, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY org_name, address ORDER BY version_no) AS valid_to,
       count(*) AS n_observations
FROM numbered GROUP BY org_name, address, version_no, phone, website
"""

SEARCH_RESULT_CHANGES = f"""
WITH {LISTINGS},
ranks AS (
    SELECT page_id, org_name, address, row_number() OVER (PARTITION BY page_id ORDER BY min(pos))::INT AS place
    FROM listings GROUP BY page_id, org_name, address
),
steps AS (
    SELECT page_id, search_id,
           lag(page_id) OVER (PARTITION BY search_id ORDER BY captured_at, page_id) AS previous_page_id
    FROM search_pages SEMI JOIN listings USING (page_id) QUALIFY previous_page_id IS NOT NULL
),
earlier AS (
    SELECT s.*, org_name, address, place AS old_rank FROM steps s JOIN ranks r ON r.page_id = previous_page_id
),
later AS (SELECT s.*, org_name, address, place AS new_rank FROM steps s JOIN ranks USING (page_id))
SELECT page_id, org_name, address, search_id, previous_page_id,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_rank, new_rank
FROM earlier FULL JOIN later USING (page_id, search_id, previous_page_id, org_name, address)
WHERE old_rank IS DISTINCT FROM new_rank
"""

ENRICH_CONTACTS = f"""
WITH {LISTINGS},
listed AS (
    SELECT {PHONE_KEY} AS phone_key,
           first(website ORDER BY captured_at DESC, page_id DESC, pos) FILTER (website <> '') AS new_website,
           first(address ORDER BY captured_at DESC, page_id DESC, pos) FILTER (address <> '') AS new_address
    FROM listings GROUP BY 1
),
compared AS (
    SELECT *, new_website IS NOT NULL AND coalesce({stripped("website")}, '') = '' AS website_filled,
           new_address IS NOT NULL AND coalesce({stripped("address")}, '') = '' AS address_filled
    FROM contacts LEFT JOIN listed ON phone_key = {PHONE_KEY}
)
SELECT row_id, if(website_filled, new_website, website) AS website,
       if(address_filled, new_address, address) AS address, website_filled, address_filled
FROM compared
"""

LISTINGS_TO_CONTACTS = f"""
WITH {_LISTINGS_WITH_EMAIL},
known AS (SELECT {EMAIL_KEY} AS email_key FROM contacts)
SELECT email_key, org_name, category, location, phone, website, address, page_id, pos
FROM addressed ANTI JOIN known USING (email_key) LEFT JOIN searches USING (search_id)
QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY captured_at DESC, page_id DESC, pos) = 1
"""

PAGES_TO_OUTBOX = f"""
WITH {_LISTINGS_WITH_EMAIL}, {BLOCKED},
kept AS (
    SELECT * FROM addressed ANTI JOIN blocked USING (email_key)
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY captured_at, page_id, pos) = 1
),
batches AS (
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY captured_at, page_id, pos)::INT AS seq,
           email_key, org_name, page_id
    FROM kept QUALIFY seq <= 25
)
SELECT *, {build_send_offset("search_id, seq")} AS offset_s FROM batches WHERE {N_ATTACHMENTS} > 0
"""

SEARCH_YIELD = f"""
WITH {_LISTINGS_WITH_EMAIL},
known AS (
    SELECT DISTINCT {EMAIL_KEY} AS email_key FROM (SELECT email FROM contacts UNION SELECT email FROM blocklist)
),
answered AS (
    SELECT {EMAIL_KEY} AS email_key, bool_or(status_code = 202) AS accepted
    FROM recipients JOIN responses USING (recipient_id) GROUP BY 1
),
found AS (
    SELECT DISTINCT search_id, email_key, known.email_key IS NULL AS is_new, accepted
    FROM addressed LEFT JOIN known USING (email_key) LEFT JOIN answered USING (email_key)
),
listed AS (SELECT search_id, count(DISTINCT (org_name, address)) AS n FROM listings GROUP BY 1)
SELECT search_id, coalesce(any_value(n), 0) AS n_organisations, count(email_key) AS n_addresses,
       count(*) FILTER (is_new) AS n_new, count(*) FILTER (accepted) AS n_sent,
       count(*) FILTER (NOT accepted) AS n_failed
FROM searches LEFT JOIN listed USING (search_id) LEFT JOIN found USING (search_id) GROUP BY 1
"""
