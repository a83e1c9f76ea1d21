"""DuckDB SQL expressions and CTEs shared by the queries of several job modules.

The SQL is written for readability and is not optimized for scale.
"""

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
START_TIMESTAMP = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def stripped(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    """Return a SQL expression that trims the text and collapses consecutive whitespace to a single space."""
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def build_send_offset(order_by: str) -> str:
    """Return a SQL expression for the send offset: 120 seconds per preceding row in the given order."""
    return f"120 * (row_number() OVER (ORDER BY {order_by}) - 1)"


HAS_EMAIL = "coalesce(contains(email, '@'), false)"
EMAIL = stripped("coalesce(email, '')")
EMAIL_KEY = f"CASE WHEN {HAS_EMAIL} THEN lower({EMAIL}) END"
MAIL_DOMAIN = f"string_split({EMAIL_KEY}, '@')[-1]"
PHONE_KEY = (
    "nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '[0-9]{9}$'), '')"
)
KEYWORD_TEXT = "concat(org_name, ' ', location, ' ', address)"
BATCH_COLUMNS = "org_name, category, location, email, phone, website, sent"
RAW_EMAIL_NOT_BLOCKED = (
    "lower(email) NOT IN (SELECT lower(email) FROM blocklist WHERE email IS NOT NULL)"
)
RESPONSE_DETAIL = "if(status_code = 202, 'Accepted', concat('Error ', status_code, ': ', response_text))"

PDF_FILES = "FROM attachments WHERE name LIKE '%.pdf' AND name NOT LIKE '%/%' AND name NOT LIKE '.%'"
N_ATTACHMENTS = f"(SELECT count(*)::INT {PDF_FILES})"

BLOCKED = f"""
blocked AS (
    SELECT {EMAIL_KEY} AS email_key, count(*) AS n_entries, min(added_at) AS blocked_since
    FROM blocklist WHERE {HAS_EMAIL} GROUP BY 1
)"""

MATCHES = f"""
segments AS (
    SELECT (row_number() OVER (ORDER BY l.term_id, c.term_id) - 1)::INT AS segment_id,
           l.term_pattern AS location_pattern, c.term_pattern AS category_pattern
    FROM campaign_terms l JOIN campaign_terms c ON l.axis = 'location' AND c.axis = 'category'
),
found_locations AS (
    SELECT * FROM (SELECT DISTINCT location_pattern FROM segments)
    JOIN (SELECT DISTINCT location FROM contacts) ON regexp_matches(location, location_pattern, 'i')
),
matches AS (
    SELECT *, {EMAIL_KEY} AS email_key
    FROM segments JOIN found_locations USING (location_pattern) JOIN contacts USING (location)
    WHERE regexp_matches(category, category_pattern, 'i')
)"""

ELIGIBLE = f"""{BLOCKED}, {MATCHES},
eligible AS (
    SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY row_id)::INT AS seq
    FROM matches ANTI JOIN blocked USING (email_key)
    WHERE email_key IS NOT NULL
)"""

MAILINGS = f"""
mailings AS (
    SELECT DISTINCT response_id, recipient_id, r.batch_id, {EMAIL_KEY} AS email_key, responded_at
    FROM responses JOIN recipients r USING (recipient_id)
    WHERE status_code = 202 AND {HAS_EMAIL}
)"""
