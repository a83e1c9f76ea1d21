"""DuckDB SQL equivalents of the individual job steps."""

from doorknock.plans.pages_sql import CARDS, ITEMS
from doorknock.plans.shared_sql import (
    BATCH_COLUMNS,
    ELIGIBLE,
    EMAIL,
    HAS_EMAIL,
    N_ATTACHMENTS,
    RESPONSE_DETAIL,
    build_send_offset,
)

FILTER_LOCATION = (
    "SELECT * FROM contacts WHERE regexp_matches(location, 'évranne|weirs', 'i')"
)

FILTER_CATEGORY = "SELECT * FROM contacts WHERE regexp_matches(category, 'youth (&|and) learning', 'i')"

FILTER_HAS_EMAIL = f"SELECT * FROM contacts WHERE {HAS_EMAIL}"

CONFORM_CONTACTS = f"SELECT row_id, {BATCH_COLUMNS} FROM contacts"

FIRST_CONTACTS = f"SELECT * FROM contacts WHERE {HAS_EMAIL} ORDER BY row_id LIMIT 25"

FIRST_PER_SEGMENT = f"WITH {ELIGIBLE} SELECT segment_id, seq, row_id, {BATCH_COLUMNS} FROM eligible WHERE seq <= 25"

NORMALIZE_RECIPIENTS = f"SELECT recipient_id, coalesce(org_name, '') AS org_name, {EMAIL} AS email FROM recipients"

ROUTE_RECIPIENTS = (
    f"SELECT batch_id, recipient_id, {HAS_EMAIL} AS sendable FROM recipients"
)

NUMBER_RECIPIENTS = """
SELECT batch_id, recipient_id, count(*) OVER (PARTITION BY batch_id) AS batch_size,
       row_number() OVER (PARTITION BY batch_id ORDER BY recipient_id) AS seq
FROM recipients
"""

PACE_OUTBOX = f"""
SELECT batch_id, recipient_id, {build_send_offset("batch_id, recipient_id")} AS offset_s
FROM recipients WHERE {HAS_EMAIL}
"""

ATTACH_BUNDLE = f"""
SELECT batch_id, recipient_id, {N_ATTACHMENTS} AS n_attachments
FROM recipients WHERE {HAS_EMAIL} AND {N_ATTACHMENTS} > 0
"""

CLASSIFY_RESPONSES = f"""
SELECT DISTINCT response_id, if(status_code = 202, 'sent', 'failed') AS outcome, {RESPONSE_DETAIL} AS detail
FROM responses
"""

EXTRACT_PAGE_STATE = f"WITH {ITEMS} SELECT page_id, state_text FROM states"

PARSE_PAGE_STATE = f"WITH {ITEMS} SELECT page_id, coalesce(json_valid(state_text), false) AS parsed FROM states"

PROJECT_LISTING_FIELDS = f"WITH {ITEMS} SELECT * EXCLUDE (website) FROM items"

FIND_WEBSITE = f"WITH {ITEMS} SELECT page_id, pos, website FROM items"

FILTER_ORGANIC = f"WITH {ITEMS} SELECT page_id, pos, org_name FROM organic_items"

CAP_CARD_CANDIDATES = f"WITH {CARDS} SELECT page_id, card_pos, name, organic FROM cards WHERE card_pos < 40"

JOIN_CARD_PANELS = f"WITH {CARDS} SELECT * FROM accepted_cards"
