"""DuckDB SQL reference queries for the extraction jobs.

These patterns only handle well-formed markup and the most common entities; the jobs themselves accept any HTML.
"""

from doorknock.plans.shared_sql import collapse_whitespace, stripped

_ENTITIES = {
    "&quot;": '"',
    "&#x27;": "''",
    "&nbsp;": "\u00a0",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}
_TAG_CONTENT_PATTERN = """(?:"[^"]*"|''[^'']*''|[^>"''])"""
_STATE_ASSIGNMENT_PATTERN = r"(?s)window\.APP_INITIALIZATION_STATE\s*=\s*(.*?);"
_STATE_BEFORE_FLAGS_PATTERN = _STATE_ASSIGNMENT_PATTERN + r"\s*window\.APP_FLAGS"


def _decode_entities(text: str) -> str:
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, '{entity}', '{character}')"
    return text


def _start_tag_pattern(tag: str, attribute: str, value_pattern: str) -> str:
    return rf"""<(?i:{tag})\s{_TAG_CONTENT_PATTERN}*?(?i:{attribute})=["''][^"'']*{value_pattern}[^"'']*["'']{_TAG_CONTENT_PATTERN}*>"""


def _extract_attribute(tag: str, name: str) -> str:
    return _decode_entities(
        rf"""regexp_extract({tag}, '(?i)\s{name}\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2]"""
    )


def _extract_button_text(attribute: str, value_pattern: str) -> str:
    inner_html = f"regexp_extract(html, '{_start_tag_pattern('button', attribute, value_pattern)}(?is)(.*?)</button', 1)"
    return collapse_whitespace(
        _decode_entities(
            f"regexp_replace({inner_html}, '<{_TAG_CONTENT_PATTERN}*>', '', 'g')"
        )
    )


ITEMS = f"""
states AS (
    SELECT page_id,
           CASE WHEN regexp_matches(html, '{_STATE_BEFORE_FLAGS_PATTERN}') THEN 'flags'
                WHEN regexp_matches(html, '{_STATE_ASSIGNMENT_PATTERN}') THEN 'semicolon' END AS ended_by,
           CASE ended_by WHEN 'flags' THEN regexp_extract(html, '{_STATE_BEFORE_FLAGS_PATTERN}', 1)
                         WHEN 'semicolon' THEN regexp_extract(html, '{_STATE_ASSIGNMENT_PATTERN}', 1) END AS state_text
    FROM search_pages
),
lists AS (
    SELECT *, json_extract(if(json_valid(state_text), state_text, 'null'),
                           ['$[3][2][0][0][3]', '$[3][1][0][3]', '$[3][0][0][3]', '$[3][2][0][3]']) AS found
    FROM states
),
results AS (
    SELECT *, list_position([json_array_length(list) > 0 FOR list IN found], true) AS path_no,
           json_extract(found[path_no], '$[*]') AS items
    FROM lists
),
raw_items AS (SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item FROM results),
websites AS (
    SELECT page_id, pos, arg_max(node.value ->> '$', node.id) AS website
    FROM raw_items, json_tree(item) node
    WHERE node.type = 'VARCHAR' AND NOT contains(node.fullkey, '.') AND starts_with(node.value ->> '$', 'http')
    GROUP BY ALL
),
items AS (
    SELECT page_id, pos, if(json_type(item, '$[14][11]') = 'VARCHAR', item ->> '$[14][11]', NULL) AS org_name,
           coalesce(item ->> '$[183][1][0]', '') AS address, coalesce(item ->> '$[178][0][0]', '') AS phone,
           coalesce(website, '') AS website, coalesce(item ->> '$[13][0]', '') AS category
    FROM raw_items LEFT JOIN websites USING (page_id, pos)
),
organic_items AS (SELECT * FROM items WHERE org_name <> '' AND org_name NOT LIKE 'Ad ·%'),
state_listings AS (
    SELECT *, 'map search' AS source FROM organic_items
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY pos) <= 20
)"""

CARDS = rf"""
links AS (
    SELECT page_id, regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
                                       '(?i)<a\s{_TAG_CONTENT_PATTERN}*?aria-label{_TAG_CONTENT_PATTERN}*>') AS tags
    FROM search_pages
),
cards AS (
    SELECT page_id, card_pos, {_extract_attribute("tag", "aria-label")} AS label,
           {stripped("split_part(label, ',', 1)")} AS name,
           name NOT LIKE 'Ad ·%' AND name NOT LIKE 'Visit %' AS organic
    FROM (SELECT page_id, (generate_subscripts(tags, 1) - 1)::INT AS card_pos, unnest(tags) AS tag FROM links)
),
panel_fields AS (
    SELECT DISTINCT page_id, card_pos, captured_at,
           coalesce(regexp_matches(html, '{_start_tag_pattern("button", "data-item-id", "address")}'), false) AS has_address,
           coalesce({_extract_button_text("data-item-id", "address")}, '') AS address,
           coalesce({_extract_button_text("data-item-id", "phone")}, '') AS phone,
           coalesce({_extract_attribute("link", "href")}, '') AS website,
           coalesce({_extract_button_text("jsaction", "pane[.]rating[.]category")}, '') AS category
    FROM (SELECT *, regexp_extract(html, '{_start_tag_pattern("a", "data-item-id", "authority")}') AS link FROM panels)
),
accepted_cards AS (
    SELECT page_id, card_pos, name, address, phone, website, category
    FROM cards JOIN panel_fields USING (page_id, card_pos) WHERE card_pos < 40 AND organic AND has_address
),
card_listings AS (
    SELECT * RENAME (card_pos AS pos, name AS org_name), 'map search' AS source FROM accepted_cards
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY card_pos) <= 20
)"""

LISTINGS = f"""{ITEMS}, {CARDS},
listings AS (
    SELECT l.*, search_id, captured_at
    FROM (
        SELECT *, 'state' AS route FROM state_listings
        UNION ALL SELECT *, 'cards' FROM card_listings ANTI JOIN state_listings USING (page_id)
    ) l JOIN search_pages USING (page_id)
)"""

_QUERY_TEXT = "coalesce(term, 'community centre') || ' in ' || location"

BUILD_SEARCH_REQUESTS = f"""
SELECT search_id, {_QUERY_TEXT} AS query_text,
       'https://maps.tilecast.example/search/' || replace(url_encode(query_text), '%2F', '/') AS url
FROM searches WHERE location IS NOT NULL
"""

EXTRACT_LISTINGS = (
    f"WITH {LISTINGS} SELECT * EXCLUDE (search_id, captured_at) FROM listings"
)

EXPORT_SEARCH_RESULTS = f"""
WITH {LISTINGS},
latest AS (SELECT search_id, last(page_id ORDER BY captured_at, page_id) AS page_id FROM search_pages GROUP BY 1),
counted AS (
    SELECT s.*, p.page_id, (SELECT count(*) FROM listings l WHERE l.page_id = p.page_id)::INT AS n_listings
    FROM searches s LEFT JOIN latest p ON p.search_id = s.search_id AND location IS NOT NULL
)
SELECT search_id, {_QUERY_TEXT} AS query_text, page_id,
       CASE WHEN location IS NULL THEN 'rejected' WHEN page_id IS NULL THEN 'not_captured'
            WHEN n_listings = 0 THEN 'empty' ELSE 'saved' END AS status,
       n_listings, if(status = 'saved', 'listings_' || translate(location, ' ,''', '_') || '.xlsx', NULL) AS file_name
FROM counted
"""

LOCATE_RESULTS = f"""
WITH {ITEMS}
SELECT page_id,
       CASE WHEN state_text IS NULL THEN 'no_state' WHEN NOT json_valid(state_text) THEN 'bad_json'
            WHEN path_no IS NULL THEN 'no_list' ELSE 'found' END AS status,
       ended_by, path_no, len(items)::INT AS n_items
FROM results
"""

LISTINGS_FROM_STATE = f"WITH {ITEMS} SELECT * FROM state_listings"

EXTRACT_CARDS = f"WITH {CARDS} SELECT * FROM cards"

EXTRACT_PANEL_FIELDS = f"WITH {CARDS} SELECT * EXCLUDE (captured_at) FROM panel_fields"

LISTINGS_FROM_CARDS = f"WITH {CARDS} SELECT * FROM card_listings"

EXTRACTION_HEALTH = f"""
WITH {LISTINGS}
SELECT timezone('UTC', p.captured_at)::DATE AS capture_day, count(DISTINCT page_id) AS n_pages,
       count(DISTINCT page_id) FILTER (route = 'state') AS n_state,
       count(DISTINCT page_id) FILTER (route = 'cards') AS n_cards, count(*) FILTER (route IS NULL) AS n_empty,
       count(route) AS n_listings, count(*) FILTER (address <> '') AS n_with_address,
       count(*) FILTER (phone <> '') AS n_with_phone, count(*) FILTER (website <> '') AS n_with_website
FROM search_pages p LEFT JOIN listings USING (page_id) GROUP BY 1
"""

ROUTE_AGREEMENT = f"""
WITH {ITEMS}, {CARDS},
s AS (
    SELECT DISTINCT ON (page_id, org_name) * FROM state_listings SEMI JOIN card_listings USING (page_id) ORDER BY pos
),
c AS (
    SELECT DISTINCT ON (page_id, org_name) * FROM card_listings SEMI JOIN state_listings USING (page_id) ORDER BY pos
)
SELECT page_id, org_name, s.pos AS state_pos, c.pos AS card_pos, s.address = c.address AS same_address,
       s.phone = c.phone AS same_phone, s.website = c.website AS same_website,
       s.category = c.category AS same_category
FROM s FULL JOIN c USING (page_id, org_name)
"""
