"""DuckDB reference queries for the final results of the page streams, after all input is read."""

from doorknock.plans.pages_sql import CARDS, LISTINGS

STREAM_EXTRACT_LISTINGS = f"""
WITH {LISTINGS}
SELECT page_id, pos, search_id, captured_at, org_name, address, phone, website, category, route FROM listings
"""

STREAM_CARD_PANELS = f"""
WITH {CARDS}
SELECT c.page_id, c.card_pos, name,
       CASE has_address WHEN true THEN 'matched' WHEN false THEN 'no_address' ELSE 'missing' END AS status,
       f.captured_at AS panel_at
FROM cards c JOIN search_pages p USING (page_id)
LEFT JOIN panel_fields f ON f.page_id = c.page_id AND f.card_pos = c.card_pos
                        AND f.captured_at BETWEEN p.captured_at AND p.captured_at + INTERVAL 1 HOUR
WHERE c.card_pos < 40 AND organic
"""
