"""Individual steps of the larger jobs, each run on a full table so its output can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from doorknock.functions.json_values import parse_json_strict
from doorknock.functions.keys import has_address
from doorknock.operators import (
    cards,
    messages,
    outbox,
    outcomes,
    page_state,
    segments,
    selection,
)
from doorknock.operators.messages import MessageTemplate
from doorknock.operators.outbox import PAUSE_S, SEND_ORDER
from doorknock.operators.page_layout import LISTING_LIMIT
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.plans.inputs import (
    read_bundle,
    read_campaign,
    read_matches,
    read_pages,
    read_panels,
)
from doorknock.sources.tables import read_contacts, read_table


def filter_location(
    spark: SparkSession, data_dir: str, *, pattern: str = "évranne|weirs"
) -> DataFrame:
    """Keep contacts whose location matches the pattern."""
    return selection.filter_location(read_contacts(spark, data_dir), pattern)


def filter_category(
    spark: SparkSession, data_dir: str, *, pattern: str = "youth (&|and) learning"
) -> DataFrame:
    """Keep contacts whose category matches the pattern."""
    return selection.filter_category(read_contacts(spark, data_dir), pattern)


def filter_has_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep contacts that have an email address."""
    return selection.filter_has_email(read_contacts(spark, data_dir))


def conform_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the master list to the seven-column batch schema."""
    return selection.conform_contacts(read_contacts(spark, data_dir), "row_id")


def first_contacts(
    spark: SparkSession, data_dir: str, *, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Return the first ``limit`` contacts in the master list that have an email address, regardless of segment."""
    return selection.take_first_contacts(
        selection.filter_has_email(read_contacts(spark, data_dir)), limit
    )


def first_per_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = BATCH_LIMIT,
    max_terms: int = segments.MAX_TERMS
) -> DataFrame:
    """Preview each segment's next batch with contact details, without writing anything."""
    campaign = read_campaign(spark, data_dir, max_terms=max_terms)
    batches = segments.first_per_segment(read_matches(spark, data_dir, campaign), limit)
    return selection.conform_contacts(batches, "segment_id", "seq", "row_id")


def normalize_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each recipient's name and email address for sending."""
    recipients = read_table(spark, data_dir, "recipients")
    return outbox.normalize_recipients(recipients).select(
        "recipient_id", "org_name", "email"
    )


def route_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each recipient is sendable or would be skipped."""
    return outbox.route_recipients(read_table(spark, data_dir, "recipients")).select(
        *SEND_ORDER, "sendable"
    )


def number_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each recipient's sequence number within its batch, along with the batch size."""
    return outbox.number_recipients(
        read_table(spark, data_dir, "recipients").select(*SEND_ORDER)
    )


def pace_outbox(
    spark: SparkSession, data_dir: str, *, pause_s: int = PAUSE_S
) -> DataFrame:
    """Assign each sendable recipient a send offset in seconds from the start time."""
    sendable = (
        read_table(spark, data_dir, "recipients")
        .filter(has_address())
        .select(*SEND_ORDER)
    )
    return outbox.add_send_offsets(sendable, SEND_ORDER, pause_s)


def attach_bundle(
    spark: SparkSession, data_dir: str, *, documents: str | None = None
) -> DataFrame:
    """Add the attachment count to each sendable recipient. The result is empty if there are no attachments."""
    sendable = (
        read_table(spark, data_dir, "recipients")
        .filter(has_address())
        .select(*SEND_ORDER)
    )
    return messages.attach_bundle(
        sendable, read_bundle(spark, data_dir, documents, MessageTemplate())
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged send attempt as sent or failed and add the detail text used in reports."""
    attempts = outcomes.dedupe_responses(
        read_table(spark, data_dir, "responses"), "status_code", "response_text"
    )
    return outcomes.classify_responses(attempts).select(
        "response_id", "outcome", "detail"
    )


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded state text from each page, or null if the page has none."""
    state = page_state.extract_page_state(col("html"))
    return read_pages(spark, data_dir).select(
        "page_id", state["text"].alias("state_text")
    )


def parse_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page has embedded state that parses as valid JSON."""
    parsed = parse_json_strict(col("state_text"))
    return extract_page_state(spark, data_dir).select(
        "page_id", parsed.isNotNull().alias("parsed")
    )


def project_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fixed-position fields from every result item, including ads."""
    return _read_result_items(spark, data_dir).drop("website")


def find_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every result item for its website, which has no fixed position."""
    return _read_result_items(spark, data_dir).select("page_id", "pos", "website")


def filter_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep organic (non-ad) items that have a name, without applying the per-page limit."""
    organic = _read_result_items(spark, data_dir).filter(
        page_state.is_organic_item(col("org_name"))
    )
    return organic.select("page_id", "pos", "org_name")


def cap_card_candidates(
    spark: SparkSession, data_dir: str, *, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return the candidate cards examined on each page when ``limit`` listings are requested."""
    return cards.extract_cards(read_pages(spark, data_dir), limit).select(
        "page_id", "card_pos", "name", "organic"
    )


def join_card_panels(
    spark: SparkSession, data_dir: str, *, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Join organic candidate cards to their detail panels, dropping cards whose panel failed."""
    return cards.join_card_panels(
        read_pages(spark, data_dir), read_panels(spark, data_dir), limit
    )


def _read_result_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir).select(
        "page_id", inline(page_state.extract_result_items(col("html")))
    )
