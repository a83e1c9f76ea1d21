"""Input readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from doorknock.operators.listings import extract_listings
from doorknock.operators.messages import (
    MessageBundle,
    MessageTemplate,
    bundle_attachments,
    filter_pdf_files,
)
from doorknock.operators.outcomes import mailings, reconcile_outcomes
from doorknock.operators.page_layout import LISTING_LIMIT, MAP_SEARCH_LAYOUT, PageLayout
from doorknock.operators.segments import MAX_TERMS, Campaign, eligible_matches
from doorknock.sources.contact_files import decode_files
from doorknock.sources.folders import scan_attachments, scan_uploads
from doorknock.sources.tables import (
    read_blocklist,
    read_contacts,
    read_table,
    get_outbox_table,
)
from doorknock.workspace import materialize, repartition_across_cores


def read_campaign(
    spark: SparkSession,
    data_dir: str,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    max_terms: int = MAX_TERMS,
) -> Campaign:
    """Build a campaign from the given lists, reading any omitted list from the campaign_terms table."""
    if locations is None or categories is None:
        defaults = Campaign.from_terms(
            read_table(spark, data_dir, "campaign_terms"), max_terms
        )
        locations = defaults.locations if locations is None else locations
        categories = defaults.categories if categories is None else categories
    return Campaign(locations, categories)


def read_matches(spark: SparkSession, data_dir: str, campaign: Campaign) -> DataFrame:
    """Return the eligible contacts for each segment of the campaign."""
    return eligible_matches(
        read_contacts(spark, data_dir), campaign, read_blocklist(spark, data_dir)
    )


def read_attachments(
    spark: SparkSession, data_dir: str, documents: str | None = None
) -> DataFrame:
    """Read attachments from the ``documents`` folder if given, otherwise from the attachments table."""
    return (
        scan_attachments(spark, documents)
        if documents
        else read_table(spark, data_dir, "attachments")
    )


def count_attachments(
    spark: SparkSession, data_dir: str, documents: str | None, planned: str | None
) -> Column:
    """Return the per-message attachment count recorded in the ``planned`` outbox, or else the current PDF count."""
    if (
        planned
        and "n_attachments"
        in (outbox := get_outbox_table(spark, planned).read()).columns
    ):
        return outbox.select("n_attachments").limit(1).scalar()
    return (
        filter_pdf_files(read_attachments(spark, data_dir, documents))
        .selectExpr("int(count(*))")
        .scalar()
    )


def read_bundle(
    spark: SparkSession, data_dir: str, documents: str | None, template: MessageTemplate
) -> MessageBundle:
    """Bundle the message template with its attachments."""
    return bundle_attachments(read_attachments(spark, data_dir, documents), template)


def read_uploads(
    spark: SparkSession,
    data_dir: str,
    uploads: str | None,
    predicate: Column | None = None,
) -> DataFrame:
    """Decode the uploads, optionally filtered by ``predicate``; materialize the rows so each file is decoded once."""
    files = (
        scan_uploads(spark, uploads)
        if uploads
        else repartition_across_cores(
            read_table(spark, data_dir, "contact_files"), "file_id"
        )
    )
    return materialize(
        decode_files(files if predicate is None else files.filter(predicate))
    )


def read_mail_log(
    spark: SparkSession, data_dir: str, planned: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the recipients submitted to the mailer and the responses it logged.

    If ``planned``, the output folder of a planning job, is given, the recipients are read from its outbox.
    """
    recipients = (
        get_outbox_table(spark, planned).read()
        if planned
        else read_table(spark, data_dir, "recipients")
    )
    return recipients.drop("payload"), read_table(spark, data_dir, "responses")


def read_outcomes(
    spark: SparkSession, data_dir: str, planned: str | None = None
) -> DataFrame:
    """Return each recipient with its send status from the mailer's log."""
    return reconcile_outcomes(*read_mail_log(spark, data_dir, planned))


def read_mailings(
    spark: SparkSession, data_dir: str, planned: str | None = None
) -> DataFrame:
    """Return each accepted message with its recipient's email address."""
    return mailings(*read_mail_log(spark, data_dir, planned))


def read_pages(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read each page's id, HTML and ``extra_columns``, repartitioned for parallel parsing."""
    return repartition_across_cores(
        read_table(spark, data_dir, "search_pages").select(
            "page_id", *extra_columns, "html"
        ),
        "page_id",
    )


def read_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detail panels, repartitioned for parallel parsing."""
    return repartition_across_cores(read_table(spark, data_dir, "panels"), "page_id")


def read_listings(
    spark: SparkSession,
    data_dir: str,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Extract the listings from all pages, each with its page's ``search_id`` and ``captured_at``."""
    pages = read_pages(spark, data_dir, "search_id", "captured_at")
    return extract_listings(pages, read_panels(spark, data_dir), limit, layout)
