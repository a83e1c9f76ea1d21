"""Jobs that extract organisation listings from stored search pages. None of these jobs fetches pages."""

from pyspark.sql import DataFrame, SparkSession

from doorknock.operators import cards, listings, page_state
from doorknock.operators.joins import build_id_prefilter
from doorknock.operators.listings import DEFAULT_BASE_URL, LISTING_COLUMNS
from doorknock.operators.page_layout import LISTING_LIMIT, MAP_SEARCH_LAYOUT, PageLayout
from doorknock.plans.inputs import read_listings, read_pages, read_panels
from doorknock.plans.outputs import write_rejected_rows
from doorknock.sources.folders import scan_pages
from doorknock.sources.stored import publish
from doorknock.sources.tables import read_table
from doorknock.sources.workbooks import LISTING_HEADERS, export_workbooks
from doorknock.workspace import materialize, resolve_output_folder


def build_search_requests(
    spark: SparkSession, data_dir: str, *, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build the query text and URL for each search, as input for an external fetcher."""
    return listings.build_search_requests(
        read_table(spark, data_dir, "searches"), base_url
    )


def load_page_folder(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a folder of ``<page_id>.html`` captures into ``pages``, and return the size and SHA-256 digest of each."""
    pages = publish(
        scan_pages(spark, data_dir), f"{resolve_output_folder(spark, output)}/pages"
    )
    return pages.selectExpr(
        "page_id",
        "bigint(octet_length(html)) AS n_bytes",
        "bigint(length(html)) AS n_chars",
        "sha2(html, 256) AS sha256",
    )


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Extract the ``listings`` of every page from its embedded state, falling back to its cards.

    Pages that yield no listings are written to ``pages_without_listings``.
    """
    output = resolve_output_folder(spark, output)
    published_listings = publish(
        read_listings(spark, data_dir, limit, layout), f"{output}/listings"
    )
    empty_pages = listings.pages_without_listings(
        read_table(spark, data_dir, "search_pages"), published_listings
    )
    write_rejected_rows(
        empty_pages, f"{output}/pages_without_listings", "pages without listings"
    )
    return published_listings.select("page_id", *LISTING_COLUMNS, "source", "route")


def export_search_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Export the listings on each search's latest page to a workbook in ``search_results``, and return a status report.

    A prefilter skips most older captures at scan time. Each search has its own subfolder, because searches can share a
    file name.
    """
    searches, all_pages = (
        read_table(spark, data_dir, name) for name in ("searches", "search_pages")
    )
    captures = materialize(listings.get_latest_captures(searches, all_pages))
    page_filter = build_id_prefilter(captures, "page_id")
    pages = read_pages(spark, data_dir).filter(page_filter)
    panels = read_panels(spark, data_dir).filter(page_filter)
    manifest = export_workbooks(
        listings.extract_listings(pages, panels, limit).join(captures, "page_id"),
        f"{resolve_output_folder(spark, output)}/search_results",
        group=["search_id", "file_stem"],
        name="search_{search_id}/{file_stem}.xlsx",
        order="pos",
        headers=LISTING_HEADERS,
    )
    return listings.build_search_report(
        captures, manifest.selectExpr("search_id", "n_rows AS n_listings")
    )


def locate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the result list in each page's embedded state, or report why none was found."""
    return page_state.locate_results(read_pages(spark, data_dir))


def listings_from_state(
    spark: SparkSession, data_dir: str, *, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Extract each page's listings from its embedded state only."""
    return page_state.listings_from_state(read_pages(spark, data_dir), limit)


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled links of every page with their names, flagging ads and website links."""
    return cards.extract_cards(read_pages(spark, data_dir))


def extract_panel_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address, phone, website and category from every detail panel."""
    return cards.extract_panel_fields(read_panels(spark, data_dir))


def listings_from_cards(
    spark: SparkSession, data_dir: str, *, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Extract each page's listings from its cards and their panels only."""
    return cards.extract_card_listings(
        read_pages(spark, data_dir), read_panels(spark, data_dir), limit
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics on extraction routes and listing completeness, to detect page layout changes."""
    return listings.compute_extraction_health(
        read_table(spark, data_dir, "search_pages"), read_listings(spark, data_dir)
    )


def route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state and card extraction on pages where both succeed, to measure the reliability of the fallback."""
    listings_from_both_routes = listings.extract_listings(
        read_pages(spark, data_dir), read_panels(spark, data_dir), both_routes=True
    )
    return listings.route_agreement(listings_from_both_routes)
