"""Build search requests and extract organisation listings from captured pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from doorknock.functions.encoding import location_slug, percent_encode
from doorknock.functions.times import utc_day
from doorknock.operators.cards import (
    extract_card_labels,
    card_name,
    is_organic_card,
    collect_panels_per_page,
)
from doorknock.operators.ordering import top_one_per_group
from doorknock.operators.page_layout import (
    DETAIL_COLUMNS,
    LISTING_LIMIT,
    MAP_SEARCH_LAYOUT,
    PageLayout,
)
from doorknock.operators.page_state import state_listings

DEFAULT_TERM = "community centre"
DEFAULT_BASE_URL = "https://maps.tilecast.example/search/"

LISTING_COLUMNS = ("pos", "org_name", *DETAIL_COLUMNS)


def query_text() -> Column:
    """Return the search query ``<term> in <location>``, or null if the location is null."""
    return concat(coalesce("term", lit(DEFAULT_TERM)), lit(" in "), "location")


def build_search_requests(
    searches: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build the query text and URL for each search that has a location."""
    requests = searches.filter("location IS NOT NULL").select(
        "search_id", query_text().alias("query_text")
    )
    return requests.withColumn(
        "url", concat(lit(base_url), percent_encode("query_text"))
    )


def extract_listings(
    pages: DataFrame,
    panels: DataFrame,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
    both_routes: bool = False,
) -> DataFrame:
    """Extract up to ``limit`` listings per page, with the page's non-HTML columns and the extraction ``route``.

    Uses the page's embedded state if it contains any listings and falls back to the result cards otherwise.
    With ``both_routes``, returns the listings from both. The route is chosen per row, so each page is read and
    parsed once, and card parsing is skipped when the fallback is not needed. Parsed pages and panels are
    combined in a single join with one row per page, so no HTML is shuffled.
    """
    page_columns = [name for name in pages.columns if name != "html"]
    parsed = pages.withColumn(
        "state", coalesce(state_listings(pages.sparkSession, limit, layout), array())
    )
    card_html = col("html") if both_routes else expr("if(size(state) = 0, html, NULL)")
    card_names = transform(extract_card_labels(card_html, limit, layout), card_name)
    joined = parsed.select(*page_columns, "state", card_names.alias("card_names")).join(
        collect_panels_per_page(panels, limit, layout), "page_id", "left"
    )

    def panel_to_listing(panel: Column) -> Column:
        name = get("card_names", panel["card_pos"]).alias("org_name")
        return struct(
            panel["card_pos"].alias("pos"),
            name,
            *(panel[field].alias(field) for field in DETAIL_COLUMNS),
        )

    def tag_route(listings: Column, route: str) -> Column:
        return transform(
            listings, lambda listing: listing.withField("route", lit(route))
        )

    cards = transform(coalesce("panels", array()), panel_to_listing)
    organic_cards = F.slice(
        F.filter(cards, lambda card: is_organic_card(card["org_name"], layout)),
        1,
        limit,
    )
    exploded = inline(
        concat(tag_route(col("state"), "state"), tag_route(organic_cards, "cards"))
    )
    return joined.select(*page_columns, exploded).select(
        *page_columns, *LISTING_COLUMNS, lit(layout.source).alias("source"), "route"
    )


def pages_without_listings(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the pages with no extracted listings, dropping the ``html`` column."""
    return pages.drop("html").join(
        listings.select("page_id").distinct(), "page_id", "left_anti"
    )


def compute_extraction_health(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute page counts by extraction route and listing completeness metrics for each UTC capture day."""
    non_empty_counts = {
        f"n_with_{name}": f"count_if({name} != '')"
        for name in ("address", "phone", "website")
    }
    metrics = {"n_listings": "count(*)", **non_empty_counts}
    per_page = listings.groupBy("page_id", "route").agg(
        *(expr(metric).alias(name) for name, metric in metrics.items())
    )
    return (
        pages.select("page_id", utc_day("captured_at").alias("capture_day"))
        .join(per_page, "page_id", "left")
        .groupBy("capture_day")
        .agg(
            count("*").alias("n_pages"),
            expr("count_if(route = 'state') AS n_state"),
            expr("count_if(route = 'cards') AS n_cards"),
            expr("count_if(route IS NULL) AS n_empty"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics),
        )
    )


def route_agreement(listings: DataFrame) -> DataFrame:
    """Compare each organisation's position and details across routes, for pages with listings from both.

    ``listings`` must include both routes. A page has at most a few dozen listings, so they are collected into
    a single row for comparison.
    """
    listing = struct(*LISTING_COLUMNS)
    routes = ("state", "cards")
    per_page = listings.groupBy("page_id").agg(
        *(
            sort_array(collect_list(when(col("route") == route, listing))).alias(route)
            for route in routes
        )
    )
    return (
        per_page.filter("size(state) > 0 AND size(cards) > 0")
        .withColumn("name", explode(array_union("state.org_name", "cards.org_name")))
        .withColumns(
            {
                route: expr(f"get(filter({route}, l -> l.org_name = name), 0)")
                for route in routes
            }
        )
        .selectExpr(
            "page_id",
            "name AS org_name",
            "state.pos AS state_pos",
            "cards.pos AS card_pos",
            *(f"state.{name} = cards.{name} AS same_{name}" for name in DETAIL_COLUMNS),
        )
    )


def get_latest_captures(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each search with its ``query_text``, latest ``page_id`` and workbook ``file_stem``.

    All three are null for a search without a location, which cannot be run.
    """
    captures = pages.select("search_id", "page_id", "captured_at")
    latest = top_one_per_group(
        captures, ["search_id"], [desc("captured_at"), desc("page_id")]
    )
    return searches.join(latest, "search_id", "left").select(
        "search_id",
        query_text().alias("query_text"),
        when(isnotnull("location"), col("page_id")).alias("page_id"),
        concat(lit("listings_"), location_slug("location")).alias("file_stem"),
    )


def build_search_report(captures: DataFrame, listing_counts: DataFrame) -> DataFrame:
    """Report the status, listing count and output file name for each search from ``get_latest_captures``.

    ``listing_counts`` holds ``n_listings`` for the searches that have at least one listing.
    """
    return captures.join(listing_counts, "search_id", "left").selectExpr(
        "search_id",
        "query_text",
        "page_id",
        """CASE WHEN query_text IS NULL THEN 'rejected'
                WHEN page_id IS NULL THEN 'not_captured'
                WHEN n_listings IS NULL THEN 'empty'
                ELSE 'saved' END AS status""",
        "int(coalesce(n_listings, 0)) AS n_listings",
        "if(n_listings > 0, file_stem || '.xlsx', NULL) AS file_name",
    )
