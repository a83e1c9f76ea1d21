"""Parse a page's result cards and their detail panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
)

from doorknock.functions import markup
from doorknock.functions.text import null_to_empty, strip
from doorknock.functions.values import expand_struct
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import top_n_per_group
from doorknock.operators.page_layout import (
    DETAIL_COLUMNS,
    LISTING_LIMIT,
    MAP_SEARCH_LAYOUT,
    PageLayout,
)

CARD_KEY = ("page_id", "card_pos")

# Cards scanned per requested listing, since adverts and website links also occupy card positions.
CARDS_PER_LISTING = 2


def extract_card_labels(
    html: Column, limit: int | None = None, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> Column:
    """Extract all card labels, or only the first ``CARDS_PER_LISTING * limit`` if ``limit`` is set."""
    labels = markup.extract_all_values(html, layout.card_label)
    return labels if limit is None else F.slice(labels, 1, CARDS_PER_LISTING * limit)


def card_name(label: Column) -> Column:
    """Extract the organisation name, which precedes the rating and other details in a card label."""
    return strip(substring_index(label, ",", 1))


def is_organic_card(name: Column, layout: PageLayout = MAP_SEARCH_LAYOUT) -> Column:
    """Return whether the named card is an organic result rather than an advert or a website link."""
    return ~(
        name.startswith(layout.advert_prefix) | name.startswith(layout.link_prefix)
    )


def extract_cards(
    pages: DataFrame, limit: int | None = None, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> DataFrame:
    """Explode pages into one row per card scanned for ``limit`` listings (all if None), keeping non-HTML columns."""
    labels = posexplode(extract_card_labels(col("html"), limit, layout)).alias(
        "card_pos", "label"
    )
    cards = (
        pages.select("*", labels)
        .drop("html")
        .withColumn("name", card_name(col("label")))
    )
    return cards.withColumn("organic", is_organic_card(col("name"), layout))


def parse_panels(
    panels: DataFrame, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> DataFrame:
    """Replace each panel's ``html`` with ``has_address`` and the detail columns, using '' for missing values."""
    fields = {
        "address": layout.address_button,
        "phone": layout.phone_button,
        "website": layout.website_link,
        "category": layout.category_button,
    }
    parsed = panels.select(
        "*", expand_struct(markup.extract_first_values("html", fields))
    )
    return parsed.select(
        *(name for name in panels.columns if name != "html"),
        isnotnull("address").alias("has_address"),
        *(null_to_empty(name).alias(name) for name in DETAIL_COLUMNS),
    )


def extract_panel_fields(
    panels: DataFrame, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> DataFrame:
    """Extract the details of each card's panel, deduplicating after parsing to avoid shuffling HTML."""
    return parse_panels(panels.select(*CARD_KEY, "html"), layout).distinct()


def filter_usable_panels(
    panels: DataFrame,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Parse the panels of scanned cards, keeping duplicates. Drop those with no address button, which never loaded."""
    scanned = panels.filter(col("card_pos") < CARDS_PER_LISTING * limit).select(
        *CARD_KEY, "html"
    )
    return parse_panels(scanned, layout).filter("has_address").drop("has_address")


def collect_panels_per_page(
    panels: DataFrame,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Collect each page's usable ``panels`` into an array in card order, with at most one entry per scanned card."""
    sorted_panels = sort_array(collect_set(struct("card_pos", *DETAIL_COLUMNS)))
    return (
        filter_usable_panels(panels, limit, layout)
        .groupBy("page_id")
        .agg(sorted_panels.alias("panels"))
    )


def join_card_panels(
    pages: DataFrame,
    panels: DataFrame,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Inner-join the scanned organic cards to the details of their usable panels."""
    organic_cards = (
        extract_cards(pages, limit, layout).filter("organic").drop("label", "organic")
    )
    return join_lookup(
        organic_cards,
        filter_usable_panels(panels, limit, layout).distinct(),
        CARD_KEY,
        "inner",
    )


def extract_card_listings(
    pages: DataFrame,
    panels: DataFrame,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> DataFrame:
    """Extract the first ``limit`` listings of each page from its cards and their panels."""
    top_cards = top_n_per_group(
        join_card_panels(pages, panels, limit, layout), ["page_id"], ["card_pos"], limit
    )
    listings = top_cards.selectExpr(
        "page_id", "card_pos AS pos", "name AS org_name", *DETAIL_COLUMNS
    )
    return listings.withColumn("source", lit(layout.source))
