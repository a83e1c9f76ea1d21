"""Parsing configuration for search result pages. If the site changes, pass a different layout to the operators."""

from dataclasses import dataclass

from doorknock.functions.markup import HtmlField

LISTING_LIMIT = 20
DETAIL_COLUMNS = ("address", "phone", "website", "category")


@dataclass(frozen=True)
class PageLayout:
    """JSON paths and HTML selectors used to extract listings from a page and its detail panels."""

    # The JavaScript variable that holds the page state, and the variable assigned after it.
    state_variable: str = "window.APP_INITIALIZATION_STATE"
    flags_variable: str = "window.APP_FLAGS"

    # Candidate JSON paths to the result list within the state, in priority order.
    result_paths: tuple[str, ...] = (
        "$[3][2][0][0][3]",
        "$[3][1][0][3]",
        "$[3][0][0][3]",
        "$[3][2][0][3]",
    )

    # JSON paths to the fields of a result item. The website has no fixed path and is matched by prefix.
    name_path: str = "$[14][11]"
    address_path: str = "$[183][1][0]"
    phone_path: str = "$[178][0][0]"
    category_path: str = "$[13][0]"
    website_prefix: str = "http"

    # HTML selectors for a result card and the fields of its detail panel.
    card_label: HtmlField = HtmlField("a", "aria-label", read="aria-label")
    address_button: HtmlField = HtmlField("button", "data-item-id", "address")
    phone_button: HtmlField = HtmlField("button", "data-item-id", "phone")
    website_link: HtmlField = HtmlField("a", "data-item-id", "authority", read="href")
    category_button: HtmlField = HtmlField("button", "jsaction", "pane.rating.category")

    # Name prefixes that identify adverts and cards that only link to a website.
    advert_prefix: str = "Ad ·"
    link_prefix: str = "Visit "

    # Value of the ``source`` column in extracted listings.
    source: str = "map search"


MAP_SEARCH_LAYOUT = PageLayout()
