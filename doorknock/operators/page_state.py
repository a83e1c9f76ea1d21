"""Extract listings from the JSON state embedded in a page. All transformations are per page and need no shuffle."""

import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat_ws,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    try_variant_get,
    when,
)

from doorknock.functions.json_values import (
    find_last_array_string,
    parse_json_strict,
    get_string_at_path,
    get_text_at_path,
)
from doorknock.functions.text import WHITE_SPACE_CLASS, strip
from doorknock.functions.values import bind_once
from doorknock.operators.page_layout import LISTING_LIMIT, MAP_SEARCH_LAYOUT, PageLayout


def extract_page_state(html: Column, layout: PageLayout = MAP_SEARCH_LAYOUT) -> Column:
    """Return a struct of the state variable's ``text`` and its terminator type (``ended_by``), or null if absent.

    The text ends at the ';' before the flags variable, falling back to the first ';' if there is no flags variable.
    """

    def truncate_at_terminator(parts: Column) -> Column:
        is_flags = transform(
            parts,
            lambda part, i: (i > 0) & strip(part).startswith(layout.flags_variable),
        )
        n_before_flags = array_position(is_flags, True).cast("int") - 1
        text = concat_ws(";", F.slice(parts, 1, greatest(n_before_flags, lit(1))))
        ended_by = when(n_before_flags > 0, "flags").otherwise("semicolon")
        return when(
            size(parts) > 1, struct(text.alias("text"), ended_by.alias("ended_by"))
        )

    assignment_regex = (
        f"{re.escape(layout.state_variable)}{WHITE_SPACE_CLASS}*+={WHITE_SPACE_CLASS}*+"
    )
    return bind_once(
        split(get(split(html, assignment_regex, 2), 1), ";"), truncate_at_terminator
    )


def extract_result_list(
    state: Column, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> Column:
    """Return a struct of the first non-empty result list's ``items`` and ``path_no``, or null if there is none."""

    def find_first_non_empty_list(parsed: Column) -> Column:
        lists = array(
            *(
                try_variant_get(parsed, path, "array<variant>")
                for path in layout.result_paths
            )
        )
        candidates = transform(
            lists,
            lambda items, i: struct(items.alias("items"), (i + 1).alias("path_no")),
        )
        return get(
            F.filter(candidates, lambda candidate: size(candidate["items"]) > 0), 0
        )

    return bind_once(state, find_first_non_empty_list)


def extract_result_items(
    html: Column, layout: PageLayout = MAP_SEARCH_LAYOUT, limit: int | None = None
) -> Column:
    """Return all result items, or the first ``limit`` organic ones, as structs of ``pos``, ``org_name`` and details.

    The name is null unless it is a string. Missing address, phone, website and category values default to ''.
    """

    def build_entry(item: Column, pos: Column) -> Column:
        return struct(
            pos.alias("pos"),
            get_string_at_path(item, layout.name_path).alias("org_name"),
            item.alias("item"),
        )

    def extract_details(entry: Column, text: Column, list_path: Column) -> Column:
        item = entry["item"]
        path = format_string("%s[%d]", list_path, entry["pos"])
        return struct(
            entry["pos"].alias("pos"),
            entry["org_name"].alias("org_name"),
            get_text_at_path(item, layout.address_path, text, path).alias("address"),
            get_text_at_path(item, layout.phone_path, text, path).alias("phone"),
            find_last_array_string(item, layout.website_prefix).alias("website"),
            get_text_at_path(item, layout.category_path, text, path).alias("category"),
        )

    def parse_items(text: Column, results: Column) -> Column:
        entries = transform(results["items"], build_entry)
        if limit is not None:
            entries = F.slice(
                F.filter(
                    entries, lambda entry: is_organic_item(entry["org_name"], layout)
                ),
                1,
                limit,
            )
        list_path = get(lit(list(layout.result_paths)), results["path_no"] - 1)
        return transform(entries, lambda entry: extract_details(entry, text, list_path))

    return bind_once(
        extract_page_state(html, layout)["text"],
        lambda text: bind_once(
            extract_result_list(parse_json_strict(text), layout),
            lambda results: parse_items(text, results),
        ),
    )


def is_organic_item(name: Column, layout: PageLayout = MAP_SEARCH_LAYOUT) -> Column:
    """Check whether an item is an organic listing: its name is non-empty and does not have the advert prefix."""
    return (name != "") & ~name.startswith(layout.advert_prefix)


@lru_cache(maxsize=8)
def state_listings(
    spark: SparkSession,
    limit: int = LISTING_LIMIT,
    layout: PageLayout = MAP_SEARCH_LAYOUT,
) -> Column:
    """Return an expression that extracts the first ``limit`` organic items from the ``html`` column.

    The expression is large and streaming jobs need it for every micro-batch, so it is cached per session.
    """
    return extract_result_items(col("html"), layout, limit)


def listings_from_state(
    pages: DataFrame, limit: int = LISTING_LIMIT, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> DataFrame:
    """Explode each page's state into one row per listing, keeping all page columns except ``html``."""
    listings = pages.select(
        "*", inline(state_listings(pages.sparkSession, limit, layout))
    )
    return listings.drop("html").withColumn("source", lit(layout.source))


def locate_results(
    pages: DataFrame, layout: PageLayout = MAP_SEARCH_LAYOUT
) -> DataFrame:
    """Report where each page's result list was found, or which extraction step failed."""
    status = (
        when(isnull("state"), "no_state")
        .when(isnull("parsed"), "bad_json")
        .when(isnull("results"), "no_list")
        .otherwise("found")
    )
    return (
        pages.select("page_id", extract_page_state(col("html"), layout).alias("state"))
        .withColumn("parsed", parse_json_strict(col("state.text")))
        .withColumn("results", extract_result_list(col("parsed"), layout))
        .select(
            "page_id",
            status.alias("status"),
            "state.ended_by",
            "results.path_no",
            array_size("results.items").alias("n_items"),
        )
    )
