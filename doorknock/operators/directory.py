"""Build the organisation directory and its change history from the listings of all captures.

An organisation is identified by its exact name and address. Listings carry the ``search_id`` and ``captured_at``
of their page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
)

from doorknock.operators.ordering import (
    POSITION,
    top_one_per_group,
    add_group_row_number,
    add_global_position,
    add_previous_row,
)

ORGANISATION_KEY = ("org_name", "address")


def build_listing_directory(listings: DataFrame) -> DataFrame:
    """Return one row per organisation with its latest non-empty details, first and last seen times, and counts."""
    latest_values = [
        expr(
            f"coalesce(max_by({name}, if({name} != '', (captured_at, page_id, pos), NULL)), '') AS {name}"
        )
        for name in ("phone", "website", "category")
    ]
    return listings.groupBy(*ORGANISATION_KEY).agg(
        *latest_values,
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        count_distinct("page_id").alias("n_pages"),
        count_distinct("search_id").alias("n_searches"),
    )


def listing_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each organisation's phone and website, one version per run of equal values.

    Observations are sorted globally. A version starts where a row differs from the previous one and lasts until
    the next version starts, so its observation count is the difference between the two positions.
    """
    tracked_cols = ["phone", "website"]
    observations = top_one_per_group(listings, ["page_id", *ORGANISATION_KEY], ["pos"])
    order_cols = [*ORGANISATION_KEY, "captured_at", "page_id"]
    ordered = add_global_position(
        observations.select(*order_cols, *tracked_cols), order_cols
    )
    version_starts = (
        add_previous_row(ordered, ORGANISATION_KEY, tracked_cols)
        .filter(~col("previous").eqNullSafe(struct(*tracked_cols)))
        .selectExpr(
            *ORGANISATION_KEY,
            *tracked_cols,
            "captured_at AS valid_from",
            f"{POSITION} AS start",
        )
    )
    latest_first = add_global_position(
        version_starts.withColumn("recency", -col("start")), ["recency"]
    )
    numbered = add_group_row_number(latest_first, ORGANISATION_KEY, "age", "n_versions")
    versions = add_previous_row(
        numbered, [], ["start", "valid_from"]
    ).withColumnRenamed("previous", "later")
    end_position = coalesce("later.start", ordered.select(count("*")).scalar())
    return versions.select(
        *ORGANISATION_KEY,
        expr("n_versions - age + 1 AS version_no"),
        *tracked_cols,
        "valid_from",
        expr("if(age > 1, later.valid_from, NULL) AS valid_to"),
        (end_position - col("start")).alias("n_observations"),
    )


def diff_search_results(listings: DataFrame) -> DataFrame:
    """Return the organisations that were added, removed or moved between consecutive pages of each search.

    Each page is first aggregated into one row with a small ranking array, so only pages need a global sort.
    """
    ranking = expr(
        """array_distinct(transform(
               sort_array(collect_list(struct(pos, org_name, address))), l -> struct(l.org_name, l.address)))"""
    )
    order_cols = ["search_id", "captured_at", "page_id"]
    pages = add_global_position(
        listings.groupBy(*order_cols).agg(ranking.alias("ranking")), order_cols
    )
    return (
        add_previous_row(pages, ["search_id"], ["page_id", "ranking"])
        .withColumn("org", explode(array_union("previous.ranking", "ranking")))
        .withColumn(
            "old_rank", expr("int(nullif(array_position(previous.ranking, org), 0))")
        )
        .withColumn("new_rank", expr("int(nullif(array_position(ranking, org), 0))"))
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr(
            "page_id",
            "org.org_name",
            "org.address",
            "search_id",
            "previous.page_id AS previous_page_id",
            "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change",
            "old_rank",
            "new_rank",
        )
    )
