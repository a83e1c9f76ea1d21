"""Link listings, which have no email address, to contacts and messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, desc, expr, isnotnull, lit

from doorknock.functions.keys import address_key, has_address, phone_key
from doorknock.functions.text import is_blank
from doorknock.operators.blocklist import exclude_blocked_keys
from doorknock.operators.joins import join_lookup
from doorknock.operators.master_list import filter_new_emails
from doorknock.operators.ordering import top_one_per_group, top_n_per_group
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.workspace import materialize


def get_latest_website_emails(site_emails: DataFrame) -> DataFrame:
    """Return the latest ``email_key`` for each website, breaking ties by the smallest key."""
    valid_emails = (
        site_emails.filter(has_address())
        .filter("website != ''")
        .withColumn("email_key", address_key())
    )
    return top_one_per_group(
        valid_emails, ["website"], [desc("found_at"), "email_key"]
    ).select("website", "email_key")


def join_site_emails(listings: DataFrame, site_emails: DataFrame) -> DataFrame:
    """Add the latest ``email_key`` of each listing's website, dropping listings without one."""
    return join_lookup(
        listings.filter("website != ''"),
        get_latest_website_emails(site_emails),
        "website",
        "inner",
    )


def find_new_contacts(
    listings_with_email: DataFrame, searches: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the latest listing and its search location for each email not already in ``contacts``."""
    latest_listings = top_one_per_group(
        listings_with_email,
        ["email_key"],
        [desc("captured_at"), desc("page_id"), "pos"],
    )
    new_listings = filter_new_emails(materialize(latest_listings), contacts)
    return join_lookup(
        new_listings, searches.select("search_id", "location"), "search_id"
    ).select(
        "email_key",
        "org_name",
        "category",
        "location",
        "phone",
        "website",
        "address",
        "page_id",
        "pos",
    )


def build_search_batches(
    listings_with_email: DataFrame, blocklist: DataFrame, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Build one batch per search, assigning each unblocked email to the first search that listed it."""
    capture_order = ["captured_at", "page_id", "pos"]
    unblocked = exclude_blocked_keys(
        top_one_per_group(listings_with_email, ["email_key"], capture_order), blocklist
    )
    batches = top_n_per_group(unblocked, ["search_id"], capture_order, limit)
    return batches.select("search_id", "seq", "email_key", "org_name", "page_id")


def compute_search_yield(
    searches: DataFrame,
    listings: DataFrame,
    site_emails: DataFrame,
    known_emails: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Count the organisations and emails across each search's pages, and how many emails are new, sent or failed.

    An email is new if it is not in ``known_emails``, sent if any message to it was accepted, and failed if it has
    only failures. It is counted for every search that found it.
    """
    distinct_listings = materialize(
        listings.select("search_id", "org_name", "address", "website").distinct()
    )
    search_emails = materialize(
        join_site_emails(distinct_listings, site_emails)
        .select("search_id", "email_key")
        .distinct()
    )
    status_records = known_emails.select("email", lit("known").alias("status")).union(
        outcomes.select("email", "status")
    )
    email_keys = materialize(search_emails.select("email_key").distinct())
    status_flags = (
        join_lookup(
            status_records.withColumn("email_key", address_key()),
            email_keys,
            "email_key",
            "left_semi",
        )
        .groupBy("email_key")
        .agg(
            *(
                expr(f"some(status = '{status}') AS {status}")
                for status in ("known", "sent", "failed")
            )
        )
    )
    email_counts = (
        join_lookup(search_emails, status_flags, "email_key")
        .groupBy("search_id")
        .agg(
            count("*").alias("n_addresses"),
            expr("count_if(known IS NOT TRUE) AS n_new"),
            expr("count_if(sent) AS n_sent"),
            expr("count_if(failed AND NOT sent) AS n_failed"),
        )
    )
    org_counts = distinct_listings.groupBy("search_id").agg(
        count_distinct("org_name", "address").alias("n_organisations")
    )
    search_counts = searches.select("search_id").join(org_counts, "search_id", "left")
    return search_counts.join(email_counts, "search_id", "left").fillna(0)


def enrich_contacts(contacts: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill each contact's blank website and address with the latest non-empty listing value for its phone number."""
    fields = ("website", "address")
    latest_value_aggs = [
        expr(
            f"max_by({name}, if({name} != '', (captured_at, page_id, -pos), NULL)) AS listed_{name}"
        )
        for name in fields
    ]
    latest_by_phone = materialize(
        listings.groupBy(phone_key().alias("phone_key")).agg(*latest_value_aggs)
    )
    keyed_contacts = contacts.select("row_id", *fields, phone_key().alias("phone_key"))
    joined = join_lookup(
        keyed_contacts, latest_by_phone, "phone_key", nulls_by="row_id"
    )
    flagged = joined.withColumns(
        {
            f"{name}_filled": isnotnull(f"listed_{name}") & is_blank(name)
            for name in fields
        }
    )
    return flagged.selectExpr(
        "row_id",
        *(f"if({name}_filled, listed_{name}, {name}) AS {name}" for name in fields),
        *(f"{name}_filled" for name in fields),
    )
