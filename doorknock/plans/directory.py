"""Jobs that build a directory, change history, new contacts and messages from extracted listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorknock.operators import cover, directory, prospects
from doorknock.operators.directory import ORGANISATION_KEY
from doorknock.operators.joins import join_lookup
from doorknock.operators.master_list import assign_new_row_ids
from doorknock.operators.messages import MessageTemplate, attach_bundle
from doorknock.operators.outbox import (
    DEFAULT_START,
    PAUSE_S,
    to_outbox_messages,
    add_send_offsets,
    add_send_times,
)
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.plans.inputs import read_bundle, read_listings, read_outcomes
from doorknock.plans.outputs import write_outbox
from doorknock.sources.stored import StoredTable
from doorknock.sources.tables import (
    read_blocklist,
    read_contacts,
    read_table,
    get_contacts_table,
)
from doorknock.workspace import materialize, resolve_output_folder


def listing_directory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the input pages' organisations into the stored ``directory`` and return the full directory.

    ``sightings`` holds the listings of all pages loaded so far, with each page stored once. Only the organisations in
    the current load are recomputed from that table, so loads may overlap and arrive out of order.
    """
    output = resolve_output_folder(spark, output)
    sightings_table = StoredTable(spark, f"{output}/sightings")
    directory_table = StoredTable(spark, f"{output}/directory", key=ORGANISATION_KEY)
    if sightings_table.exists():
        incoming = materialize(read_listings(spark, data_dir))
        sightings_table.add_unseen(incoming, ["page_id"])
        affected = join_lookup(
            sightings_table.read(),
            incoming.select(*ORGANISATION_KEY).distinct(),
            ORGANISATION_KEY,
            "left_semi",
        )
    else:
        affected = sightings_table.add(read_listings(spark, data_dir))
    directory_table.add(directory.build_listing_directory(affected))
    return directory_table.read()


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each listed organisation's phone and website."""
    return directory.listing_history(read_listings(spark, data_dir))


def search_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations that were added, removed or re-ranked between consecutive snapshots of a search."""
    return directory.diff_search_results(read_listings(spark, data_dir))


def search_cover(spark: SparkSession, data_dir: str, *, n_picks: int = 20) -> DataFrame:
    """Select searches to rerun by greedy set cover, each adding the most organisations not yet covered."""
    return cover.search_cover(read_listings(spark, data_dir), n_picks)


def enrich_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing websites and addresses in the master list from listings with the same phone number."""
    return prospects.enrich_contacts(
        read_contacts(spark, data_dir), read_listings(spark, data_dir)
    )


def listings_to_contacts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append a contact to the stored ``contacts`` for each new email address found on a listed website."""
    contacts_table = get_contacts_table(spark, resolve_output_folder(spark, output))
    contacts = contacts_table.start_from(read_contacts(spark, data_dir))
    listings_with_email = prospects.join_site_emails(
        read_listings(spark, data_dir), read_table(spark, data_dir, "site_emails")
    )
    new_contacts = materialize(
        prospects.find_new_contacts(
            listings_with_email, read_table(spark, data_dir, "searches"), contacts
        )
    )
    contact_rows = new_contacts.selectExpr(
        "*", "email_key AS email", "string(NULL) AS sent"
    )
    contacts_table.add(assign_new_row_ids(contact_rows, ["email_key"], contacts))
    return new_contacts


def pages_to_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
) -> DataFrame:
    """Write a rate-limited ``outbox`` from stored pages, with one batch per search and one message per address."""
    bundle = read_bundle(spark, data_dir, documents, letter)
    listings_with_email = prospects.join_site_emails(
        read_listings(spark, data_dir), read_table(spark, data_dir, "site_emails")
    )
    batches = prospects.build_search_batches(
        listings_with_email, read_blocklist(spark, data_dir), limit
    )
    with_offsets = add_send_offsets(batches, ["search_id", "seq"], pause_s)
    schedule = add_send_times(with_offsets.withColumn("email", col("email_key")), start)
    write_outbox(
        to_outbox_messages(schedule, col("search_id"), "email_key"),
        bundle,
        resolve_output_folder(spark, output),
    )
    return attach_bundle(with_offsets, bundle).select(with_offsets.columns)


def search_yield(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Compute each search's conversion funnel from listings to email addresses found to messages accepted."""
    known_emails = (
        read_contacts(spark, data_dir)
        .select("email")
        .union(read_blocklist(spark, data_dir).select("email"))
    )
    return prospects.compute_search_yield(
        read_table(spark, data_dir, "searches"),
        read_listings(spark, data_dir),
        read_table(spark, data_dir, "site_emails"),
        known_emails,
        read_outcomes(spark, data_dir, planned),
    )
