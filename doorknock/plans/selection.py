"""Jobs that select contacts from the master list and exclude blocked addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from doorknock.functions.keys import address_key
from doorknock.functions.patterns import pattern_error_column
from doorknock.operators import blocklist, outbox, requests, selection
from doorknock.operators.joins import join_lookup
from doorknock.operators.messages import MessageTemplate, attach_bundle
from doorknock.operators.ordering import top_one_per_group, top_n_per_group
from doorknock.operators.outbox import DEFAULT_START, PAUSE_S
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.plans.inputs import read_bundle
from doorknock.plans.outputs import log, write_rejected_rows, write_outbox
from doorknock.sources.tables import read_blocklist, read_contacts, read_table
from doorknock.sources.workbooks import replace_workbooks, save_workbook
from doorknock.workspace import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
    path_exists,
)


def select_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str = "varnholt",
    category: str = "animal care",
    keyword: str | None = None,
    output: str | None = None,
    limit: int = BATCH_LIMIT,
    literal: bool = False,
    use_blocklist: bool = True,
) -> DataFrame:
    """Select the next unblocked contacts with an email address for a location and category, and save a workbook.

    Here ``output`` is the path of the workbook. An empty selection logs a warning and writes nothing. If the selection
    is empty and a workbook already exists at that path, raises ``FileExistsError``, since the stale file could be
    mistaken for the new selection and be mailed again.
    """
    batch = selection.select_contacts(
        read_contacts(spark, data_dir),
        location,
        category,
        keyword=keyword,
        blocklist=read_blocklist(spark, data_dir) if use_blocklist else None,
        limit=limit,
        literal=literal,
    )
    batch = materialize(batch)
    if not save_workbook(
        batch,
        output or f"{new_scratch_path(spark, 'output')}/selection.xlsx",
        order="row_id",
    ):
        if output and path_exists(spark, output):
            raise FileExistsError(
                f"nobody is left to approach, but {output} still holds an earlier selection"
            )
        log.warning(
            "nobody to approach for location %r, category %r and keyword %r",
            location,
            category,
            keyword,
        )
    return batch


def select_for_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int = BATCH_LIMIT,
    save_empty: bool = False,
) -> DataFrame:
    """Select the next batch of contacts for every stored request, and save one workbook per request.

    Writes the workbooks to ``selections`` and rejected requests to ``invalid_requests``. A rerun that would leave a
    stale workbook in place fails before writing; ``save_empty`` also writes a workbook for requests with no rows.
    """
    output = resolve_output_folder(spark, output)
    matched_requests = _read_matched_requests(spark, data_dir)
    batches = materialize(
        matched_requests.batches(read_blocklist(spark, data_dir), limit)
    )
    export_rows = (
        batches.join(
            matched_requests.requests.select("request_id"), "request_id", "right"
        )
        if save_empty
        else batches
    )
    folder = f"{output}/selections"
    replace_workbooks(
        export_rows,
        folder,
        group=["request_id"],
        name="request_{request_id}.xlsx",
        order="row_id",
    )
    write_rejected_rows(
        matched_requests.invalid(), f"{output}/invalid_requests", "invalid requests"
    )
    return batches


def plan_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
    one_per_address: bool = True,
) -> DataFrame:
    """Build one rate-limited ``outbox`` from any number of stored requests, using each request id as the batch id.

    As in ``plan_segment``, addresses are trimmed for the blocklist check, and requests with an empty location or
    category are rejected and written to ``invalid_requests``. Requests can overlap or repeat, so ``one_per_address``
    deduplicates by address, keeping the first message in request and list order; batches are not refilled afterwards.
    Valid requests that end up with no messages are written to ``empty_requests``.
    """
    output = resolve_output_folder(spark, output)
    bundle = read_bundle(spark, data_dir, documents, letter)
    empty_to_null = {
        name: expr(f"nullif({name}, '')")
        for name in ("location_pattern", "category_pattern")
    }
    contact_requests = read_table(spark, data_dir, "contact_requests").withColumns(
        empty_to_null
    )
    matched_requests = requests.MatchedRequests.of(
        read_contacts(spark, data_dir), contact_requests
    )
    batches = matched_requests.batches(
        read_blocklist(spark, data_dir), limit, strip_keys=True
    )
    order_columns = ["request_id", "seq"]
    if one_per_address:
        deduplicated = top_one_per_group(
            batches.withColumn("email_key", address_key()), ["email_key"], order_columns
        )
        batches = top_n_per_group(deduplicated, ["request_id"], ["row_id"], limit)
    recipients = materialize(
        outbox.normalize_recipients(batches).select(
            *order_columns, "row_id", "org_name", "email"
        )
    )
    scheduled = outbox.add_send_times(
        outbox.add_send_offsets(recipients, order_columns, pause_s), start
    )
    empty_requests = (
        matched_requests.requests.filter("reason IS NULL")
        .select("request_id")
        .join(recipients, "request_id", "left_anti")
    )
    write_rejected_rows(
        matched_requests.invalid(), f"{output}/invalid_requests", "invalid requests"
    )
    write_rejected_rows(
        empty_requests, f"{output}/empty_requests", "requests without a message"
    )
    write_outbox(
        outbox.to_outbox_messages(scheduled, col("request_id"), "row_id"),
        bundle,
        output,
    )
    return attach_bundle(scheduled, bundle)


def selection_funnel(
    spark: SparkSession, data_dir: str, *, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Count the contacts remaining after each filter for every request, to explain small or empty batches."""
    return _read_matched_requests(spark, data_dir).funnel(
        read_blocklist(spark, data_dir), limit
    )


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every contact to all the requests whose location, category and keyword it matches, without a limit."""
    return _read_matched_requests(spark, data_dir).matches()


def pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations and categories matched by each request or campaign pattern, for review before mailing.

    Patterns are unanchored, so 'Springs' also matches 'Silver Springs'. ``share`` is the fraction of the pattern's
    matched contacts that have the value, which makes such false positives easy to spot.
    """
    terms = read_table(spark, data_dir, "campaign_terms").selectExpr(
        "axis", "term_pattern AS pattern"
    )
    request_patterns = requests.extract_request_patterns(
        requests.validate_requests(read_table(spark, data_dir, "contact_requests"))
    )
    patterns = materialize(
        request_patterns.union(terms.filter(pattern_error_column("pattern").isNull()))
    )
    matches = materialize(
        requests.match_values(
            requests.count_values(read_contacts(spark, data_dir)), patterns
        )
    )
    totals = matches.groupBy("axis", "pattern").agg(
        F.sum("n_contacts").alias("n_caught")
    )
    matches_with_totals = join_lookup(matches, totals, ["axis", "pattern"])
    return matches_with_totals.selectExpr(
        "axis", "pattern", "value", "n_contacts", "n_contacts / n_caught AS share"
    )


def filter_keyword(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "club varnholt|érable (road|lane)",
) -> DataFrame:
    """Search all contacts for a sub-area or street, across name, location and address."""
    matches = selection.filter_keyword(read_contacts(spark, data_dir), keyword)
    return matches.select("row_id", *selection.KEYWORD_COLUMNS)


def exclude_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that have an email address and are not on the blocklist, comparing addresses untrimmed."""
    contacts_with_email = selection.filter_has_email(read_contacts(spark, data_dir))
    return selection.conform_contacts(
        blocklist.exclude_blocked(contacts_with_email, read_blocklist(spark, data_dir)),
        "row_id",
    )


def blocklist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the blocklist to its distinct lower-cased entries."""
    return blocklist.aggregate_blocklist_keys(read_blocklist(spark, data_dir))


def blocklist_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocklisted contacts that pass the blocklist check because of leading or trailing whitespace."""
    return blocklist.find_blocklist_leaks(
        read_contacts(spark, data_dir), read_blocklist(spark, data_dir)
    )


def _read_matched_requests(
    spark: SparkSession, data_dir: str
) -> requests.MatchedRequests:
    return requests.MatchedRequests.of(
        read_contacts(spark, data_dir), read_table(spark, data_dir, "contact_requests")
    )
