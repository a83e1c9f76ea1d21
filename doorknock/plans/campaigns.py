"""Jobs that plan campaigns over a grid of locations and categories.

If ``locations`` or ``categories`` is omitted, it is read from the campaign_terms table. The terms are compiled into
the query plan, so that table is rejected if it has more than ``max_terms`` rows.

A rerun overwrites each batch's workbook in place. If that would leave a stale workbook, for example because a batch is
now empty, the job fails before writing anything. With ``save_empty``, an empty batch gets a header-only workbook, so
the same lists can always be replanned into the same folder.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from doorknock.functions.encoding import segment_slug
from doorknock.operators import campaigns, outbox, segments, selection
from doorknock.operators.messages import MessageTemplate, attach_bundle
from doorknock.operators.outbox import DEFAULT_START, PAUSE_S
from doorknock.operators.segments import MAX_TERMS, Campaign
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.plans.inputs import (
    count_attachments,
    read_bundle,
    read_campaign,
    read_matches,
    read_outcomes,
)
from doorknock.plans.outputs import (
    log,
    write_rejected_rows,
    write_outbox,
    write_send_report,
)
from doorknock.sources.stored import publish, read_stored_table
from doorknock.sources.tables import read_blocklist, read_contacts
from doorknock.sources.workbooks import BATCH_HEADERS, replace_workbooks
from doorknock.workspace import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
    path_exists,
    create_settings_table,
)


def plan_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str = "Varnholt",
    category: str = "Youth & Learning",
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
    save_empty: bool = False,
) -> DataFrame:
    """Write a rate-limited ``outbox`` for one location and category, and export its ``batch`` as a workbook.

    Empty patterns are rejected because they would match every contact.
    """
    if not (location and category):
        raise ValueError("a segment needs both a location and a category")
    output = resolve_output_folder(spark, output)
    bundle = read_bundle(spark, data_dir, documents, letter)
    contacts = read_contacts(spark, data_dir)
    blocklist = read_blocklist(spark, data_dir)
    batch = materialize(
        selection.select_contacts(
            contacts,
            location,
            category,
            blocklist=blocklist,
            limit=limit,
            strip_keys=True,
        )
    )
    export_rows = batch
    if batch.isEmpty():
        log.warning(
            "nobody to approach for location %r and category %r", location, category
        )
        if save_empty:
            export_rows = create_settings_table(
                spark, [[None] * len(batch.columns)], batch.schema
            )
    export_rows = export_rows.withColumn(
        "slug", segment_slug(lit(location), lit(category))
    )
    replace_workbooks(
        export_rows,
        f"{output}/batch",
        group=["slug"],
        name="{slug}.xlsx",
        order="row_id",
    )
    schedule = outbox.add_send_times(outbox.build_batch_outbox(batch, pause_s), start)
    write_outbox(
        outbox.to_outbox_messages(schedule, lit(0), "row_id"),
        bundle,
        output,
        at_most=limit,
    )
    return attach_bundle(schedule, bundle)


def plan_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
    workbooks: bool = False,
    save_empty: bool = False,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Write one rate-limited ``outbox`` with a batch per location and category, scanning the contacts once.

    The outbox is partitioned by segment, and the segment id serves as the batch id. ``segment_counts`` holds the size
    of every batch, and segments without contacts are also listed in ``empty_segments``. If ``workbooks`` is set or an
    earlier run exported workbooks, the same batches are exported to ``segments``.
    """
    output = resolve_output_folder(spark, output)
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    bundle = read_bundle(spark, data_dir, documents, letter)
    batches = segments.first_per_segment(read_matches(spark, data_dir, campaign), limit)
    if workbooks or path_exists(spark, f"{output}/segments"):
        batches = materialize(batches)
        _export_segments(batches, campaign, output, BATCH_HEADERS, save_empty)
    recipients = outbox.normalize_recipients(batches).select(
        "segment_id", "seq", "row_id", "org_name", "email"
    )
    schedule = outbox.add_send_times(
        outbox.add_send_offsets(recipients, ["segment_id", "seq"], pause_s), start
    )
    counts = publish(
        segments.segment_counts(schedule, campaign), f"{output}/segment_counts"
    )
    n_empty = write_rejected_rows(
        counts.filter("n_rows = 0"),
        f"{output}/empty_segments",
        "segments without contacts",
    )
    messages = outbox.to_outbox_messages(schedule, col("segment_id"), "row_id")
    write_outbox(
        messages,
        bundle,
        output,
        "segment_id",
        at_most=(campaign.n_segments - n_empty) * limit,
    )
    return attach_bundle(schedule.drop("org_name"), bundle)


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a campaign report from the mailer's log, with one row per segment, including empty segments.

    ``planned`` is the output folder of ``plan_campaign``; if it is omitted, the campaign is planned now as a preview.
    Writes ``campaign_report`` alongside the ``send_summary`` and ``send_rosters`` tables of ``send_report``.
    """
    output = resolve_output_folder(spark, output)
    if planned is None:
        planned = new_scratch_path(spark, "plan")
        plan_campaign(
            spark, data_dir, output=planned, letter=MessageTemplate(stored_once=True)
        )
    n_attachments = count_attachments(spark, data_dir, None, planned)
    summary, _ = write_send_report(
        read_outcomes(spark, data_dir, planned), n_attachments, output
    )
    counts, messages = (
        read_stored_table(spark, f"{planned}/{name}")
        for name in ("segment_counts", "outbox")
    )
    return publish(
        segments.campaign_report(counts, messages, summary), f"{output}/campaign_report"
    )


def write_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    output: str | None = None,
    limit: int = BATCH_LIMIT,
    save_empty: bool = False,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Export each segment's batch as a workbook in ``segments`` and return the row counts (0 for empty segments)."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    batches = segments.first_per_segment(read_matches(spark, data_dir, campaign), limit)
    headers = {"row_id": "row_id", **BATCH_HEADERS}
    manifest = _export_segments(
        batches, campaign, resolve_output_folder(spark, output), headers, save_empty
    )
    counts = segments.segment_grid(spark, campaign).join(
        manifest.select("segment_id", "n_rows"), "segment_id", "left"
    )
    return counts.withColumn("n_rows", expr("int(coalesce(n_rows, 0))"))


def match_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Assign each contact to every segment whose location and category patterns it matches."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    matches = segments.match_segments(read_contacts(spark, data_dir), campaign)
    return segments.with_patterns(matches.select("segment_id", "row_id"), campaign)


def segment_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Count the email addresses shared by each pair of segments, to show where a campaign would send duplicates."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    return campaigns.compute_segment_overlap(read_matches(spark, data_dir, campaign))


def campaign_one_per_address(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Plan a rate-limited campaign, deduplicated so that each email address gets at most one message."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    batches = campaigns.select_deduplicated_batches(
        read_matches(spark, data_dir, campaign), limit
    )
    return outbox.add_send_offsets(batches, ["segment_id", "seq"], pause_s)


def campaign_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    pause_s: int = PAUSE_S,
    limit: int = BATCH_LIMIT,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Schedule every eligible contact of the campaign, in waves of one batch per segment."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    waves = campaigns.assign_waves(read_matches(spark, data_dir, campaign), limit)
    return outbox.add_send_offsets(waves, ["wave", "segment_id", "seq"], pause_s)


def campaign_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    n_rounds: int = 4,
    limit: int = BATCH_LIMIT,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Plan successive campaign rounds, each excluding the email addresses selected in earlier rounds."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    return campaigns.select_batches_by_round(
        read_matches(spark, data_dir, campaign), campaign.n_segments, n_rounds, limit
    )


def campaign_with_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    limit: int = BATCH_LIMIT,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Plan segments sequentially, replacing addresses selected by earlier segments with the next eligible contacts."""
    campaign = read_campaign(spark, data_dir, locations, categories, max_terms)
    return campaigns.select_batches_sequentially(
        read_matches(spark, data_dir, campaign), campaign.n_segments, limit
    )


def _export_segments(
    batches: DataFrame,
    campaign: Campaign,
    output: str,
    headers: Mapping[str, str],
    save_empty: bool,
) -> DataFrame:
    grid = segments.segment_grid(batches.sparkSession, campaign)
    return replace_workbooks(
        batches.join(grid, "segment_id", "right" if save_empty else "inner"),
        f"{output}/segments",
        group=["segment_id", "slug"],
        name="segment_{segment_id}/{slug}.xlsx",
        order="row_id",
        headers=headers,
    )
