"""Streaming jobs that update contacts, batches and the outbox as uploads, contacts and recipients arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from doorknock.functions.keys import address_key
from doorknock.operators.blocklist import (
    aggregate_blocklist_keys,
    exclude_blocked,
    flag_blocked,
    exclude_blocked_keys,
)
from doorknock.operators.segments import (
    MAX_TERMS,
    Campaign,
    first_per_segment,
    match_segments,
)
from doorknock.operators.selection import BATCH_LIMIT, filter_has_email
from doorknock.sources.contact_files import decode_files
from doorknock.sources.stored import StoredTable, checksum
from doorknock.sources.tables import read_blocklist, read_table
from doorknock.streaming.runner import StreamOptions
from doorknock.workspace import materialized, resolve_output_folder

_BATCHES = "segment_id int, seq int, row_id bigint, email string, n_eligible bigint, blocklist_edition bigint"
_MATCHES = "segment_id int, row_id bigint, email string"
_QUEUED = "email_key string, recipient_id bigint, batch_id bigint, queued_at timestamp"


def stream_contact_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest uploaded record for each email address into ``latest_contacts``.

    Unreadable files are written to ``quarantined_uploads``. They go through the same aggregation, keyed by
    file ID, so that each file is decoded only once.
    """
    output = resolve_output_folder(spark, output)
    record = struct(
        "org_name", "category", "location", "file_id", "line_no", "uploaded_at"
    )
    updates = (
        decode_files(intake.read(spark, data_dir, "contact_files"))
        .withColumns(
            {
                "email_key": address_key(),
                "unreadable_id": expr("if(error IS NULL, NULL, file_id)"),
            }
        )
        .filter("email_key IS NOT NULL OR unreadable_id IS NOT NULL")
        .groupBy("email_key", "unreadable_id", "error")
        .agg(
            max_by(record, struct("uploaded_at", "file_id", "line_no")).alias("latest"),
            count("*").alias("n_rows"),
        )
    )

    def select_contact_records(df: DataFrame) -> DataFrame:
        return df.filter("email_key IS NOT NULL").select(
            "email_key", "latest.*", "n_rows"
        )

    contacts_table = StoredTable(
        spark,
        f"{output}/latest_contacts",
        select_contact_records(updates).schema,
        ["email_key"],
    )
    quarantine_table = StoredTable(spark, f"{output}/quarantined_uploads")

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        with materialized(df) as changed_df:
            contacts_table.add(select_contact_records(changed_df), micro_batch_id)
            unreadable_df = changed_df.filter("error IS NOT NULL").selectExpr(
                "unreadable_id AS file_id", "error AS reason"
            )
            quarantine_table.add(unreadable_df, micro_batch_id)

    intake.run(updates, f"{contacts_table.folder}/progress", process_micro_batch)
    return contacts_table.read()


def stream_segment_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
    limit: int = BATCH_LIMIT,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Maintain each segment's next batch and eligible contact count in ``segment_batches``.

    The top N per segment can be computed from the stored top N and the new matches, so a micro-batch does not rescan
    earlier contacts. Every match, blocked or not, is also appended to ``segment_matches``. The batches are rebuilt
    from that table whenever the blocklist changes, including between runs and while the stream is idle.
    """
    campaign = Campaign.from_terms(
        read_table(spark, data_dir, "campaign_terms"), max_terms
    )
    output = resolve_output_folder(spark, output)
    matches_table = StoredTable(spark, f"{output}/segment_matches", _MATCHES)
    batches_table = StoredTable(spark, f"{output}/segment_batches", _BATCHES)

    def refresh_batches(
        new_matches: DataFrame | None = None, micro_batch_id: int | None = None
    ) -> None:
        """Merge ``new_matches`` into the batches, or rebuild from all matches if omitted or the blocklist changed."""
        blocklist = read_blocklist(spark, data_dir)
        fingerprint = _compute_blocklist_fingerprint(blocklist)
        is_current = (
            batches_table.exists()
            and not batches_table.read()
            .filter(col("blocklist_edition") == fingerprint)
            .isEmpty()
        )
        if is_current and micro_batch_id is None:
            return
        existing_batches = batches_table.read().selectExpr(
            *matches_table.columns, "if(seq = 1, n_eligible, 0) AS counts_as"
        )
        if new_matches is None or not is_current:
            new_matches = matches_table.read()
            existing_batches = existing_batches.limit(0)
        with materialized(
            exclude_blocked(new_matches, blocklist, strip_keys=True)
        ) as eligible:
            candidates = existing_batches.unionByName(
                eligible.withColumn("counts_as", lit(1))
            )
            totals = candidates.groupBy("segment_id").agg(
                F.sum("counts_as").alias("n_eligible")
            )
            batches = first_per_segment(candidates, limit).join(totals, "segment_id")
            batches = batches.withColumn(
                "blocklist_edition", lit(fingerprint).cast("bigint")
            ).select(batches_table.columns)
            if micro_batch_id is None:
                batches_table.replace_if_changed(batches)
            else:
                batches_table.replace(batches, micro_batch_id)

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        # After a failure, a rebuild may already have counted this micro-batch, so a replay must not add it again.
        is_replay = matches_table.holds(micro_batch_id)
        new_matches = matches_table.add(
            match_segments(filter_has_email(df), campaign).select(
                matches_table.columns
            ),
            micro_batch_id,
        )
        refresh_batches(None if is_replay else new_matches, micro_batch_id)

    contacts = intake.read(spark, data_dir, "contacts").select(
        "row_id", "category", "location", "email"
    )
    intake.run(
        contacts,
        f"{batches_table.folder}/progress",
        process_micro_batch,
        meanwhile=refresh_batches,
    )
    refresh_batches()
    return batches_table.read().drop("blocklist_edition")


def stream_outbox_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Queue one recipient per unblocked email address in ``intake_outbox`` and return each recipient's decision.

    Deduplication keeps the earliest queued recipient of each address, even if it arrives last. That record is held
    in streaming state and copied to ``claims``, so a micro-batch touches only its own addresses. The outbox is rebuilt
    from the unblocked claims whenever the blocklist changes, including between runs and while the stream is idle.
    Decisions are not stored; they are derived from the ``arrivals`` log, the blocklist and the outbox.
    """
    output = resolve_output_folder(spark, output)
    arrivals_table = StoredTable(spark, f"{output}/arrivals", _QUEUED)
    claims_table = StoredTable(spark, f"{output}/claims", _QUEUED, ["email_key"])
    outbox_table = StoredTable(spark, f"{output}/intake_outbox", _QUEUED, ["email_key"])
    last_fingerprint = "no blocklist yet"

    def apply_blocklist() -> DataFrame:
        nonlocal last_fingerprint
        blocklist = read_blocklist(spark, data_dir)
        fingerprint = _compute_blocklist_fingerprint(blocklist)
        if fingerprint != last_fingerprint and claims_table.exists():
            outbox_table.replace_if_changed(
                exclude_blocked_keys(claims_table.read(), blocklist)
            )
        last_fingerprint = fingerprint
        return blocklist

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        blocklist = apply_blocklist()
        with materialized(df) as materialized_df:
            arrivals_table.add(
                materialized_df.filter("NOT is_claim").drop("is_claim"), micro_batch_id
            )
            changed_claims = claims_table.add(
                materialized_df.filter("is_claim").drop("is_claim"), micro_batch_id
            )
        outbox_table.add(
            exclude_blocked_keys(changed_claims, blocklist), micro_batch_id
        )

    recipients = intake.read(spark, data_dir, "recipients").withColumn(
        "email_key", address_key()
    )
    earliest = F.min(struct("queued_at", "recipient_id", "batch_id")).alias("earliest")
    earliest_per_email = (
        recipients.filter("email_key IS NOT NULL").groupBy("email_key").agg(earliest)
    )
    arrivals_and_claims = recipients.selectExpr(
        *outbox_table.columns, "false AS is_claim"
    ).unionByName(
        earliest_per_email.selectExpr("email_key", "earliest.*", "true AS is_claim")
    )
    intake.run(
        arrivals_and_claims,
        f"{claims_table.folder}/progress",
        process_micro_batch,
        meanwhile=apply_blocklist,
    )

    flagged_df = flag_blocked(
        arrivals_table.read(), apply_blocklist(), nulls_by="recipient_id"
    )
    return flagged_df.join(
        outbox_table.read().selectExpr("recipient_id", "true AS queued"),
        "recipient_id",
        "left",
    ).selectExpr(
        "recipient_id",
        "batch_id",
        "email_key",
        """CASE WHEN email_key IS NULL THEN 'skipped'
                WHEN blocked THEN 'blocked'
                WHEN queued THEN 'queued'
                ELSE 'duplicate' END AS decision""",
    )


def _compute_blocklist_fingerprint(blocklist: DataFrame) -> int:
    """Return a checksum of the set of blocked addresses, used to detect changes."""
    return (
        checksum(
            aggregate_blocklist_keys(blocklist, strip_keys=True).select("email_key")
        )
        or 0
    )
