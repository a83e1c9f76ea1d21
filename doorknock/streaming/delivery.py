"""Streaming aggregations over the mailer's log, which contains duplicate, late and out-of-order events.

Each aggregation keeps fixed-size state per key and is independent of arrival order,
so the cost of a micro-batch depends on its own size rather than on the length of the history.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    some,
    struct,
    when,
)

from doorknock.functions.keys import has_address
from doorknock.functions.text import strip
from doorknock.functions.times import DAY_S, HOUR_S, floor_to_period, add_seconds
from doorknock.operators.joins import build_id_prefilter
from doorknock.operators.outcomes import (
    HTTP_ACCEPTED,
    HTTP_TOO_MANY_REQUESTS,
    format_response_detail,
    classify_status_code,
)
from doorknock.sources.stored import StoredTable
from doorknock.streaming.runner import StreamOptions
from doorknock.workspace import resolve_output_folder

RUN_GAP_S = 600


def stream_hourly_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain counts of accepted, failed and throttled attempts per UTC hour in ``hourly_outcomes``."""
    hourly_counts = (
        _stream_deduplicated_attempts(
            spark, data_dir, intake, "status_code", "responded_at"
        )
        .groupBy(floor_to_period("responded_at", HOUR_S).alias("hour_start"))
        .agg(
            count("*").alias("n_attempts"),
            expr(f"count_if(status_code = {HTTP_ACCEPTED}) AS n_sent"),
            expr(f"count_if(status_code != {HTTP_ACCEPTED}) AS n_failed"),
            expr(f"count_if(status_code = {HTTP_TOO_MANY_REQUESTS}) AS n_throttled"),
        )
    )
    return intake.upsert(
        hourly_counts,
        f"{resolve_output_folder(spark, output)}/hourly_outcomes",
        ["hour_start"],
    )


def stream_message_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each message's status in ``message_status``: its first accepted response, otherwise its last failure."""
    response = struct("responded_at", "response_id", "status_code", "response_text")
    first_accepted = F.min(when(col("status_code") == HTTP_ACCEPTED, response))
    status_code = col("deciding.status_code")
    response_text = col("deciding.response_text")
    statuses = (
        _stream_deduplicated_attempts(
            spark,
            data_dir,
            intake,
            "recipient_id",
            "status_code",
            "response_text",
            "responded_at",
        )
        .groupBy("recipient_id")
        .agg(
            coalesce(first_accepted, F.max(response)).alias("deciding"),
            count("*").alias("n_attempts"),
        )
        .select(
            "recipient_id",
            classify_status_code(status_code).alias("status"),
            format_response_detail(status_code, response_text).alias("detail"),
            "deciding.response_id",
            col("deciding.responded_at").alias("decided_at"),
            "n_attempts",
        )
    )
    return intake.upsert(
        statuses,
        f"{resolve_output_folder(spark, output)}/message_status",
        ["recipient_id"],
    )


def stream_send_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
    gap_s: int = RUN_GAP_S,
) -> DataFrame:
    """Sessionize each mailing batch's log into ``send_sessions``, splitting on gaps longer than ``gap_s`` seconds.

    The stream maintains ``send_slots``: aggregates per batch and ``gap_s``-second tumbling window (slot), which
    cannot contain a session gap. Each micro-batch merges the slots of the affected batches into sessions. The number
    of slots per batch is bounded by its time span, regardless of the number of attempts. A stored session is
    soft-deleted (``live`` is false) when a late response merges it into an earlier one or moves its start earlier.
    """
    output = resolve_output_folder(spark, output)
    slot_updates = (
        _stream_deduplicated_attempts(
            spark, data_dir, intake, "batch_id", "status_code", "responded_at"
        )
        .groupBy("batch_id", floor_to_period("responded_at", gap_s).alias("slot"))
        .agg(
            F.min("responded_at").alias("started_at"),
            F.max("responded_at").alias("ended_at"),
            count("*").alias("n_attempts"),
            expr(f"count_if(status_code = {HTTP_ACCEPTED}) AS n_sent"),
        )
    )
    slots_table = StoredTable(
        spark, f"{output}/send_slots", slot_updates.schema, ["batch_id", "slot"]
    )
    session_schema = slot_updates.drop("slot").withColumn("live", lit(True)).schema
    sessions_table = StoredTable(
        spark, f"{output}/send_sessions", session_schema, ["batch_id", "started_at"]
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        affected_ids = slots_table.add(df, micro_batch_id).select("batch_id").distinct()
        prefilter = build_id_prefilter(affected_ids, "batch_id")
        slots, old_sessions = (
            table.read().filter(prefilter).join(affected_ids, "batch_id")
            for table in (slots_table, sessions_table)
        )
        sessions = _merge_slots_into_sessions(slots, gap_s).join(
            old_sessions.filter("live").select(sessions_table.key),
            sessions_table.key,
            "full",
        )
        sessions_table.add(
            sessions.withColumn("live", isnotnull("n_attempts")), micro_batch_id
        )

    intake.run(slot_updates, f"{slots_table.folder}/progress", process_micro_batch)
    return sessions_table.read().filter("live").drop("live")


def stream_unanswered_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
    wait_s: int = DAY_S,
) -> DataFrame:
    """Flag in ``unanswered_messages`` those that got no response within ``wait_s`` of being queued.

    With time cut into periods of that length, a wait covers the end of one period and the start of the next.
    So the first and last response of each recipient and period decide it, and that is all the stream keeps.
    ``queued_messages`` says which are ``answered`` so far. While the stream keeps running, the others are
    flagged as the clock passes their deadlines, also if nothing arrives. When the input ends, every deadline
    counts as passed.
    """
    output = resolve_output_folder(spark, output)
    message_windows = (
        intake.read(spark, data_dir, "recipients")
        .filter(has_address())
        .withColumns(
            {"email": strip("email"), "deadline": add_seconds("queued_at", wait_s)}
        )
        .select(
            "recipient_id",
            explode(
                array(
                    floor_to_period("queued_at", wait_s),
                    floor_to_period("deadline", wait_s),
                )
            ).alias("period"),
            struct("batch_id", "email", "queued_at", "deadline").alias("message"),
        )
    )
    responses = intake.read(spark, data_dir, "responses").select(
        "recipient_id",
        floor_to_period("responded_at", wait_s).alias("period"),
        "responded_at",
    )
    within_deadline = " OR ".join(
        f"{column} BETWEEN message.queued_at AND message.deadline"
        for column in ("first_at", "last_at")
    )
    window_updates = (
        message_windows.unionByName(responses, allowMissingColumns=True)
        .groupBy("recipient_id", "period")
        .agg(
            F.max("message").alias("message"),
            F.min("responded_at").alias("first_at"),
            F.max("responded_at").alias("last_at"),
        )
        .filter("message IS NOT NULL")
        .selectExpr(
            "recipient_id",
            "message.*",
            f"coalesce({within_deadline}, false) AS answered",
        )
        .drop("queued_at")
    )
    queued_table = StoredTable(
        spark, f"{output}/queued_messages", window_updates.schema, ["recipient_id"]
    )
    unanswered_table = StoredTable(spark, f"{output}/unanswered_messages")

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        # A new message emits both of its windows. A single-window update matters only if it marks the message answered.
        by_message = df.groupBy(df.drop("answered").columns)
        message_updates = by_message.agg(
            some("answered").alias("answered"), count("*").alias("n")
        )
        queued_table.add(
            message_updates.filter("answered OR n = 2").drop("n"), micro_batch_id
        )

    def read_unanswered() -> DataFrame:
        return queued_table.read().filter("NOT answered").drop("answered")

    def flag_overdue() -> None:
        unanswered_table.replace_if_changed(
            read_unanswered().filter("deadline < current_timestamp()")
        )

    intake.run(
        window_updates,
        f"{queued_table.folder}/progress",
        process_micro_batch,
        meanwhile=flag_overdue,
    )
    return unanswered_table.replace(read_unanswered())


def _merge_slots_into_sessions(slots: DataFrame, gap_s: int) -> DataFrame:
    batch_window = Window.partitionBy("batch_id").orderBy("slot")
    return (
        slots.withColumn(
            "resumed",
            col("started_at") > add_seconds(lag("ended_at").over(batch_window), gap_s),
        )
        .withColumn("run", count_if("resumed").over(batch_window))
        .groupBy("batch_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_sent").alias("n_sent"),
        )
        .drop("run")
    )


def _stream_deduplicated_attempts(
    spark: SparkSession, data_dir: str, intake: StreamOptions, *columns: str
) -> DataFrame:
    """Stream the response log, deduplicated by ``response_id`` no matter how far apart the duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds the ID's state, so each Arrow batch
    is deduplicated locally first.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["response_id"], return_index=True)[1])

    responses = intake.read(spark, data_dir, "responses").select(
        "response_id", *columns
    )
    return responses.mapInArrow(deduplicate_locally, responses.schema).dropDuplicates(
        ["response_id"]
    )
