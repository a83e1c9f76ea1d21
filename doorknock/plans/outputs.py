"""Output helpers shared by several jobs, for the outbox, send reports, models and rejected rows."""

import logging
import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from doorknock.operators.messages import MessageBundle, attach_bundle, compose_messages
from doorknock.operators.outcomes import count_outcomes, build_outcome_rosters
from doorknock.sources.hand_over import publish_outbox_pointer, write_outbox_envelope
from doorknock.sources.stored import StoredTable, publish, read_stored_table
from doorknock.sources.tables import get_outbox_table
from doorknock.workspace import get_fixed_partition_count, materialize

log = logging.getLogger("doorknock")

PAYLOAD_BYTES_PER_TASK = 128 << 20
_BYTES_PER_ROW = 200


def write_outbox(
    messages: DataFrame,
    bundle: MessageBundle,
    output: str,
    batch_partition_column: str | None = None,
    at_most: float = math.inf,
) -> None:
    """Write rows from ``to_outbox_messages`` to the ``outbox``, along with their message template.

    Each row includes its payload unless the template is ``stored_once``. The outbox is replaced atomically, so a rerun
    never duplicates a message. Without attachments there are no messages, and the outbox is emptied so that a stale
    plan cannot be sent.

    A payload may be a million times larger than its input row, so tasks are sized by output bytes. This requires a row
    count, which is skipped if the upper bound ``at_most`` fits in one task. If ``batch_partition_column`` is set, the
    batch id is copied to that column and the output is partitioned by it, with one subfolder per batch.
    """
    outbox = get_outbox_table(messages.sparkSession, output)
    if not bundle.n_files:
        log.warning("there is no PDF file to attach, so the outbox is empty")
    messages = messages.withColumn(
        "letter", lit(write_outbox_envelope(outbox, bundle.envelope))
    )
    apply_bundle = attach_bundle if bundle.letter.stored_once else compose_messages
    row_bytes = _BYTES_PER_ROW + (
        0 if bundle.letter.stored_once else bundle.envelope.n_bytes
    )
    rows_per_task = max(PAYLOAD_BYTES_PER_TASK // row_bytes, 1)
    n_tasks = (
        math.ceil(
            (at_most if at_most <= rows_per_task else messages.count()) / rows_per_task
        )
        if bundle.n_files
        else 0
    )
    if batch_partition_column:
        messages = messages.withColumn(batch_partition_column, col("batch_id"))
    if batch_partition_column and n_tasks:
        n_tasks = max(n_tasks, get_fixed_partition_count(outbox.spark))
        repartitioned = messages.repartition(
            n_tasks, "batch_id", expr(f"seq div {rows_per_task}")
        )
        outbox.replace_by(
            apply_bundle(
                repartitioned.sortWithinPartitions(batch_partition_column), bundle
            ),
            batch_partition_column,
        )
    else:
        outbox.replace(
            apply_bundle(
                (
                    messages.repartition(n_tasks, "recipient_id")
                    if n_tasks > 1
                    else messages
                ),
                bundle,
            )
        )
    publish_outbox_pointer(outbox)


def write_send_report(
    outcomes: DataFrame, n_attachments: Column, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write per-batch outcome counts to ``send_summary`` and the report's rows to ``send_rosters``; return both."""
    outcomes = materialize(outcomes)
    summary = count_outcomes(outcomes, "batch_id").withColumn(
        "n_attachments", n_attachments
    )
    return publish(summary, f"{output}/send_summary"), publish(
        build_outcome_rosters(outcomes), f"{output}/send_rosters"
    )


def write_rejected_rows(df: DataFrame, folder: str, description: str) -> int:
    """Overwrite the table in ``folder`` with this run's rejected rows, warn if there are any, and return the count."""
    return _count_and_warn(publish(df, folder), folder, description)


def quarantine(df: DataFrame, key: str, folder: str, description: str) -> None:
    """Append the rows whose ``key`` is not yet in the table in ``folder``, and warn if there are any."""
    _count_and_warn(
        StoredTable(df.sparkSession, folder).add_unseen(df, [key]), folder, description
    )


def save_model(model: PipelineModel | None, metrics: DataFrame, folder: str) -> None:
    """Save a model and its one-row metrics ``report``. Publishing the report makes it the folder's current model."""
    path = None
    if model:
        path = f"{folder}/model-{uuid.uuid4().hex}"
        model.save(path)
    report = publish(
        metrics.withColumn("model_path", lit(path).cast("string")), f"{folder}/report"
    )
    log.info("stored a model: %s", report.first().asDict())


def load_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """Load the latest model saved in ``folder``, or return None if that run had no usable training data."""
    path = read_stored_table(spark, f"{folder}/report").first()["model_path"]
    return PipelineModel.load(path) if path else None


def _count_and_warn(df: DataFrame, folder: str, description: str) -> int:
    if n_rows := df.count():
        log.warning("%s: %d, listed in %s", description, n_rows, folder)
    return n_rows
