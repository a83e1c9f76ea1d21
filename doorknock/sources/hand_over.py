"""Export messages as plain files that a mailer can read without Spark or this library.

Exported files are immutable, so a folder accumulates multiple versions. The top-level ``current.json`` file points to
the current version using paths relative to the folder. It is replaced atomically, only after that version is complete.
"""

import hashlib
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorknock.operators.messages import PayloadTemplate, address_json
from doorknock.sources.folders import read_json, write_json, write_text
from doorknock.sources.stored import StoredTable
from doorknock.workspace import materialize

POINTER_FILE = "current.json"
FORMATS = ("parquet", "json")
MESSAGE_BYTES_PER_FILE = 128 << 20

# Deliberately invalid files, so reading all Parquet or JSON under the folder fails instead of mixing versions.
_GUARD_FILES = ("read-current-json-instead.parquet", "read-current-json-instead.json")
_MESSAGE_SCHEMA = "recipient_id bigint, batch_id bigint, seq bigint, email string, not_before timestamp"
_BYTES_PER_ROW = 200
_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class OutputLayout(NamedTuple):
    """Export options: the file format (``parquet`` or ``json`` lines) and whether rows include full ``payloads``."""

    file_format: str = "parquet"
    payloads: bool = False


def write_outbox_envelope(outbox: StoredTable, template: PayloadTemplate) -> str:
    """Write the payload template to a content-addressed file in the outbox folder and return its relative path."""
    relative_path = (
        f"letters/{hashlib.sha256(json.dumps(template).encode()).hexdigest()[:32]}.json"
    )
    write_json(outbox.spark, f"{outbox.folder}/{relative_path}", template._asdict())
    return relative_path


def read_outbox_envelope(outbox: StoredTable) -> PayloadTemplate | None:
    """Read the payload template shared by a stored outbox's messages, or return None if the outbox is empty."""
    messages = outbox.read()
    if "letter" not in messages.columns:
        raise ValueError(
            f"the rows in {outbox.folder} name no letter; write them with a planning job first"
        )
    row = messages.select("letter").first()
    return row and PayloadTemplate(
        **read_json(outbox.spark, f"{outbox.folder}/{row.letter}")
    )


def publish_outbox_pointer(outbox: StoredTable) -> None:
    """Update the pointer file so external readers can find the outbox's current plain Parquet folder."""
    _write_pointer(
        outbox.spark, outbox.folder, format="parquet", messages=outbox.plain_folder()
    )


def write_hand_over(
    messages: DataFrame,
    template: PayloadTemplate | None,
    folder: str,
    layout: OutputLayout = OutputLayout(),
) -> None:
    """Publish the messages (possibly none) as the current version. Reading the files in name order gives send order.

    The template is stored once, and each request payload is its ``before``, the row's ``address_json`` and its
    ``after`` concatenated. If ``layout.payloads`` is set, each row contains its full payload instead.
    """
    if layout.file_format not in FORMATS:
        raise ValueError(f"a hand-over can be written as {' or '.join(FORMATS)}")
    spark = messages.sparkSession
    version_dir = f"_editions/{uuid.uuid4().hex}"
    messages = materialize(
        messages.select(*(column.split()[0] for column in _MESSAGE_SCHEMA.split(", ")))
    )
    n_messages = messages.count()
    template = template or PayloadTemplate("", "")
    row_bytes = _BYTES_PER_ROW + layout.payloads * template.n_bytes
    sort_columns = ("not_before", "batch_id", "seq")
    repartitioned = messages.repartitionByRange(
        n_messages * row_bytes // MESSAGE_BYTES_PER_FILE + 1, *sort_columns
    )
    address = address_json()
    content_columns = (
        {"payload": template.payload(spark, address)}
        if layout.payloads
        else {"address_json": address}
    )
    output_df = repartitioned.sortWithinPartitions(*sort_columns).withColumns(
        content_columns
    )
    output_df.write.save(
        f"{folder}/{version_dir}/messages", layout.file_format, **_UTC_TIMESTAMP_OPTIONS
    )
    template_path = (
        f"{version_dir}/letter.json" if n_messages and not layout.payloads else None
    )
    if template_path:
        write_json(spark, f"{folder}/{template_path}", template._asdict())
    _write_pointer(
        spark,
        folder,
        format=layout.file_format,
        messages=f"{version_dir}/messages",
        letter=template_path,
        count=n_messages,
    )


def read_hand_over(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version as a mailer would, reconstructing each ``payload`` from the exported files alone."""
    pointer = read_json(spark, f"{folder}/{POINTER_FILE}")
    schema = f"{_MESSAGE_SCHEMA}, {'address_json' if pointer['letter'] else 'payload'} string"
    messages = spark.read.load(
        f"{folder}/{pointer['messages']}",
        pointer["format"],
        schema,
        mode="FAILFAST",
        **_UTC_TIMESTAMP_OPTIONS,
    )
    if not pointer["letter"]:
        return messages
    template = PayloadTemplate(**read_json(spark, f"{folder}/{pointer['letter']}"))
    n_partitions = pointer["count"] * template.n_bytes // MESSAGE_BYTES_PER_FILE + 1
    repartitioned = (
        messages.repartition(n_partitions, "recipient_id")
        if n_partitions > 1
        else messages
    )
    return repartitioned.withColumn(
        "payload", template.payload(spark, col("address_json"))
    ).drop("address_json")


def _write_pointer(spark: SparkSession, folder: str, **pointer: object) -> None:
    for name in _GUARD_FILES:
        write_text(
            spark,
            f"{folder}/{name}",
            f"Of the editions in this folder, {POINTER_FILE} names the one in force.\n",
        )
    write_json(spark, f"{folder}/{POINTER_FILE}", pointer)
