"""Message templates, attachments and the JSON request payload that the mailer posts for each recipient."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, length, lit, when

from doorknock.functions.encoding import base64_line
from doorknock.functions.keys import has_address
from doorknock.workspace import create_settings_table

_BYTES_PER_FILE_RECORD = 100


@dataclass(frozen=True)
class MessageTemplate:
    """Content and settings shared by all messages. Messages are not personalised.

    Every message includes all attachments, and every task receives a copy of them, so a total size above
    ``max_attachment_bytes`` is rejected. Set it to your mail service's limit. With ``stored_once``, the outbox stores
    the template and attachments in a single file and omits the ``payload`` column that repeats them for every message.
    """

    subject: str = "Offer of help"
    body: str = "<p>May we help?</p>"
    attachment_type: str = "#mail.fileAttachment"
    max_attachment_bytes: int = 32 << 20
    stored_once: bool = False


class PayloadTemplate(NamedTuple):
    """The constant JSON text ``before`` and ``after`` the recipient's address in each request payload."""

    before: str
    after: str

    @property
    def n_bytes(self) -> int:
        """Approximate size of one payload in bytes."""
        return len(self.before) + len(self.after)

    def payload(self, spark: SparkSession, address: Column) -> Column:
        """Build the full payload. A scalar subquery keeps the attachments out of the query plan text."""
        return concat(
            lit(self.before),
            address,
            create_settings_table(spark, [[self.after]], "after string").scalar(),
        )


@dataclass(frozen=True)
class MessageBundle:
    """A message template, its attachment count and the payload template built from the message and attachments."""

    letter: MessageTemplate
    n_files: int
    envelope: PayloadTemplate


def filter_pdf_files(attachments: DataFrame) -> DataFrame:
    """Select the ``*.pdf`` files to attach, excluding hidden files and files in subfolders."""
    return attachments.filter(
        "endswith(name, '.pdf') AND NOT contains(name, '/') AND NOT startswith(name, '.')"
    )


def encode_attachments(
    attachments: DataFrame, template: MessageTemplate = MessageTemplate()
) -> DataFrame:
    """Return each PDF attachment with its size and base64-encoded content."""
    return filter_pdf_files(attachments).select(
        "name",
        lit(template.attachment_type).alias("odata_type"),
        length("content").cast("bigint").alias("n_bytes"),
        base64_line("content").alias("content_bytes"),
    )


def bundle_attachments(
    attachments: DataFrame, template: MessageTemplate = MessageTemplate()
) -> MessageBundle:
    """Collect the attachments, sorted by name, into a bundle that is computed once and sent to every task.

    The total size is validated before collecting, which bounds the size of the bundle.
    """
    encoded = encode_attachments(attachments, template)
    size_expr = (
        f"coalesce(sum(n_bytes + octet_length(name) + {_BYTES_PER_FILE_RECORD}), 0)"
    )
    n_files, n_bytes = encoded.selectExpr("count(*)", size_expr).first()
    if n_bytes > template.max_attachment_bytes:
        raise ValueError(
            f"the attachments take {n_bytes} bytes; a message can carry {template.max_attachment_bytes}"
        )
    records = encoded.selectExpr(
        """to_json(transform(
               sort_array(collect_list(struct(name, odata_type, content_bytes))),
               f -> named_struct('@odata.type', f.odata_type, 'name', f.name, 'contentBytes', f.content_bytes)))"""
    )
    subject = _to_compact_json(template.subject)
    body = _to_compact_json({"contentType": "HTML", "content": template.body})
    prefix = f'{{"message":{{"subject":{subject},"body":{body},"toRecipients":[{{"emailAddress":'
    suffix = f'}}],"importance":"high","attachments":{records.collect()[0][0]}}},"saveToSentItems":true}}'
    return MessageBundle(template, n_files, PayloadTemplate(prefix, suffix))


def address_json() -> Column:
    """Serialize the recipient's address as JSON. This is the only part of the payload that varies by row."""
    return expr("to_json(named_struct('address', email))")


def attach_bundle(recipients: DataFrame, bundle: MessageBundle) -> DataFrame:
    """Add ``n_attachments``. Returns no rows if there are no attachments, because the message refers to them."""
    return recipients.withColumn("n_attachments", lit(bundle.n_files)).filter(
        "n_attachments > 0"
    )


def compose_messages(recipients: DataFrame, bundle: MessageBundle) -> DataFrame:
    """Attach the bundle and add a ``payload`` for each row whose stripped ``email`` is a valid address.

    Only the address is serialized per row. Payloads are much larger than the input rows, so call this after
    the last shuffle.
    """
    payload = bundle.envelope.payload(recipients.sparkSession, address_json())
    return attach_bundle(recipients, bundle).withColumn(
        "payload", when(has_address(), payload)
    )


def _to_compact_json(value: str | dict) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
