"""Audit saved batch files to check whether they are still safe to send.

A saved batch is valid at selection time, but its addresses may later be blocked or mailed, and the sender does not
validate the files it is given. The audit therefore reads the files themselves instead of relying on a manifest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, some, struct

from doorknock.functions.keys import address_key
from doorknock.operators.joins import join_lookup

AUDIT_RESULTS = ("no_address", "blocked", "mailed", "repeated", "clear")
UNSAFE_RESULTS = ("blocked", "mailed", "repeated")


def audit_lines(
    lines: DataFrame, blocklist: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Return each ``file_id`` and ``line_no`` with its ``email_key`` and the first of ``AUDIT_RESULTS`` that applies.

    Of the lines sharing an email, all but the first by ``uploaded_at``, file and line are ``repeated``, so sending only
    the ``clear`` lines never mails anyone twice. Statuses are aggregated to one row per email before the join.
    """
    position = struct("uploaded_at", "file_id", "line_no").alias("place")
    keyed_lines = lines.select(position, address_key().alias("email_key"))
    email_statuses = (
        keyed_lines.unionByName(
            blocklist.select(
                address_key().alias("email_key"), lit(True).alias("blocked")
            ),
            True,
        )
        .unionByName(mailings.select("email_key", lit(True).alias("mailed")), True)
        .filter("email_key IS NOT NULL")
        .groupBy("email_key")
        .agg(
            F.min("place").alias("first_place"),
            some("blocked").alias("blocked"),
            some("mailed").alias("mailed"),
        )
    )
    return join_lookup(
        keyed_lines, email_statuses, "email_key", nulls_by="place"
    ).selectExpr(
        "place.file_id",
        "place.line_no",
        "email_key",
        """CASE WHEN email_key IS NULL THEN 'no_address'
                WHEN blocked THEN 'blocked'
                WHEN mailed THEN 'mailed'
                WHEN place != first_place THEN 'repeated'
                ELSE 'clear' END AS verdict""",
    )


def audit_files(files: DataFrame, audited_lines: DataFrame) -> DataFrame:
    """Add a line count per audit result and a ``status`` to ``files``, which must have ``file_id`` and ``error``.

    A file is ``stale`` if it contains a blocked or mailed address, otherwise ``repeating`` if it contains a duplicate,
    otherwise ``clear``. A file with no addresses is ``empty``, and one that could not be decoded is ``unreadable``.
    """
    count_exprs = {
        f"n_{result}": count_if(col("verdict") == result) for result in AUDIT_RESULTS
    }
    file_counts = audited_lines.groupBy("file_id").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    status = expr("""CASE WHEN error IS NOT NULL THEN 'unreadable'
                WHEN n_blocked + n_mailed > 0 THEN 'stale'
                WHEN n_repeated > 0 THEN 'repeating'
                WHEN n_clear > 0 THEN 'clear'
                ELSE 'empty' END""")
    return (
        files.join(file_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("status", status)
        .drop("error")
    )
