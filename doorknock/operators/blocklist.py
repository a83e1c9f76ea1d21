"""Match against and maintain the blocklist of addresses that must not be mailed.

There are two matching modes. Selecting contacts for review compares lower-cased emails without stripping
whitespace. Anything that produces messages compares normalised address keys (``strip_keys=True``), because
the sender strips an address before mailing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, lower

from doorknock.functions.keys import address_key
from doorknock.functions.text import strip
from doorknock.operators.joins import join_lookup


def comparison_key(strip_keys: bool) -> Column:
    """Return the blocklist join key derived from the ``email`` column."""
    return address_key() if strip_keys else lower("email")


def aggregate_blocklist_keys(
    blocklist: DataFrame, strip_keys: bool = False
) -> DataFrame:
    """Return one row per ``email_key`` with its entry count and earliest ``added_at``."""
    keyed = blocklist.withColumn("email_key", comparison_key(strip_keys)).filter(
        "email_key IS NOT NULL"
    )
    return keyed.groupBy("email_key").agg(
        count("*").alias("n_entries"), F.min("added_at").alias("first_added_at")
    )


def flag_blocked(
    df: DataFrame,
    blocklist: DataFrame,
    strip_keys: bool = True,
    nulls_by: str | None = None,
) -> DataFrame:
    """Add ``blocked`` and ``blocked_since`` columns by looking up each row's ``email_key`` in the blocklist.

    ``nulls_by`` names an id column used to spread null-key rows across tasks to avoid skew.
    """
    keys = aggregate_blocklist_keys(blocklist, strip_keys)
    flags = keys.selectExpr(
        "email_key", "true AS blocked", "first_added_at AS blocked_since"
    )
    return join_lookup(df, flags, "email_key", nulls_by=nulls_by).withColumn(
        "blocked", isnotnull("blocked")
    )


def exclude_blocked_keys(
    df: DataFrame, blocklist: DataFrame, strip_keys: bool = True
) -> DataFrame:
    """Return the rows whose ``email_key`` is not blocked.

    Uses an outer join and a filter because Catalyst pushes an anti join below the pattern matching that
    usually precedes it, which would shuffle every contact rather than only the matching ones.
    """
    return (
        flag_blocked(df, blocklist, strip_keys).filter("NOT blocked").select(df.columns)
    )


def exclude_blocked(
    df: DataFrame, blocklist: DataFrame | None, strip_keys: bool = False
) -> DataFrame:
    """Filter out rows whose ``email`` is on the blocklist. Return ``df`` unchanged if ``blocklist`` is None."""
    if blocklist is None:
        return df
    keyed = df.withColumn("email_key", comparison_key(strip_keys))
    return exclude_blocked_keys(keyed, blocklist, strip_keys).select(df.columns)


def find_blocklist_leaks(contacts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the contacts whose address key is blocked but that the unstripped comparison misses."""
    keyed = contacts.select("row_id", "email", address_key().alias("email_key"))
    blocked = join_lookup(
        keyed,
        aggregate_blocklist_keys(blocklist, strip_keys=True),
        "email_key",
        "inner",
    )
    is_padded = (strip("email") != col("email")).alias("contact_padded")
    leaks = exclude_blocked(
        blocked.withColumnRenamed("email_key", "mailbox"), blocklist
    )
    return leaks.select(
        "row_id", "email", col("mailbox").alias("email_key"), is_padded, "n_entries"
    )


def merge_mailings_into_blocklist(
    blocklist: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Merge mailed addresses into the blocklist, returning one row per address key with its ``origin``.

    Existing origins are carried over, so merging the same mailings again is idempotent.
    """
    origin = col("origin") if "origin" in blocklist.columns else lit(None)
    entries = blocklist.select(
        address_key().alias("email"),
        "added_at",
        coalesce(origin, lit("blocklist")).alias("origin"),
    )
    mailed = mailings.selectExpr(
        "email_key AS email", "responded_at AS added_at", "'sent' AS origin"
    )
    return (
        entries.filter("email IS NOT NULL")
        .unionByName(mailed)
        .groupBy("email")
        .agg(
            expr("""CASE WHEN every(origin = 'sent') THEN 'sent'
                        WHEN every(origin = 'blocklist') THEN 'blocklist'
                        ELSE 'both' END AS origin"""),
            F.min("added_at").alias("added_at"),
        )
    )
