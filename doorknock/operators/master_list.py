"""Maintain and profile the master contact list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from doorknock.functions.keys import address_key, has_address
from doorknock.functions.text import (
    WHITE_SPACE_CLASS,
    clean,
    is_blank,
    null_to_empty,
    strip,
)
from doorknock.operators.blocklist import flag_blocked
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import (
    POSITION,
    top_one_per_group,
    add_group_row_number,
    add_global_position,
)
from doorknock.workspace import materialize

TEXT_COLUMNS = (
    "org_name",
    "category",
    "location",
    "email",
    "phone",
    "website",
    "address",
    "sent",
)
DESCRIPTIVE_COLUMNS = (
    "org_name",
    "category",
    "location",
    "phone",
    "website",
    "address",
)
SENT_MARK = "Yes"


def filter_new_emails(incoming: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the incoming rows whose email address is not already in ``contacts``.

    ``incoming`` must be materialized and unique by ``email_key``. The master list is first filtered to the
    incoming keys, so a small load never shuffles it.
    """
    contact_keys = contacts.select(address_key().alias("email_key"))
    existing_keys = join_lookup(
        contact_keys, incoming.select("email_key"), "email_key", "left_semi"
    ).distinct()
    return incoming.join(existing_keys, "email_key", "left_anti")


def assign_new_row_ids(
    df: DataFrame, order_by: Sequence[str], contacts: DataFrame
) -> DataFrame:
    """Conform rows to the contacts schema and assign sequential IDs after the current maximum ``row_id``."""
    next_row_id = contacts.selectExpr("coalesce(max(row_id), 0) + 1").scalar()
    numbered = add_global_position(df, order_by).select(
        (next_row_id + col(POSITION)).alias("row_id"), *TEXT_COLUMNS
    )
    return contacts.limit(0).unionByName(numbered, allowMissingColumns=True)


def get_latest_per_email(uploaded_rows: DataFrame) -> DataFrame:
    """Return the latest uploaded row for each ``email_key``."""
    keyed = uploaded_rows.filter(has_address()).withColumn("email_key", address_key())
    return top_one_per_group(
        keyed,
        ["email_key"],
        [desc(name) for name in ("uploaded_at", "file_id", "line_no")],
    )


def merge_contacts(contacts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into the master list by email address and record the ``action`` taken on each row.

    ``incoming`` must be unique by ``email_key``. Its values overwrite those of every matching contact, except
    where they are null or ''. Rows with a new email address are appended in file order.
    """
    new_values = struct(
        *(expr(f"nullif({name}, '') AS {name}") for name in DESCRIPTIVE_COLUMNS)
    )
    changed = " OR ".join(
        f"coalesce(offered.{name}, {name}) IS DISTINCT FROM {name}"
        for name in DESCRIPTIVE_COLUMNS
    )
    existing = (
        join_lookup(
            contacts.withColumn("email_key", address_key()),
            incoming.select("email_key", new_values.alias("offered")),
            "email_key",
            nulls_by="row_id",
        )
        .withColumn("action", expr(f"if({changed}, 'updated', 'unchanged')"))
        .withColumns(
            {name: coalesce(f"offered.{name}", name) for name in DESCRIPTIVE_COLUMNS}
        )
        .select(*contacts.columns, "action")
    )
    new_rows = filter_new_emails(incoming, contacts)
    inserted = assign_new_row_ids(
        new_rows, ["file_id", "line_no"], contacts
    ).withColumn("action", lit("inserted"))
    return existing.unionByName(inserted)


def mark_sent(contacts: DataFrame, mailings: DataFrame) -> DataFrame:
    """Set ``sent`` on contacts whose address was mailed, and add ``last_sent_at`` and a ``changed`` flag."""
    mailed = mailings.groupBy("email_key").agg(
        F.max("responded_at").alias("last_sent_at")
    )
    sent_value = when(isnotnull("last_sent_at"), SENT_MARK).otherwise(col("sent"))
    return (
        join_lookup(
            contacts.withColumn("email_key", address_key()),
            materialize(mailed),
            "email_key",
            nulls_by="row_id",
        )
        .withColumns(
            {"changed": ~sent_value.eqNullSafe(col("sent")), "sent": sent_value}
        )
        .select(*contacts.columns, "last_sent_at", "changed")
    )


def dedupe_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate contacts by email address, taking each field's first non-blank value in ``row_id`` order.

    Contacts without an email address are not merged.
    """
    row_id = col("row_id")
    first_non_blank = [
        min_by(name, when(~is_blank(name), row_id)).alias(name)
        for name in DESCRIPTIVE_COLUMNS
    ]
    return (
        contacts.groupBy(
            address_key().alias("email_key"),
            when(~has_address(), row_id).alias("alone"),
        )
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("n_rows"),
            *first_non_blank,
        )
        .select("row_id", "email_key", "n_rows", *DESCRIPTIVE_COLUMNS)
    )


def split_email_cells(contacts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Explode each free-text email cell into its distinct addresses, with their position and a ``blocked`` flag."""
    tokens = split(lower("email"), f"[,;/:<>{WHITE_SPACE_CLASS}]+")
    addresses = array_distinct(
        F.filter(tokens, lambda token: token.rlike(r"\A[^@]++@[^@.]*+\.[^@]*+\z"))
    )
    exploded = contacts.filter(has_address()).select(
        "row_id", posexplode(addresses).alias("index", "email_key")
    )
    return flag_blocked(exploded, blocklist).selectExpr(
        "row_id", "index + 1 AS pos", "email_key AS email_address", "blocked"
    )


def profile_column_quality(
    contacts: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute null, blank, padded and distinct value counts and the maximum length for each text column.

    Values are pre-aggregated, so each distinct value is shuffled and cleaned once.
    """
    value_counts = (
        contacts.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
        .withColumn("stripped", strip("value"))
    )
    metrics = {
        "n_rows": "sum(n)",
        "n_null": "sum(if(value IS NULL, n, 0))",
        "n_blank": "sum(if(stripped = '', n, 0))",
        "n_padded": "sum(if(stripped != '' AND stripped != value, n, 0))",
        "n_distinct": "count(value)",
        "n_distinct_clean": "count(DISTINCT nullif(lower(stripped), ''))",
    }
    profile = value_counts.groupBy("column_name").agg(
        *(expr(metric).alias(name) for name, metric in metrics.items()),
        F.max(length("value")).alias("max_length"),
    )
    names = contacts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return names.join(profile, "column_name", "left").fillna(0, list(metrics))


def coverage_cube(contacts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count contacts and unblocked email addresses by location and category, with subtotals labelled '*'."""
    keyed = contacts.select(
        "row_id",
        clean(null_to_empty("location")).alias("location_key"),
        clean(null_to_empty("category")).alias("category_key"),
        address_key().alias("email_key"),
    )
    flagged = flag_blocked(keyed, blocklist, nulls_by="row_id").selectExpr(
        "location_key",
        "category_key",
        "email_key IS NOT NULL AS has_email",
        "if(blocked, NULL, email_key) AS eligible_key",
    )
    # An all-null row does not affect the counts, but ensures a grand total row even for empty input.
    placeholder_row = contacts.sparkSession.range(1, numPartitions=1).selectExpr(
        "boolean(NULL) AS has_email"
    )
    return (
        flagged.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("location_key", "category_key")
        .agg(
            expr(
                "array('pair', 'location', 'category', 'total')[int(grouping_id())] AS grain"
            ),
            count("has_email").alias("n_contacts"),
            count_if("has_email").alias("n_with_email"),
            count("eligible_key").alias("n_eligible"),
            count_distinct("eligible_key").alias("n_addresses"),
        )
        .filter("n_contacts > 0 OR grain = 'total'")
        .fillna("*", ["location_key", "category_key"])
        .select(
            "grain",
            "location_key",
            "category_key",
            "n_contacts",
            "n_with_email",
            "n_eligible",
            "n_addresses",
        )
    )


def compute_location_totals(contacts: DataFrame) -> DataFrame:
    """Compute the contact count (``n_rows``) and a ``checksum`` for each ``location_key``."""
    per_location = contacts.groupBy(
        clean(null_to_empty("location")).alias("location_key")
    )
    return per_location.agg(
        count("*").alias("n_rows"),
        bit_xor(xxhash64(*contacts.columns)).alias("checksum"),
    )


def split_by_location(
    contacts: DataFrame, totals: DataFrame, max_rows: int
) -> DataFrame:
    """Add ``location_key`` and ``file_no``, splitting each location into files of at most ``max_rows`` rows.

    Rows are assigned in ``row_id`` order. Only locations that exceed ``max_rows`` in ``totals`` are ranked.
    """
    keyed = contacts.withColumn("location_key", clean(null_to_empty("location")))
    oversized = materialize(totals.filter(col("n_rows") > max_rows))
    if oversized.isEmpty():
        return keyed.withColumn("file_no", lit(1))
    ranked = add_global_position(
        join_lookup(keyed, oversized, "location_key", "left_semi"),
        ["location_key", "row_id"],
    )
    chunked = add_group_row_number(ranked, ["location_key"], "place").selectExpr(
        *keyed.columns, f"int((place - 1) div {max_rows} + 1) AS file_no"
    )
    return chunked.unionByName(
        join_lookup(keyed, oversized, "location_key", "left_anti").withColumn(
            "file_no", lit(1)
        )
    )
