"""Select the next batch of contacts for a location, category and optional keyword."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

from doorknock.functions.keys import has_address
from doorknock.functions.patterns import contains_pattern, validate_patterns
from doorknock.functions.text import null_to_empty
from doorknock.operators.blocklist import exclude_blocked

BATCH_LIMIT = 25
BATCH_COLUMNS = (
    "org_name",
    "category",
    "location",
    "email",
    "phone",
    "website",
    "sent",
)
KEYWORD_COLUMNS = ("org_name", "location", "address")


def filter_location(contacts: DataFrame, pattern: str) -> DataFrame:
    """Return the contacts whose location contains a match for the pattern."""
    return contacts.filter(contains_pattern("location", pattern))


def filter_category(contacts: DataFrame, pattern: str) -> DataFrame:
    """Return the contacts whose category contains a match for the pattern."""
    return contacts.filter(contains_pattern("category", pattern))


def build_keyword_text(contacts: DataFrame) -> Column:
    """Concatenate the name, location and address columns, where present, so a keyword can match across them."""
    return concat_ws(
        " ",
        *(null_to_empty(name) for name in KEYWORD_COLUMNS if name in contacts.columns),
    )


def filter_keyword(contacts: DataFrame, keyword: str | None) -> DataFrame:
    """Return the contacts that match the keyword, or all contacts if it is None or empty."""
    return (
        contacts.filter(contains_pattern(build_keyword_text(contacts), keyword))
        if keyword
        else contacts
    )


def filter_has_email(contacts: DataFrame) -> DataFrame:
    """Return the contacts that have an email address."""
    return contacts.filter(has_address())


def take_first_contacts(contacts: DataFrame, limit: int = BATCH_LIMIT) -> DataFrame:
    """Return the first ``limit`` contacts by ``row_id``. Each task keeps only its top N, avoiding a full sort."""
    return contacts.orderBy("row_id").limit(limit)


def conform_contacts(contacts: DataFrame, *keys: str) -> DataFrame:
    """Select the keys and ``BATCH_COLUMNS``. Missing columns are filled with ''; null values are preserved."""
    columns = [
        name if name in contacts.columns else lit("").alias(name)
        for name in BATCH_COLUMNS
    ]
    return contacts.select(*keys, *columns)


def select_contacts(
    contacts: DataFrame,
    location: str,
    category: str,
    *,
    keyword: str | None = None,
    blocklist: DataFrame | None = None,
    limit: int = BATCH_LIMIT,
    literal: bool = False,
    strip_keys: bool = False,
) -> DataFrame:
    """Return the first ``limit`` matching contacts with an email, excluding blocked ones before applying the limit.

    The patterns are regular expressions unless ``literal`` is set. Emails are not deduplicated, and the
    ``sent`` column is passed through without being filtered on.
    """
    patterns = [location, category, keyword or ""]
    location, category, keyword = map(re.escape, patterns) if literal else patterns
    validate_patterns(contacts.sparkSession, [location, category, keyword])
    matching = filter_category(
        filter_location(filter_has_email(contacts), location), category
    )
    batch = conform_contacts(filter_keyword(matching, keyword), "row_id")
    return take_first_contacts(exclude_blocked(batch, blocklist, strip_keys), limit)
