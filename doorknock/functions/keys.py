"""Normalized match keys for email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    isnotnull,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

from doorknock.functions.text import ColumnOrName, clean

PHONE_KEY_DIGITS = 9


def has_address(email: ColumnOrName = "email") -> Column:
    """Return whether the value contains an '@' and so counts as an email address. Never null."""
    return isnotnull(email) & contains(email, lit("@"))


def address_key(email: ColumnOrName = "email") -> Column:
    """Return the trimmed, lowercased email address, or null if the value has no '@'."""
    return when(contains(email, lit("@")), clean(email))


def mail_domain(email: ColumnOrName = "email") -> Column:
    """Extract the domain: the part of the normalized address after the last '@'."""
    return substring_index(address_key(email), "@", -1)


def phone_key(phone: ColumnOrName = "phone") -> Column:
    """Return the last nine digits, so punctuation and dialling prefixes are ignored; null if there are fewer."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return regexp_substr(digits, lit(f"[0-9]{{{PHONE_KEY_DIGITS}}}$"))
