"""Regex rules for detecting PII: email addresses, IP addresses, payment card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    split,
)


class IdentifierRule(NamedTuple):
    """A detection rule for one type of identifier.

    ``pattern`` finds leftmost non-overlapping matches and runs only on texts that match the cheaper ``clue``
    prefilter. A match that fails the ``valid`` check is dropped, and none of its substrings are retried. ``value``
    normalises a match so that different formats of the same identifier compare equal.
    """

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]
    value: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(16, 19) & call_function(
        "luhn_check", _extract_digits(match)
    )


# Quantifiers are possessive and matches are anchored to the start of a run. This does not change the results, but
# keeps matching time linear and avoids stack overflows on very long runs of letters or digits.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    IdentifierRule(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets, lower
    ),
    IdentifierRule(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    IdentifierRule(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(8, 15),
        _extract_digits,
    ),
)
