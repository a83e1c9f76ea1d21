"""Normalization and tokenization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    try_divide,
)

from doorknock.functions.values import bind_once

ColumnOrName = Column | str

# Unicode whitespace plus the four ASCII separators; U+3000 is the highest such code point.
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean(text: ColumnOrName) -> Column:
    """Trim and lowercase the text."""
    return lower(strip(text))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, WHITE_SPACE_CLASS + "+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return null_to_empty(strip(text)) == ""


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters and digits. Null gives an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams (three consecutive code points) in the text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    total_size = size(left) + size(right)
    return bind_once(
        size(array_intersect(left, right)),
        lambda overlap: try_divide(overlap, total_size - overlap),
    )
