"""Case-insensitive matching of the user-supplied regular expressions that select contacts.

Most patterns are literals. When many are tested against one value, the value is case-folded once and the literals
are matched by substring search, which gives the same result as the regex at a fraction of the cost.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    contains,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_instr,
    rlike,
    translate,
    try_reflect,
    when,
)

from doorknock.functions.text import ColumnOrName

# Unicode-aware case-insensitive matching, with '.' matching anything except a line feed.
_FLAGS = "(?iUd)"
_REGEX_METACHARACTERS = re.compile(r"[\\.^$|?*+()\[\]{}]")

# Characters for which lowercasing differs from the case folding used by case-insensitive matching:
# variants such as the long s, and capitals whose lowercase form is longer or depends on position.
_CASE_FOLD_MAP = {"İ": "i", "Σ": "σ"} | {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.upper().lower() != letter.lower()
}
_CASE_FOLD_TABLE = str.maketrans(_CASE_FOLD_MAP)

# Error message -> (prefix, suffix) repairs. An invalid pattern is diagnosed by the repair that makes it compile.
_REPAIRS_BY_ERROR = {
    "Trailing backslash": [("", "\\")],
    "Unclosed group": [("", ")"), ("", "))")],
    "Unclosed character class": [("", "a]")],
    "Unmatched closing ')'": [("(", "")],
    "Dangling quantifier": [("a", "")],
}


def get_pattern_error(spark: SparkSession, pattern: str) -> str | None:
    """Return the pattern's compile error, or None if it is valid. Checked on the JVM, where matching runs."""
    if not _REGEX_METACHARACTERS.search(pattern):
        return None
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(_FLAGS + pattern)
    except IllegalArgumentException as error:
        return str(error).splitlines()[0].split(" near index")[0]
    return None


def validate_patterns(spark: SparkSession, patterns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any pattern is invalid, to fail fast rather than mid-job."""
    for pattern in patterns:
        if error := get_pattern_error(spark, pattern):
            raise ValueError(f"{pattern!r} is not a valid regular expression: {error}")


def pattern_error_column(pattern: ColumnOrName) -> Column:
    """Why each row's pattern is no valid regular expression; null if it is one. The executors' JVM decides."""

    def compiles(prefix: str = "", suffix: str = "") -> Column:
        regex = concat_ws("", lit(_FLAGS + prefix), pattern, lit(suffix))
        return isnotnull(
            try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex)
        )

    error = when(compiles(), None)
    for message, repairs in _REPAIRS_BY_ERROR.items():
        for repair in repairs:
            error = error.when(compiles(*repair), message)
    return error.otherwise("Syntax error")


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern matches anywhere in the text, or null if the text is null."""
    return rlike(text, lit(_FLAGS + pattern))


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold text for case-insensitive comparison."""
    translated = translate(
        text, "".join(_CASE_FOLD_MAP), "".join(_CASE_FOLD_MAP.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(lower(translated))


def plain_word(pattern: str) -> str | None:
    """Return the pattern as a case-folded literal, or None if it contains regex metacharacters."""
    return (
        None
        if _REGEX_METACHARACTERS.search(pattern)
        else pattern.translate(_CASE_FOLD_TABLE).lower()
    )


def pattern_to_literal(pattern: ColumnOrName) -> Column:
    """Convert each row's pattern to a case-folded literal or null; the column equivalent of ``plain_word``."""
    return when(~rlike(pattern, lit(_REGEX_METACHARACTERS.pattern)), fold_case(pattern))


def contains_row_pattern(
    text: str, folded_text: str, pattern: str, word: str
) -> Column:
    """Return whether each row's pattern, which must be valid, matches anywhere in its text.

    ``folded_text`` and ``word`` name the precomputed ``fold_case(text)`` and ``pattern_to_literal(pattern)`` columns.
    """
    regex_match = regexp_instr(text, concat(lit(_FLAGS), pattern)) > 0
    return when(isnull(word), regex_match).otherwise(contains(folded_text, word))


def match_patterns(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per pattern that matches the column, without a join.

    Adds ``<column>_no``, the pattern's index in the list, and ``first_<column>_no``, the row's lowest matching index.
    """
    folded_text = col("_folded")
    conditions = [
        (
            contains_pattern(column, pattern)
            if literal is None
            else contains(folded_text, lit(literal))
        )
        for pattern, literal in zip(patterns, map(plain_word, patterns))
    ]
    return (
        df.filter(isnotnull(column))
        .withColumn("_folded", fold_case(column))
        .withColumn("_tests", array(*conditions).cast("array<boolean>"))
        .selectExpr("*", f"posexplode_outer(_tests) AS ({column}_no, _found)")
        .filter("_found")
        .withColumn(f"first_{column}_no", expr("array_position(_tests, true) - 1"))
        .drop("_folded", "_tests", "_found")
    )
