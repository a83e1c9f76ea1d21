"""Encoding helpers for URLs, attachments and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import base64, concat_ws, lit, replace, translate, url_encode

from doorknock.functions.text import ColumnOrName

# Spark's url_encode applies form encoding; these replacements convert it to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text as a UTF-8 URL path, leaving only ASCII letters, digits and ``_.-~/`` unescaped."""
    encoded = url_encode(text)
    for form_token, path_token in _FORM_TO_PATH.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded


def base64_line(content: ColumnOrName) -> Column:
    """Encode content as single-line standard base64. Spark's ``base64`` wraps lines at 76 characters."""
    return replace(base64(content), lit("\r\n"), lit(""))


def segment_slug(location: ColumnOrName, category: ColumnOrName) -> Column:
    """Build a segment's batch name, ``auto_<location>_<category>``, replacing spaces with underscores."""
    return translate(concat_ws("_", lit("auto"), location, category), " ", "_")


def location_slug(location: ColumnOrName) -> Column:
    """Slugify a location by replacing spaces with underscores and removing commas and apostrophes."""
    return translate(location, " ,'", "_")
