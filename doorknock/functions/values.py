"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, inline, lit, transform


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into one column per field, evaluating the struct only once.

    Predicate pushdown copies a regular column's expression into the filter, so expensive expressions run twice.
    Filters on a generator's output are not pushed down.
    """
    return inline(array(struct_col))
