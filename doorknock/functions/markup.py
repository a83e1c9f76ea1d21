"""Extract attributes and text from stored HTML.

Spark has no HTML functions, so both extractors are Arrow UDFs. They consume whole tokens (text, comments,
scripts, tags), so tag-like text inside a comment, script or attribute is never mistaken for an element.
There is no backtracking across tokens, so runtime is linear in page length, even for truncated pages.
"""

import html
import html.entities
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from doorknock.functions.text import ColumnOrName
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
_NAME_END = r"(?=[\s/>])"
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_COMMENT = r"!--(?>-?>|.*?(?:--!?>|\Z))"
_CODE = "|".join(
    rf"{name}{_NAME_END}{_TAG_BODY}(?:[^<]++|<(?!/{name}{_NAME_END}))*+"
    for name in ("script", "style")
)
_MARKUP = rf"<(?>{_COMMENT}|{_CODE}|/?[a-z]{_TAG_BODY}>?|[!?/][^>]*+>?)"
_ATTRIBUTE = re.compile(
    r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(?:#[0-9]{1,32};?|#x[0-9a-f]+;?|[a-z][a-z0-9]*[;=]?)", _FLAGS)


class HtmlField(NamedTuple):
    """Selector for a value in ``tag`` elements whose ``attribute`` contains the substring ``containing``.

    The extracted value is the attribute named by ``read``, or the element's text if ``read`` is not set.
    """

    tag: str
    attribute: str
    containing: str = ""
    read: str | None = None


def extract_all_values(page: ColumnOrName, field: HtmlField) -> Column:
    """Extract the field from every matching element in document order. A null page gives an empty array."""
    tag_pattern = _compile_tag_pattern([field])

    @arrow_udf(ArrayType(StringType()))
    def read_all_values(pages: pa.Array) -> pa.Array:
        results = [
            [value for _, value in _iter_field_values(text, tag_pattern, {"": field})]
            for text in _decode_pages(pages)
        ]
        return pa.array(results, pa.list_(pa.string()))

    return read_all_values(page)


def extract_first_values(page: ColumnOrName, fields: Mapping[str, HtmlField]) -> Column:
    """Extract each field from its first matching element into a struct. Fields with no match are null."""
    tag_pattern = _compile_tag_pattern(fields.values())

    @arrow_udf(StructType([StructField(name, StringType()) for name in fields]))
    def read_first_values(pages: pa.Array) -> pa.Array:
        results = [
            dict(reversed(list(_iter_field_values(text, tag_pattern, fields))))
            for text in _decode_pages(pages)
        ]
        return pa.array(results, pa.struct([(name, pa.string()) for name in fields]))

    return read_first_values(page)


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    """Decode pages as UTF-8, with null as ''. Invalid bytes are replaced so other encodings do not fail the job."""
    return (
        (page.as_py() or b"").decode(errors="replace")
        for page in pages.cast(pa.large_binary())
    )


def _build_skip_pattern(stop_pattern: str) -> str:
    return rf"(?:[^<]++|(?!{stop_pattern})(?>{_MARKUP}|<))*+"


def _compile_tag_pattern(fields: Iterable[HtmlField]) -> re.Pattern:
    """Compile a regex that matches through the next start tag of any field, capturing its name and attributes."""
    tags = "|".join(sorted({field.tag for field in fields}))
    return re.compile(
        _build_skip_pattern(f"<(?:{tags}){_NAME_END}")
        + f"<({tags}){_NAME_END}({_TAG_BODY})>",
        _FLAGS,
    )


def _iter_field_values(
    page: str, tag_pattern: re.Pattern, fields: Mapping[str, HtmlField]
) -> Iterator[tuple[str, str]]:
    """Yield ``(field name, value)`` for each matching element, in document order."""
    offset = 0
    while tag_match := tag_pattern.match(page, offset):
        tag = tag_match[1].lower()
        offset = tag_match.end()
        # If an attribute is duplicated, keep the first occurrence.
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(tag_match[2]))
        }
        for name, field in fields.items():
            attribute_value = attributes.get(field.attribute)
            if (
                tag == field.tag
                and attribute_value is not None
                and field.containing in _decode_attribute(attribute_value)
            ):
                if field.read:
                    yield name, _decode_attribute(attributes.get(field.read, ""))
                else:
                    yield name, _extract_element_text(page, offset, tag)


def _extract_element_text(page: str, start: int, tag: str) -> str:
    """Return an element's text with whitespace collapsed.

    Buttons and links cannot nest, so another start tag with the same name also closes the element.
    """
    content = re.compile(_build_skip_pattern(f"</?{tag}{_NAME_END}"), _FLAGS).match(
        page, start
    )[0]
    text_nodes = re.split(_MARKUP, content, flags=_FLAGS)
    text = "".join(
        _ENTITY.sub(lambda entity: html.unescape(entity[0]), node)
        for node in text_nodes
    )
    return " ".join(text.split())


def _decode_attribute(value: str) -> str:
    """Decode HTML entities using browser rules for attribute values, so ``?a=1&copy=2`` is left unchanged."""

    def decode_entity(entity: re.Match) -> str:
        is_known_entity = entity[0][1] == "#" or entity[0][1:] in html.entities.html5
        return html.unescape(entity[0]) if is_known_entity else entity[0]

    return _ENTITY.sub(decode_entity, value) if "&" in value else value
