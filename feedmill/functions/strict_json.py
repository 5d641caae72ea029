"""Strict JSON decoding for feeds whose keys are not known beforehand.

The built-in functions cannot do this faithfully: `from_json` turns `12345678.90` into
`1.23456789E7`, and `parse_json` accepts trailing junk, sorts keys and respells numbers. Here a
document is exactly one JSON value and every number keeps the digits it was sent with.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from json.encoder import encode_basestring

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from feedmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The keys under which vendor APIs send a page's records, in order of preference.
ENVELOPE_KEYS = ("data", "results", "records")

_STRING_LIST = pa.list_(pa.string())
_KEYS = pa.list_(pa.struct({"names": _STRING_LIST}))
_PAGE_RECORDS = pa.list_(pa.struct({"names": _STRING_LIST, "cells": _STRING_LIST}))
_FILE_RECORDS = pa.list_(
    pa.struct({"names": _STRING_LIST, "cells": _STRING_LIST, "kinds": _STRING_LIST})
)

_SURROGATE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
_VALID_ESCAPE_OR_SURROGATE = re.compile(
    rf"(\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F]..)|{_SURROGATE}"
)
# Strings, brackets, and the letters with which NaN and Infinity begin.
_STRUCTURAL_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}NI]', re.DOTALL)
_MAX_LAYER_DEPTH = 100
# As Python objects, records take many times the room of their text, so few are held at a time.
_DECODE_BATCH_BYTES = 256 * 1024

FILE_RECORDS_TYPE = from_arrow_type(_FILE_RECORDS)


class _RawJson(str):
    """JSON text that is passed on as it is: a number, or a value deep within another."""


_JSON_TYPE_NAMES = {
    str: "string",
    _RawJson: "number",
    bool: "boolean",
    type(None): "null",
}


def _decode(text: str, inner_values: Iterable[_RawJson] = ()):
    """Decode a document; `inner_values` take the places that are marked `NaN` in it."""
    supply = iter(inner_values)

    def constant(name: str) -> _RawJson:
        if value := next(supply, None):
            return value
        raise ValueError(f"{name} is not JSON")

    if re.search(_SURROGATE, text):
        # Half a surrogate pair is valid JSON, but no character that can be stored.
        unknown = "\N{REPLACEMENT CHARACTER}"
        text = _VALID_ESCAPE_OR_SURROGATE.sub(lambda escape: escape[1] or unknown, text)
    return json.loads(
        text, parse_int=_RawJson, parse_float=_RawJson, parse_constant=constant
    )


def _decode_deeply_nested(text: str):
    """Decode a document of any depth, from the inside out, in layers that the stack can hold."""
    parts = []
    values = []
    outer_layers = []
    depth = 0
    taken = 0
    for mark in _STRUCTURAL_TOKEN_PATTERN.finditer(text):
        if mark[0] in "NI":
            raise ValueError("NaN and Infinity are not JSON")
        depth += mark[0] in "[{"
        if depth > 0 and depth % _MAX_LAYER_DEPTH == 0 and mark[0] in "[{":
            parts.append(f"{text[taken : mark.start()]}NaN")
            outer_layers.append((parts, values))
            parts, values, taken = [], [], mark.start()
        elif depth > 0 and depth % _MAX_LAYER_DEPTH == 0 and mark[0] in "]}":
            inner = _encode(_decode("".join(parts) + text[taken : mark.end()], values))
            (parts, values), taken = outer_layers.pop(), mark.end()
            values.append(_RawJson(inner))
        depth -= mark[0] in "]}"
    if outer_layers:
        raise ValueError("A bracket is never closed")
    return _decode("".join(parts) + text[taken:], values)


def _decode_and_extract(document: str | None, extract: Callable):
    """What `extract` makes of the decoded document; None if the text is not strict JSON."""
    try:
        try:
            return None if document is None else extract(_decode(document))
        except RecursionError:
            return extract(_decode_deeply_nested(document))
    except ValueError:
        return None


def _encode(value) -> str:
    kind = type(value)
    if kind is str:
        return encode_basestring(value)
    if kind is _RawJson:
        return value
    if kind is dict:
        members = [
            f"{encode_basestring(key)}:{_encode(item)}" for key, item in value.items()
        ]
        return "{" + ",".join(members) + "}"
    if kind is list:
        return "[" + ",".join(map(_encode, value)) + "]"
    return "null" if value is None else "true" if value else "false"


def _fields(record: dict) -> tuple[list, list]:
    cells = [
        v if v is None or isinstance(v, str) else _encode(v) for v in record.values()
    ]
    return list(record), cells


def _kinds(record: dict) -> list:
    return [_JSON_TYPE_NAMES.get(type(value), "nested") for value in record.values()]


def _extract_objects(value) -> list[dict]:
    return [
        e
        for e in (value if isinstance(value, list) else [value])
        if isinstance(e, dict)
    ]


def _extract_page_elements(page) -> list:
    if isinstance(page, dict):
        for key in ENVELOPE_KEYS:
            if page.get(key) is not None:
                return page[key] if isinstance(page[key], list) else []
    return []


def _iter_decode_batches(documents: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices, each of which ends once it reaches `_DECODED_BYTES`."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(documents).to_pylist(), 1):
        size += length or 0
        if size >= _DECODE_BATCH_BYTES:
            yield documents[start:end]
            start, size = end, 0
    yield documents[start:]


def _map_json_documents(
    text: Column, extract: Callable, result_type: pa.DataType
) -> Column:
    """Apply `extract` to each decoded document; null where the text is not strict JSON."""

    def decode_slice(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_and_extract(text.as_py(), extract) for text in documents],
            result_type,
        )

    def decode_json(documents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(decode_slice, _iter_decode_batches(documents)))
        )

    return arrow_udf(decode_json, from_arrow_type(result_type))(text)


def file_records(content: Column) -> Column:
    """The objects of a top-level array, or the lone object, as `(names, cells, kinds)`.

    Strings are decoded; numbers, booleans and nested values stand for their JSON text.
    """

    def described(value) -> list:
        return [
            (*_fields(record), _kinds(record)) for record in _extract_objects(value)
        ]

    return _map_json_documents(content, described, _FILE_RECORDS)


def file_keys(content: Column) -> Column:
    """`file_records` with only the `names`, for checks that never look at a value."""
    return _map_json_documents(
        content, lambda value: [(list(r),) for r in _extract_objects(value)], _KEYS
    )


def page_records(body: Column) -> Column:
    """The records of an API response as `(names, cells)`; one that is no object has no fields."""

    def fields(page) -> list:
        return [
            _fields(e if isinstance(e, dict) else {})
            for e in _extract_page_elements(page)
        ]

    return _map_json_documents(body, fields, _PAGE_RECORDS)


def page_record_texts(body: Column) -> Column:
    """The records of an API response, each as one line of JSON."""
    return _map_json_documents(
        body,
        lambda page: [_encode(e) for e in _extract_page_elements(page)],
        _STRING_LIST,
    )


def count_page_records(body: str | None) -> int:
    """The number of records in one API response, for code that is paging as it goes."""
    return len(_decode_and_extract(body, _extract_page_elements) or [])
