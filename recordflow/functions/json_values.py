"""Parse JSON that has no consistent schema.

A record is a ``map<string, string>``, which allows keys that differ only by case. The same key may
hold a string in one record and an array in the next, so values share a common encoding, read with
:func:`json_type_of`, :func:`value_to_array` and :func:`value_to_text`:

* strings are prefixed with a space;
* JSON null becomes SQL null, and its key stays in the map;
* all other values are stored as compact JSON, without scientific notation.

Spark's variant type could represent the same data, but extracting strings from variants costs
several times as much as parsing the record.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from recordflow.functions.sql import literal

RECORD_TYPE = "map<string, string>"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'corrupt')"""
# Randomized so that input cannot spoof any part of the envelope that wraps it.
_SENTINEL_KEY = f"content_{uuid.uuid4().hex}"
_JSON_TOKEN = literal(r'"(?:[^"\\]++|\\.)*+"|[-.0-9E]++|[^"]')


def _mark_strings(text: str) -> str:
    """Prefix every string value with a space.

    A quote after a colon either opens a value or closes a string. In the latter case, the added
    space is insignificant JSON whitespace.
    """
    return rf"""regexp_replace({text}, r':\s*+"', '$0 ')"""


def _unmark_strings(compact_json: str) -> str:
    return f"""replace({compact_json}, ':" ', ':"')"""


def _parse_strict(text: str, is_array: bool, result_expr: str) -> str:
    """Evaluate ``result_expr`` on ``parsed`` if the text is exactly one object or array of objects.

    ``from_json`` ignores content after the first value and returns partial results for malformed
    input. Wrapping the text in an array detects both cases: the next element must be the sentinel,
    and it must be reached without a parse error.
    """
    data_type = RECORD_TYPE
    sentinel = f'{{"{_SENTINEL_KEY}":0}}'
    next_element = f"get(e.{_SENTINEL_KEY}, 1)"
    if is_array:
        data_type = f"array<{data_type}>"
        sentinel = f"[{sentinel}]"
        next_element = f"get({next_element}, 0)"
    envelope = (
        f"""concat('{{"{_SENTINEL_KEY}":[', {_mark_strings(text)}, ',{sentinel}]}}')"""
    )
    validated = f"""filter(
        array(from_json({envelope}, '{_SENTINEL_KEY} array<{data_type}>, corrupt string', {_STRICT_JSON_OPTIONS})),
        e -> e.corrupt IS NULL AND map_contains_key({next_element}, '{_SENTINEL_KEY}'))"""
    return f"get(transform(slice(get({validated}, 0).{_SENTINEL_KEY}, 1, 1), parsed -> {result_expr}), 0)"


def _expand_scientific_notation(record: str) -> str:
    """Expand the scientific notation the parser emits for very large and very small floats.

    Arrays are parsed again on read, which would reintroduce the exponent. To prevent that, their
    expanded numbers and nested arrays and objects are quoted as strings. The quoting is not
    visible in the decoded elements.
    """
    digits = "translate(substring_index(token, 'E', 1), '-.', '')"
    exponent = "int(substring_index(token, 'E', -1))"
    plain_decimal = f"""concat(if(startswith(token, '-'), '-', ''), if({exponent} < 0,
        concat('0.', repeat('0', -{exponent} - 1), trim(TRAILING '0' FROM {digits})),
        overlay({digits} || repeat('0', {exponent} + 2 - length({digits})), '.', {exponent} + 2, 0)
    ))"""
    is_array = "startswith(value, '[')"
    is_scientific = "token RLIKE '^[-.0-9]+E'"
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    rewritten_token = rf"""concat(
        if({is_array} AND done.depth = 1 AND ({is_scientific} OR {is_opening}), '"', ''),
        CASE WHEN {is_scientific} THEN {plain_decimal}
            WHEN {is_array} AND done.depth > 1 THEN regexp_replace(token, r'["\\]', r'\\$0')
            ELSE token END,
        if({is_array} AND (done.depth = 1 AND {is_scientific} OR done.depth = 2 AND {is_closing}), '"', ''))"""
    rewritten_value = f"""aggregate(
        regexp_extract_all(if({is_array}, {_unmark_strings("value")}, value), {_JSON_TOKEN}, 0),
        struct('' AS json, 0 AS depth),
        (done, token) -> struct(
            done.json || {rewritten_token} AS json,
            done.depth + int({is_opening}) - int({is_closing}) AS depth)).json"""
    has_exponent = (
        "NOT startswith(value, ' ') AND contains(value, 'E') AND value RLIKE '[0-9]E'"
    )
    return f"transform_values({record}, (key, value) -> if({has_exponent}, {rewritten_value}, value))"


def _dedup_keys_keep_last(record: str) -> str:
    keys = f"map_keys({record})"
    return f"""if(
        size(array_distinct({keys})) = size({record}),
        {record},
        map_from_entries(filter(
            map_entries({record}),
            (entry, i) -> NOT array_contains(slice({keys}, i + 2, size({record})), entry.key))))"""


def parse_object(text: str) -> str:
    """Parse the text into a record, or null if it is not a single JSON object."""
    return _parse_strict(
        text, False, _expand_scientific_notation(_dedup_keys_keep_last("parsed"))
    )


def parse_record(text: str) -> str:
    """Parse the text into a record, or an empty map if it is not a single JSON object."""
    return f"coalesce({parse_object(text)}, map())"


def parse_record_array(text: str) -> str:
    """Parse the text into an array of records, or null if it is not one JSON array of objects."""
    records = f"""if(
        forall(parsed, record -> record IS NOT NULL),
        transform(parsed, record -> {_expand_scientific_notation(_dedup_keys_keep_last("record"))}),
        NULL)"""
    return _parse_strict(text, True, records)


def has_key(record: str, key: str) -> str:
    """Check whether the record contains the key, regardless of its value."""
    return f"map_contains_key({record}, {literal(key)})"


def get_first_present(record: str, keys: Sequence[str]) -> str:
    """Return the value of the first of ``keys`` present in the record, even if it is null."""
    *preferred_keys, fallback_key = keys
    cases = "".join(
        f"WHEN {has_key(record, k)} THEN {record}[{literal(k)}] "
        for k in preferred_keys
    )
    fallback = f"{record}[{literal(fallback_key)}]"
    return f"CASE {cases}ELSE {fallback} END" if preferred_keys else fallback


def encode_string_value(text: str) -> str:
    """Encode a plain string as a record value."""
    return f"concat(' ', {text})"


def json_type_of(value: str) -> str:
    """Return the value's JSON type: 'string', 'list', 'number', 'null' or 'other'."""
    return f"""CASE coalesce(substring({value}, 1, 1), 'n')
        WHEN ' ' THEN 'string' WHEN '[' THEN 'list' WHEN 'n' THEN 'null'
        WHEN '{{' THEN 'other' WHEN 't' THEN 'other' WHEN 'f' THEN 'other' ELSE 'number' END"""


def _parse_array_elements(value: str) -> str:
    return f"from_json({_unmark_strings(value)}, 'array<string>')"


def _decode_value(value: str) -> str:
    return (
        f"if(startswith({value}, ' '), substring({value}, 2), {_unmark_strings(value)})"
    )


def value_to_array(value: str) -> str:
    """Decode a value as an array, wrapping non-arrays; non-string elements become compact JSON."""
    return f"""CASE
        WHEN startswith({value}, '[') THEN transform({_parse_array_elements(value)}, e -> coalesce(e, 'null'))
        WHEN {value} IS NOT NULL THEN array({_decode_value(value)}) END"""


def record_to_array_map(record: str) -> str:
    """Convert every value in the record to an array with :func:`value_to_array`."""
    return f"transform_values({record}, (key, value) -> {value_to_array('value')})"


def value_to_text(value: str) -> str:
    """Decode a value as text, joining array elements with single spaces."""
    joined = f"array_join({_parse_array_elements(value)}, ' ', 'null')"
    return f"if(startswith({value}, '['), {joined}, {_decode_value(value)})"
