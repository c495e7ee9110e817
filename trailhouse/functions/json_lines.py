"""Strict JSON Lines parsing: a line is malformed unless it is exactly one complete object.

Spark's JSON reader is too permissive for a raw zone. It silently drops anything after
the first value on a line, and expands a top-level array into any number of rows.
"""

import json
import secrets
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

from trailhouse.feeds import text_schema

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so a producer cannot forge the sentinel to make a line with trailing content pass.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'
_NON_ROUND_TRIP_NUMBER = r'"\s*:\s*(?:-0|-?\d++[.eE])'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def parse_object(line: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings, returning null if the line is malformed."""
    return _parse_whole_line(line, text_schema(*fields, _END_SENTINEL))


def parse_preserving_numbers(line: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings, preserving numeric literals verbatim.

    Parsing turns ``1.50`` into ``1.5`` and ``1E11`` into ``1.0E11``, which would corrupt an id,
    so numbers are quoted first. Returns null for lines that contain no such number.
    """
    quoted = F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"')
    return F.when(
        line.rlike(_NON_ROUND_TRIP_NUMBER),
        F.from_json(quoted, text_schema(*fields), _STRICT_JSON_OPTIONS),
    )


def other_fields(line: Column, declared: Sequence[str]) -> Column:
    """Return a well-formed line's undeclared fields as a JSON object string, or null if none.

    Types, nesting and numeric literals are preserved. To achieve this, strings are prefixed
    with "s" and numbers are quoted and prefixed with "n"; the tags are removed after parsing.
    """
    tagged = F.regexp_replace(_tag_strings(line), _NEXT_NUMBER, '$1"n$2"')
    entries = F.map_entries(
        F.from_json(tagged, MapType(StringType(), StringType()), _STRICT_JSON_OPTIONS)
    )
    undeclared = F.filter(
        entries, lambda entry: ~entry["key"].isin([f"s{name}" for name in declared])
    )

    def serialize_entry(entry: Column) -> Column:
        value = F.when(entry["value"].rlike("^[sn]"), _to_json_string(entry["value"]))
        value = F.coalesce(value, entry["value"], F.lit("null"))
        return F.concat(_to_json_string(entry["key"]), F.lit(":"), value)

    members = F.array_join(
        F.transform(_deduplicate_entries(undeclared), serialize_entry), ","
    )
    untagged = F.regexp_replace(members, f'(")s({_STRING_BODY}")|"n([^"]++)"', "$1$2$3")
    has_undeclared = (
        F.size(F.array_except(F.json_object_keys(line), F.lit(list(declared)))) > 0
    )
    return F.when(has_undeclared, F.concat(F.lit("{"), untagged, F.lit("}")))


def flatten_scalars(document: Column) -> Column:
    """Flatten a JSON string into an array of ``(path, value)``, one per non-null scalar.

    Paths are dot-separated keys and array indices, at any depth. Strings are unescaped, numbers
    and booleans are kept verbatim, and duplicate keys resolve to their last value.
    """

    def iter_leaves(text: str | None) -> Iterator[tuple[str, str]]:
        stack = [((), json.loads(text, parse_int=str, parse_float=str))] if text else []
        while stack:
            path, value = stack.pop()
            if isinstance(value, (dict, list)):
                children = (
                    value.items() if isinstance(value, dict) else enumerate(value)
                )
                stack += reversed(
                    [((*path, str(key)), child) for key, child in children]
                )
            elif value is not None:
                yield ".".join(path), (
                    value if isinstance(value, str) else json.dumps(value)
                )

    def flatten(texts: pa.Array) -> pa.Array:
        result_type = pa.list_(pa.struct({"path": pa.string(), "value": pa.string()}))
        return pa.array(
            [list(iter_leaves(text)) for text in texts.to_pylist()], result_type
        )

    return F.arrow_udf(flatten, "array<struct<path: string, value: string>>")(document)


def parse_variant(line: Column) -> Column:
    """Parse the line as a variant, preserving nesting and types; null if it is malformed.

    With ``DUPLICATE_KEYS_SETTING`` enabled, nested duplicate keys resolve to their last value.
    """
    fields = _parse_whole_line(line, MapType(StringType(), VariantType()))
    return F.to_variant_object(
        F.map_from_entries(_deduplicate_entries(F.map_entries(fields)))
    )


def strip_values(line: Column) -> Column:
    """Reduce a line to a signature of keys and type tags for :func:`field_types`.

    Most lines in a file share the same signature.
    """
    # "1" and 1 are indistinguishable when parsed as strings, so prefix every string with "s" first.
    fields = _parse_whole_line(_tag_strings(line), MapType(StringType(), StringType()))
    return F.map_entries(
        F.transform_values(fields, lambda _, value: value.substr(1, 1))
    )


def field_types(signature: Column) -> Column:
    """Return an array of top-level ``(field, json_type)``, or null if the line is malformed."""
    return F.transform(
        _deduplicate_entries(signature),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            _json_type_from_tag(entry["value"]).alias("json_type"),
        ),
    )


def _tag_strings(line: Column) -> Column:
    return F.regexp_replace(line, f'"({_STRING_BODY})"', '"s$1"')


def _to_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _json_type_from_tag(tag: Column) -> Column:
    return (
        F.when(tag.isNull(), "null")
        .when(tag == "s", "string")
        .when(tag == "{", "object")
        .when(tag == "[", "array")
        .when(tag.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_whole_line(line: Column, data_type: DataType) -> Column:
    """Parse the line wrapped in an array, using a sentinel to verify it is one complete value."""
    wrapped = F.concat(F.lit('{"items":['), line, F.lit(f',{{"{_END_SENTINEL}":1}}]}}'))
    schema = text_schema("error").add("items", ArrayType(data_type))
    parsed = F.from_json(
        wrapped, schema, _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"}
    )

    def extract_record(envelope: Column) -> Column:
        items = envelope["items"]
        is_complete = (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL].isNotNull()
        return F.when(envelope["error"].isNull() & is_complete, F.get(items, 0))

    return _evaluate_once(parsed, extract_record)


def _deduplicate_entries(ordered_entries: Column) -> Column:
    """Deduplicate a parsed object's entries by key, keeping the last occurrence."""

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: F.array_position(entries["key"], entry["key"]) == i + 1,
        )

    return _evaluate_once(F.reverse(ordered_entries), keep_first_per_key)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return F.get(F.transform(F.array(value), func), 0)
