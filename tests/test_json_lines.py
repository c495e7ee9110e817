"""Compare JSON Lines parsing with Python's JSON parser on synthetic and fuzzed input."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from trailhouse.feeds import SEARCHES
from trailhouse.functions.json_lines import (
    field_types,
    strip_values,
    parse_variant,
    flatten_scalars,
)
from trailhouse.sources.landing import parse_lines

VALID_LINES = [
    '{"visitor_id": 1.50, "date_time": 1E11, "search_text": -0}',
    '{"visitor_id": 123456789012345678901234567890, "date_time": true, "search_text": null}',
    r'{"search_text":"\"a\": 1.0 \\","visitor\u005fid":2.50e+1,"date_time":":1.0"}',
    '{"visitor_id": "first", "visitor_id": 2.0, "date_time": "x", "date_time": null}',
    ' {"visitor_id": {"a": [1.5, "2"]}, "search_text": [2.5, {}], "date_time": 7.10}\t',
    '{"Visitor_id": 1, "": "ß", "corrupt_record": "x", "source_file": "y", "search_text": "[1"}',
    '{"search_text": "' + "\\n1" * 20_000 + '", "visitor_id": 1.0}',
    "{}",
    r'{"n": "n1", "s": ["[s]", -0.10, {"\"n2\"": 1E+2, "": {}}], "n": {"t": true}, "\u00e9": "\\"}',
]
MALFORMED_LINES = [
    "null",
    "12",
    '"text"',
    "[]",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{}}",
    "\f",
]
MALFORMED_LINES += [
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\t"}',
    "{a: 1}",
]
MALFORMED_LINES += ['{"visitor_id":"7"},{"_end_of_line":1}]} junk']


class RawNumber(str):
    """A JSON number stored as its original source text."""


JSON_TYPES = {
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def expected_object(line):
    try:
        parsed = json.loads(
            line, parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(0)
    samples = VALID_LINES + MALFORMED_LINES
    for _ in range(3000):
        line = rng.choice([*VALID_LINES[:6], VALID_LINES[-1]])
        pos = rng.randrange(1, len(line))
        inserted = rng.choice(["", *'{}[]",:\\ 0.e-'])
        samples.append(
            line[:pos] + inserted + line[pos + rng.choice([0, 1, 1, 2, 999]) :]
        )
    samples = [(text, text) for text in samples if text.strip(" \t")]
    return create_df(spark, "line_text string, original string", samples)


def test_parse_lines_preserves_raw_values_and_flags_corrupt_records(lines):
    parsed = parse_lines(lines, SEARCHES).collect()
    assert len(parsed) == lines.count()
    for row in parsed:
        expected = expected_object(row.original)
        assert row.corrupt_record == (row.original if expected is None else None)
        for field in SEARCHES.fields:
            value = (expected or {}).get(field)
            if isinstance(value, (dict, list, bool)):
                assert (
                    json.loads(row[field]) == json.loads(row.original)[field]
                ), row.original
            else:
                assert row[field] == value, row.original


def test_undeclared_fields_preserve_types_and_number_formatting(lines):
    for row in parse_lines(lines, SEARCHES).collect():
        fields = expected_object(row.original) or {}
        expected = {
            name: value for name, value in fields.items() if name not in SEARCHES.fields
        }
        assert expected_object(row.other_fields or "") == (
            expected or None
        ), row.original
        if expected:
            assert (
                json.loads(row.other_fields).items() <= json.loads(row.original).items()
            )


def test_flatten_scalars_returns_path_value_pairs(spark):
    document = F.lit(r'{"a": [1.50, null, {"b": "x", "b": "\n"}], "c": false, "d": {}}')
    actual = spark.range(1).select(F.inline(flatten_scalars(document))).collect()
    assert actual == [("a.0", "1.50"), ("a.2.b", "\n"), ("c", "false")]


def test_field_types(lines):
    for line, actual in lines.select(
        "original", field_types(strip_values(lines.line_text))
    ).collect():
        expected = expected_object(line)
        if expected is None:
            assert actual is None, line
        else:
            expected_types = [
                (field, JSON_TYPES[type(value)]) for field, value in expected.items()
            ]
            assert sorted(map(tuple, actual)) == sorted(expected_types), line


def test_parse_variant_preserves_full_object(lines):
    json_col = F.to_json(parse_variant(lines.line_text))
    for line, actual in lines.select("original", json_col).collect():
        if expected_object(line) is None:
            assert actual is None, line
        elif "Infinity" not in actual:
            assert json.loads(actual, parse_int=float) == json.loads(
                line, parse_int=float
            ), line
