"""Table-driven tests for column expressions. The malformed values are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import day, create_df
from trailhouse.functions import casts, filenames, identifiers, times

TEN_AM = dt.datetime(2021, 1, 27, 10)


def null_cases(*values):
    return dict.fromkeys((None, *values))


CASES = {
    casts.lenient_int: {"3.7": 3, "-3.7": -3, " 12\t": 12, "+4": 4, "3.": 3, "007": 7}
    | {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    | null_cases("", "abc", "1e2", ".5", "1.2.3", "4,5", "2147483648", "٣", "1\xa0"),
    casts.lenient_boolean: dict.fromkeys(["t", "TRUE", " yes ", "y", "1"], True)
    | dict.fromkeys(["f", "False", "No", "n", "0\n"], False)
    | null_cases("", "2", "1.0", "yeſ", "true false"),
    identifiers.normalize_id: {
        " a ": "a",
        "\tA": "\tA",
        "a\xa0": "a\xa0",
        " ": "",
        None: "na",
    },
    identifiers.canonical_id: dict.fromkeys(
        ["0042", "42.0", "4.2E1", "\t42\xa0", "0.42e2"], "42"
    )
    | {
        "0e99": "0",
        "1.23456789012345678e17": "123456789012345678",
        "cAÉ": "caÉ",
        "": "",
    }
    | {text: text for text in ["42.5", "42.", "1e18", "4e100", "-42", "0" * 23 + "42"]},
    times.repair_year: {
        "99-01-01": "2099-01-01",
        "2021-01": "2021-01",
        "ab": "20ab",
        None: None,
    },
    times.visit_time: dict.fromkeys(
        ["2021-01-27 10:00:00", "21-01-27 10:00:00"], TEN_AM
    )
    | null_cases(
        "2021-1-7 10:00:00",
        "2021-02-30 10:00:00",
        "2021-01-27 10:00:00.5",
        "2021-01-27",
    )
    | null_cases("2021-01-27 24:00:00", "2021-01-27 10:00:00\n", "0000-01-01 00:00:00"),
    times.visit_date: {"20-02-29 23:59:59": day("2020-02-29")}
    | null_cases("21-02-29 10:00:00", "2021-01-27 10:00:60"),
    times.search_time: {"2021-01-27T10:00:00.1Z": TEN_AM.replace(microsecond=100_000)}
    | null_cases(
        *(
            f"2021-01-27T10:00:00{suffix}"
            for suffix in ("Z", ".1234Z", ".123+01:00", ".123z")
        )
    ),
    times.search_date: {"1969-12-31T23:59:59.999Z": day("1969-12-31")}
    | null_cases("21-01-27T10:00:00.000Z", " 2021-01-27T10:00:00.000Z"),
    filenames.batch_token: {
        "a-part-01-2020123.json": "2020123",
        "s-2021-01-27.json": "27",
    }
    | {"plain.json": "plain", "a.v2-0105.json.gz": "0105", "a-.json": ""},
    filenames.batch_date: {"a-20210127.json.tmp": day("2021-01-27")}
    | null_cases(
        "a-2021127.json", "a-20210230.json", "a-202101270.json", "backfill.json"
    ),
    filenames.file_stem: {"a-1.json.tmp": "a-1", "a.v2-1.json": "a", "plain": "plain"},
}

NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


@pytest.mark.parametrize(
    "settings", [{}, NON_DEFAULT_SETTINGS], ids=["usual", "unusual"]
)
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_regardless_of_session_config(
    spark, function, settings
):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    input_df = create_df(session, "text string", [(text,) for text in CASES[function]])
    assert (
        dict(input_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_accepts_non_string_input(spark):
    cleaned = spark.range(1).select(
        casts.lenient_int(F.lit(3.7)),
        casts.lenient_boolean(F.lit(1)),
        identifiers.normalize_id(F.lit(123456789012)),
        identifiers.normalize_id(F.lit(None), missing="?"),
    )
    assert tuple(cleaned.first()) == (3, True, "123456789012", "?")
