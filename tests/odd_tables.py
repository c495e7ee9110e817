"""Small test tables dominated by edge cases. All values, including corrupt ones, are synthetic."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trailhouse.feeds import FEEDS, SEARCHES, VISITORS

TEXT = pa.string()
SCHEMAS = {
    "raw_visitors": dict.fromkeys(VISITORS.raw_schema.names, TEXT),
    "raw_searches": dict.fromkeys(SEARCHES.raw_schema.names, TEXT),
    "landing_lines": {
        "line_id": pa.int64(),
        "folder": TEXT,
        "file_name": TEXT,
        "line_text": TEXT,
    },
    "feed_files": {
        "file_name": TEXT,
        "folder": TEXT,
        "modified_at": pa.timestamp("us", "UTC"),
    },
    "stored_visitor_dim": {
        "visitor_id": TEXT,
        "visitorkey": pa.int64(),
        "inferred": pa.bool_(),
    },
    "stored_date_dim": {"calendar_date": pa.date32(), "datekey": pa.int64()},
    "partner_visitors": dict.fromkeys(VISITORS.raw_schema.names, TEXT),
    "partner_searches": dict.fromkeys(SEARCHES.raw_schema.names, TEXT),
    "visitor_labels": {"visitor_id": TEXT, "automated": pa.bool_()},
}

IDS = [
    None,
    "",
    "  ",
    "na",
    "NA",
    "42",
    " 42 ",
    "0042",
    "42.0",
    "4.2E1",
    "\t42",
    "42\xa0",
    "42.5",
]
IDS += ["0", "0e99", "1e18", "1000000000000000000", "cAB", "cab", "É", "é", "x" * 500]
COUNTRIES = [
    None,
    "",
    " ",
    "esp",
    "esp",
    "esp",
    "ESP",
    "fra",
    "fra",
    'a,"b"',
    "ñ\n\\",
    "￮",
    "😀",
]
REGIONS = [None, "", "co", "co", "ma", " co", "\r\n", "null"]
NUMBERS = [
    None,
    "",
    "0",
    "3",
    "3.7",
    "-3.7",
    "+4",
    "3.",
    " 12\n",
    ".5",
    "1e2",
    "4,5",
    "٣",
    "250",
]
NUMBERS += ["2147483647.9", "2147483648", "-2147483648", "0" * 30 + "7"]
FLAGS = [None, "", "0", "1", "TRUE", " yes\t", "N", "2", "1.0", "maybe"]
TEXTS = [None, "", "rome", "Rome", 'a "quoted"\nline', "ß" * 3000]

# Five consecutive Fridays, dates around month boundaries, and extreme or invalid dates.
DAYS = [
    "2021-03-05",
    "2021-03-12",
    "2021-03-19",
    "2021-03-26",
    "2021-04-02",
    "2021-03-06",
]
DAYS += ["2021-03-31", "2021-04-01", "2021-04-12", "2021-05-02", "2021-05-08"]
EDGE_CASE_DAYS = [
    "1969-12-31",
    "1582-10-10",
    "2099-01-01",
    "9999-12-31",
    "2021-02-30",
    "0000-01-01",
]
TIMES_OF_DAY = [
    "00:00:00",
    "09:00:00",
    "09:29:59",
    "09:30:00",
    "10:00:00",
    "10:30:01",
    "23:59:59",
]
INVALID_TIMES_OF_DAY = ["24:00:00", "09:60:00", "09:00:60", "9:00:00"]
BATCH_TOKENS = [
    "20210305",
    "20210306",
    "20210320",
    "20210402",
    "20210509",
    "20210230",
    "0409",
    "409",
]
LOADED_FILE_NAMES = [
    f"part-{part}-{token}.json" for token in BATCH_TOKENS for part in "12"
]
LOADED_FILE_NAMES += ["backfill.json", "no token-.json", "a-b=c%d.json"]
PENDING_FILE_NAMES = [
    "part-1-20210305.json",
    "part-1-20210306.json.tmp",
    "part-3-20210509.json",
]
PENDING_FILE_NAMES += [
    "a b+c%20-20210510.json",
    "v[2]{x}-0409.json",
    "x-.json",
    "y.JSON",
    "notes.txt",
]
BAD_LINES = [
    "",
    " \t",
    "{}",
    "timed out",
    '{"visitor_id": "4',
    '{"visitor_id": 1} x',
    "null",
    "[]",
]
BAD_LINES += [
    '[{"visitor_id": 1}, {"visitor_id": 2}]',
    "{'visitor_id': 1}",
    '{"Visitor_ID": 1}',
]
EXTRA_FIELDS = [
    {},
    {},
    {"device": {"kind": "phone"}},
    {"device": "desk"},
    {"filters": [1], "page": None},
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, skewed so one visitor accounts for a third of each feed."""
    rng = random.Random(seed)
    visits = [_random_visit(rng) for _ in range(500)]
    searches = [_random_search(rng) for _ in range(1200)]
    feed_files = [
        (folder, name)
        for folder in _landing_folders()
        for name in PENDING_FILE_NAMES + ["empty-1.json"]
    ]
    archived_names = [*LOADED_FILE_NAMES[3:], "empty-2.json"]
    feed_files += [
        (f"archive/{feed.name}", name) for feed in FEEDS for name in archived_names
    ]
    base_time = dt.datetime(2021, 5, 17, tzinfo=dt.timezone.utc)
    inferred_by_id = {
        "42": True,
        "na": False,
        "only searches": True,
        "gone": True,
        " 42 ": False,
    }
    return {
        "raw_visitors": _assign_source_files(rng, visits + visits[:60]),
        "raw_searches": _assign_source_files(rng, searches + searches[:60]),
        "landing_lines": _random_landing_lines(rng),
        "feed_files": [
            {
                "folder": folder,
                "file_name": name,
                "modified_at": base_time + dt.timedelta(hours=hours),
            }
            for (folder, name), hours in zip(
                feed_files, rng.choices([-1, 0, 1, 2], k=len(feed_files))
            )
        ],
        "stored_visitor_dim": [
            {"visitor_id": visitor_id, "visitorkey": i << 33, "inferred": inferred}
            for i, (visitor_id, inferred) in enumerate(inferred_by_id.items())
        ],
        "stored_date_dim": [
            {"calendar_date": dt.date(2021, 3, 12), "datekey": 1 << 40},
            {"calendar_date": dt.date(2020, 1, 1), "datekey": 0},
        ],
        "partner_visitors": _assign_source_files(rng, visits),
        "partner_searches": _assign_source_files(rng, searches),
        "visitor_labels": [
            {"visitor_id": f"person {i}", "automated": rng.choice([True, False, None])}
            for i in range(20, 70)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to ``output_dir`` as Parquet; tables not in ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _landing_folders() -> list[str]:
    return [feed.name for feed in FEEDS] + ["searches/retry"]


def _random_visitor_id(rng: random.Random) -> str | None:
    return rng.choice(["crawler", rng.choice(IDS), f"person {rng.randrange(60)}"])


def _random_timestamp(rng: random.Random, template: str) -> str | None:
    day = rng.choice(EDGE_CASE_DAYS if rng.random() < 0.05 else DAYS)
    time_of_day = rng.choice(
        INVALID_TIMES_OF_DAY if rng.random() < 0.03 else TIMES_OF_DAY
    )
    text = template.format(day, time_of_day)
    return rng.choices(
        [text, text[2:], None, "", f" {text}", f"{text}\n"], [80, 9, 2, 1, 1, 1]
    )[0]


def _random_visit(rng: random.Random) -> dict:
    return {
        "visitor_id": _random_visitor_id(rng),
        "visit_start": _random_timestamp(rng, "{} {}"),
        "country": rng.choice(COUNTRIES),
        "region": rng.choice(REGIONS),
        "hits_avg": rng.choice(NUMBERS),
        "logged_in": rng.choice(FLAGS),
        "visits": rng.choice(NUMBERS),
        "entry_page": rng.choice(TEXTS),
    }


def _random_search(rng: random.Random) -> dict:
    if rng.random() < 0.01:
        return {"visitor_id": "only searches", "date_time": "2021-06-01T12:00:00.000Z"}
    suffixes = [".000Z", ".001Z", ".5Z", "Z", ".0000Z", ".000z"]
    suffix = rng.choices(suffixes, [60, 20, 9, 1, 1, 1])[0]
    return {
        "visitor_id": _random_visitor_id(rng),
        "date_time": _random_timestamp(rng, "{}T{}" + suffix),
        "search_text": rng.choice(TEXTS),
    }


def _assign_source_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [row | {"source_file": rng.choice(LOADED_FILE_NAMES)} for row in rows]


def _random_landing_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_id in range(0, 1500, 3):
        folder = rng.choice(_landing_folders())
        record = (_random_visit if folder == "visitors" else _random_search)(
            rng
        ) | rng.choice(EXTRA_FIELDS)
        record |= rng.choice(
            [{}, {}, {"visitor_id": 42, "logged_in": True, "hits_avg": 2.5}]
        )
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        lines.append(
            {
                "line_id": line_id,
                "folder": folder,
                "file_name": rng.choice(PENDING_FILE_NAMES),
                "line_text": rng.choice(BAD_LINES) if rng.random() < 0.15 else text,
            }
        )
    return lines
