"""Fourteen synthetic rows covering every daily report rule, and the expected report."""

from tests.helpers import day, make_search, make_visit

VISITS = [
    make_visit(
        1, "2021-01-27 08:00:00", "esp", "co", hits_avg=3.7, logged_in=1, visits=2
    ),
    make_visit(
        " 1 ", "21-01-27 20:00:00", "fra", "idf", hits_avg=4, logged_in=False, visits=3
    ),
    make_visit(
        2, "2021-01-27 09:00:00", "deu", "be", hits_avg=1, logged_in=0, visits=1
    ),
    make_visit(
        2, "2021-01-27 09:00:00", "deu", "by", hits_avg=1, logged_in=0, visits=1
    ),
    make_visit(
        None,
        "2021-01-27 10:00:00",
        "ita",
        "rm",
        hits_avg="n/a",
        logged_in="maybe",
        visits=1,
    ),
    make_visit(3, "not-a-date", "prt", "li", hits_avg=2, logged_in=True, visits=5),
    make_visit(
        4, "2021-01-26 23:59:59", "esp", "co", hits_avg=2, logged_in="Y", visits=1
    ),
]
SEARCH_ROWS = [
    make_search(1, "2021-01-27 09:00:00"),
    make_search(1, "2021-01-27 21:00:00"),
    make_search(2, "2021-01-27 10:00:00"),
    make_search(None, "2021-01-27 11:00:00"),
    make_search(4, "2021-01-27 00:00:01"),
    make_search(5, "2021-01-28 12:00:00"),
    make_search(3, "not-a-date"),
]
EXPECTED_REPORT = [
    (
        day("2021-01-27"),
        "fra",
        "idf",
        2,
    ),  # even the earlier search joins to the day's latest visit
    (day("2021-01-27"), "deu", "be", 1),  # one search is counted for both tied visits
    (day("2021-01-27"), "deu", "by", 1),
    (
        day("2021-01-27"),
        "ita",
        "rm",
        1,
    ),  # null visitor IDs match each other in the join
    (day("2021-01-27"), None, None, 1),  # the only visit was the day before
    (day("2021-01-28"), None, None, 1),  # visitor and date occur only in searches
    (None, None, None, 1),  # invalid timestamp
]
