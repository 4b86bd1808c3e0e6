"""Membership periods, checked by replaying every snapshot.  Pages are made up for the test."""

import datetime as dt

from stocklake import schemas
from stocklake.plans.constituents import memberships
from stocklake.sources.html_tables import extract_member_rows


def at(day):
    return dt.datetime(2026, 3, day)


def page(number, day, members, url="https://example.net/list?page=1"):
    rows = "".join(f"<tr><td>{t}</td><td>{c}</td><td>{s}</td>{'<td>x</td>' * 5}</tr>" for t, c, s in members)
    html = "<p>error</p>" if members is ERROR else f"<table id='constituents'><tr><th>h</th></tr>{rows}</table>"
    return number, url, at(day), html


ERROR = [("lost", "", "")]
PAGES = [
    page(1, 1, [("A", "A Inc", "Tech"), ("B", "B Inc", "Food"), ("A", "second row", "none"), ("", "no ticker", "")]),
    page(2, 5, [("A", "A Corp", ""), ("C", "", "")]),
    page(3, 6, ERROR),                                        # no snapshot, so it ends nothing
    page(9, 9, [("A", "", "Media"), ("B", "B Inc", "Food")]),
    page(8, 9, [("Z", "Z", "Z")]),                            # same moment, smaller id
    page(10, 12, []),                                         # a table without members ends all
    page(11, 15, [("B", "B Ltd", "Food")]),
    page(20, 2, [("A", "Other", "Other")], "https://example.net/other"),
]


def test_periods(spark):
    pages = spark.createDataFrame(PAGES, schemas.CONSTITUENT_PAGES)
    got = sorted(map(tuple, memberships(pages, extract_member_rows(pages)).collect()))
    one, other = "https://example.net/list", "https://example.net/other"
    assert got == sorted([
        (one, "A", at(1), at(12), "A Corp", "Media"), (one, "B", at(1), at(5), "B Inc", "Food"), (one, "C", at(5), at(9), None, None),
        (one, "B", at(9), at(12), "B Inc", "Food"), (one, "B", at(15), None, "B Ltd", "Food"), (other, "A", at(2), None, "Other", "Other")])
