"""Extracting the member table from landed HTML listing pages.

Pages are parsed where they sit, on the executors, with the standard library's
``html.parser`` inside ``mapInPandas``: one small Python helper per page, with
Spark spreading pages over tasks.  The parser only finds the first table whose
``id`` is exactly ``constituents`` and returns, for each of that table's own
rows, the raw text of its ``td`` cells and the text of the first link in the
first cell.  Cleaning (white space, '.' in tickers, empty text) is done after,
with built-in column functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

TABLE_ID = "constituents"
ROW_SCHEMA = "page_id long, has_table boolean, row_no int, cells array<string>, anchor string"


class _MemberTable(HTMLParser):
    """Collects the rows of the first ``<table id="constituents">``.

    Rows of tables nested inside it are not rows of the member table; their text
    still counts as text of the enclosing cell.  Unclosed ``tr``/``td`` tags are
    closed by the next one, as browsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0          # table nesting depth inside the member table
        self.rows: list[tuple[list[str], str | None]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._cell_is_td = False
        self._anchor: list[str] | None = None   # text of the first link in cell 0
        self._anchor_done = False
        self._in_anchor = False

    # -- helpers
    def _close_cell(self):
        if self._cell is not None and self._row is not None and self._cell_is_td:
            self._row.append("".join(self._cell))
        self._cell = None
        self._in_anchor = False

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            anchor = "".join(self._anchor) if self._anchor is not None else None
            self.rows.append((self._row, anchor))
        self._row = None
        self._anchor = None
        self._anchor_done = False

    # -- parser callbacks
    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                if dict(attrs).get("id") == TABLE_ID:
                    self.found = True
                    self.depth = 1
                return
            self.depth += 1
            return
        if not self.found:
            return
        if self.depth == 1 and tag == "tr":
            self._close_row()
            self._row = []
        elif self.depth == 1 and tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = []
            self._cell_is_td = tag == "td"
        elif tag == "a" and self._cell is not None and self._row is not None:
            first_cell = len(self._row) == 0 and self._cell_is_td
            if first_cell and self._anchor is None and not self._anchor_done:
                self._anchor = []
                self._in_anchor = True

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
        elif self.depth == 1 and tag == "tr":
            self._close_row()
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif tag == "a" and self._in_anchor:
            self._in_anchor = False
            self._anchor_done = True

    def parse_marked_section(self, i, report=1):
        """Sections like ``<![if ...]>`` are skipped up to their ``>``, as browsers do."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
            if self._in_anchor and self._anchor is not None:
                self._anchor.append(data)


def member_rows(html: str | None) -> tuple[bool, list[tuple[list[str], str | None]]]:
    """(whether the page has a member table, its rows as (td texts, first-link text))."""
    if html is None:
        return False, []
    parser = _MemberTable()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError):  # unreadable markup: the page is reported, not cut short
        return False, []
    if parser.found and not parser.done:
        parser._close_row()
    return parser.found, parser.rows


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"page_id": [], "has_table": [], "row_no": [], "cells": [], "anchor": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            found, rows = member_rows(html)
            if not found:
                # one marker row, so pages without a member table can be reported
                out["page_id"].append(page_id); out["has_table"].append(False)
                out["row_no"].append(None); out["cells"].append(None); out["anchor"].append(None)
                continue
            if not rows:
                out["page_id"].append(page_id); out["has_table"].append(True)
                out["row_no"].append(None); out["cells"].append(None); out["anchor"].append(None)
            for row_no, (cells, anchor) in enumerate(rows):
                out["page_id"].append(page_id); out["has_table"].append(True)
                out["row_no"].append(row_no); out["cells"].append(cells); out["anchor"].append(anchor)
        yield pd.DataFrame(out, columns=list(out))


# Ship this module's parser to the Python workers with the task itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_member_rows(pages: DataFrame) -> DataFrame:
    """Raw member-table rows of each page: (page_id, has_table, row_no, cells, anchor).

    A page without a member table gives one row with ``has_table`` false; a table
    with no rows gives one row with NULL ``row_no``.
    """
    return pages.select("page_id", "html").mapInPandas(_extract, ROW_SCHEMA)
