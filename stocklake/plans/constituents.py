"""Index members from landed HTML listing pages, and the stored ticker table.

A listing page holds one member table (symbol, security, sector, sub-industry,
headquarters, date added, CIK, founded).  Pages are fetched as snapshots of a
list (the page url without its query string), so consecutive snapshots show
members added, removed and renamed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.text import clean_cell, normalize_ticker
from stocklake.operators.latest import first_per_key, newest_per_key
from stocklake.operators.merge import insert_new
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.html_tables import extract_member_rows
from stocklake.sources.landed import read_table

MEMBER_FIELDS = schemas.MEMBER_COLUMNS[1:]   # company .. founded, cells 1 to 7
PARSED_COLUMNS = ["page_id", "row_no", *schemas.MEMBER_COLUMNS]


def member_table_rows(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Every member row of every page as cleaned text, before any merge.

    The header (row 0) and rows with fewer than 8 ``td`` cells are dropped; cells
    past the eighth are ignored.  Text is stripped of surrounding Unicode white
    space and empty text becomes NULL.  The ticker is the first link's text in
    cell 0, else cell 0's text, with '.' written as '-'.
    """
    raw = extracted if extracted is not None else extract_member_rows(pages)
    raw = raw.where((F.col("row_no") > 0) & (F.size("cells") >= 8))
    ticker = clean_cell(normalize_ticker(F.coalesce(F.col("anchor"), F.get(F.col("cells"), 0))))
    return raw.select("page_id", "row_no", ticker.alias("ticker"),
                      *[clean_cell(F.get(F.col("cells"), i + 1)).alias(name)
                        for i, name in enumerate(MEMBER_FIELDS)])


def pages_without_table(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Pages that hold no member table (error pages, layout changes)."""
    raw = extracted if extracted is not None else extract_member_rows(pages.select("page_id", "html"))
    return (raw.where(~F.col("has_table")).select("page_id")
            .join(pages.select("page_id", "url", "fetched_at"), on="page_id"))


def pages_with_table(pages: DataFrame) -> DataFrame:
    """Ids of pages that hold a member table, even one without any kept member row."""
    raw = extract_member_rows(pages.select("page_id", "html"))
    return raw.where(F.col("has_table")).select("page_id").distinct()


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "constituent_pages")


def parse_constituent_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_table_rows(_pages(spark, base_dir))


def preview_constituents(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` member rows in page and row order (a top-n, not a full sort)."""
    return member_table_rows(_pages(spark, base_dir)).orderBy("page_id", "row_no").limit(n)


def new_members(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to insert into the ticker table: per non-NULL ticker the first row in
    (page, row) order, when the ticker is not stored yet, plus every NULL-ticker row."""
    keyed = parsed.where(F.col("ticker").isNotNull())
    winners = first_per_key(keyed, ["ticker"], ["page_id", "row_no"])
    fresh = insert_new(stored, winners, "ticker")
    no_ticker = parsed.where(F.col("ticker").isNull())
    return fresh.select(*schemas.MEMBER_COLUMNS).unionByName(no_ticker.select(*schemas.MEMBER_COLUMNS))


@dataclass
class MemberLoad:
    """What one member load did: rows inserted and the pages without a member table."""
    inserted: int
    pages_without_table: int
    target: str
    report: str | None


def load_members(pages: DataFrame, stored: DataFrame, target: str, report: str | None = None) -> MemberLoad:
    """Write the ticker table with new members inserted as a new version at ``target``.

    Existing rows never change.  Pages without a member table are written to
    ``report`` (page, url, fetch time) so a layout change is noticed.
    """
    # Both outputs come from one parse; the extraction is one row per member row.
    extracted = extract_member_rows(pages).persist()
    try:
        missing = 0
        if report:
            seen_missing = Observation("pages_without_table")
            no_table = pages_without_table(pages, extracted)
            tables.append(no_table.observe(seen_missing, F.count(F.lit(1)).alias("n")), report)
            missing = seen_missing.get["n"]
        inserted = new_members(member_table_rows(pages, extracted), stored)
        seen = Observation("inserted")
        inserted = inserted.observe(seen, F.count(F.lit(1)).alias("n"))
        tables.write_new(stored.select(*schemas.MEMBER_COLUMNS).unionByName(inserted), target)
    finally:
        extracted.unpersist()
    return MemberLoad(seen.get["n"], missing, target, report)


def constituents_load(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_path(spark, "tickers")
    done = load_members(_pages(spark, base_dir), read_table(spark, base_dir, "ticker_master"),
                        f"{run}/ticker_master", report=f"{run}/pages_without_table")
    return tables.read_stored(spark, done.target, schemas.TICKERS)


def _list_url():
    return F.regexp_replace(F.col("url"), r"\?.*$", "")


def snapshots(pages: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot pages with their list and the list's previous snapshot page,
    members per page: non-NULL tickers, first row winning)."""
    with_table = pages_with_table(pages)
    snaps = pages.select("page_id", "fetched_at", _list_url().alias("list_url")).join(with_table, "page_id", "left_semi")
    w = Window.partitionBy("list_url").orderBy("fetched_at", "page_id")
    snaps = snaps.withColumn("prev_page_id", F.lag("page_id").over(w))
    members = first_per_key(parsed.where(F.col("ticker").isNotNull()).select("page_id", "ticker", "row_no", "company", "sector"),
                            ["page_id", "ticker"], ["row_no"])
    return snaps, members


def changes(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Members added, removed or renamed between consecutive snapshots of each list."""
    snaps, members = snapshots(pages, parsed)
    pairs = snaps.where(F.col("prev_page_id").isNotNull())
    now = pairs.join(members, on="page_id").select("list_url", "page_id", "fetched_at", "ticker",
                                                   F.col("company").alias("new_company"),
                                                   F.lit(True).alias("_now"))
    before = (pairs.join(members.withColumnRenamed("page_id", "prev_page_id"), on="prev_page_id")
              .select("list_url", "page_id", "fetched_at", "ticker", F.col("company").alias("old_company"),
                      F.lit(True).alias("_before")))
    both = now.join(before, on=["list_url", "page_id", "fetched_at", "ticker"], how="full_outer")
    change = (F.when(F.col("_before").isNull(), F.lit("added"))
              .when(F.col("_now").isNull(), F.lit("removed"))
              .when(~F.col("old_company").eqNullSafe(F.col("new_company")), F.lit("renamed")))
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("list_url", "page_id", "fetched_at", "change", "ticker", "old_company", "new_company")


def constituent_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return changes(pages, member_table_rows(pages))


def current(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Members on the newest snapshot of each list (latest fetched_at, then page_id)."""
    snaps, members = snapshots(pages, parsed)
    newest = newest_per_key(snaps.select("list_url", "fetched_at", "page_id"), ["list_url"], ["fetched_at", "page_id"])
    return newest.join(members, on="page_id").select("list_url", "ticker", "page_id", "company", "sector")


def current_members(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return current(pages, member_table_rows(pages))


MEMBERSHIP = schemas.StructType([schemas.StructField(name, dtype) for name, dtype in [
    ("list_url", schemas.S), ("ticker", schemas.S), ("valid_from", schemas.TS), ("valid_to", schemas.TS),
    ("company", schemas.S), ("sector", schemas.S)]])


def memberships(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """The periods in which each list showed each ticker, from the pages and the rows extracted from them.

    A period is a longest run of successive snapshots with the ticker.  It ends when the
    next snapshot no longer shows it, and is open while the newest one does.  Of pages
    fetched at the same moment only the one with the greatest id is a snapshot.
    """
    shown = extracted.where(F.col("has_table")).select("page_id").distinct()
    moments = (pages.select("page_id", "fetched_at", _list_url().alias("list_url")).join(shown, "page_id", "left_semi")
               .groupBy("list_url", "fetched_at").agg(F.max("page_id").alias("page_id")))
    in_time = Window.partitionBy("list_url").orderBy("fetched_at")
    snaps = moments.select("*", F.row_number().over(in_time).alias("number"), F.lead("fetched_at").over(in_time).alias("next_at"))
    parsed = member_table_rows(pages, extracted).where(F.col("ticker").isNotNull())
    members = first_per_key(parsed.select("page_id", "ticker", "row_no", "company", "sector"), ["page_id", "ticker"], ["row_no"])
    own = Window.partitionBy("list_url", "ticker").orderBy("number")
    runs = snaps.join(members, "page_id").withColumn("run", F.col("number") - F.row_number().over(own))  # equal within a run

    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("number"))).alias(c)

    return runs.groupBy("list_url", "ticker", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"), latest("company"), latest("sector")
    ).select(*MEMBERSHIP.names)


def membership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of index membership and read it back."""
    pages = _pages(spark, base_dir)
    target = f"{work_path(spark, 'membership')}/history"
    extracted = extract_member_rows(pages).persist()
    try:
        tables.write_new(memberships(pages, extracted), target)
    finally:
        extracted.unpersist()
    return tables.read_stored(spark, target, MEMBERSHIP)
