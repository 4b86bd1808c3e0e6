from stocklake.plans.constituents import member_table_rows, pages_without_table
from stocklake.sources.html_tables import member_rows

# Listing pages below are made up for the test.
HEADER = "<tr><th>Symbol</th><th>Security</th><th>Sector</th><th>Sub</th><th>HQ</th><th>Added</th><th>CIK</th><th>Founded</th></tr>"
PAGE = f"""<html><body>
<table id="other"><tr><td>ignore</td></tr></table>
<table class="wikitable" id="constituents">
{HEADER}
<tr><td><a href="x"> AB.C </a>[1]</td><td>Ab &amp; Co</td><td>Tech</td><td>Soft</td><td>City,&nbsp;ST</td><td>2020-01-01</td><td>0000012345</td><td>1999</td></tr>
<tr><td>SHORT</td><td>only</td><td>seven</td><td>cells</td><td>x</td><td>y</td><td>z</td></tr>
<tr><td>NINE</td><td>Nine Inc</td><td>Energy</td><td>Oil</td><td>
  Town  </td><td> </td><td>0000000001</td><td><span>1950</span><sup>[3]</sup></td><td>extra</td></tr>
<tr><td>NEST<table><tr><td>inner</td></tr></table></td><td>N</td><td>S</td><td>I</td><td>L</td><td>D</td><td>C</td><td>F</td></tr>
</table>
<table id="constituents"><tr><td>second table ignored</td></tr></table>
</body></html>"""


def test_member_rows_parser():
    found, rows = member_rows(PAGE)
    assert found and len(rows) == 5
    cells, anchor = rows[1]
    assert anchor == " AB.C " and cells[0] == " AB.C [1]" and cells[1] == "Ab & Co"
    assert len(rows[2][0]) == 7 and len(rows[3][0]) == 9
    assert rows[4][0][0] == "NESTinner"
    assert member_rows("<html><h1>Service unavailable</h1></html>") == (False, [])
    assert member_rows(None) == (False, [])


def test_member_table_rows(spark):
    pages = spark.createDataFrame([(1, "u?rev=1", PAGE), (2, "u?rev=err", "<table><tr><td>retry</td></tr></table>")],
                                  "page_id long, url string, html string")
    rows = {r.row_no: r for r in member_table_rows(pages).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1].ticker == "AB-C" and rows[1].location == "City, ST"
    assert rows[3].ticker == "NINE" and rows[3].location == "Town" and rows[3].date_added is None
    assert rows[3].founded == "1950[3]"
    from pyspark.sql import functions as F
    pages2 = pages.withColumn("fetched_at", F.current_timestamp().cast("timestamp_ntz"))
    assert [r.page_id for r in pages_without_table(pages2).collect()] == [2]


def test_member_rows_on_messy_markup():
    # Made-up page: upper-case tags, a commented-out row, unclosed td/tr, character references.
    page = """<HTML><BODY><script>var t = "<table id='constituents'>";</script>
    <TABLE ID="constituents"><TR><TH>Symbol</TH></TR>
    <!-- <tr><td>HIDDEN</td></tr> -->
    <TR><TD>AAA<TD>A &#38; Co<TD>T<TD>S<TD>L<TD>D<TD>C<TD>F
    <TR><TD><A HREF="x">BB.B</A> <A>second</A><TD>B&eacute;ta<TD>T<TD>S<TD>L<TD>D<TD>C<TD>F</TR>
    </TABLE><table id="constituents"><tr><td>later table</td></tr></table></BODY></HTML>"""
    found, rows = member_rows(page)
    assert found
    assert len(rows) == 3
    header, first, second = rows
    assert header[0] == []
    assert first[0][:2] == ["AAA", "A & Co"] and first[1] is None and len(first[0]) == 8
    assert second[1] == "BB.B" and second[0][1] == "Béta" and len(second[0]) == 8


def test_empty_link_text_is_used_as_is():
    page = "<table id='constituents'><tr><th>h</th></tr><tr><td><a href='x'></a>ZZ</td></tr></table>"
    found, rows = member_rows(page)
    assert found and rows[1][1] == "" and rows[1][0][0] == "ZZ"


def test_odd_marked_sections_cost_no_rows():
    from stocklake.sources.html_tables import member_rows
    row = "<tr><td>{}</td><td>x</td></tr>"
    html = '<table id="constituents">' + row.format("AAA") + "<![foo[ x ]]>" + row.format("BBB") + "</table>"
    found, rows = member_rows(html)
    assert found and [cells[0] for cells, _ in rows] == ["AAA", "BBB"]
