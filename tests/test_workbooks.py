"""Workbook landing: a round trip through small workbooks written by the test.

The workbooks are made up for the test: two readable exports with numeric and
text identifier cells, shared and inline strings, blank and error cells, day
serials and a second sheet; an editor lock file; and a cut-short upload.
"""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from churnlens.plans.landing import land_workbooks
from churnlens.sources.workbooks import decode_workbook_files, file_status
from churnlens.streaming.landing import stream_workbooks

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _cell(ref, value, shared):
    kind, v = value
    if kind == "n":
        return f'<c r="{ref}"><v>{v}</v></c>'
    if kind == "d":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    if kind == "s":
        if v not in shared:
            shared.append(v)
        return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
    if kind == "i":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{v}</v></c>'
    return ""


def workbook(rows, notes=False):
    shared = []
    body = []
    for i, row in enumerate([[("s", h) for h in HEADER]] + rows, start=1):
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v, shared) for j, v in enumerate(row) if v is not None)
        body.append(f'<row r="{i}">{cells}</row>')
    sheet = f'<?xml version="1.0"?><worksheet xmlns="x"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = "".join(f"<si><t>{s.replace('&', '&amp;')}</t></si>" for s in shared)
    sheets = '<sheet name="Orders" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        if notes:
            sheets += '<sheet name="Notes" sheetId="2" r:id="rId4"/>'
            rels += '<Relationship Id="rId4" Type="ws" Target="worksheets/sheet2.xml"/>'
            z.writestr("xl/worksheets/sheet2.xml", '<worksheet><sheetData><row r="1"><c r="A1"><v>42</v></c></row></sheetData></worksheet>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns:r="r"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


# 45360.5 is 2024-03-09 12:00:00; 45361.25 is 2024-03-10 06:00:00.
BOOK_A = [
    [("n", "90001"), ("n", "46647"), ("s", "RED TRAY "), ("n", "6"), ("d", "45360.5"), ("n", "2.45"), ("n", "20376.0"), ("s", "United Kingdom")],
    [("i", "C90002"), ("i", "64438a"), ("s", "CAFÉ & TEA"), ("n", "-1"), ("d", "45360.5"), ("n", "2.45"), ("n", "20376"), ("s", "France")],
    [("n", "90003"), ("n", "12345"), None, ("n", "3"), ("d", "45361.25"), ("n", "0"), ("e", "#N/A"), ("s", "france ")],
]
BOOK_B = [
    [("n", "90004"), ("i", "SHIP"), ("s", "Postage"), ("n", "1"), ("d", "45361.25"), ("n", "12.5"), ("i", "guest"), ("s", "Spain")],
    [("n", "90005"), ("n", "22222"), ("s", "Mug"), ("n", "80000"), ("d", "45361.25"), ("n", "1.1"), None, ("s", "Spain")],
]

EXPECTED = [
    ("90001", "46647", "RED TRAY ", 6, dt.datetime(2024, 3, 9, 12), 2.45, "20376", "United Kingdom"),
    ("C90002", "64438a", "CAFÉ & TEA", -1, dt.datetime(2024, 3, 9, 12), 2.45, "20376", "France"),
    ("90003", "12345", None, 3, dt.datetime(2024, 3, 10, 6), 0.0, None, "france "),
    ("90004", "SHIP", "Postage", 1, dt.datetime(2024, 3, 10, 6), 12.5, "guest", "Spain"),
    ("90005", "22222", "Mug", 80000, dt.datetime(2024, 3, 10, 6), 1.1, None, "Spain"),
]


def listing(spark, files):
    rows = [(p, dt.datetime(2024, 3, 10), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length bigint, content binary")


FILES = [
    ("landing/workbooks/dt=2024-03-09/orders_a.xlsx", workbook(BOOK_A, notes=True)),
    ("landing/workbooks/dt=2024-03-10/orders_b.xlsx", workbook(BOOK_B)),
    ("landing/workbooks/dt=2024-03-10/~$orders_b.xlsx", os.urandom(165)),
    ("landing/workbooks/dt=2024-03-11/orders_c.xlsx", workbook(BOOK_A)[:300]),
    ("landing/workbooks/dt=2024-03-11/readme.txt", b"not a workbook"),
]


def test_round_trip_and_quarantine(spark, scratch):
    out = land_workbooks(listing(spark, FILES), scratch)
    got = sorted(tuple(r)[:8] for r in out.collect())
    assert got == sorted(EXPECTED)
    assert {r.source_path for r in out.collect()} == {FILES[0][0], FILES[1][0]}
    bad = spark.read.parquet(os.path.join(scratch, "raw", "quarantine")).collect()
    assert sorted(r.path for r in bad) == sorted([FILES[2][0], FILES[3][0]])
    assert all(r.reason for r in bad)
    days = {r.dt for r in spark.read.parquet(os.path.join(scratch, "raw", "invoice_lines")).select("dt").distinct().collect()}
    assert days == {dt.date(2024, 3, 9), dt.date(2024, 3, 10)}
    # A rerun replaces the same dates instead of adding rows.
    again = land_workbooks(listing(spark, FILES), scratch)
    assert again.count() == len(EXPECTED)


def test_file_status(spark):
    status = {r.path: r for r in file_status(decode_workbook_files(listing(spark, FILES))).collect()}
    assert status[FILES[0][0]].readable and status[FILES[0][0]].data_rows == 3
    assert status[FILES[1][0]].data_rows == 2
    for p, _ in FILES[2:]:
        assert status[p].readable is False and status[p].data_rows is None and status[p].reason


def test_stream_lands_each_file_once_across_restarts(spark, scratch):
    landing_dir = os.path.join(scratch, "listing")
    out_root = os.path.join(scratch, "out")
    listing(spark, FILES[:1]).write.mode("append").parquet(landing_dir)
    first = stream_workbooks(spark, landing_dir, out_root)
    assert first.count() == 3
    # New files land; the restarted stream takes only them.
    listing(spark, FILES[1:]).write.mode("append").parquet(landing_dir)
    second = stream_workbooks(spark, landing_dir, out_root)
    assert sorted(tuple(r)[:8] for r in second.collect()) == sorted(EXPECTED)
    third = stream_workbooks(spark, landing_dir, out_root)
    assert third.count() == len(EXPECTED)
    bad = spark.read.parquet(os.path.join(out_root, "raw_stream", "quarantine"))
    assert bad.count() == 2


def test_landing_laws_on_shipped_exports(spark, scratch):
    from churnlens.sources.tables import read_workbook_files
    from tests.frames import data_dir

    files = read_workbook_files(spark, data_dir("sf0.01"))
    landed = land_workbooks(files, scratch)
    status = file_status(decode_workbook_files(files)).collect()
    assert sum(r.data_rows for r in status if r.readable) == landed.count()
    assert all(r.reason for r in status if not r.readable)
    streamed = stream_workbooks(spark, data_dir("sf0.01"), os.path.join(scratch, "s"), glob="workbook_files.parquet")
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, landed.collect()), key=str)


def test_prefixed_tags_decode_the_same():
    import re

    from churnlens.sources.workbooks import decode_workbook

    plain = workbook(BOOK_B)
    src = zipfile.ZipFile(io.BytesIO(plain))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name in src.namelist():
            text = src.read(name).decode()
            if name.endswith("sheet1.xml"):
                text = re.sub(r"<(/?)(worksheet|sheetData|row|c|v|is|t)\b", r"<\1x:\2", text)
            z.writestr(name, text)
    assert decode_workbook(buf.getvalue()) == decode_workbook(plain)
    assert len(decode_workbook(plain)) == 2


def test_phonetic_runs_and_1904_dates():
    from churnlens.sources.workbooks import decode_workbook

    plain = workbook(BOOK_B)
    src = zipfile.ZipFile(io.BytesIO(plain))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name in src.namelist():
            text = src.read(name).decode()
            if name == "xl/sharedStrings.xml":
                text = text.replace("<t>Mug</t>", "<r><t>Mu</t></r><r><t>g</t></r><rPh sb=\"0\" eb=\"1\"><t>ma</t></rPh>")
            if name == "xl/workbook.xml":
                text = text.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
            z.writestr(name, text)
    rows = decode_workbook(buf.getvalue())
    assert rows[1]["Description"] == "Mug"
    # 45361.25 days after 1904-01-01 is four years and a day later than in the 1900 system.
    assert rows[1]["InvoiceDate"] == dt.datetime(2028, 3, 11, 6)
