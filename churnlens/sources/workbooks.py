"""Landing spreadsheet exports (Office Open XML ``.xlsx``) as raw invoice lines.

A workbook cannot be split, so the job scales across files: the file listing
(``path``, ``content``; e.g. ``spark.read.format("binaryFile")``) is spread over
tasks and each task decodes its files with ``mapInArrow``. Only what the job
needs is decoded: the first sheet, shared and inline strings, numbers and day
serials. Files that are not readable workbooks (editor lock files, cut-short
uploads) produce a status row with a reason instead of data, and never fail
the job.

Cell rules: identifier columns (InvoiceNo, StockCode, CustomerID) take the
cell's text, and a numeric cell holding a whole number gives it without a
decimal part; Description and Country keep their text unchanged; Quantity is a
whole number; InvoiceDate is a 1900-system day serial (fraction = time of day)
rounded to the second; UnitPrice is the number; error cells and absent cells
give null.
"""

from __future__ import annotations

import datetime as dt
import html
import io
import re
import zipfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = ("InvoiceNo", "StockCode", "CustomerID")
TEXT_COLUMNS = ("Description", "Country")
ORDER_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

# Output of the decoding step: one row per data row, or one status row per file.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("is_status", T.BooleanType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Day zero of the 1900 date system (serial 60 is the fictitious 1900-02-29, so
# serials from 61 on count from this day) and of the 1904 date system.
_SERIAL_BASE = dt.datetime(1899, 12, 30)
_SERIAL_BASE_1904 = dt.datetime(1904, 1, 1)
_PHONETIC = re.compile(r"<(?:\w+:)?rPh\b.*?</(?:\w+:)?rPh>", re.S)
# Element patterns; tags may carry a namespace prefix such as "x:".
_P = r"(?:\w+:)?"
_CELL = re.compile(rf"<{_P}c\b([^>]*?)(?:/>|>(.*?)</{_P}c>)", re.S)
_ROW = re.compile(rf"<{_P}row\b[^>]*?(?:/>|>(.*?)</{_P}row>)", re.S)
_ATTR = re.compile(r'([\w:]+)="([^"]*)"')
_V = re.compile(rf"<{_P}v>(.*?)</{_P}v>", re.S)
_T = re.compile(rf"<{_P}t(?:\s[^>]*)?>(.*?)</{_P}t>|<{_P}t\s*/>", re.S)
_SI = re.compile(rf"<{_P}si>(.*?)</{_P}si>|<{_P}si\s*/>", re.S)
_REF_COL = re.compile(r"^([A-Z]+)")
_DT_FOLDER = re.compile(r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)")


class UnreadableWorkbook(Exception):
    pass


def _attrs(text: str) -> dict:
    """Attributes by local name (a prefix such as 'r:' is dropped)."""
    return {k.rsplit(":", 1)[-1]: v for k, v in _ATTR.findall(text)}


def _text(s: str) -> str:
    return html.unescape(s) if "&" in s else s


def _join_runs(xml: str) -> str:
    if "rPh" in xml:
        xml = _PHONETIC.sub("", xml)
    return "".join(_text(m.group(1) or "") for m in _T.finditer(xml))


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = z.read("xl/workbook.xml").decode("utf-8")
    except KeyError as e:
        raise UnreadableWorkbook("no workbook part") from e
    m = re.search(rf"<{_P}sheet\b([^>]*)/?>", wb)
    if not m:
        raise UnreadableWorkbook("workbook has no sheet")
    attrs = _attrs(m.group(1))
    rid = attrs.get("id")
    target = None
    if rid is not None:
        try:
            rels = z.read("xl/_rels/workbook.xml.rels").decode("utf-8")
        except KeyError:
            rels = ""
        for rm in re.finditer(rf"<{_P}Relationship\b([^>]*)/?>", rels):
            ra = _attrs(rm.group(1))
            if ra.get("Id") == rid:
                target = ra.get("Target")
                break
    if target is None:
        target = "worksheets/sheet1.xml"
    target = target.lstrip("/")
    path = target if target.startswith("xl/") else "xl/" + target
    if path not in z.namelist():
        raise UnreadableWorkbook(f"first sheet part {path} missing")
    return path


def _uses_1904(z: zipfile.ZipFile) -> bool:
    wb = z.read("xl/workbook.xml").decode("utf-8")
    m = re.search(rf"<{_P}workbookPr\b([^>]*)/?>", wb)
    return bool(m) and _attrs(m.group(1)).get("date1904") in ("1", "true")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        xml = z.read("xl/sharedStrings.xml").decode("utf-8")
    except KeyError:
        return []
    return [_join_runs(m.group(1) or "") for m in _SI.finditer(xml)]


def _cell_value(attrs: str, inner: str | None, shared: list[str]):
    """(kind, value): kind is 'n' number text, 's' text, 'e' error or None for empty."""
    a = _attrs(attrs)
    t = a.get("t", "n")
    if inner is None:
        return None, None
    if t == "inlineStr":
        return "s", _join_runs(inner)
    vm = _V.search(inner)
    if vm is None:
        return None, None
    v = vm.group(1)
    if t == "s":
        return "s", shared[int(v)]
    if t in ("str",):
        return "s", _text(v)
    if t == "e":
        return "e", v
    if t == "b":
        return "n", v
    return "n", v


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 2**63:
        return str(int(f))
    return v


def _convert(name: str, kind, v, base: dt.datetime = _SERIAL_BASE):
    if kind is None or kind == "e":
        return None
    if name in ID_COLUMNS:
        return _number_text(v) if kind == "n" else v
    if name in TEXT_COLUMNS:
        return v
    if name == "Quantity":
        try:
            f = float(v)
        except ValueError:
            return None
        return int(f) if f.is_integer() else None
    if name == "UnitPrice":
        try:
            return float(v)
        except ValueError:
            return None
    if name == "InvoiceDate":
        if kind == "n":
            try:
                serial = float(v)
            except ValueError:
                return None
            seconds = round(serial * 86400)
            if base == _SERIAL_BASE and 1 <= serial < 60:
                # Before the fictitious 1900-02-29 the 1900 system counts one day less.
                seconds += 86400
            return base + dt.timedelta(seconds=seconds)
        try:
            return dt.datetime.fromisoformat(v.strip())
        except ValueError:
            return None
    return v


def decode_workbook(content: bytes) -> list[dict]:
    """Rows of the first sheet as dicts of the order columns; header from row 1.

    Raises :class:`UnreadableWorkbook` when the bytes are not a readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        raise UnreadableWorkbook(f"not a zip archive: {e}") from e
    try:
        sheet_path = _first_sheet_path(z)
        base = _SERIAL_BASE_1904 if _uses_1904(z) else _SERIAL_BASE
        shared = _shared_strings(z)
        xml = z.read(sheet_path).decode("utf-8")
    except UnreadableWorkbook:
        raise
    except Exception as e:
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e
    if not re.search(rf"<{_P}sheetData\b", xml):
        raise UnreadableWorkbook("first sheet has no sheetData")
    header: dict[int, str] | None = None
    out = []
    try:
        for rm in _ROW.finditer(xml):
            body = rm.group(1) or ""
            cells = {}
            pos = 0
            for cm in _CELL.finditer(body):
                attrs, inner = cm.group(1), cm.group(2)
                ref = _attrs(attrs).get("r")
                if ref:
                    mm = _REF_COL.match(ref)
                    pos = _col_index(mm.group(1)) if mm else pos
                cells[pos] = _cell_value(attrs, inner, shared)
                pos += 1
            if header is None:
                header = {i: (v if kind == "s" else _number_text(v or "")) for i, (kind, v) in cells.items() if kind}
                continue
            row = dict.fromkeys(ORDER_COLUMNS)
            for i, name in header.items():
                if name in row and i in cells:
                    kind, v = cells[i]
                    row[name] = _convert(name, kind, v, base)
            out.append(row)
    except (IndexError, ValueError, OverflowError) as e:
        raise UnreadableWorkbook(f"bad cell: {type(e).__name__}: {e}") from e
    if header is None:
        raise UnreadableWorkbook("first sheet is empty")
    return out


def _decode_batches(batches):
    import pyarrow as pa

    schema = pa.schema(
        [
            ("InvoiceNo", pa.string()),
            ("StockCode", pa.string()),
            ("Description", pa.string()),
            ("Quantity", pa.int64()),
            ("InvoiceDate", pa.timestamp("us")),
            ("UnitPrice", pa.float64()),
            ("CustomerID", pa.string()),
            ("Country", pa.string()),
            ("source_path", pa.string()),
            ("is_status", pa.bool_()),
            ("readable", pa.bool_()),
            ("data_rows", pa.int64()),
            ("reason", pa.string()),
        ]
    )
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content").to_pylist()
        for path, content in zip(paths, contents):
            rows: list[dict] = []
            reason = None
            if not path.endswith(".xlsx"):
                reason = "not an .xlsx file"
            elif content is None:
                reason = "no content"
            else:
                try:
                    rows = decode_workbook(content)
                except UnreadableWorkbook as e:
                    reason = str(e) or "unreadable workbook"
            status = {c: None for c in ORDER_COLUMNS}
            status.update(
                source_path=path,
                is_status=True,
                readable=reason is None,
                data_rows=len(rows) if reason is None else None,
                reason=reason,
            )
            cols = {name: [r[name] for r in rows] + [None] for name in ORDER_COLUMNS}
            cols["source_path"] = [path] * (len(rows) + 1)
            cols["is_status"] = [False] * len(rows) + [True]
            cols["readable"] = [None] * len(rows) + [status["readable"]]
            cols["data_rows"] = [None] * len(rows) + [status["data_rows"]]
            cols["reason"] = [None] * len(rows) + [reason]
            yield pa.RecordBatch.from_pydict(cols, schema=schema)


def decode_workbook_files(files: DataFrame) -> DataFrame:
    """Decode every workbook of a file listing (``path``, ``content``).

    Returns data rows (``is_status`` false) and one status row per file
    (``is_status`` true, with ``readable``, ``data_rows`` and ``reason``).
    """
    listing = files.select("path", "content")
    parallel = listing.sparkSession.sparkContext.defaultParallelism
    # A workbook is decoded whole by one task. A listing read in fewer splits
    # than there are task slots is spread over them first; a large listing
    # already arrives in many splits and is decoded where it is read.
    if listing.rdd.getNumPartitions() < parallel:
        n_files = listing.count()
        listing = listing.repartition(max(1, min(n_files, 4 * parallel)))
    return listing.mapInArrow(_decode_batches, DECODED_SCHEMA)


def landing_date(path_col: F.Column) -> F.Column:
    """Date of the ``dt=YYYY-MM-DD`` folder in a landing path; null without one or when it is no date."""
    return F.try_to_date(F.regexp_extract(path_col, _DT_FOLDER.pattern, 1), "yyyy-MM-dd")


def raw_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("is_status")).select(*ORDER_COLUMNS, "source_path")


def file_status(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("is_status")).select(
        F.col("source_path").alias("path"), "readable", "data_rows", "reason"
    )
