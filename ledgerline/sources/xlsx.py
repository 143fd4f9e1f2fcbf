"""Decoding of one ``.xlsx`` workbook, run inside Spark tasks.

An ``.xlsx`` file is a zip of XML parts.  This module reads only what a sales
sheet needs: the sheet list and date system (``xl/workbook.xml``), the sheet
part each name points to (``xl/_rels/workbook.xml.rels``), shared strings, the
number formats that mark date cells (``xl/styles.xml``) and the cells of one
sheet, parsed row by row; only the texts of the wanted columns are kept.

Cell values follow what a spreadsheet reader yields, as text: shared, inline
and rich strings are their plain text; numbers are their shortest round-trip
text, whole numbers without a point; date-styled numbers are ``yyyy-MM-dd`` in
the workbook's 1900 or 1904 date system; booleans are ``True``/``False``;
formulas give their cached value; error cells and empty cells are missing.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from xml.etree.ElementTree import iterparse

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ids 14-22 and 45-47).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_FORMAT_NOISE = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|_.|\*.')


class WorkbookError(Exception):
    """The workbook cannot be read, or lacks the requested sheet."""


def column_index(letters: str) -> int:
    """1-based column number of column letters (A=1, Z=26, AA=27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def is_date_format(code: str) -> bool:
    """True when a custom number format displays a date or time."""
    stripped = _FORMAT_NOISE.sub("", code).lower()
    if stripped in ("general", ""):
        return False
    return re.search(r"[dmyhs]", stripped) is not None


def number_text(value: str) -> str:
    """Shortest round-trip text of a stored number; whole numbers without a point."""
    number = float(value)
    if number.is_integer() and abs(number) < 2**63:
        return str(int(number))
    return repr(number)


def serial_date(value: str, date1904: bool) -> str | None:
    """``yyyy-MM-dd`` of a date serial number."""
    serial = float(value)
    if date1904:
        day = EPOCH_1904 + dt.timedelta(days=serial)
    elif serial < 60:
        day = EPOCH_1900 + dt.timedelta(days=serial + 1)
    else:
        day = EPOCH_1900 + dt.timedelta(days=serial)
    return day.strftime("%Y-%m-%d")


def _text_of(element) -> str:
    """Plain text of a string item: its ``t`` parts, skipping phonetic runs."""
    parts = []
    for child in element:
        tag = child.tag
        if tag == NS_MAIN + "t":
            parts.append(child.text or "")
        elif tag == NS_MAIN + "r":
            for t in child.iter(NS_MAIN + "t"):
                parts.append(t.text or "")
    return "".join(parts)


@dataclass
class Workbook:
    """The parts of a workbook needed to read its sheets."""

    archive: zipfile.ZipFile
    sheets: dict[str, str]
    date1904: bool
    shared: list[str] = field(default_factory=list)
    date_styles: frozenset[int] = frozenset()

    @classmethod
    def open(cls, content: bytes) -> Workbook:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            names = set(archive.namelist())
            root = _parse(archive, "xl/workbook.xml")
        except (zipfile.BadZipFile, KeyError, SyntaxError) as exc:
            raise WorkbookError(f"unreadable workbook: {exc}") from exc
        pr = root.find(NS_MAIN + "workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        targets = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in _parse(archive, "xl/_rels/workbook.xml.rels").iter(NS_PKG_REL + "Relationship"):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target)
                )
                targets[rel.get("Id")] = path
        sheets = {}
        for position, sheet in enumerate(root.iter(NS_MAIN + "sheet"), start=1):
            rid = sheet.get(NS_REL + "id")
            sheets[sheet.get("name")] = targets.get(rid, f"xl/worksheets/sheet{position}.xml")
        book = cls(archive, sheets, date1904)
        if "xl/sharedStrings.xml" in names:
            book.shared = [
                _text_of(si) for si in _parse(archive, "xl/sharedStrings.xml").iter(NS_MAIN + "si")
            ]
        if "xl/styles.xml" in names:
            book.date_styles = _date_styles(_parse(archive, "xl/styles.xml"))
        return book

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str | None]]]]:
        """(1-based row number, {column number: (cell kind, text)}) for each stored row."""
        if sheet not in self.sheets:
            raise WorkbookError(f"sheet {sheet!r} not found; sheets are {sorted(self.sheets)}")
        try:
            stream = self.archive.open(self.sheets[sheet])
        except KeyError as exc:
            raise WorkbookError(f"sheet part of {sheet!r} is missing") from exc
        with stream:
            next_row = 1
            for _, element in iterparse(stream, events=("end",)):
                if element.tag != NS_MAIN + "row":
                    continue
                number = int(element.get("r") or next_row)
                next_row = number + 1
                cells: dict[int, tuple[str, str | None]] = {}
                next_col = 1
                for c in element.iter(NS_MAIN + "c"):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    kind, value = self._cell(c)
                    if value is not None:
                        cells[col] = (kind, value)
                element.clear()
                yield number, cells

    def _cell(self, c) -> tuple[str, str | None]:
        kind = c.get("t", "n")
        v = c.find(NS_MAIN + "v")
        raw = v.text if v is not None else None
        if kind == "inlineStr":
            inline = c.find(NS_MAIN + "is")
            return "string", (_text_of(inline) or None) if inline is not None else None
        if raw is None or raw == "":
            return kind, None
        if kind == "s":
            return "string", self.shared[int(raw)] or None
        if kind in ("str", "inlineStr"):
            return "string", raw
        if kind == "b":
            return "boolean", "True" if raw.strip() in ("1", "true") else "False"
        if kind == "e":
            return "error", None
        style = int(c.get("s", "0"))
        if style in self.date_styles:
            return "date", serial_date(raw, self.date1904)
        return "number", number_text(raw)


def _parse(archive: zipfile.ZipFile, name: str):
    with archive.open(name) as part:
        root = None
        for _, element in iterparse(part, events=("end",)):
            root = element
        return root


def _date_styles(styles) -> frozenset[int]:
    custom = {}
    formats = styles.find(NS_MAIN + "numFmts")
    if formats is not None:
        for fmt in formats.iter(NS_MAIN + "numFmt"):
            custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
    xfs = styles.find(NS_MAIN + "cellXfs")
    dates = set()
    if xfs is not None:
        for index, xf in enumerate(xfs.iter(NS_MAIN + "xf")):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and is_date_format(custom[fmt])):
                dates.add(index)
    return frozenset(dates)


@dataclass
class SheetTable:
    """The wanted columns of one sheet: (row number, *texts) for each row below the header."""

    sheet_found: bool
    found: list[str]
    rows: list[tuple]
    error: str | None = None


def read_sheet_table(content: bytes, sheet: str, header_row: int, wanted: Sequence[str]) -> SheetTable:
    """Header texts (left to right) and the ``wanted`` columns below the 0-based ``header_row``.

    Whatever is wrong with a workbook becomes its ``error``, and no rows come out:
    one damaged file must not stop the reading of the others.
    """
    sheet_found = False
    try:
        book = Workbook.open(content)
        sheet_found = sheet in book.sheets
        found: list[str] = []
        columns: list[int | None] = [None] * len(wanted)
        rows: list[tuple] = []
        last = header_row + 1
        for number, cells in book.rows(sheet):
            if number == header_row + 1:
                header = {col: text for col, (_, text) in sorted(cells.items(), reverse=True)}
                found = [header[col] for col in sorted(header)]
                first = {text: col for col, text in header.items()}
                columns = [first.get(name) for name in wanted]
            elif number > last and cells:
                rows.extend((gap, *[None] * len(wanted)) for gap in range(last + 1, number))
                rows.append((number, *[cells.get(col, (None, None))[1] for col in columns]))
                last = number
    except Exception as exc:
        return SheetTable(sheet_found, [], [], f"unreadable workbook: {exc or type(exc).__name__}")
    missing = [name for name in wanted if name not in found]
    if missing:
        return SheetTable(True, found, [], f"missing headers: {', '.join(missing)}")
    return SheetTable(True, found, rows)
