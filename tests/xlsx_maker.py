"""Build small .xlsx files for tests: a zip of the few XML parts a reader needs.

Cells are given per sheet as {(row, col): value} with 1-based positions.  A
value is a str (shared string), ("inline", text), ("rich", [runs]), a number,
("date", serial) for a date-styled number, ("bool", flag), ("error", code) or
("formula", expression, cached value).
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letters(col: int) -> str:
    out = ""
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value, shared: list[str]) -> str:
    if isinstance(value, str):
        if value not in shared:
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    if isinstance(value, bool):
        raise TypeError("use ('bool', flag)")
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    kind = value[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><t>{escape(t)}</t></r>" for t in value[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if kind == "custom_date":
        return f'<c r="{ref}" s="2"><v>{value[1]}</v></c>'
    if kind == "bool":
        return f'<c r="{ref}" t="b"><v>{1 if value[1] else 0}</v></c>'
    if kind == "error":
        return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
    if kind == "formula":
        return f'<c r="{ref}"><f>{escape(value[1])}</f><v>{value[2]!r}</v></c>'
    raise ValueError(kind)


def _sheet_xml(cells: dict[tuple[int, int], object], shared: list[str]) -> str:
    rows: dict[int, list[str]] = {}
    for (r, c), value in sorted(cells.items()):
        rows.setdefault(r, []).append(_cell(f"{col_letters(c)}{r}", value, shared))
    body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def workbook(sheets: dict[str, dict[tuple[int, int], object]], date1904: bool = False) -> bytes:
    """The bytes of an .xlsx holding the given sheets, in the given order."""
    shared: list[str] = []
    parts = {f"xl/worksheets/sheet{i}.xml": _sheet_xml(cells, shared) for i, cells in enumerate(sheets.values(), 1)}
    sheet_list = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, 1)
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{sheet_list}</sheets></workbook>'
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{PKG}">{rels}</Relationships>'
    items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{items}</sst>'
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy;@"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, '<?xml version="1.0" encoding="UTF-8"?>' + xml)
    return buffer.getvalue()
