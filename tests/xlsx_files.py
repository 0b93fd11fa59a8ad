"""A minimal XLSX writer for tests: builds small workbooks cell by cell.

Cells are given as {(row, col): value} per sheet, 0-based. Strings go to the
shared-strings part (or inline when `inline=True`), numbers and booleans are
written as values, and `datetime.date` values as serial days under a date style.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from functools import lru_cache
from operator import itemgetter
from xml.sax.saxutils import escape

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_EPOCH = dt.date(1899, 12, 30)
_place = itemgetter(0)


@lru_cache(maxsize=None)
def col_letters(col: int) -> str:
    out = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def _styles() -> str:
    # style 0: general; style 1: built-in date format 14; style 2: custom "dd mmm yyyy"; style 3: custom "0.00"
    return (
        f'<styleSheet xmlns="{_NS}"><numFmts count="2"><numFmt numFmtId="164" formatCode="dd mmm yyyy"/>'
        '<numFmt numFmtId="165" formatCode="0.00"/></numFmts>'
        '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
    )


def write_workbook(path: str, sheets: dict[str, dict[tuple[int, int], object]], inline: bool = False, custom_dates: bool = False) -> None:
    strings: list[str] = []
    index: dict[str, int] = {}
    parts = []
    for sheet_cells in sheets.values():
        body: list[str] = []
        row = None
        for (r, c), v in sorted(sheet_cells.items(), key=_place):
            if v is None:
                continue
            if r != row:
                body.append(f'{"" if row is None else "</row>"}<row r="{r + 1}">')
                row = r
            ref = f"{col_letters(c)}{r + 1}"
            if isinstance(v, float):
                xml = f'<c r="{ref}" s="3"><v>{float(v)!r}</v></c>'
            elif isinstance(v, bool):
                xml = f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
            elif isinstance(v, int):
                xml = f'<c r="{ref}" s="3"><v>{v}</v></c>'
            elif isinstance(v, dt.date):
                style = 2 if custom_dates else 1
                xml = f'<c r="{ref}" s="{style}"><v>{(v - _EPOCH).days}</v></c>'
            elif inline:
                xml = f'<c r="{ref}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>'
            else:
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                xml = f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
            body.append(xml)
        if body:
            body.append("</row>")
        parts.append(f'<worksheet xmlns="{_NS}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    names = list(sheets)
    workbook = (
        f'<workbook xmlns="{_NS}" xmlns:r="{_R}"><sheets>'
        + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{_R}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names))
        )
        + "</Relationships>"
    )
    sst = f'<sst xmlns="{_NS}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf:
        zf.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/styles.xml", _styles())
        zf.writestr("xl/sharedStrings.xml", sst)
        for i, part in enumerate(parts):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
