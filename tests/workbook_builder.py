"""Builds small XLSX workbooks for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a custom number format
# whose literal text contains date format characters.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML for a cell, starting at its attributes, such as ``t="e"><v>#REF!</v>``."""


def build_workbook(
    sheets: dict[str, list[list]], settings: str = "", **overrides: str
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to rows.

    Worksheet parts are numbered in reverse order. ``overrides`` replaces XML parts by name.
    """
    shared_strings: list[str] = []

    def render_cell(value: object, address: str) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            body = value
        elif isinstance(value, str):
            shared_strings.append(value)
            body = f't="s"><v>{len(shared_strings) - 1}</v>'
        elif isinstance(value, datetime):
            body = (
                f's="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
            )
        else:
            body = f"><v>{value}</v>"
        return f'<c r="{address}" {body}</c>'

    def render_row(values: list, row_number: int) -> str:
        cells = (
            render_cell(value, f"{_column_letters(index)}{row_number}")
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheet_elements = {}, []
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"sheet{len(sheets) - index}"
        rows_xml = "".join(
            render_row(values, row_number) for row_number, values in enumerate(rows, 1)
        )
        parts[part] = sheet_xml(rows_xml)
        sheet_elements.append(f'<sheet name="{name}" r:id="{part}"/>')
    relationships = [(part, "worksheet") for part in parts]
    relationships += [("styles", "styles"), ("strings", "sharedStrings")]
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts |= {
        "styles": _STYLES_XML,
        "strings": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        "workbook": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}'
            f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
        ),
        **overrides,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _relationships_xml([("/xl/workbook", "officeDocument")])
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _relationships_xml(relationships)
        )
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}.xml", xml)
    return buffer.getvalue()


def sheet_xml(rows_xml: str) -> str:
    """Wrap row XML in a worksheet element."""
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}.xml"/>'
        for part, rel_type in targets
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
