"""Slow, pure-Python reference implementations of the file readers and type inference rules."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from html import unescape

from tarjetero.functions.text import MISSING_MARKERS, normalize_name

Record = dict[str, str | None]


def parse_csv(text: str, sep: str = ",") -> tuple[list[list[str]], bool]:
    """Parse CSV character by character. Return complete records and whether all quotes are closed."""
    records = []
    fields = []
    field = ""
    state = "record"
    for token in re.findall(r"(?s)\r\n|.", text.removeprefix("\ufeff")):
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif token == sep:
            fields = [*fields, field]
            field = ""
            state = "field"
        elif token not in ("\n", "\r\n"):
            field, state = field + token, "plain"
        elif state != "record":
            records.append([*fields, field])
            fields, field, state = [], "", "record"
    if state not in ("record", "quoted"):
        records.append([*fields, field])
    return records, state != "quoted"


def read_csv(
    file_name: str, content: bytes, sep: str = ","
) -> tuple[str, list[str], list[Record]]:
    """Return a CSV file's status, raw headers and records. Rejected files have no records."""
    try:
        rows, quotes_closed = parse_csv(content.decode(), sep)
    except UnicodeDecodeError:
        rows, quotes_closed = None, False
    raw_headers = rows[0] if rows else []
    headers = [normalize_name(header) for header in raw_headers]
    checks = {
        "extension": not file_name.lower().endswith(".csv"),
        "encoding": rows is None,
        "empty": quotes_closed and not rows,
        "quote": not quotes_closed,
        "header": len(set(headers)) < len(headers),
        "fields": any(len(row) > len(headers) for row in rows or []),
    }
    for status, failed in checks.items():
        if failed:
            return status, raw_headers, []
    non_null_values = (
        {h: v for h, v in zip(headers, row) if v not in MISSING_MARKERS}
        for row in rows[1:]
    )
    return (
        "ok",
        raw_headers,
        [dict.fromkeys(headers) | values for values in non_null_values],
    )


def read_workbook(
    file_name: str, content: bytes
) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return the cells of each sheet. Supports only the simple workbooks in the test tables."""
    if not file_name.lower().endswith(".xlsx") or not zipfile.is_zipfile(
        io.BytesIO(content)
    ):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        part.removeprefix("xl/"): archive.read(part).decode()
        for part in archive.namelist()
    }
    rel_targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    shared_strings = re.findall(r"(?s)<si>(.*?)</si>", "".join(parts.values()))

    def parse_cell_value(attributes: str, body: str) -> str:
        text = unescape(re.sub(r"<[^>]*>", "", body))
        if 't="s"' in attributes:
            return parse_cell_value("", shared_strings[int(text)])
        if text and re.search(r's="[12]"', attributes):
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(Decimal(text) * 86400))
            )
        return "" if 't="e"' in attributes else text

    def parse_cells(xml: str) -> dict[tuple[int, int], str]:
        matches = re.findall(r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', xml)
        values = {
            (int(row), ord(letter) - 64): parse_cell_value(*cell)
            for letter, row, *cell in matches
        }
        return {
            position: text
            for position, text in values.items()
            if text not in MISSING_MARKERS
        }

    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["workbook.xml"])
    return {sheet: parse_cells(parts[rel_targets[rel_id]]) for sheet, rel_id in sheets}


def get_sheet_records(cells: dict[tuple[int, int], str]) -> list[Record]:
    """Return a sheet's rows as records keyed by the headers in row 1."""
    headers = {
        column: normalize_name(text)
        for (row, column), text in cells.items()
        if row == 1
    }
    records: dict[int, Record] = {}
    for (row, column), text in cells.items():
        if row > 1 and column in headers:
            records.setdefault(row, {})[headers[column]] = text
    return list(records.values()) if len(set(headers.values())) == len(headers) else []


def integer(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is invalid or out of range."""
    if (
        text
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def amount(text: str | None) -> Decimal | None:
    """Parse a DECIMAL(20,5) value, returning None if it is invalid or out of range."""
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    number = Decimal(text)
    if number.copy_abs() >= Decimal("999999999999999.999995"):
        return None
    return number.quantize(Decimal("0.00001"), ROUND_HALF_UP, Context(prec=40)) + 0


def infer_column_type(values: list[str | None]) -> str:
    """Infer a column's storage type from its string values."""
    values = [value for value in values if value is not None]
    if all(17 <= len(value) <= 19 for value in values) and any(
        value[0] == "0" for value in values
    ):
        return "STRING"
    for data_type, parse in (("BIGINT", integer), ("DECIMAL(20,5)", amount)):
        if values and None not in map(parse, values):
            return data_type
    return "STRING"


def expected_text_rows(records: list[Record], column_names: list[str]) -> list[tuple]:
    """Return the rows expected after loading ``records``, with values formatted as strings."""
    parsers = {"BIGINT": integer, "DECIMAL(20,5)": amount, "STRING": without_pipes}
    columns = []
    for name in column_names:
        values = [record.get(name) for record in records]
        parse = parsers[infer_column_type(values)]
        columns.append([value and str(parse(value)) for value in values])
    return list(zip(*columns))


def without_pipes(text: str | None) -> str | None:
    """Replace pipes with spaces."""
    return text and text.replace("|", " ")
