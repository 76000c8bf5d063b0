"""Pure Python CSV and XLSX readers and writers, used as a reference for Spark's results."""

import csv
import html
import io
import re
import string
import zipfile
from decimal import Decimal

from daytally.sources.layouts import NULL_MARKERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCellXml(str):
    """Raw XML following a cell's ``<c``, for cells that cannot be expressed as a Python value."""


def to_csv_text(rows, **dialect):
    """Serialize rows to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def parse_csv_records(text, headers):
    """Return each data record's values for ``headers``, with None for missing values."""
    lines = io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header_row, *records = [record for record in csv.reader(lines) if record] or [[]]
    return [
        _select_cells(dict(enumerate(header_row)), dict(enumerate(record)), headers)
        for record in records
    ]


def _select_cells(header_row, cells, headers):
    column_by_header = {
        str(header).strip(" "): column
        for column, header in reversed(header_row.items())
    }
    selected = (cells.get(column_by_header.get(header)) for header in headers)
    return tuple(None if cell in NULL_MARKERS else cell for cell in selected)


def build_workbook(rows, first_row=1, shared=False):
    """Build an XLSX file with ``rows`` in its first tab, deliberately stored as ``sheet2.xml``."""
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, RawCellXml):
            return f"<c {value}</c>"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f"<t>{html.escape(value)}</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{column}{row_number}", v)
            for column, v in zip(string.ascii_uppercase, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    def render_relationships(*targets):
        relationships = (
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def render_sheet(rows_xml):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    sheets_xml = '<sheet name="Data" r:id="r2"/><sheet name="Notes" r:id="r1"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<w xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></w>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            render_row(1, ["Not", "this", "sheet"])
        ),
        "xl/worksheets/sheet2.xml": render_sheet(
            "".join(render_row(*r) for r in enumerate(rows, first_row))
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_workbook_rows(content, layout):
    """Return a valid sample workbook's data rows keyed by row number, with numbers as Decimals."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )

    def extract_text(xml):
        return html.unescape(re.sub("<.*?>", "", xml))

    rows = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    )
    for column, row_number, attributes, xml in cells:
        text = extract_text(
            shared_strings[int(extract_text(xml))] if 't="s"' in attributes else xml
        )
        rows.setdefault(int(row_number), {})[column] = (
            text if "t=" in attributes else Decimal(text)
        )
    header_row = rows.get(layout.banner_rows + 1, {})
    if set(layout.headers.values()) - {
        str(header).strip(" ") for header in header_row.values()
    }:
        return {}
    return {
        row_number: dict(
            zip(layout.headers, _select_cells(header_row, row, layout.headers.values()))
        )
        for row_number, row in rows.items()
        if row_number > layout.banner_rows + 1 and set(row.values()) - set(NULL_MARKERS)
    }
