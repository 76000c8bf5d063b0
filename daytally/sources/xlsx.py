"""Parse the first sheet of an XLSX file inside a task, since Spark has no XLSX reader.

This module only extracts the text under the requested headers. Null handling and type conversion
are done in Spark, in :mod:`daytally.sources.workbooks`.
"""

import io
import posixpath
import string
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

from daytally.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Columns that unpack_sheets appends to a file's other columns.
SHEET_ROW_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "absent_headers": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "number_cells": pa.list_(pa.int32()),
    }
)

_ROWS_PER_BATCH = 10_000
_LARGEST_WHOLE_PART = 8 << 20
_DEFAULT_WORKBOOK_PART = "xl/workbook.xml"
# Limits of the XLSX format.
_MAX_COLUMNS = 16_384
_MAX_EXPONENT = 324

# Row number, cell text by column position, and the positions of numeric cells.
_Row = tuple[int, dict[int, str | None], list[int]]


def unpack_sheets(
    batches: Iterator[pa.RecordBatch],
    wanted: Mapping[str, tuple[int, Sequence[str]]],
    missing_texts: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with a summary row per file, plus its data rows if no header is missing.

    Args:
        wanted: Mapping from file kind to its header row number and the headers to extract.
        missing_texts: Null markers. Rows that contain only these values are skipped.
    """
    null_values = {None, *missing_texts}
    for batch in batches:
        files, rows = batch.drop_columns(["content"]), []
        for index, (kind, content) in enumerate(zip(batch["kind"], batch["content"])):
            for row in _read_file_rows(
                content.as_py(), *wanted[kind.as_py()], null_values
            ):
                rows.append((index, *row))
                if len(rows) == _ROWS_PER_BATCH:
                    yield _to_record_batch(files, rows)
                    rows = []
        if rows:
            yield _to_record_batch(files, rows)


def _to_record_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    file_indexes, *columns = zip(*rows)
    batch = files.take(list(file_indexes))
    for field, values in zip(SHEET_ROW_SCHEMA, columns):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _read_file_rows(
    content: bytes, header_row: int, headers: Sequence[str], null_values: set
) -> list[tuple]:
    """Return a file's summary row followed by its data rows.

    Rows are buffered because a corrupt file must produce no data rows, even if it fails at the end.
    """
    positions, rows = {}, []
    try:
        for row_number, cells, numeric_positions in _iter_first_sheet_rows(
            ZipFile(io.BytesIO(content))
        ):
            if row_number == header_row:
                found_headers = {
                    text and text.strip(" "): pos
                    for pos, text in sorted(cells.items())[::-1]
                }
                positions = {
                    header: found_headers[header]
                    for header in headers
                    if header in found_headers
                }
            elif row_number > header_row and not null_values.issuperset(cells.values()):
                selected_positions = positions.values()
                number_cells = [
                    index
                    for index, pos in enumerate(selected_positions)
                    if pos in numeric_positions
                ]
                rows.append(
                    (
                        None,
                        None,
                        None,
                        row_number,
                        list(map(cells.get, selected_positions)),
                        number_cells,
                    )
                )
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise at any layer, from the ZIP to a cell, and must not fail the task.
        return [(f"{type(error).__name__}: {error}", None, None, None, None, None)]
    missing_headers = sorted(set(headers) - set(positions))
    return [
        (None, missing_headers, len(rows), None, None, None),
        *([] if missing_headers else rows),
    ]


def _iter_first_sheet_rows(archive: ZipFile) -> Iterator[_Row]:
    workbook_path = _DEFAULT_WORKBOOK_PART
    if workbook_path not in archive.namelist():
        workbook_path = _read_relationships(archive, "")["officeDocument"]
    part_paths = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    sheet_path = next(
        part_paths[value] for name, value in first_sheet.items() if name.endswith("}id")
    )
    shared_strings = []
    if part_paths.get("sharedStrings") in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
        ]

    row_number = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        yield row_number, *_parse_cells(row, shared_strings)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    part_paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        part_paths[rel.get("Id")] = part_paths[posixpath.basename(rel.get("Type"))] = (
            path
        )
    return part_paths


def _iter_elements(
    archive: ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements with the given tag name.

    Small parts are parsed in one go, which is faster. Large parts are streamed to limit memory use.
    """
    if archive.getinfo(part).file_size <= _LARGEST_WHOLE_PART:
        root = ElementTree.fromstring(archive.read(part))
        yield from root.iter(_get_namespace(root) + name)
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(f"}}{name}"):
                yield element
                element.clear()


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> tuple[dict, list[int]]:
    cell_tag, value_tag, string_tag = (
        _get_namespace(row) + name for name in ("c", "v", "is")
    )
    cells, numeric_positions, position = {}, [], -1
    for cell in row.findall(cell_tag):
        position = _position(address) if (address := cell.get("r")) else position + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(string_tag)))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "n" and text:
            text = _normalize_decimal(text)
            numeric_positions.append(position)
        cells[position] = text
    return cells, numeric_positions


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _position(address: str) -> int:
    position = 0
    for letter in address.rstrip(string.digits):
        position = position * 26 + string.ascii_uppercase.index(letter) + 1
    if not 0 < position <= _MAX_COLUMNS:
        raise ValueError(f"{address!r} is no cell address")
    return position - 1


def _normalize_decimal(text: str) -> str:
    """Normalize a numeric string, so that ``101.0`` and ``1.01E2`` both become ``101``."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    if abs(number.adjusted()) > _MAX_EXPONENT:
        return text
    fixed_point = format(number or Decimal(0), "f")
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
