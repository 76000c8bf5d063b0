"""Spark column expressions for parsing the CSV dialect of the exports.

Cells are separated by commas and records by LF or CRLF. A cell may start with a quoted section, in
which ``""`` is an escaped quote. An unterminated quoted section runs to the end of the text. Any
other quote is a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_OPENED_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf"(?:{_OPENED_QUOTE})?+[^,]*+"
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_OPENED_QUOTE}"?+|"|\r(?!\n))++'
_LINE_ENDS = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def decode_text(content: Column) -> Column:
    """Decode UTF-8 content and strip any leading byte-order mark."""
    text = content.cast("string")
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def get_record_at(text: Column, index: int) -> Column:
    """Return the record at ``index`` without parsing the rest, or an empty string if missing."""
    return F.regexp_extract(text, rf"\A(?:{_LINE_ENDS}({_RECORD})){{{index + 1}}}+", 1)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    unquoted = F.substr(cell, F.lit(2))
    return F.when(
        cell.startswith('"'), F.regexp_replace(unquoted, '"("?)', "$1")
    ).otherwise(cell)


def ends_inside_quotes(lines: Column) -> Column:
    """Return whether complete lines, parsed from the start of a cell, end inside a quoted cell."""
    return ~lines.rlike(rf'\A(?:[^"]++|(?<![^,\n]){_OPENED_QUOTE}"|(?<=[^,\n])")*+\z')
