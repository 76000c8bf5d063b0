"""Expressions for timezone-naive (``timestamp_ntz``) timestamps.

Exports contain local times with no time zone. Spark's formatting and difference functions use the
session time zone, which shifts timestamps during a DST transition, so these expressions avoid them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.rules import RULES

_ISO_DATE_FORMAT = "yyyy-MM-dd"
_OPTIONAL_TIME_PATTERN = r"(?: \d\d:\d\d(?::\d\d)?)?"
_DATE_FIELD_PATTERNS = {"yyyy": r"(?!0000)\d\d\d\d", "MM": r"\d\d", "dd": r"\d\d"}

SECONDS_PER_DAY = 86_400
# Excel serial dates count days from this epoch. The bounds are 0001-01-01 and 10000-01-01.
_EXCEL_EPOCH = "1899-12-30"
_FIRST_SERIAL, _END_SERIAL = -693_593, 2_958_466


def parse_timestamp(
    text: Column, date_layouts: Sequence[str] = RULES.date_layouts
) -> Column:
    """Parse a date with an optional ``HH:mm`` or ``HH:mm:ss``. Unparseable text returns null.

    ``yyyy-MM-dd`` is always accepted. ``date_layouts`` adds formats with the same fields, such as
    ``dd.MM.yyyy``. Fields must be zero-padded, and the first format to yield a valid date is used.
    """
    return F.coalesce(
        *(_parse_with_format(text, fmt) for fmt in (_ISO_DATE_FORMAT, *date_layouts))
    )


def _parse_with_format(text: Column, fmt: str) -> Column:
    if any(fmt.count(field) != 1 for field in _DATE_FIELD_PATTERNS):
        raise ValueError(
            f"A date layout needs yyyy, MM and dd once each, but got {fmt!r}."
        )
    date_pattern = re.sub(
        "yyyy|MM|dd", lambda match: _DATE_FIELD_PATTERNS[match[0]], re.escape(fmt)
    )
    iso_text = text
    if fmt != _ISO_DATE_FORMAT:
        fields = [
            F.substring(text, fmt.index(field) + 1, len(field))
            for field in _DATE_FIELD_PATTERNS
        ]
        iso_text = F.concat(
            F.concat_ws("-", *fields), F.substr(text, F.lit(len(fmt) + 1))
        )
    matches_format = text.rlike(rf"\A{date_pattern}{_OPTIONAL_TIME_PATTERN}\z")
    return F.when(matches_format, iso_text.try_cast("timestamp_ntz"))


def from_serial_date(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp rounded to the second, or null if invalid."""
    seconds = F.bround(days.try_cast("decimal(27,20)") * SECONDS_PER_DAY).cast("long")
    is_in_range = seconds.between(
        _FIRST_SERIAL * SECONDS_PER_DAY, _END_SERIAL * SECONDS_PER_DAY - 1
    )
    return _start_of_day(_EXCEL_EPOCH) + F.when(is_in_range, seconds).cast(
        "interval second"
    )


def business_date(time: Column) -> Column:
    """Return the business date of a sale, using a midnight cutoff."""
    return time.cast("date")


def time_of_day(time: Column) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return F.substring(time.cast("string"), len("yyyy-MM-dd ") + 1, len("HH:mm:ss"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, or null if either is null."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in minutes, truncated toward zero; null if either is null."""
    return (seconds_between(start, end) / 60).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01, for arithmetic and bucketing."""
    return seconds_between(_start_of_day("1970-01-01"), time)


def _start_of_day(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")
