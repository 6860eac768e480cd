"""Column expressions for purchase timestamps in wall-clock time.

Receipts record local time without a time zone. All timestamps here use ``timestamp_ntz``, so
they are unaffected by the session time zone and daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    trim,
    trunc,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column

_DAY = r"(?<day>\d\d)"
_MONTH = r"(?<month>\d\d)"
_YEAR = r"(?<year>(?!0000)\d{4})"
_TIME_PATTERN = r"(?<time> \d\d:\d\d:\d\d)"

# Timestamp formats found on receipts, in the order they are tried.
DATE_PATTERNS = {
    "standard": rf"{_DAY}/{_MONTH}/{_YEAR}{_TIME_PATTERN}",
    "short": rf"(?<day>\d\d?)/(?<month>\d\d?)/{_YEAR}{_TIME_PATTERN}",
    "offset": rf"{_DAY}/{_MONTH}/{_YEAR}{_TIME_PATTERN}[+-]\d\d:\d\d",
    "iso": rf"{_YEAR}-{_MONTH}-{_DAY}{_TIME_PATTERN}",
    "date_only": rf"{_DAY}/{_MONTH}/{_YEAR}(?<time>)",
}


def purchase_time(text: ColumnOrName, form: str = "standard") -> Column:
    """Strictly parse text in a ``DATE_PATTERNS`` format, by default ``dd/MM/yyyy HH:mm:ss``.

    Surrounding whitespace, other formats and invalid values such as 31 February return null.
    """
    anchored_pattern = rf"\A{DATE_PATTERNS[form]}\z"
    matched = regexp_extract(text, anchored_pattern, 0)
    iso_text = regexp_replace(
        matched, anchored_pattern, "${year}-${month}-${day}${time}"
    )
    return iso_text.try_cast("timestamp_ntz")


def repaired_purchase_time(text: ColumnOrName) -> Column:
    """Return ``struct<date_form, purchased_at>`` for the first format that parses the trimmed text.

    ``date_form`` is ``missing`` for null or blank text and ``invalid`` if every format fails.
    """
    trimmed = trim(text)

    def build_result(form: str, timestamp: Column) -> Column:
        return struct(lit(form).alias("date_form"), timestamp.alias("purchased_at"))

    null_timestamp = lit(None).cast("timestamp_ntz")
    result = when(
        trimmed.isNull() | (trimmed == ""), build_result("missing", null_timestamp)
    )
    for form in DATE_PATTERNS:
        timestamp = purchase_time(trimmed, form)
        result = result.when(timestamp.isNotNull(), build_result(form, timestamp))
    return result.otherwise(build_result("invalid", null_timestamp))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring_index(truncate_to_day(timestamp).cast("string"), "-", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
