"""Amount parsing and monetary sums that do not depend on row order.

Amounts are summed in fixed-point *units* of 1/10,000. Receipt amounts are whole numbers of units
and doubles add integers exactly, so totals are as exact as decimals (up to 2^53 units) at the
speed of doubles, and overflow cannot fail a job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    translate,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column


def comma_decimal(text: ColumnOrName) -> Column:
    """Parse text like ``'7,99'`` as a double. Invalid text, including ``'1.234,56'``, is null."""
    return replace(as_column(text), lit(","), lit(".")).try_cast("double")


def grouped_decimal(text: ColumnOrName) -> Column:
    """Parse an exact ``decimal(18,4)``, allowing thousands separators and a currency symbol.

    If the text contains a comma, dots are thousands separators; otherwise a dot is the decimal
    separator. Values that would not fit without rounding return null.
    """
    stripped = regexp_replace(replace(as_column(text), lit(" ")), r"\AR\$", "")
    normalized = when(stripped.contains(","), translate(stripped, ",.", ".")).otherwise(
        stripped
    )
    matched = regexp_extract(normalized, r"\A[+-]?[0-9]{1,14}(\.[0-9]{1,4})?\z", 0)
    return matched.try_cast("decimal(18,4)")


def is_finite(amount: ColumnOrName) -> Column:
    """Return true if finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(amount) < math.inf


def is_positive(amount: ColumnOrName) -> Column:
    """Return true for a finite, positive amount. Written to allow predicate pushdown."""
    return (as_column(amount) > 0) & (as_column(amount) < math.inf)


def to_money_units(amount: ColumnOrName) -> Column:
    """Convert to ten-thousandths, removing floating-point error. Null or non-finite becomes 0."""
    return when(is_finite(amount), rint(as_column(amount) * 1e8) / 1e4).otherwise(0.0)


def units_to_cents(units: ColumnOrName) -> Column:
    """Convert units to whole cents, rounding half away from zero."""
    return F.round(as_column(units) / 100)


def units_to_amount(units: ColumnOrName) -> Column:
    """Convert units to an amount rounded to the nearest cent."""
    return units_to_cents(units) / 100


def total_spend(amount: ColumnOrName) -> Column:
    """Sum the finite amounts in a group and round to the nearest cent."""
    return units_to_amount(F.sum(to_money_units(amount)))
