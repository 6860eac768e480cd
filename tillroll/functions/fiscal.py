"""Normalize and validate 44-digit receipt access keys and 14-digit branch tax IDs (CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    get,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring,
    when,
    zip_with,
)

from tillroll.functions.columns import ColumnOrName, as_column

# Weights for the first 43 digits of an access key, cycling from 2 to 9 starting at the right.
_CHECK_DIGIT_WEIGHTS = [2 + position % 8 for position in reversed(range(43))]


def normalize_access_key(access_key: ColumnOrName) -> Column:
    """Remove the spaces often printed in an access key; return null if the result is empty."""
    return nullif(replace(as_column(access_key), lit(" ")), lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]", "")


def normalize_cnpj(cnpj: ColumnOrName) -> Column:
    """Strip non-digits from a CNPJ; return null unless exactly 14 digits remain."""
    digits = extract_digits(cnpj)
    return when(length(digits) == 14, digits)


def extract_cnpj_root(cnpj: ColumnOrName) -> Column:
    """Return the eight-digit CNPJ root shared by all branches of a company."""
    return substring(normalize_cnpj(cnpj), 1, 8)


def compute_check_digit(key: ColumnOrName) -> Column:
    """Compute the modulo-11 check digit from the first 43 digits of an access key."""
    digits = split(substring(key, 1, len(_CHECK_DIGIT_WEIGHTS)), "").try_cast(
        "array<int>"
    )
    weighted = zip_with(
        digits, lit(_CHECK_DIGIT_WEIGHTS), lambda digit, weight: digit * weight
    )
    remainder = aggregate(weighted, lit(0), lambda acc, x: acc + x) % 11
    return get(lit([0 if r < 2 else 11 - r for r in range(11)]), remainder)


def access_key_status(access_key: ColumnOrName, cnpj: ColumnOrName) -> Column:
    """Return ``ok`` or the first failed validation: presence, format, check digit or CNPJ match."""
    key = normalize_access_key(access_key)
    return (
        when(key.isNull(), "missing")
        .when(~key.rlike(r"\A[0-9]{44}\z"), "bad_format")
        .when(
            substring(key, 44, 1).try_cast("int") != compute_check_digit(key),
            "bad_check_digit",
        )
        .when(normalize_cnpj(cnpj) != substring(key, 7, 14), "cnpj_mismatch")
        .otherwise("ok")
    )
