"""Column expressions for cleaning and parsing receipt descriptions, units and names."""

from __future__ import annotations

import operator
import unicodedata
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    encode,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    translate,
    trim,
    try_element_at,
    try_validate_utf8,
    upper,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column

# A pack size such as "500G" or "1,5 L", delimited by spaces or the start or end of the string.
_PACK_SIZE_PATTERN = r"(?<![^ ])([0-9]+(?:[.,][0-9]+)?) ?(KG|G|ML|L)(?![^ ])"
# Windows-1252 characters in the byte range that Latin-1 uses for control codes.
_CP1252_ONLY_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", "ignore")


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if none of the columns is null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def all_non_empty(*texts: ColumnOrName) -> Column:
    """Return true if none of the strings is null or empty."""
    return reduce(
        operator.and_, (all_not_null(text) & (as_column(text) != "") for text in texts)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return ~all_non_empty(trim(text))


def is_barcode(code: ColumnOrName) -> Column:
    """Return true for a 13-digit barcode, the only type of item code shared across stores."""
    return as_column(code).rlike(r"\A[0-9]{13}\z")


def strip_bom(text: ColumnOrName) -> Column:
    """Remove the leading byte order mark (U+FEFF) that some programs write to files."""
    text = as_column(text)
    return when(text.startswith("\ufeff"), ltrim(text, lit("\ufeff"))).otherwise(text)


def normalize_unit(unit: ColumnOrName) -> Column:
    """Trim and uppercase a unit of measure. Null becomes an empty string."""
    return coalesce(upper(trim(unit)), lit(""))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, collapsing repeated spaces."""
    return trim(regexp_replace(lower(text), " {2,}", " "))


def distinct_words(text: ColumnOrName, min_length: int) -> Column:
    """Return the distinct lowercased words of at least ``min_length`` letters."""
    word_pattern = lit(rf"\p{{L}}{{{min_length},}}")
    return array_distinct(regexp_extract_all(lower(text), word_pattern, 0))


def contains_word(text: ColumnOrName, word: ColumnOrName) -> Column:
    """Return true if ``word`` occurs literally with no adjacent letter, number or accent."""
    escaped = regexp_replace(word, r"\p{Punct}", r"\\$0")
    word_char = r"[\p{L}\p{N}\p{M}]"
    return rlike(
        text, concat(lit(f"(?<!{word_char})"), escaped, lit(f"(?!{word_char})"))
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, whether precomposed or combining.

    Spark has no Unicode normalization, so this calls Arrow's vectorized kernel.
    """

    @arrow_udf("string")
    def strip_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{Mn}", ""
        )

    return strip_marks(lower(text))


def fix_mojibake(text: ColumnOrName) -> Column:
    """Repair UTF-8 decoded as Windows-1252: ``PÃƒO`` becomes ``PÃO``. Other text is unchanged."""
    latin1_text = translate(
        text, _CP1252_ONLY_CHARS, _CP1252_ONLY_CHARS.encode("cp1252").decode("latin-1")
    )
    # Each misdecoded character becomes two or more non-ASCII characters, all from Windows-1252.
    is_suspect = as_column(text).rlike(r"[\xc2-\xf4][^\x00-\x7f]")
    has_non_cp1252 = as_column(text).rlike(rf"[^\x00-\xff{_CP1252_ONLY_CHARS}]")
    original_bytes = when(
        is_suspect & ~has_non_cp1252, encode(latin1_text, "ISO-8859-1")
    )
    return coalesce(try_validate_utf8(original_bytes.cast("string")), text)


def repaired_text(text: ColumnOrName) -> Column:
    """Apply ``fix_mojibake``, collapse and trim whitespace, and normalize to Unicode NFC."""

    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    cleaned = trim(regexp_replace(fix_mojibake(text), r"[\s\p{Z}]+", " "))
    # Marked nondeterministic only to stop the optimizer from duplicating this in a later filter.
    return normalize_nfc.asNondeterministic()(cleaned)


def pack_size(description: ColumnOrName) -> Column:
    """Parse the last pack size as ``struct<size, base_unit>`` in ``kg`` or ``l``; null if none."""
    matches = regexp_extract_all(upper(description), lit(_PACK_SIZE_PATTERN), 0)
    last_match = try_element_at(matches, lit(-1))
    quantity = translate(
        regexp_extract(last_match, _PACK_SIZE_PATTERN, 1), ",", "."
    ).try_cast("double")
    unit = regexp_extract(last_match, _PACK_SIZE_PATTERN, 2)
    size = quantity / when(unit.isin("G", "ML"), 1000).otherwise(1)
    base_unit = when(unit.endswith("G"), "kg").when(unit.endswith("L"), "l")
    return when(
        last_match.isNotNull(), struct(size.alias("size"), base_unit.alias("base_unit"))
    )
