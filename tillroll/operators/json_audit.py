"""Audit raw receipt JSON for problems that reading with the fixed schema would hide.

Files containing exactly one JSON value of receipt objects are inspected as variants in the JVM.
Spark's parser cannot distinguish the remaining cases, because it ignores trailing data and rejects
duplicate keys. Only those files fall back to the standard library's JSON decoder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    is_variant_null,
    isnotnull,
    isnull,
    left,
    lit,
    map_entries,
    map_from_arrays,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.functions.columns import array_length
from tillroll.functions.text import strip_bom

_WHITESPACE = " \t\r\n"
_OBJECT_TYPE = "map<string,variant>"
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
# Maps ``schema_of_variant`` type name prefixes to JSON types. All other types are numeric.
_VARIANT_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "OB": "object",
    "AR": "array",
}


def with_validation_result(files: DataFrame) -> DataFrame:
    """Add a ``verdict`` struct: ``status`` (ok or the first error), ``n_receipts``, ``n_items``."""

    def count_items(acc: Column, purchase: Column) -> Column:
        return acc + array_length(_try_variant_get(purchase, "array<variant>"))

    def is_invalid_purchase(purchase: Column) -> Column:
        return (
            ~is_variant_null(purchase)
            & _try_variant_get(purchase, "array<variant>").isNull()
        )

    def validate_json(text: str) -> tuple[str, int, int]:
        status, receipts = _decode(text)
        return (
            status,
            len(receipts),
            sum(len(_get_items(receipt)) for receipt in receipts),
        )

    purchases = array_compact(
        transform("_receipts", lambda receipt: receipt["purchase"])
    )
    native_expr = struct(
        when(exists(purchases, is_invalid_purchase), "bad_purchase").otherwise("ok"),
        array_length("_receipts"),
        aggregate(purchases, lit(0).cast("bigint"), count_items),
    )
    schema = "struct<status:string,n_receipts:bigint,n_items:bigint>"
    return _with_audit_column(files, "verdict", schema, native_expr, validate_json)


def with_fields(files: DataFrame) -> DataFrame:
    """Add ``fields``: one ``<level> <JSON type> <name>`` string per receipt or item field."""

    def describe_fields(level: str, objects: Column) -> Column:
        def format_field(field: Column) -> Column:
            types = map_from_arrays(
                lit([*_VARIANT_TYPES]), lit([*_VARIANT_TYPES.values()])
            )
            dtype = types[left(schema_of_variant(field["value"]), lit(2))]
            return concat_ws(
                " ", lit(level), coalesce(dtype, lit("number")), field["key"]
            )

        return transform(flatten(transform(objects, map_entries)), format_field)

    def extract_fields(text: str) -> list[bytes]:
        receipts = _decode(text)[1]
        items = [
            item
            for receipt in receipts
            for item in _get_items(receipt)
            if isinstance(item, dict)
        ]
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return [
            f"{level} {_JSON_TYPES[type(value)]} {name}".encode(errors="replace")
            for level, objects in (("receipt", receipts), ("item", items))
            for fields in objects
            for name, value in fields.items()
        ]

    purchases = transform(
        "_receipts",
        lambda receipt: _try_variant_get(receipt["purchase"], f"array<{_OBJECT_TYPE}>"),
    )
    item_objects = array_compact(flatten(array_compact(purchases)))
    native_expr = concat(
        describe_fields("receipt", col("_receipts")),
        describe_fields("item", item_objects),
    )
    return _with_audit_column(
        files, "fields", "array<string>", native_expr, extract_fields
    )


def with_unparsed_text(files: DataFrame) -> DataFrame:
    """Add ``unread``: the text after the receipts, or the whole body if they cannot be parsed."""

    def extract_unparsed_text(text: str) -> str:
        if _decode(text)[0] in ("empty", "malformed", "not_receipts"):
            return text
        return _parse_first_json_value(text)[1]

    return _with_audit_column(files, "unread", "string", lit(""), extract_unparsed_text)


def _with_audit_column(
    files: DataFrame,
    name: str,
    kind: str,
    native_expr: Column,
    fallback: Callable[[str], object],
) -> DataFrame:
    """Add a column from ``native_expr`` over ``_receipts``, or else ``fallback`` over the body."""
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    @arrow_udf(kind)
    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [fallback(b.as_py()) if b.is_valid else None for b in bodies], arrow_type
        )

    # The sentinel is the second element only if the body is exactly one complete JSON value.
    text = strip_bom("body")
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{sentinel}"]')))
    value = col("_wrapped")
    objects = coalesce(
        _try_variant_get(value, f"array<{_OBJECT_TYPE}>", "$[0]"),
        array(_try_variant_get(value, _OBJECT_TYPE, "$[0]")),
    )
    receipts = when(_try_variant_get(value, "string", "$[1]") == sentinel, objects)
    parsed = files.withColumn("_wrapped", wrapped).withColumn("_receipts", receipts)

    # The single-element explode and the nondeterministic UDF act as optimizer barriers, so the
    # body is not parsed again for every reference to the result.
    barrier = explode(
        array(when(forall("_receipts", isnotnull), native_expr.cast(kind)))
    )
    audited = parsed.select(*files.columns, barrier.alias(name))
    fallback_expr = decode.asNondeterministic()(when(isnull(name), text))
    return audited.withColumn(name, coalesce(name, fallback_expr))


def _try_variant_get(value: Column, kind: str, path: str = "$") -> Column:
    return try_variant_get(value, path, kind)


def _parse_first_json_value(text: str) -> tuple[object, str]:
    """Return the first JSON value in ``text`` and any trailing text."""
    text = text.strip(_WHITESPACE)
    value, end = json.JSONDecoder(
        parse_int=float, parse_constant=_reject_json_constant
    ).raw_decode(text)
    return value, text[end:]


def _decode(body: str) -> tuple[str, list[dict]]:
    """Return a file's validation status and the receipts in its first JSON value."""
    if not body.strip(_WHITESPACE):
        return "empty", []
    try:
        value, trailing_text = _parse_first_json_value(body)
    except (ValueError, RecursionError):
        return "malformed", []
    receipts = value if isinstance(value, list) else [value]
    if not all(isinstance(receipt, dict) for receipt in receipts):
        return "not_receipts", []
    if trailing_text:
        return "trailing_data", receipts
    if not all(
        isinstance(receipt.get("purchase"), list | None) for receipt in receipts
    ):
        return "bad_purchase", receipts
    return "ok", receipts


def _get_items(receipt: dict) -> list:
    purchase = receipt.get("purchase")
    return purchase if isinstance(purchase, list) else []


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
