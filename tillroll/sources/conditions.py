"""Build standard SQL predicates to push down to a database."""

from __future__ import annotations

from collections.abc import Sequence


def sql_string_literal(text: str) -> str:
    """Quote text as an SQL string literal, escaping embedded single quotes."""
    return "'" + text.replace("'", "''") + "'"


def contains_like(column: str, pattern: str) -> str:
    """Build a predicate matching the lowercased column to a ``functions.patterns.like_pattern``."""
    if set(pattern) == {"%"}:
        return f'"{column}" IS NOT NULL'
    return contains_like_expression(
        column, sql_string_literal(pattern), has_escapes="\\" in pattern
    )


def contains_like_expression(
    column: str, expression: str, *, has_escapes: bool = True
) -> str:
    """Build a ``contains_like`` predicate whose pattern is an SQL expression."""
    return f'LOWER("{column}") LIKE {expression}' + (
        " ESCAPE '\\'" if has_escapes else ""
    )


def any_of(predicates: Sequence[str]) -> str:
    """Combine the distinct predicates with OR. An empty sequence matches no rows."""
    return (
        " OR ".join(f"({predicate})" for predicate in dict.fromkeys(predicates))
        or "1 = 0"
    )


def make_disjoint(predicates: Sequence[str]) -> list[str]:
    """Make predicates mutually exclusive by excluding rows matched by any earlier predicate.

    CASE treats NULL as "not matched", whereas a plain NOT would propagate it and drop the row.
    It also short-circuits, so earlier predicates are evaluated only on rows that match this one.
    """
    return [
        f"CASE WHEN {predicate} THEN CASE WHEN {any_of(predicates[:index])} THEN 0 ELSE 1 END "
        "ELSE 0 END = 1"
        for index, predicate in enumerate(predicates)
    ]
