"""SQL expression builders for literals, CASE mappings, collections and string concatenation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

NULL_STRING = "CAST(NULL AS STRING)"


def literal(value: str | date | None) -> str:
    """Build a SQL string or date literal; ``None`` becomes a null string."""
    if value is None:
        return NULL_STRING
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape the brace to prevent Spark's variable substitution on ``${name}``.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def identifier(name: str) -> str:
    """Quote a column, table or database name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def case_by_label(
    label: str, mapping: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps ``label`` to its expression in ``mapping``."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {value}" for name, value in mapping.items()
    )
    return f"CASE {label} {branches} ELSE {otherwise} END"


def map_labels(label: str, mapping: Mapping[str, str]) -> str:
    """Map ``label`` to a string literal from ``mapping``; null if there is no match."""
    return case_by_label(label, {name: literal(text) for name, text in mapping.items()})


def label_position(label: str, labels: Sequence[str]) -> str:
    """Return the 1-based position of ``label`` in ``labels``."""
    return f"array_position(array({', '.join(map(literal, labels))}), {label})"


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def filtered_array(
    candidates: Sequence[tuple[str, str]],
    limit: int | None = None,
    fallback: str | None = None,
) -> str:
    """Build an array of values from the ``(condition, value)`` pairs whose condition is true, preserving order.

    The array is truncated to ``limit`` elements. If no condition is true, it contains only ``fallback``, if given.
    """
    if fallback is not None:
        any_match = " OR ".join(f"({condition})" for condition, _ in candidates)
        candidates = [*candidates, (f"({any_match}) IS NOT TRUE", fallback)]
    items = ", ".join(
        f"IF({condition}, array({value}), array())" for condition, value in candidates
    )
    return (
        f"concat({items})" if limit is None else f"slice(concat({items}), 1, {limit})"
    )


def concat_non_null(separator: str, *parts: str) -> str:
    """Concatenate the non-null parts with ``separator``."""
    return f"concat_ws({literal(separator)}, {', '.join(parts)})"
