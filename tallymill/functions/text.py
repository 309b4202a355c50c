"""Expressions for tokenization, label formatting and small lookups."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    create_map,
    format_string,
    isnotnull,
    lit,
    lower,
    split,
    try_element_at,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column


def split_words(text: ColumnOrName) -> Column:
    """Lowercase the text and split it into words on Unicode whitespace."""
    return array_remove(split(lower(text), r"\p{IsWhite_Space}"), "")


def numbered_label(prefix: str, number: ColumnOrName, digits: int = 0) -> Column:
    """Append an integer to ``prefix``, zero-padded to at least ``digits`` digits. Nulls are preserved."""
    number = as_column(number)
    if digits:
        return when(
            isnotnull(number),
            concat(lit(prefix), format_string(f"%0{digits}d", number)),
        )
    return concat(lit(prefix), number.cast("string"))


def look_up(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small mapping, returning null for missing keys."""
    map_expr = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(map_expr, as_column(key))
