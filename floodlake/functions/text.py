"""Text recoding and normalisation as built-in column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def recode_passthrough(c: Column | str, mapping: Mapping) -> Column:
    """Replace listed values exactly (case and spaces count); keep all others."""
    c = _col(c)
    if not mapping:
        return c
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), c)


def recode_default(c: Column | str, mapping: Mapping, default: str = "Unknown") -> Column:
    """Map listed values exactly; every other value, null included, gets the default."""
    c = _col(c)
    if not mapping:
        return F.lit(default)
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), F.lit(default))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Unlike ``initcap``, which splits on spaces only, a hyphen, apostrophe or digit
    also starts a new word, as in Python's ``str.title``.
    """
    chars = F.split(F.lower(_col(c)), "")
    letter = "\\p{L}"
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            ch.rlike(letter) & ((i == 0) | ~F.element_at(chars, i).rlike(letter)), F.upper(ch)
        ).otherwise(ch),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def before_first(c: Column | str, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def strip_literal(c: Column | str, literal: str) -> Column:
    """Remove every occurrence of a literal text; nothing is trimmed."""
    return F.replace(_col(c), F.lit(literal), F.lit(""))


def decimal_text(c: Column | str) -> Column:
    """A double as its shortest round-trip decimal text with at least one
    fractional digit ('0.5', '2.0'); null stays null."""
    return _col(c).cast("string")
