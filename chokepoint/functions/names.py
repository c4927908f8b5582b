"""Helpers for normalizing names and codes from the source feeds."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    initcap,
    length,
    lit,
    lpad,
    replace,
    when,
)


def slug_to_title(slug: Column) -> Column:
    """Convert a slug to title case ('iron-ORE' to 'Iron Ore'), preserving spaces, even leading or repeated ones."""
    return initcap(replace(slug, lit("-"), lit(" ")))


def apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    """Replace a name with its alias on an exact match; otherwise leave it unchanged."""
    if not aliases:
        return name
    alias_map = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return coalesce(alias_map[name], name)


def zero_pad(code: Column, width: int) -> Column:
    """Cast a code to string and left-pad it with zeros to `width`. Longer codes are never truncated."""
    text = code.cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)
