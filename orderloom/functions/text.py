"""Text comparison helpers that ignore case and trailing spaces, as report users expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces for comparison and sorting."""
    return F.lower(F.rtrim(text))


def matches_name(column: str, name: str | None) -> Column:
    """Return whether the column equals ``name`` after normalization. None matches all rows."""
    return (
        F.lit(True)
        if name is None
        else normalize_text(column) == normalize_text(F.lit(name))
    )


def contains_pattern(text: Column, pattern: str | None) -> Column:
    """Match a substring case-insensitively. Only ``%`` and ``_`` are wildcards. None matches all rows."""
    return (
        F.lit(True)
        if pattern is None
        else text.ilike("%" + pattern.replace("\\", "\\\\") + "%")
    )


def remove_spaces(text: Column | str) -> Column:
    """Remove spaces (U+0020), preserving other whitespace."""
    return F.replace(text, F.lit(" "), F.lit(""))
