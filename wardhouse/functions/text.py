"""Column expressions for comparing, cleaning and tagging text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    split,
    substring,
    substring_index,
    trim,
    try_element_at,
    when,
)

from wardhouse.functions import ColumnOrName, as_column

# Markers that the load jobs add to stored values.
INVALID_EMAIL_SUFFIX = " (error)"
OVERLONG_PREFIX = "(ERROR) "
DELETED_MARKER = "(Deleted)"

# Possessive quantifiers prevent backtracking, so matching takes linear time on any input.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_EMAIL_PART_PATTERN = rf"{_WORD_CHAR}++(?:[.-]{_WORD_CHAR}++)*+"
EMAIL_PATTERN = (
    rf"\A(?=.*\.{_WORD_CHAR}{{2,3}}\z){_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN}\z"
)


def match_key(text: ColumnOrName) -> Column:
    """Normalise text for comparison: lowercase it and strip trailing spaces, keeping accents."""
    return lower(rtrim(text))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def truncate(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to at most ``max_length`` characters."""
    return substring(text, 1, max_length)


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type`` if it fully matches ``pattern``; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def is_valid_email(email: ColumnOrName) -> Column:
    """Return whether the address has the form ``local@domain`` with a 2-3 character TLD.

    Both parts must consist of words separated by single dots or hyphens.
    """
    return as_column(email).rlike(EMAIL_PATTERN)


def tag_invalid_email(email: ColumnOrName) -> Column:
    """Append ``INVALID_EMAIL_SUFFIX`` to invalid addresses, preserving nulls."""
    email = as_column(email)
    return when(is_valid_email(email), email).otherwise(
        concat(email, lit(INVALID_EMAIL_SUFFIX))
    )


def untag_email(email: ColumnOrName) -> Column:
    """Remove the suffix added by :func:`tag_invalid_email`."""
    return regexp_replace(email, rf"\Q{INVALID_EMAIL_SUFFIX}\E\z", "")


def tag_overlong(text: ColumnOrName, max_length: int) -> Column:
    """Trim text and prepend ``OVERLONG_PREFIX`` if it still exceeds ``max_length`` characters."""
    text = trim(text)
    return when(
        length(text) > max_length, concat(lit(OVERLONG_PREFIX), text)
    ).otherwise(text)


def has_marker(text: ColumnOrName, marker: str) -> Column:
    """Return whether the text contains ``marker``, ignoring case."""
    return lower(text).contains(marker.lower())


def mark_deleted(text: ColumnOrName) -> Column:
    """Append ``DELETED_MARKER`` unless the text already contains it."""
    text = as_column(text)
    marked = concat(text, lit(f" {DELETED_MARKER}"))
    return when(has_marker(text, DELETED_MARKER), text).otherwise(marked)


def thousands(number: ColumnOrName) -> Column:
    """Format a number with thousands separators and no decimals, e.g. ``11,323``."""
    return format_number(number, 0)


def file_name(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the name of the parent directory, or null if the path has none."""
    return nullif(try_element_at(split(path, "/"), lit(-2)), lit(""))
