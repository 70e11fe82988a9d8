"""Pattern matching and text search."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, column

_SEPARATOR = "\x1f"
_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"

# Regex boundaries for whole-term matching. Java's lookbehind uses full code points only if the
# pattern contains a supplementary character, hence the alternative that never matches.
TERM_START_BOUNDARY = f"(?<!{_LETTER_OR_DIGIT})"
TERM_END_BOUNDARY = f"(?!{_LETTER_OR_DIGIT})|(?!)\U00010000"


def capture_groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Match a regex against the entire text and return its capture groups as an array.

    Returns an empty array if there is no match, and null for null input. The regex runs once,
    joining its groups with a separator; only text that already contains the separator falls back
    to the slow path of one match per group.
    """
    anchored = rf"(?s)\A(?:{pattern})\z"
    group_ids = range(1, num_groups + 1)
    joined = F.regexp_replace(
        text, anchored, "".join(f"{_SEPARATOR}${n}" for n in group_ids)
    )
    return (
        F.when(
            ~text.contains(_SEPARATOR),
            F.slice(F.split(joined, _SEPARATOR), 2, num_groups),
        )
        .when(
            text.rlike(anchored),
            F.array(*[F.regexp_extract(text, anchored, n) for n in group_ids]),
        )
        .when(text.isNotNull(), F.array().cast("array<string>"))
    )


def capture_pairs(
    text: Column, pattern: str, make_entry: Callable[[Column, Column], Column]
) -> Column:
    """Return an array with ``make_entry(group 1, group 2)`` for every regex match."""
    names, values = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)
    )
    return F.zip_with(names, values, make_entry)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether a regex matches the entire text."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def has_term(text: ColumnOrName, term: str) -> Column:
    """Check whether the text contains the term with no adjacent letter or digit. Case-sensitive."""
    term_pattern = f"{TERM_START_BOUNDARY}{re.escape(term)}{TERM_END_BOUNDARY}"
    return column(text).contains(term) & column(text).rlike(term_pattern)


def contains_like_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a SQL LIKE pattern, with ``_`` and ``%`` as wildcards."""
    return column(text).like("%" + pattern.replace("\\", "\\\\") + "%")


def escape(text: Column, characters: str) -> Column:
    """Escape each of the given characters with a backslash."""
    return F.regexp_replace(text, f"([{re.escape(characters)}])", r"\\$1")


def unescape(text: Column, characters: str) -> Column:
    """Remove the backslash before each of the given characters."""
    return F.regexp_replace(text, rf"\\([{re.escape(characters)}])", "$1")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
