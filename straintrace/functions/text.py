"""Column expressions for free text. Whitespace is Unicode whitespace, including no-break spaces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collate,
    create_map,
    endswith,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substring,
    try_element_at,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
# A single anchored match is faster than `btrim` with two dozen trim characters.
_STRIP_PATTERN = r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space}|)"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return regexp_extract(text, _STRIP_PATTERN, 1)


def lowercase(text: Column | str) -> Column:
    """Lowercase `text` using Unicode rules. Plain `lower` depends on each executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def fold(text: Column | str) -> Column:
    """Strip and lowercase `text`."""
    return lowercase(strip(text))


def sample_key(column: str) -> Column:
    """Strip and lowercase a sample id for use as a join key.

    This runs on every count row, so ids that start and end in visible ASCII skip the regex.
    """
    first, last = (substring(col(column).cast("binary"), pos, 1) for pos in (1, -1))
    is_stripped = first.between(b"!", b"~") & last.between(b"!", b"~")
    return when(is_stripped, lowercase(column)).otherwise(fold(column))


def normalize(text: Column | str) -> Column:
    """Strip, lowercase, collapse whitespace and drop one trailing period. Null becomes empty."""
    collapsed = regexp_replace(fold(coalesce(text, lit(""))), _WHITESPACE_PATTERN, " ")
    return regexp_replace(collapsed, r"\.\z", "")


def null_if_any(text: Column, null_values: Sequence[str]) -> Column:
    """Replace `text` with null where it exactly matches one of `null_values`."""
    return when(~text.isin(*null_values), text)


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace whole values in one pass; values without a replacement pass through."""
    if not replacements:
        return text
    lookup = create_map(
        *(lit(value) for pair in replacements.items() for value in pair)
    )
    return coalesce(try_element_at(lookup, text), text)


def tokens(text: Column | str) -> Column:
    """Split `text` on whitespace into lowercase tokens, preserving order and duplicates."""
    return array_remove(split(lowercase(text), _WHITESPACE_PATTERN), "")


def canonicalize_tokens(text: Column | str, preferred: Sequence[str] = ()) -> Column:
    """Normalize token order, using a matching `preferred` spelling or else sorting the tokens."""
    spellings = {" ".join(sorted(spelling.split())): spelling for spelling in preferred}
    return recode(array_join(sort_array(tokens(text)), " "), spellings)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    stripped = when(endswith(line, lit("\r")), left(line, length(line) - 1))
    return coalesce(stripped, line)
