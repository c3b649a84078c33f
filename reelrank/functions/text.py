"""Expressions for parsing ids, years and delimited fields from raw text.

Patterns use possessive quantifiers to avoid backtracking, so matching is linear in line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a 64-bit integer.
ID_DIGITS = "[0-9]{1,18}"

PERSON_PREFIX = "nm"

_QUOTED_BODY = '(?:[^"]++|"")*+'


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches the entire `text`."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string of 1-18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(matches_fully(text, ID_DIGITS), text.try_cast("bigint"))


def parse_person_id(credit: Column, strict: bool = False) -> Column:
    """Parse the numeric id from a masked person name, e.g. 'nm0000123' -> 123.

    A malformed credit returns null, or fails the job if `strict` is set.
    """
    person_id = parse_id(F.trim(F.replace(credit, F.lit(PERSON_PREFIX))))
    if strict:
        return F.coalesce(
            person_id, F.raise_error(F.format_string("bad person id: %s", credit))
        )
    return person_id


def tokenize_title(title: Column) -> Column:
    """Split a title into ordered lowercase alphanumeric tokens, ignoring years in parentheses."""
    without_year = F.regexp_replace(title, r"\([0-9]{4}[-0-9]*+\)", " ")
    # U+0130 and U+03A3 are the only capitals that do not lowercase to a single fixed character.
    lowercased = F.lower(F.translate(without_year, "İΣ", "iσ"))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def year_in_title(title: Column) -> Column:
    """Extract the last four-digit number that directly follows an opening parenthesis."""
    years = F.regexp_extract_all(title, F.lit(r"\(([0-9]{4})(?![0-9])"))
    return F.try_element_at(years, F.lit(-1)).cast("int")


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited line into fields, preserving quotes.

    A field that starts with a double quote may contain the separator before its closing quote.
    """
    escaped = re.escape(separator)
    field_pattern = f'{escaped}((?:"{_QUOTED_BODY})?+[^{escaped}]*+)'
    return F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field_pattern))


def is_quoted(field: Column) -> Column:
    """Check whether `field` is enclosed in double quotes, with inner quotes escaped by doubling."""
    return matches_fully(field, f'"{_QUOTED_BODY}"')


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones, keeping any text after the closing quote."""
    pattern = f'(?s)"({_QUOTED_BODY})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
