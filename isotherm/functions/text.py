"""String extraction and validation helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, substring, trim

# Every character with the Unicode property White_Space. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

COUNTRY_PATTERN = "[A-Z]{2}"
STATION_ID_PATTERN = COUNTRY_PATTERN + "[A-Z0-9]{9}"


def is_country_code(code: str | None) -> bool:
    return code is not None and re.fullmatch(COUNTRY_PATTERN, code) is not None


def extract_country_code(station_id: Column | str = "station_id") -> Column:
    """Return the first two characters of a station id, without validation or normalisation."""
    return substring(station_id, 1, 2)


def in_country(country: str | None) -> Column:
    """Build a pushdown-friendly country predicate on ``station_id``; ``None`` matches all rows."""
    return lit(True) if country is None else col("station_id").startswith(country)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs."""
    return btrim(text, lit(WHITE_SPACE))


def extract_fixed_width_field(line: Column | str, start: int, end: int) -> Column:
    """Extract and trim positions ``start`` to ``end`` (1-based, inclusive); empty past line end."""
    return strip(substring(line, start, end - start + 1))


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
