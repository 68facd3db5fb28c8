"""Value patterns that mark personal data, matched against whole values.

Each pattern is anchored at both ends with ``\\z`` (true end of text), so a
trailing newline never passes; values are not trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns per category:
#   email      - non-'@' non-space run, '@', the same, '.', the same
#   phone      - only digits, spaces and + - . ( ), with at least seven digits
#   birth_date - begins with dddd-dd-dd, or is exactly dd/dd/dddd
PERSONAL_PATTERNS = {
    "email": r"^[^@\s]+@[^@\s]+\.[^@\s]+\z",
    "phone": r"^[ +\-.()]*+(?:[0-9][ +\-.()]*+){7}[0-9 +\-.()]*+\z",
    "birth_date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}
CATEGORIES = list(PERSONAL_PATTERNS)

# An email address inside free text: a run of local-part characters, '@', and
# the longest run of domain characters ending in '.' and two or more letters. A
# match starts where such a run does, or where the last match ended, so a long
# run without '@' is read once.
EMAIL_IN_TEXT = r"(?:(?<![A-Za-z0-9._%+\-])|\G)[A-Za-z0-9._%+\-]++@[A-Za-z0-9.\-]*\.[A-Za-z]{2,}"


def matches(value: Column, category: str) -> Column:
    """True when the whole value fits the category's pattern."""
    return value.rlike(PERSONAL_PATTERNS[category])
