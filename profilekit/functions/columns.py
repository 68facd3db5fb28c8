"""Column expressions of the flat profile and its checks.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around emails before matching.
WHITESPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(title: Column | str, first: Column | str, last: Column | str) -> Column:
    """Title, first and last name joined by single spaces; null if any part is."""
    return F.concat(_col(title), F.lit(" "), _col(first), F.lit(" "), _col(last))


def street_line(number: Column | str, name: Column | str) -> Column:
    """House number in decimal, a space, the street name; null if either is."""
    return F.concat(_col(number).cast("string"), F.lit(" "), _col(name))


def timezone_label(offset: Column | str, description: Column | str) -> Column:
    """UTC offset text, a space, the description; null if either is."""
    return F.concat(_col(offset), F.lit(" "), _col(description))


def email_domain(email: Column | str) -> Column:
    """Text after the last '@'; the whole email when it has none."""
    return F.substring_index(_col(email), "@", -1)


def full_address(
    street: Column | str,
    city: Column | str,
    state: Column | str,
    postcode: Column | str,
    country: Column | str,
) -> Column:
    """Address parts joined by ', ', leaving out null parts (empty when all are)."""
    return F.concat_ws(
        ", ", _col(street), _col(city), _col(state),
        _col(postcode).cast("string"), _col(country),
    )


def normalized_email(email: Column | str) -> Column:
    """Email trimmed of surrounding white space and lower-cased; null if empty."""
    cleaned = F.lower(F.btrim(_col(email), F.lit(WHITESPACE)))
    return F.when(cleaned != "", cleaned)


def birth_date(birthdate: Column | str) -> Column:
    """The first ten characters read as a yyyy-MM-dd calendar date, else null."""
    head = F.substring(_col(birthdate), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(born: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``born`` to ``as_of`` (dates), by the yyyymmdd rule.

    A 29 February birthday is reached on 1 March in common years.
    """
    diff = _yyyymmdd(_col(as_of)) - _yyyymmdd(_col(born))
    return F.floor(diff / F.lit(10000)).cast("int")


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))

