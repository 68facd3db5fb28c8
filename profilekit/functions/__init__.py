"""Column functions: flat-profile builders, checks and personal-data patterns."""

from profilekit.functions.columns import (
    birth_date,
    completed_years,
    email_domain,
    full_address,
    full_name,
    normalized_email,
    street_line,
    timezone_label,
    utc_day,
)
from profilekit.functions.patterns import CATEGORIES, EMAIL_IN_TEXT, PERSONAL_PATTERNS, matches

__all__ = [
    "CATEGORIES",
    "EMAIL_IN_TEXT",
    "PERSONAL_PATTERNS",
    "birth_date",
    "completed_years",
    "email_domain",
    "full_address",
    "full_name",
    "matches",
    "normalized_email",
    "street_line",
    "timezone_label",
    "utc_day",
]
