"""Email standardization: clean, lower-case, then check the address shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text

# Accepted address shape, matched against the whole lower-cased value:
# local part, '@', domain labels, '.', a top-level domain of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}$"


def normalize_email(c: Column | str) -> Column:
    """Standardized address, or null when missing or not address-shaped.

    Misspelt domains pass unchanged: only the shape is checked.
    """
    e = F.lower(clean_text(c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def email_domain(standardized: Column | str) -> Column:
    """Text after the '@' of an already standardized address."""
    c = F.col(standardized) if isinstance(standardized, str) else standardized
    return F.substring_index(c, "@", -1)
