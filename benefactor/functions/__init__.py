"""Column expressions: each takes and returns a ``pyspark.sql.Column``."""

from benefactor.functions.text import NA_TOKENS, EDGE_SPACE, clean_text, strip_edges
from benefactor.functions.email import EMAIL_PATTERN, normalize_email, email_domain
from benefactor.functions.salutation import TITLE_BY_SALUTATION, ALLOWED_TITLES, normalize_salutation
from benefactor.functions.dates import (
    parse_created_date,
    parse_donation_time,
    format_timestamp,
    format_created_at,
    utc_date,
    ntz_epoch_seconds,
)
from benefactor.functions.money import AMOUNT_PATTERN, parse_amount, format_currency
from benefactor.functions.tags import split_tags, map_tags_with, dedupe_tags, concat_tags
from benefactor.functions.records import classify_constituent, label_background

__all__ = [
    "NA_TOKENS",
    "EDGE_SPACE",
    "clean_text",
    "strip_edges",
    "EMAIL_PATTERN",
    "normalize_email",
    "email_domain",
    "TITLE_BY_SALUTATION",
    "ALLOWED_TITLES",
    "normalize_salutation",
    "parse_created_date",
    "parse_donation_time",
    "format_timestamp",
    "format_created_at",
    "utc_date",
    "ntz_epoch_seconds",
    "AMOUNT_PATTERN",
    "parse_amount",
    "format_currency",
    "split_tags",
    "map_tags_with",
    "dedupe_tags",
    "concat_tags",
    "classify_constituent",
    "label_background",
]
