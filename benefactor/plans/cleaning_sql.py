"""Reference SQL (DuckDB) for the cleaning jobs of :mod:`benefactor.plans.cleaning`."""

from benefactor.plans.duckdb_expr import (
    amount,
    clean,
    created_date,
    currency,
    donation_ts,
    email,
    salutation,
    split_tags,
    ts_text,
)
from benefactor.sources.csv_export import CONSTITUENT_COLUMNS

_IMPORT_COLUMNS = [c for c in CONSTITUENT_COLUMNS if c != "gender"]

CLEAN_TEXT_SQL = (
    "SELECT source_row, "
    + ", ".join(f"{clean(c)} AS {c}" for c in CONSTITUENT_COLUMNS)
    + " FROM constituents"
)

NORMALIZE_EMAIL_SQL = f"SELECT source_row, {email('email')} AS email FROM constituent_emails"

NORMALIZE_SALUTATION_SQL = f"SELECT source_row, {salutation('salutation')} AS cb_title FROM constituents"

LABEL_BACKGROUND_SQL = f"SELECT source_row, 'Job Title: ' || {clean('title')} AS background FROM constituents"

PARSE_CREATED_DATE_SQL = f"""SELECT source_row, {created_date('v', True)} AS created
FROM (SELECT source_row, {clean('date_entered')} AS v FROM constituents)"""

PARSE_DONATION_TIME_SQL = f"""SELECT source_row, {donation_ts('v', True)} AS ts
FROM (SELECT source_row, {clean('donation_date')} AS v FROM donations)"""

FORMAT_TIMESTAMP_SQL = f"""SELECT source_row, {ts_text(donation_ts('v', True))} AS ts_text
FROM (SELECT source_row, {clean('donation_date')} AS v FROM donations)"""

PARSE_AMOUNT_SQL = f"""SELECT source_row, {amount('v', True)} AS amount
FROM (SELECT source_row, {clean('donation_amount')} AS v FROM donations)"""

FORMAT_CURRENCY_SQL = f"""SELECT source_row, {currency(amount('v', True))} AS amount_text
FROM (SELECT source_row, {clean('donation_amount')} AS v FROM donations)"""

CONFORM_COLUMNS_SQL = (
    "SELECT source_row, "
    + ", ".join(f"{clean(c)} AS {c}" for c in _IMPORT_COLUMNS)
    + " FROM constituents"
)

NORMALIZE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, source_row, {clean('patron_id')} AS patron_id FROM {t}"
    for t in ("constituents", "constituent_emails", "donations")
)

SPLIT_TAGS_SQL = f"SELECT source_row, {split_tags('tags')} AS tags FROM constituents"

SALUTATION_MAPPING_AUDIT_SQL = f"""SELECT salutation, {salutation('salutation')} AS cb_title, count(*) AS rows
FROM (SELECT {clean('salutation')} AS salutation FROM constituents) GROUP BY salutation"""

UNPARSED_CREATED_DATES_SQL = f"""SELECT value, count(*) AS rows
FROM (SELECT {clean('date_entered')} AS value FROM constituents)
WHERE value IS NOT NULL AND {created_date('value')} IS NULL
GROUP BY value"""
