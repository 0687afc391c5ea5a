"""DuckDB reference SQL for the sign-off jobs."""

from benefactor.plans.duckdb_expr import KEPT_CTE, PAID, PAID_ROWS_CTE, amount, clean, created_date, email, salutation
from benefactor.plans.emails_sql import VALID_CTE
from benefactor.sources.csv_export import CONSTITUENT_COLUMNS

_PROFILED = {
    "constituents": CONSTITUENT_COLUMNS,
    "constituent_emails": ("patron_id", "email"),
    "constituent_addresses": ("patron_id", "street", "city", "postcode"),
    "donations": ("patron_id", "donation_amount", "donation_date", "payment_method", "campaign", "status"),
}


def _profile(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count(*) FILTER (v IS NULL) AS missing, count(*) FILTER (v <> raw) AS padded, count(DISTINCT v) AS distinct_values,
  (SELECT {clean(column)} AS w FROM {table} WHERE w IS NOT NULL GROUP BY w ORDER BY count(*) DESC, w LIMIT 1) AS top_value,
  coalesce((SELECT count(*) AS n FROM {table} WHERE {clean(column)} IS NOT NULL GROUP BY {clean(column)} ORDER BY n DESC LIMIT 1), 0) AS top_rows
FROM (SELECT {column} AS raw, {clean(column)} AS v FROM {table})"""


EXPORT_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, c) for t, columns in _PROFILED.items() for c in columns)

DONATION_RECONCILIATION_SQL = f"""WITH gifts AS (
  SELECT coalesce({PAID}, false) AS paid, {amount('donation_amount')} AS amount, {clean('patron_id')} AS id,
         row_number() OVER (PARTITION BY source_row) > 1 AS again
  FROM donations
),
known AS (SELECT DISTINCT {clean('patron_id')} AS id FROM constituents),
judged AS (
  SELECT *, CASE WHEN NOT paid THEN 'not_paid' WHEN amount IS NULL THEN 'no_amount' WHEN id IS NULL THEN 'no_id'
                 WHEN id NOT IN (SELECT id FROM known WHERE id IS NOT NULL) THEN 'unknown_id' ELSE 'imported' END AS outcome
  FROM gifts
)
SELECT o.outcome, count(paid) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS amount,
       count(*) FILTER (again) AS repeat_rows, CAST(coalesce(sum(amount) FILTER (again), 0) AS DECIMAL(38,6)) AS repeat_amount
FROM (SELECT unnest(['not_paid', 'no_amount', 'no_id', 'unknown_id', 'imported']) AS outcome) o LEFT JOIN judged USING (outcome)
GROUP BY o.outcome"""

GIVING_STATEMENTS_SQL = f"""WITH {PAID_ROWS_CTE}, {KEPT_CTE},
lines AS (
  SELECT DISTINCT ON (source_row) * FROM paid
  WHERE year(ts) = 2024 AND amount IS NOT NULL AND patron_id IN (SELECT patron_id FROM kept WHERE patron_id IS NOT NULL)
)
SELECT patron_id, row_number() OVER w AS line, CAST(ts AS DATE) AS gift_date, campaign, amount,
       CAST(sum(amount) OVER w AS DECIMAL(38,6)) AS running_total
FROM lines WINDOW w AS (PARTITION BY patron_id ORDER BY ts, source_row ROWS UNBOUNDED PRECEDING)"""

IMPORT_VALUE_LOSSES_SQL = f"""WITH {VALID_CTE}, {KEPT_CTE},
picked AS (
  SELECT k.*, coalesce({email('primary_email', True)}, l.emails[1]) AS e1, l.emails AS cands
  FROM kept k LEFT JOIN lists l USING (patron_id) WHERE k.patron_id IS NOT NULL
),
used AS (SELECT *, list_filter(cands, lambda x: x <> e1)[1] AS e2 FROM picked),
listed AS (SELECT {clean('patron_id')} AS patron_id, {clean('email')} AS text, {email('email')} AS valid FROM constituent_emails)
SELECT patron_id, 'company' AS field, company AS value FROM used WHERE company IS NOT NULL AND (first_name IS NOT NULL OR last_name IS NOT NULL)
UNION ALL SELECT patron_id, 'salutation', salutation FROM used WHERE salutation IS NOT NULL AND {salutation('salutation')} IS NULL
UNION ALL SELECT patron_id, 'date_entered', date_entered FROM used WHERE date_entered IS NOT NULL AND {created_date('date_entered', True)} IS NULL
UNION ALL SELECT patron_id, 'primary_email', primary_email FROM used WHERE primary_email IS NOT NULL AND {email('primary_email', True)} IS NULL
UNION ALL SELECT DISTINCT patron_id, CASE WHEN valid IS NULL THEN 'invalid_email' ELSE 'email' END, coalesce(valid, text)
FROM listed JOIN used USING (patron_id) WHERE text IS NOT NULL AND (valid IS NULL OR (valid IS DISTINCT FROM e1 AND valid IS DISTINCT FROM e2))"""
