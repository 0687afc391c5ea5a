"""Reference SQL (DuckDB) for the email jobs of :mod:`benefactor.plans.emails`."""

from benefactor.plans.duckdb_expr import KEPT_CTE, clean, email

VALID_CTE = f"""valid AS (
  SELECT source_row, {clean('patron_id')} AS patron_id, {email('email')} AS email FROM constituent_emails
),
valid_rows AS (SELECT * FROM valid WHERE email IS NOT NULL),
lists AS (
  SELECT patron_id, list_sort(list_distinct(list(email))) AS emails FROM valid_rows
  WHERE patron_id IS NOT NULL GROUP BY patron_id
)"""

FILTER_VALID_EMAILS_SQL = f"WITH {VALID_CTE} SELECT * FROM valid_rows"

COLLECT_EMAILS_SQL = f"WITH {VALID_CTE} SELECT * FROM lists"

JOIN_EMAILS_SQL = f"""WITH {VALID_CTE}, {KEPT_CTE}
SELECT k.patron_id, coalesce(l.emails, []::VARCHAR[]) AS candidates
FROM kept k LEFT JOIN lists l ON l.patron_id = k.patron_id"""

PICK_EMAILS_SQL = f"""WITH {VALID_CTE}, {KEPT_CTE},
e AS (SELECT k.patron_id, coalesce(l.emails, []::VARCHAR[]) AS c,
        coalesce({email('k.primary_email')}, coalesce(l.emails, []::VARCHAR[])[1]) AS email1
      FROM kept k LEFT JOIN lists l ON l.patron_id = k.patron_id)
SELECT patron_id, email1, CASE WHEN email1 IS NOT NULL THEN list_filter(c, lambda x: x <> email1)[1] END AS email2
FROM e"""

EMAIL_DOMAIN_COUNTS_SQL = f"""WITH {VALID_CTE},
a AS (SELECT patron_id, email FROM valid_rows
      UNION ALL
      SELECT {clean('patron_id')}, {email('primary_email')} FROM constituents WHERE {email('primary_email')} IS NOT NULL)
SELECT split_part(email, '@', 2) AS domain, count(DISTINCT email) AS addresses, count(DISTINCT patron_id) AS ids
FROM a GROUP BY 1"""
