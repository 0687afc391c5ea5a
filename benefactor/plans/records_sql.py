"""Reference SQL (DuckDB) for the record jobs of :mod:`benefactor.plans.records`."""

from benefactor.plans.duckdb_expr import KEPT_CTE, clean, utc_date

DEDUPE_KEEP_FIRST_SQL = f"WITH {KEPT_CTE} SELECT * FROM kept"

CLASSIFY_CONSTITUENT_SQL = f"""WITH {KEPT_CTE}
SELECT patron_id, CASE WHEN company IS NOT NULL AND first_name IS NULL AND last_name IS NULL
  THEN 'Company' ELSE 'Person' END AS cb_type FROM kept"""

MASK_NAMES_BY_TYPE_SQL = f"""WITH {KEPT_CTE}, typed AS (
  SELECT *, CASE WHEN company IS NOT NULL AND first_name IS NULL AND last_name IS NULL
    THEN 'Company' ELSE 'Person' END AS t FROM kept)
SELECT patron_id,
  CASE WHEN t = 'Person' THEN first_name END AS first_name,
  CASE WHEN t = 'Person' THEN last_name END AS last_name,
  CASE WHEN t = 'Company' THEN company END AS company
FROM typed"""

RAW_DUPLICATE_IDS_SQL = f"""SELECT patron_id, count(DISTINCT source_row) AS rows, min(source_row) AS first_row,
  max(source_row) AS last_row, count(DISTINCT b) AS batches
FROM (SELECT {clean('patron_id')} AS patron_id, source_row, {utc_date('exported_at')} AS b FROM constituents)
WHERE patron_id IS NOT NULL GROUP BY patron_id HAVING count(DISTINCT source_row) >= 2"""

REPEATED_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, source_row, count(*) AS copies FROM {t} GROUP BY source_row HAVING count(*) > 1"
    for t in ("constituents", "constituent_emails", "donations")
)

ORPHAN_CHILD_ROWS_SQL = f"""WITH ids AS (
  SELECT DISTINCT {clean('patron_id')} AS patron_id FROM constituents
), children AS (
  SELECT 'constituent_emails' AS source_table, source_row, {clean('patron_id')} AS patron_id FROM constituent_emails
  UNION ALL
  SELECT 'donations', source_row, {clean('patron_id')} FROM donations
)
SELECT c.* FROM children c
WHERE c.patron_id IS NULL OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.patron_id = c.patron_id)"""

IMPORT_ROW_LINEAGE_SQL = f"""WITH {KEPT_CTE},
d AS (SELECT DISTINCT * FROM conformed WHERE patron_id IS NOT NULL)
SELECT d.patron_id, d.source_row, k.source_row AS kept_row, list_filter([
    CASE WHEN d.first_name IS DISTINCT FROM k.first_name THEN 'first_name' END,
    CASE WHEN d.last_name IS DISTINCT FROM k.last_name THEN 'last_name' END,
    CASE WHEN d.date_entered IS DISTINCT FROM k.date_entered THEN 'date_entered' END,
    CASE WHEN d.primary_email IS DISTINCT FROM k.primary_email THEN 'primary_email' END,
    CASE WHEN d.company IS DISTINCT FROM k.company THEN 'company' END,
    CASE WHEN d.salutation IS DISTINCT FROM k.salutation THEN 'salutation' END,
    CASE WHEN d.title IS DISTINCT FROM k.title THEN 'title' END,
    CASE WHEN d.tags IS DISTINCT FROM k.tags THEN 'tags' END
  ], lambda x: x IS NOT NULL) AS differing
FROM d JOIN kept k ON k.patron_id = d.patron_id
WHERE d.source_row <> k.source_row"""
