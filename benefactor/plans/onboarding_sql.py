"""Reference SQL (DuckDB) for the import table and QA report of :mod:`benefactor.plans.onboarding`."""

from benefactor.plans.duckdb_expr import (
    KEPT_CTE,
    MAPPING_CTE,
    PAID_ROWS_CTE,

    created_date,
    currency,
    dedupe_list,
    email,
    mapped_lists_cte,
    salutation,
    split_tags,
    ts_text,
)
from benefactor.plans.emails_sql import VALID_CTE

IMPORT_COLUMNS = (
    "cb_constituent_id",
    "cb_constituent_type",
    "cb_first_name",
    "cb_last_name",
    "cb_company_name",
    "cb_created_at",
    "cb_email_1_standardized",
    "cb_email_2_standardized",
    "cb_title",
    "cb_tags",
    "cb_background_information",
    "cb_lifetime_donation_amount",
    "cb_most_recent_donation_date",
    "cb_most_recent_donation_amount",
)

IMPORT_ROWS_CTE = f"""{MAPPING_CTE}, {PAID_ROWS_CTE}, {VALID_CTE}, {KEPT_CTE},
lifetime AS (SELECT patron_id, sum(amount) AS total FROM paid WHERE patron_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
latest AS (SELECT patron_id, ts AS latest_ts, amount AS latest_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY ts DESC, source_row) AS rn
  FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1),
base AS (
  SELECT row_number() OVER () AS rid, k.*, coalesce(l.emails, []::VARCHAR[]) AS cands,
    {split_tags('k.tags', True)} AS tag_list,
    CASE WHEN k.company IS NOT NULL AND k.first_name IS NULL AND k.last_name IS NULL THEN 'Company' ELSE 'Person' END AS t,
    lt.total, la.latest_ts, la.latest_amount
  FROM kept k LEFT JOIN lists l ON l.patron_id = k.patron_id
  LEFT JOIN lifetime lt ON lt.patron_id = k.patron_id LEFT JOIN latest la ON la.patron_id = k.patron_id
),
{mapped_lists_cte('base', 'tag_list', 'rid')},
picked AS (SELECT *, coalesce({email('primary_email')}, cands[1]) AS e1 FROM mapped),
import_rows AS (
  SELECT source_row,
    coalesce(patron_id, '') AS cb_constituent_id,
    t AS cb_constituent_type,
    coalesce(CASE WHEN t = 'Person' THEN first_name END, '') AS cb_first_name,
    coalesce(CASE WHEN t = 'Person' THEN last_name END, '') AS cb_last_name,
    coalesce(CASE WHEN t = 'Company' THEN company END, '') AS cb_company_name,
    coalesce(strftime({created_date('date_entered')}, '%Y-%m-%d') || ' 00:00:00', '') AS cb_created_at,
    coalesce(e1, '') AS cb_email_1_standardized,
    coalesce(CASE WHEN e1 IS NOT NULL THEN list_filter(cands, lambda x: x <> e1)[1] END, '') AS cb_email_2_standardized,
    coalesce({salutation('salutation')}, '') AS cb_title,
    coalesce(CASE WHEN len({dedupe_list('mapped_tags')}) > 0 THEN array_to_string({dedupe_list('mapped_tags')}, ', ') END, '') AS cb_tags,
    coalesce('Job Title: ' || title, '') AS cb_background_information,
    coalesce({currency('total')}, '') AS cb_lifetime_donation_amount,
    coalesce({ts_text('latest_ts')}, '') AS cb_most_recent_donation_date,
    coalesce({currency('latest_amount')}, '') AS cb_most_recent_donation_amount
  FROM picked
)"""

CONSTITUENT_IMPORT_SQL = f"WITH {IMPORT_ROWS_CTE} SELECT {', '.join(IMPORT_COLUMNS)} FROM import_rows"

QA_REPORT_SQL = f"""WITH {IMPORT_ROWS_CTE},
issues AS (
  SELECT cb_constituent_id, 'DUPLICATE_ID' AS issue_code, 'Duplicate CB Constituent ID in output.' AS message,
    1 AS rule, min(source_row) AS r FROM import_rows GROUP BY cb_constituent_id HAVING count(*) > 1
  UNION ALL
  SELECT cb_constituent_id, 'MISSING_CREATED_AT', 'CB Created At missing/unparseable.', 2, source_row
  FROM import_rows WHERE trim(cb_created_at) = ''
  UNION ALL
  SELECT cb_constituent_id, 'BAD_TITLE', 'Invalid CB Title: ' || cb_title, 3, source_row
  FROM import_rows WHERE cb_title NOT IN ('Mr.', 'Mrs.', 'Ms.', 'Dr.', '')
  UNION ALL
  SELECT cb_constituent_id, 'EMAIL2_WITHOUT_EMAIL1', 'Email 2 present but Email 1 missing.', 4, source_row
  FROM import_rows WHERE trim(cb_email_1_standardized) = '' AND trim(cb_email_2_standardized) <> ''
  UNION ALL
  SELECT cb_constituent_id, 'EMAIL_DUP', 'Email 2 equals Email 1.', 5, source_row
  FROM import_rows WHERE trim(cb_email_1_standardized) <> '' AND cb_email_1_standardized = cb_email_2_standardized
)
SELECT cb_constituent_id, issue_code, message FROM issues ORDER BY rule, r"""

