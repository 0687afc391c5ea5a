"""DuckDB reference SQL for donor scores and standing gifts."""

from benefactor.plans.duckdb_expr import KEPT_CTE, PAID_ROWS_CTE

DONOR_RFM_SCORES_SQL = f"""WITH {PAID_ROWS_CTE}, {KEPT_CTE},
gifts AS (SELECT DISTINCT ON (source_row) * FROM paid WHERE ts IS NOT NULL AND amount IS NOT NULL),
donors AS (
  SELECT patron_id, CAST(max(ts) AS DATE) AS latest_date, count(*) AS gifts, CAST(sum(amount) AS DECIMAL(38,6)) AS total
  FROM gifts WHERE patron_id IN (SELECT patron_id FROM kept WHERE patron_id IS NOT NULL) GROUP BY 1
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY latest_date) - 1)) // count(*) OVER () AS INT) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY gifts) - 1)) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY total) - 1)) // count(*) OVER () AS INT) AS monetary
FROM donors"""

RECURRING_GIFTS_SQL = f"""WITH {PAID_ROWS_CTE}, {KEPT_CTE},
months AS (
  SELECT DISTINCT patron_id, amount, date_trunc('month', ts) AS m FROM paid
  WHERE ts IS NOT NULL AND amount > 0 AND patron_id IN (SELECT patron_id FROM kept WHERE patron_id IS NOT NULL)
),
runs AS (SELECT *, m - to_months(CAST(row_number() OVER (PARTITION BY patron_id, amount ORDER BY m) AS INT)) AS run FROM months)
SELECT patron_id, amount, strftime(min(m), '%Y-%m') AS first_month, strftime(max(m), '%Y-%m') AS last_month, count(*) AS months
FROM runs GROUP BY patron_id, amount, run HAVING count(*) >= 3"""
