"""Reference SQL (DuckDB) for the final results of :mod:`benefactor.streaming.jobs`.

A stream's final result equals the batch result over the whole table.
"""

from benefactor.plans.duckdb_expr import PAID, PAID_ROWS_CTE, amount, clean, donation_ts, salutation, utc_date
from benefactor.plans.tags_sql import TAG_REPORT_SQL

T = "DECIMAL(38,6)"

DONATION_ROLLUP_STREAM_SQL = f"""WITH {PAID_ROWS_CTE},
r AS (SELECT * FROM paid WHERE patron_id IS NOT NULL AND (amount IS NOT NULL OR ts IS NOT NULL)),
t AS (SELECT patron_id, CAST(sum(amount) AS {T}) AS total FROM r GROUP BY patron_id),
l AS (SELECT patron_id, ts AS latest_ts, amount AS latest_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY ts DESC, source_row) AS rn FROM r WHERE ts IS NOT NULL
) WHERE rn = 1)
SELECT t.patron_id, t.total, l.latest_ts, l.latest_amount FROM t LEFT JOIN l USING (patron_id)"""

DAILY_EXPORT_TOTALS_STREAM_SQL = f"""SELECT {utc_date('exported_at')} AS day, count(*) AS rows,
  count(*) FILTER (WHERE {PAID}) AS paid_rows,
  CAST(sum({amount('donation_amount')}) FILTER (WHERE {PAID}) AS {T}) AS paid_amount
FROM donations GROUP BY 1"""

LATE_DONATION_ARRIVALS_SQL = f"""WITH d AS (
  SELECT strftime({utc_date('exported_at')}, '%Y-%m') AS month,
    epoch_us(timezone('UTC', exported_at)) - epoch_us({donation_ts('donation_date')}) AS delay
  FROM donations
)
SELECT month, count(*) AS late_rows, CAST(max(floor(delay / 86400000000)) AS BIGINT) AS max_delay_days
FROM d WHERE delay > 30 * CAST(86400000000 AS BIGINT) GROUP BY month"""

TAG_REPORT_STREAM_SQL = TAG_REPORT_SQL

_NEAREST = "ORDER BY (day <= delivered) DESC, abs(day - delivered)"

THANK_YOU_LETTERS_SQL = f"""WITH gifts AS (
  SELECT DISTINCT source_row, {clean('patron_id')} AS patron_id, {utc_date('exported_at')} AS delivered,
    CAST({donation_ts('donation_date')} AS DATE) AS gift_date, {amount('donation_amount')} AS amount
  FROM donations WHERE {PAID}
),
days AS (SELECT DISTINCT patron_id, delivered FROM gifts),
records AS (
  SELECT DISTINCT ON (patron_id, day) {clean('patron_id')} AS patron_id, {utc_date('exported_at')} AS day, {salutation('salutation')} AS cb_title,
    {clean('first_name')} AS first_name, {clean('last_name')} AS last_name, {clean('company')} AS company
  FROM constituents ORDER BY patron_id, day, source_row
),
addresses AS (
  SELECT DISTINCT ON (patron_id, day) {clean('patron_id')} AS patron_id, {utc_date('exported_at')} AS day,
    {clean('street')} AS street, {clean('city')} AS city, {clean('postcode')} AS postcode
  FROM constituent_addresses ORDER BY patron_id, day, source_row DESC
),
names AS (SELECT DISTINCT ON (patron_id, delivered) * FROM days JOIN records USING (patron_id) {_NEAREST}),
places AS (SELECT DISTINCT ON (patron_id, delivered) * FROM days JOIN addresses USING (patron_id) {_NEAREST})
SELECT source_row, patron_id, delivered, gift_date, amount, cb_title, first_name, last_name, company, street, city, postcode
FROM gifts JOIN names USING (patron_id, delivered) JOIN places USING (patron_id, delivered)
WHERE amount > 0 AND delivered >= DATE '2025-01-06'"""
