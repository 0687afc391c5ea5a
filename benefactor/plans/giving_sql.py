"""Reference SQL (DuckDB) for the giving jobs of :mod:`benefactor.plans.giving`."""

from benefactor.plans.duckdb_expr import (
    KEPT_CTE,
    PAID_ROWS_CTE,
    amount,
    clean,
    currency,
    donation_ts,
    ts_text,
)

T = "DECIMAL(38,6)"

FILTER_PAID_SQL = f"WITH {PAID_ROWS_CTE} SELECT source_row, patron_id, amount, ts FROM paid"

FILTER_PARSED_SQL = f"""WITH {PAID_ROWS_CTE}
SELECT source_row, patron_id, amount, ts, amount IS NOT NULL AS in_total, ts IS NOT NULL AS in_latest
FROM paid WHERE amount IS NOT NULL OR ts IS NOT NULL"""

_LIFETIME = f"""lifetime AS (
  SELECT patron_id, CAST(sum(amount) AS {T}) AS total FROM paid
  WHERE patron_id IS NOT NULL AND amount IS NOT NULL GROUP BY patron_id
)"""

_LATEST = """latest AS (
  SELECT patron_id, ts AS latest_ts, amount AS latest_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY ts DESC, source_row) AS rn
    FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL
  ) WHERE rn = 1
)"""

LIFETIME_TOTAL_SQL = f"WITH {PAID_ROWS_CTE}, {_LIFETIME} SELECT * FROM lifetime"

LATEST_DONATION_SQL = f"WITH {PAID_ROWS_CTE}, {_LATEST} SELECT * FROM latest"

JOIN_LIFETIME_SQL = f"""WITH {PAID_ROWS_CTE}, {_LIFETIME}, {KEPT_CTE}
SELECT k.patron_id, {currency('l.total')} AS lifetime_text
FROM kept k LEFT JOIN lifetime l ON l.patron_id = k.patron_id"""

JOIN_LATEST_SQL = f"""WITH {PAID_ROWS_CTE}, {_LATEST}, {KEPT_CTE}
SELECT k.patron_id, {ts_text('l.latest_ts')} AS latest_date_text, {currency('l.latest_amount')} AS latest_amount_text
FROM kept k LEFT JOIN latest l ON l.patron_id = k.patron_id"""

DONATION_QUARANTINE_SQL = f"""SELECT source_row, patron_id, reasons FROM (
  SELECT source_row, patron_id, list_filter([
    CASE WHEN patron_id IS NULL THEN 'MISSING_ID' END,
    CASE WHEN a IS NOT NULL AND {amount('a', True)} IS NULL THEN 'BAD_AMOUNT' END,
    CASE WHEN a IS NULL THEN 'MISSING_AMOUNT' END,
    CASE WHEN d IS NOT NULL AND {donation_ts('d', True)} IS NULL THEN 'BAD_DATE' END,
    CASE WHEN d IS NULL THEN 'MISSING_DATE' END,
    CASE WHEN s IS NULL THEN 'MISSING_STATUS' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM (
    SELECT source_row, {clean('patron_id')} AS patron_id, {clean('donation_amount')} AS a,
      {clean('donation_date')} AS d, {clean('status')} AS s FROM donations
  )
) WHERE len(reasons) > 0"""

DONATION_STATUS_SUMMARY_SQL = f"""SELECT status, count(*) AS rows, count(amount) AS with_amount, count(ts) AS with_date,
  CAST(sum(amount) AS {T}) AS amount_sum, count(DISTINCT patron_id) AS ids
FROM (
  SELECT lower({clean('status')}) AS status, {clean('patron_id')} AS patron_id,
    {amount('donation_amount')} AS amount, {donation_ts('donation_date')} AS ts FROM donations
) GROUP BY status"""

YEARLY_PAID_TOTALS_SQL = f"""WITH {PAID_ROWS_CTE}
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS gifts, CAST(sum(amount) AS {T}) AS amount_total,
  count(DISTINCT patron_id) AS donors
FROM paid WHERE ts IS NOT NULL GROUP BY 1"""

CAMPAIGN_PAID_TOTALS_SQL = f"""WITH {PAID_ROWS_CTE}
SELECT campaign, count(*) AS gifts, CAST(sum(amount) AS {T}) AS amount_total, count(DISTINCT patron_id) AS donors
FROM paid GROUP BY campaign"""

CAMPAIGN_FIRST_GIFTS_SQL = f"""WITH {PAID_ROWS_CTE},
dated AS (SELECT * FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL),
firsts AS (
  SELECT patron_id, campaign, ts AS first_ts, source_row AS first_row FROM (
    SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY ts, source_row) AS rn FROM dated
  ) WHERE rn = 1
),
marked AS (
  SELECT f.campaign, EXISTS (
    SELECT 1 FROM dated d WHERE d.patron_id = f.patron_id AND d.source_row <> f.first_row
      AND d.ts <= f.first_ts + INTERVAL 1 YEAR
  ) AS gave_again FROM firsts f
)
SELECT campaign, count(*) AS new_donors, count(*) FILTER (WHERE gave_again) AS gave_again_within_year,
  CAST(count(*) FILTER (WHERE gave_again) AS DOUBLE) / count(*) AS second_gift_rate
FROM marked GROUP BY campaign"""

DONOR_RETENTION_BY_COHORT_SQL = f"""WITH {PAID_ROWS_CTE},
dy AS (SELECT DISTINCT patron_id, CAST(year(ts) AS INTEGER) AS year FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL),
co AS (SELECT patron_id, min(year) AS cohort FROM dy GROUP BY patron_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort, dy.year, count(*) AS donors, sz.cohort_size, count(*) / sz.cohort_size AS retention
FROM dy JOIN co USING (patron_id) JOIN sz USING (cohort)
GROUP BY co.cohort, dy.year, sz.cohort_size"""

MONTHLY_PAID_ROLLING_SQL = f"""WITH {PAID_ROWS_CTE},
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS gifts,
        coalesce(CAST(sum(amount) AS {T}), 0) AS amount_total
      FROM paid WHERE ts IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT r.month, coalesce(m.gifts, 0) AS gifts, CAST(coalesce(m.amount_total, 0) AS {T}) AS amount_total
      FROM r LEFT JOIN m USING (month))
SELECT f.month, f.gifts, f.amount_total,
  (SELECT CAST(coalesce(sum(g.amount_total), 0) AS {T}) FROM f g
   WHERE g.month <= f.month AND g.month > f.month - INTERVAL 12 MONTH) AS trailing_12m_total
FROM f"""

GIFT_SIZE_BANDS_SQL = f"""WITH {PAID_ROWS_CTE},
b AS (SELECT * FROM (VALUES (1, 'negative'), (2, 'zero'), (3, 'under 50'), (4, '50-99'), (5, '100-249'),
  (6, '250-999'), (7, '1000-4999'), (8, '5000+')) t(band_order, band)),
g AS (SELECT CASE WHEN amount < 0 THEN 1 WHEN amount = 0 THEN 2 WHEN amount < 50 THEN 3 WHEN amount < 100 THEN 4
    WHEN amount < 250 THEN 5 WHEN amount < 1000 THEN 6 WHEN amount < 5000 THEN 7 ELSE 8 END AS band_order,
    amount, patron_id FROM paid WHERE amount IS NOT NULL)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band, count(g.amount) AS gifts,
  CAST(coalesce(sum(g.amount), 0) AS {T}) AS amount_total, count(DISTINCT g.patron_id) AS donors
FROM b LEFT JOIN g USING (band_order) GROUP BY b.band_order, b.band"""

REFUND_RATE_BY_CAMPAIGN_SQL = f"""SELECT campaign, count(*) FILTER (WHERE s = 'paid') AS paid_rows,
  count(*) FILTER (WHERE s = 'refunded') AS refunded_rows,
  count(*) FILTER (WHERE s = 'refunded') / count(*) AS refund_share
FROM (SELECT {clean('campaign')} AS campaign, lower({clean('status')}) AS s FROM donations)
WHERE s IN ('paid', 'refunded') GROUP BY campaign"""

LAPSED_DONORS_SQL = f"""WITH {PAID_ROWS_CTE}, {_LIFETIME}, {_LATEST}, {KEPT_CTE}
SELECT k.patron_id, l.latest_ts, l.latest_amount, t.total
FROM kept k JOIN latest l ON l.patron_id = k.patron_id LEFT JOIN lifetime t ON t.patron_id = k.patron_id
WHERE l.latest_ts < TIMESTAMP '2024-01-01 00:00:00'"""

YEARLY_DONOR_CHANGE_SQL = f"""WITH {PAID_ROWS_CTE},
y AS (SELECT patron_id, CAST(year(ts) AS INTEGER) AS year, CAST(coalesce(sum(amount), 0) AS {T}) AS amount
      FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.patron_id, a.year, a.amount, p.amount AS prev_amount, CAST(a.amount - p.amount AS {T}) AS change
FROM y a LEFT JOIN y p ON p.patron_id = a.patron_id AND p.year = a.year - 1"""

DONOR_UPGRADE_DOWNGRADE_SQL = f"""WITH {PAID_ROWS_CTE},
y AS (SELECT patron_id, CAST(year(ts) AS INTEGER) AS year, CAST(coalesce(sum(amount), 0) AS {T}) AS amount
      FROM paid WHERE patron_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
last AS (SELECT max(year) AS last_year FROM y),
flows AS (
  SELECT a.year, CASE
    WHEN NOT EXISTS (SELECT 1 FROM y e WHERE e.patron_id = a.patron_id AND e.year < a.year) THEN 'new'
    WHEN p.patron_id IS NULL THEN 'reactivated'
    WHEN a.amount > p.amount THEN 'upgraded'
    WHEN a.amount < p.amount THEN 'downgraded'
    ELSE 'unchanged' END AS flow
  FROM y a LEFT JOIN y p ON p.patron_id = a.patron_id AND p.year = a.year - 1
  UNION ALL
  SELECT a.year + 1, 'lapsed' FROM y a, last
  WHERE a.year + 1 <= last.last_year
    AND NOT EXISTS (SELECT 1 FROM y n WHERE n.patron_id = a.patron_id AND n.year = a.year + 1)
)
SELECT year,
  count(*) FILTER (WHERE flow = 'new') AS new,
  count(*) FILTER (WHERE flow = 'reactivated') AS reactivated,
  count(*) FILTER (WHERE flow = 'upgraded') AS upgraded,
  count(*) FILTER (WHERE flow = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE flow = 'downgraded') AS downgraded,
  count(*) FILTER (WHERE flow = 'lapsed') AS lapsed
FROM flows GROUP BY year"""

TOP_DONORS_PER_YEAR_SQL = f"""WITH {PAID_ROWS_CTE},
s AS (SELECT CAST(year(ts) AS INTEGER) AS year, patron_id, CAST(sum(amount) AS {T}) AS amount FROM paid
      WHERE patron_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(rank AS INTEGER) AS rank, patron_id, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY amount DESC, patron_id) AS rank FROM s
) WHERE rank <= 10"""

TOP_DONORS_SQL = f"""WITH {PAID_ROWS_CTE}, {_LIFETIME}, {KEPT_CTE}
SELECT CAST(rank AS INTEGER) AS rank, patron_id, total FROM (
  SELECT k.patron_id, l.total, row_number() OVER (ORDER BY l.total DESC, k.patron_id) AS rank
  FROM kept k JOIN lifetime l ON l.patron_id = k.patron_id
) WHERE rank <= 100"""

DONOR_GIVING_SUMMARY_SQL = f"""WITH {KEPT_CTE},
d AS (SELECT {clean('patron_id')} AS patron_id, lower({clean('status')}) AS s,
        {amount('donation_amount')} AS amount, {donation_ts('donation_date')} AS ts FROM donations),
g AS (SELECT patron_id, count(*) FILTER (WHERE s = 'paid') AS paid_gifts,
        count(*) FILTER (WHERE s = 'refunded') AS refunded_gifts,
        CAST(sum(amount) FILTER (WHERE s = 'paid') AS {T}) AS total,
        min(ts) FILTER (WHERE s = 'paid') AS first_ts, max(ts) FILTER (WHERE s = 'paid') AS latest_ts
      FROM d WHERE patron_id IS NOT NULL GROUP BY patron_id)
SELECT g.* FROM kept k JOIN g ON g.patron_id = k.patron_id"""
