"""DuckDB reference SQL for the history of constituents."""

from benefactor.operators.records import IMPORT_COLUMNS
from benefactor.plans.duckdb_expr import clean, utc_date

_FIELDS = [c for c in IMPORT_COLUMNS if c != "patron_id"]

CONSTITUENT_HISTORY_SQL = f"""WITH cleaned AS (
  SELECT {utc_date('exported_at')} AS batch, source_row, {', '.join(f'{clean(c)} AS {c}' for c in IMPORT_COLUMNS)} FROM constituents
),
observed AS (
  SELECT DISTINCT ON (batch, patron_id) *, concat_ws(chr(1), {', '.join(f"coalesce({c}, chr(2))" for c in _FIELDS)}) AS record
  FROM cleaned WHERE patron_id IS NOT NULL ORDER BY batch, patron_id, source_row
),
starts AS (
  SELECT * FROM observed
  QUALIFY lag(record) OVER (PARTITION BY patron_id ORDER BY batch) IS DISTINCT FROM record
)
SELECT patron_id, row_number() OVER w AS version, batch AS valid_from, lead(batch) OVER w AS valid_to, {', '.join(_FIELDS)}
FROM starts WINDOW w AS (PARTITION BY patron_id ORDER BY batch)"""
