"""DuckDB expression fragments for the reference SQL of the jobs.

The reference SQL restates each job's result in a second engine, over the
same tables registered as views under their names; the test suite compares
the two.  These helpers return SQL text for the shared rules (cleaning,
parsing, printing) so every statement spells them the same way.
"""

from __future__ import annotations

from benefactor.functions.dates import (
    ABBREV_MONTH_FORM,
    DAY_FIRST_FORM,
    FULL_MONTH_FORM,
    ISO_DATE_FORM,
    ISO_TIME_FORM,
    MONTH_FIRST_FORM,
    MONTH_NAMES,
    SLASH_DATE_FORM,
)
from benefactor.functions.email import EMAIL_PATTERN
from benefactor.functions.money import AMOUNT_PATTERN
from benefactor.functions.text import EDGE_SPACE, NA_TOKENS


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


NA_LIST = ", ".join(lit(t) for t in NA_TOKENS)
WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in EDGE_SPACE) + ")"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    return f"nullif(trim(CASE WHEN {x} IN ({NA_LIST}) THEN NULL ELSE {x} END, {WS}), '')"


def email(x: str, cleaned: bool = False) -> str:
    e = f"lower({x if cleaned else clean(x)})"
    return f"(CASE WHEN regexp_full_match({e}, {lit(EMAIL_PATTERN)}) THEN {e} END)"


def salutation(x: str) -> str:
    k = f"lower(replace({clean(x)}, '.', ''))"
    return (
        f"(CASE {k} WHEN 'mr' THEN 'Mr.' WHEN 'mrs' THEN 'Mrs.' "
        f"WHEN 'ms' THEN 'Ms.' WHEN 'dr' THEN 'Dr.' END)"
    )


def amount(x: str, cleaned: bool = False) -> str:
    s = f"replace(replace({x if cleaned else clean(x)}, '$', ''), ',', '')"
    return f"(CASE WHEN regexp_full_match({s}, {lit(AMOUNT_PATTERN)}) THEN TRY_CAST({s} AS DECIMAL(24,6)) END)"


def _iso(y: str, m: str, d: str) -> str:
    return f"concat({y}, '-', lpad(CAST({m} AS VARCHAR), 2, '0'), '-', lpad(CAST({d} AS VARCHAR), 2, '0'))"


def _g(v: str, pattern: str, i: int) -> str:
    return f"regexp_extract({v}, {lit(pattern)}, {i})"


def donation_ts(x: str, cleaned: bool = False) -> str:
    v = x if cleaned else clean(x)
    p = SLASH_DATE_FORM
    slash = _iso(_g(v, p, 3), _g(v, p, 1), _g(v, p, 2))
    return (
        f"(CASE WHEN regexp_full_match({v}, {lit(ISO_TIME_FORM)}) "
        f"THEN TRY_CAST(CASE WHEN length({v}) = 10 THEN {v} || ' 00:00:00' ELSE replace({v}, 'T', ' ') END AS TIMESTAMP) "
        f"WHEN regexp_full_match({v}, {lit(p)}) THEN TRY_CAST({slash} || ' 00:00:00' AS TIMESTAMP) END)"
    )


def created_date(x: str, cleaned: bool = False) -> str:
    v = x if cleaned else clean(x)
    abbrev_names = "[" + ", ".join(lit(n[:3]) for n in MONTH_NAMES) + "]"
    full_names = "[" + ", ".join(lit(n) for n in MONTH_NAMES) + "]"

    def named(pattern, names):
        month = f"nullif(list_position({names}, lower({_g(v, pattern, 1)})), 0)"
        return (
            f"CASE WHEN regexp_full_match({v}, {lit(pattern)}) "
            f"THEN TRY_CAST({_iso(_g(v, pattern, 3), month, _g(v, pattern, 2))} AS DATE) END"
        )

    p = MONTH_FIRST_FORM
    hour = _g(v, p, 4)
    sec = f"CASE WHEN {_g(v, p, 6)} = '' THEN '00' ELSE {_g(v, p, 6)} END"
    mf_text = (
        f"CASE WHEN {hour} = '' THEN {_iso(_g(v, p, 3), _g(v, p, 1), _g(v, p, 2))} || ' 00:00:00' "
        f"ELSE {_iso(_g(v, p, 3), _g(v, p, 1), _g(v, p, 2))} || ' ' || lpad({hour}, 2, '0') || ':' || {_g(v, p, 5)} || ':' || ({sec}) END"
    )
    month_first = f"CASE WHEN regexp_full_match({v}, {lit(p)}) THEN CAST(TRY_CAST({mf_text} AS TIMESTAMP) AS DATE) END"
    iso = (
        f"CASE WHEN regexp_full_match({v}, {lit(ISO_DATE_FORM)}) THEN CAST(TRY_CAST("
        f"CASE WHEN length({v}) = 10 THEN {v} || ' 00:00:00' ELSE {v} END AS TIMESTAMP) AS DATE) END"
    )
    p = DAY_FIRST_FORM
    day_first = f"CASE WHEN regexp_full_match({v}, {lit(p)}) THEN TRY_CAST({_iso(_g(v, p, 3), _g(v, p, 2), _g(v, p, 1))} AS DATE) END"
    return (
        f"coalesce({named(ABBREV_MONTH_FORM, abbrev_names)}, {named(FULL_MONTH_FORM, full_names)}, "
        f"{month_first}, {iso}, {day_first})"
    )


def currency(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL THEN '$' || format('{{:,.2f}}', round({x}, 2)) END)"


def ts_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"


def split_tags(x: str, already_clean: bool = False) -> str:
    v = x if already_clean else clean(x)
    return (
        f"(CASE WHEN {v} IS NULL THEN []::VARCHAR[] ELSE list_filter(list_transform("
        f"string_split({v}, ','), lambda t: {strip('t')}), lambda t: t <> '') END)"
    )


def dedupe_list(x: str) -> str:
    return f"list_filter(list_filter({x}, lambda t: t IS NOT NULL AND t <> ''), lambda t, i: list_position(list_filter({x}, lambda t: t IS NOT NULL AND t <> ''), t) = i)"


def utc_date(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


PAID = f"lower({clean('status')}) = 'paid'"

PAID_ROWS_CTE = f"""paid AS (
  SELECT source_row, patron_id, {amount('a', True)} AS amount, {donation_ts('d', True)} AS ts, campaign
  FROM (
    SELECT source_row, {clean('patron_id')} AS patron_id, {clean('donation_amount')} AS a,
           {clean('donation_date')} AS d, {clean('campaign')} AS campaign
    FROM donations WHERE {PAID}
  )
)"""

KEPT_CTE = f"""conformed AS (
  SELECT source_row, {clean('patron_id')} AS patron_id, {clean('first_name')} AS first_name,
         {clean('last_name')} AS last_name, {clean('date_entered')} AS date_entered,
         {clean('primary_email')} AS primary_email, {clean('company')} AS company,
         {clean('salutation')} AS salutation, {clean('title')} AS title, {clean('tags')} AS tags
  FROM constituents
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY source_row) AS rn FROM conformed
  ) WHERE rn = 1
)"""

MAPPING_CTE = f"""latest_snapshot AS (
  SELECT body FROM mapping_snapshots ORDER BY taken_at DESC LIMIT 1
),
snapshot_entries AS (
  SELECT j.id AS pos, j.key AS name, j.value ->> '$' AS mapped_name, j.type AS type
  FROM latest_snapshot s, json_each(s.body) j
  WHERE json_valid(s.body) AND json_type(s.body) = 'OBJECT'
),
snapshot_ok AS (
  SELECT count(*) AS n FROM latest_snapshot s
  WHERE json_valid(s.body) AND json_type(s.body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM snapshot_entries WHERE type <> 'VARCHAR')
),
snapshot_map AS (
  SELECT name, arg_max(mapped_name, pos) AS mapped_name FROM (
    SELECT pos, {strip('name')} AS name, {strip("coalesce(mapped_name, '')")} AS mapped_name FROM snapshot_entries
  ) WHERE name <> '' AND mapped_name <> '' GROUP BY name
),
feed_map AS (
  SELECT name, arg_max(mapped_name, feed_pos) AS mapped_name FROM (
    SELECT feed_pos, {strip("coalesce(name, '')")} AS name, {strip("coalesce(mapped_name, '')")} AS mapped_name FROM tag_mappings
  ) WHERE name <> '' AND mapped_name <> '' GROUP BY name
),
mapping AS (
  SELECT name, mapped_name FROM snapshot_map WHERE (SELECT n FROM snapshot_ok) > 0
  UNION ALL
  SELECT name, mapped_name FROM feed_map WHERE (SELECT n FROM snapshot_ok) = 0
)"""


def mapped_lists_cte(source: str, list_col: str, key: str) -> str:
    """CTE ``mapped`` renaming list ``list_col`` of ``source`` rows identified by ``key``."""
    return f"""ex AS (
  SELECT {key} AS k, unnest({list_col}) AS tag, generate_subscripts({list_col}, 1) AS pos FROM {source}
),
renamed AS (
  SELECT ex.k, list(coalesce(m.mapped_name, ex.tag) ORDER BY ex.pos) AS tags
  FROM ex LEFT JOIN mapping m ON m.name = ex.tag GROUP BY ex.k
),
mapped AS (
  SELECT s.*, coalesce(r.tags, []::VARCHAR[]) AS mapped_tags FROM {source} s LEFT JOIN renamed r ON r.k = s.{key}
)"""
