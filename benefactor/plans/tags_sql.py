"""Reference SQL (DuckDB) for the tag jobs of :mod:`benefactor.plans.tags`."""

from benefactor.plans.duckdb_expr import MAPPING_CTE, clean, dedupe_list, mapped_lists_cte, split_tags, strip

SCAN_TAG_MAPPING_SQL = f"""SELECT name, arg_max(mapped_name, feed_pos) AS mapped_name FROM (
  SELECT feed_pos, {strip("coalesce(name, '')")} AS name, {strip("coalesce(mapped_name, '')")} AS mapped_name FROM tag_mappings
) WHERE name <> '' AND mapped_name <> '' GROUP BY name"""

RESOLVE_TAG_MAPPING_SQL = f"WITH {MAPPING_CTE} SELECT * FROM mapping"

_ROWS = f"""src AS (
  SELECT row_number() OVER () AS rid, source_row, {clean('patron_id')} AS patron_id, {split_tags('tags')} AS tag_list
  FROM constituents
)"""

_FINAL = f"""WITH {MAPPING_CTE}, {_ROWS}, {mapped_lists_cte('src', 'tag_list', 'rid')},
final AS (SELECT rid, source_row, patron_id, {dedupe_list('mapped_tags')} AS tags FROM mapped)"""

MAP_TAGS_SQL = f"WITH {MAPPING_CTE}, {_ROWS}, {mapped_lists_cte('src', 'tag_list', 'rid')} SELECT source_row, mapped_tags AS tags FROM mapped"

DEDUPE_TAGS_SQL = f"{_FINAL} SELECT source_row, tags FROM final"

CONCAT_TAGS_SQL = f"{_FINAL} SELECT source_row, CASE WHEN len(tags) > 0 THEN array_to_string(tags, ', ') END AS tags_text FROM final"

EXPLODE_TAGS_SQL = f"""{_FINAL}
SELECT source_row, patron_id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, unnest(tags) AS tag FROM final"""

_PAIRS = f"""{_FINAL},
pairs AS (SELECT DISTINCT patron_id, tag FROM (SELECT patron_id, unnest(tags) AS tag FROM final) WHERE patron_id IS NOT NULL)"""

DISTINCT_TAG_PAIRS_SQL = f"{_PAIRS} SELECT * FROM pairs"

TAG_REPORT_SQL = f"""{_PAIRS}
SELECT tag AS cb_tag_name, count(*) AS cb_tag_count FROM pairs GROUP BY tag"""

TAG_COOCCURRENCE_SQL = f"""{_PAIRS}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS ids
FROM pairs a JOIN pairs b ON a.patron_id = b.patron_id AND a.tag < b.tag GROUP BY 1, 2"""

TAG_MAPPING_COVERAGE_SQL = f"""WITH {MAPPING_CTE}, {_ROWS},
occ AS (SELECT DISTINCT rid, patron_id, unnest(tag_list) AS raw_tag FROM src),
u AS (SELECT raw_tag, count(*) AS rows, count(DISTINCT patron_id) AS ids FROM occ GROUP BY raw_tag)
SELECT u.raw_tag, coalesce(m.mapped_name, u.raw_tag) AS mapped_tag, m.name IS NOT NULL AS mapped, u.rows, u.ids
FROM u LEFT JOIN mapping m ON m.name = u.raw_tag"""
