"""DuckDB statement stating what the tag report returns."""

TAG_REPORT_SQL = """
WITH tags AS (
  SELECT DISTINCT object_database AS d, object_schema AS s, object_name AS t, column_name AS c, tag_name, tag_value
  FROM catalog_entries WHERE entry_kind = 'TAG' AND deleted IS NULL
), met AS (
  SELECT k.object_database, k.object_schema, k.object_name, k.column_name, k.ordinal_position, g.tag_name, g.tag_value,
    CASE WHEN g.c IS NOT NULL THEN 4 WHEN g.t IS NOT NULL THEN 3 WHEN g.s IS NOT NULL THEN 2 ELSE 1 END AS depth
  FROM catalog_entries k JOIN tags g ON g.d = k.object_database AND (g.s IS NULL OR g.s = k.object_schema)
    AND (g.t IS NULL OR g.t = k.object_name) AND (g.c IS NULL OR g.c = k.column_name)
  WHERE k.entry_kind = 'COLUMN' AND k.deleted IS NULL
)
SELECT object_database, object_schema, object_name, column_name, ordinal_position, tag_name, tag_value,
  ['DATABASE', 'SCHEMA', 'TABLE', 'COLUMN'][depth] AS set_on,
  CASE tag_name WHEN 'DATA_CLASSIFICATION' THEN coalesce(tag_value, '') IN ('PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'PHI')
    WHEN 'COMPLIANCE_CATEGORY' THEN coalesce(tag_value, '') IN ('HIPAA', 'PCI', 'GENERAL', 'AUDIT_REQUIRED') ELSE true END AS allowed
FROM met
QUALIFY row_number() OVER (PARTITION BY object_database, object_schema, object_name, column_name, tag_name
  ORDER BY depth DESC, tag_value DESC) = 1
"""
