"""Reference SQL (DuckDB dialect) for entity checks and relation members.

Each constant states what one job returns over the view ``osm_entities``;
tests run them in DuckDB and compare with Spark.
"""

from roadgrid.plans.roads_sql import BUILT_WAYS_CTE

CURRENT_CTE = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn
    FROM osm_entities) WHERE rn = 1)
"""

AUDIT_DROPPED_ENTITIES_SQL = CURRENT_CTE + """
SELECT kind, CAST(count(*) AS BIGINT) AS entities,
  CAST(count(*) FILTER (WHERE CASE WHEN kind = 'node'
        THEN location IS NULL OR location.longitude IS NULL OR location.latitude IS NULL
        ELSE refs IS NULL OR len(refs) = 0 END) AS BIGINT) AS dropped
FROM cur GROUP BY kind"""

VALIDATE_NODE_LOCATIONS_SQL = CURRENT_CTE + """
SELECT id, location.longitude AS longitude, location.latitude AS latitude,
  CASE WHEN location IS NULL OR location.longitude IS NULL OR location.latitude IS NULL THEN 'missing'
       ELSE 'out_of_range' END AS reason
FROM cur WHERE kind = 'node' AND (location IS NULL OR location.longitude IS NULL OR location.latitude IS NULL
  OR location.longitude NOT BETWEEN -180 AND 180 OR location.latitude NOT BETWEEN -90 AND 90)"""

EXTRACT_QUALITY_REPORT_SQL = CURRENT_CTE + """,
kinds AS (SELECT * FROM (VALUES ('node'), ('way'), ('relation')) t(kind)),
copies AS (SELECT kind, id, version, count(*) AS c FROM osm_entities GROUP BY ALL),
generic AS (
  SELECT k.kind,
    coalesce((SELECT sum(c - 1) FROM copies WHERE copies.kind = k.kind), 0) AS repeated_row,
    coalesce((SELECT count(*) FROM copies c JOIN cur ON c.kind = cur.kind AND c.id = cur.id
              WHERE c.kind = k.kind AND c.version < cur.version), 0) AS older_version
  FROM kinds k),
located AS (SELECT id FROM cur WHERE kind = 'node' AND location.longitude IS NOT NULL AND location.latitude IS NOT NULL),
wrefs AS (
  SELECT w.id AS way_id, r.node_id, l.id IS NOT NULL AS hit
  FROM cur w, unnest(w.refs) AS r(node_id) LEFT JOIN located l ON l.id = r.node_id
  WHERE w.kind = 'way' AND len(w.refs) > 0),
per_way AS (SELECT way_id, count(*) FILTER (WHERE hit) AS resolved FROM wrefs GROUP BY way_id),
members AS (
  SELECT unnest(refs) AS ref, unnest(ref_types) AS ref_type FROM cur WHERE kind = 'relation' AND len(refs) > 0)
SELECT kind, 'repeated_row' AS issue, CAST(repeated_row AS BIGINT) AS entities FROM generic
UNION ALL SELECT kind, 'older_version', CAST(older_version AS BIGINT) FROM generic
UNION ALL SELECT 'node', 'no_location', CAST(count(*) FILTER (WHERE location IS NULL OR location.longitude IS NULL OR location.latitude IS NULL) AS BIGINT) FROM cur WHERE kind = 'node'
UNION ALL SELECT 'node', 'out_of_range', CAST(count(*) FILTER (WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL AND (location.longitude NOT BETWEEN -180 AND 180 OR location.latitude NOT BETWEEN -90 AND 90)) AS BIGINT) FROM cur WHERE kind = 'node'
UNION ALL SELECT 'way', 'no_refs', CAST(count(*) FILTER (WHERE refs IS NULL OR len(refs) = 0) AS BIGINT) FROM cur WHERE kind = 'way'
UNION ALL SELECT 'relation', 'no_refs', CAST(count(*) FILTER (WHERE refs IS NULL OR len(refs) = 0) AS BIGINT) FROM cur WHERE kind = 'relation'
UNION ALL SELECT 'way', 'unresolved_ref', CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) FROM wrefs
UNION ALL SELECT 'way', 'under_two_vertices', CAST(count(*) FILTER (WHERE resolved < 2) AS BIGINT) FROM per_way
UNION ALL SELECT 'relation', 'unresolved_member', CAST(count(*) FILTER (WHERE c.id IS NULL) AS BIGINT)
  FROM members m LEFT JOIN cur c ON c.kind = m.ref_type AND c.id = m.ref"""

_MEMBERS = """,
rel AS (SELECT id, tags, refs, ref_types FROM cur WHERE kind = 'relation' AND refs IS NOT NULL AND len(refs) > 0),
mem AS (
  SELECT id, tags, unnest(refs) AS ref, unnest(ref_types) AS ref_type, unnest(generate_series(1, len(refs))) AS member_pos
  FROM rel)
"""

# Vertices in ref order, from the flat vertex table, for comparison with the layer's arrays.
_LINES = """,
lines AS (SELECT way_id, list({'x': x, 'y': y} ORDER BY pos) AS vertices FROM verts GROUP BY way_id)
"""

BUILD_RELATION_MEMBERS_SQL = BUILT_WAYS_CTE + _MEMBERS + _LINES + """
SELECT m.id, CAST(m.member_pos AS INT) AS member_pos, m.ref, m.ref_type, m.tags, l.vertices
FROM mem m JOIN ways w ON m.ref = w.id JOIN lines l ON l.way_id = w.id"""

BUILD_RELATION_WAY_MEMBERS_SQL = BUILT_WAYS_CTE + _MEMBERS + _LINES + """
SELECT m.id, CAST(m.member_pos AS INT) AS member_pos, m.ref, m.tags, l.vertices
FROM mem m JOIN ways w ON m.ref = w.id JOIN lines l ON l.way_id = w.id WHERE m.ref_type = 'way'"""

RELATION_MEMBER_LENGTHS_SQL = BUILT_WAYS_CTE + _MEMBERS + """
SELECT m.id AS relation_id, m.tags['name'] AS relation_name, CAST(count(*) AS BIGINT) AS member_ways,
  sum(w.length) AS total_length
FROM mem m JOIN ways w ON m.ref = w.id WHERE m.ref_type = 'way' GROUP BY m.id, m.tags['name']"""

BUILD_WAYS_SQL = BUILT_WAYS_CTE + _LINES + """
SELECT w.id, w.tags, l.vertices FROM ways w JOIN lines l ON l.way_id = w.id"""
