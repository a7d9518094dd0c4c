"""Reference SQL (DuckDB dialect) for the road queries.

Each constant states what one query returns, over the entity table
registered as the view ``osm_entities``.  They rebuild the way layer from a
flat vertex table with window functions instead of arrays, so they share no
code with the Spark implementation.  Tests run them in DuckDB and compare.
"""

# Current entities, located nodes, resolved vertices and one measured row per kept way.
BUILT_WAYS_CTE = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn
    FROM osm_entities) WHERE rn = 1),
nodes AS (
  SELECT id, location.longitude AS x, location.latitude AS y FROM cur
  WHERE kind = 'node' AND location.longitude IS NOT NULL AND location.latitude IS NOT NULL),
refs AS (
  SELECT id AS way_id, unnest(refs) AS node_id, unnest(generate_series(1, len(refs))) AS pos
  FROM cur WHERE kind = 'way' AND refs IS NOT NULL AND len(refs) > 0),
verts AS (
  SELECT r.way_id, r.pos, n.x, n.y FROM refs r JOIN nodes n ON r.node_id = n.id),
seq AS (
  SELECT way_id, pos, x, y,
    row_number() OVER w AS k,
    count(*) OVER (PARTITION BY way_id) AS n,
    lag(x) OVER w AS px, lag(y) OVER w AS py
  FROM verts WINDOW w AS (PARTITION BY way_id ORDER BY pos)),
seg AS (
  SELECT *, CASE WHEN px IS NULL THEN 0.0 ELSE sqrt((x - px) * (x - px) + (y - py) * (y - py)) END AS seg_len
  FROM seq),
measure AS (
  SELECT way_id, count(*) AS num_points, sum(seg_len) AS length,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
    sum(seg_len * (x + px) / 2) AS wx, sum(seg_len * (y + py) / 2) AS wy,
    max(CASE WHEN k = 1 THEN x END) AS start_x, max(CASE WHEN k = 1 THEN y END) AS start_y,
    max(CASE WHEN k = n THEN x END) AS end_x, max(CASE WHEN k = n THEN y END) AS end_y
  FROM seg GROUP BY way_id HAVING count(*) >= 2),
ways AS (
  SELECT c.id, c.tags, m.* EXCLUDE (way_id) FROM cur c JOIN measure m ON c.id = m.way_id
  WHERE c.kind = 'way')
"""

COUNT_WAYS_SQL = BUILT_WAYS_CTE + "SELECT CAST(count(*) AS BIGINT) AS total_roads FROM ways"

LENGTH_TOTALS_SQL = BUILT_WAYS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS road_count, sum(length) AS total_length,
  avg(length) AS avg_length, max(length) AS max_length FROM ways"""

LENGTH_BY_CLASS_SQL = BUILT_WAYS_CTE + """
SELECT tags['highway'] AS highway_type, CAST(count(*) AS BIGINT) AS road_count, sum(length) AS total_length
FROM ways WHERE tags['highway'] IS NOT NULL GROUP BY 1 ORDER BY road_count DESC"""

LIT_WAYS_SQL = BUILT_WAYS_CTE + """
SELECT id, tags['name'] AS road_name, tags['highway'] AS highway_type, tags['lit'] AS lighting, length
FROM ways WHERE tags['lit'] = 'yes'"""

LENGTH_BY_SURFACE_SQL = BUILT_WAYS_CTE + """
SELECT tags['surface'] AS surface_type, CAST(count(*) AS BIGINT) AS road_count,
  sum(length) AS total_length, avg(length) AS avg_length
FROM ways WHERE tags['surface'] IS NOT NULL GROUP BY 1 ORDER BY total_length DESC"""

MAJOR_WAYS_SQL = BUILT_WAYS_CTE + """
SELECT id, tags['name'] AS road_name, tags['highway'] AS highway_type, tags['ref'] AS road_ref, length
FROM ways WHERE tags['highway'] IN ('primary', 'secondary', 'tertiary') ORDER BY length DESC"""

WAYS_BY_LANES_SQL = BUILT_WAYS_CTE + r"""
SELECT id, tags['name'] AS road_name, tags['highway'] AS highway_type, tags['lanes'] AS num_lanes, length
FROM ways WHERE tags['name'] IS NOT NULL AND tags['lanes'] IS NOT NULL
ORDER BY CASE WHEN regexp_full_match(tags['lanes'], '\s*[+-]?0*[0-9]{1,10}\s*')
              AND CAST(regexp_replace(tags['lanes'], '\s', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(regexp_replace(tags['lanes'], '\s', '', 'g') AS HUGEINT) END DESC NULLS LAST"""

CLASS_PROFILE_SQL = BUILT_WAYS_CTE + """
SELECT tags['highway'] AS highway_type, CAST(count(*) AS BIGINT) AS segment_count,
  sum(length) AS total_length, avg(length) AS avg_length, min(length) AS min_length, max(length) AS max_length,
  CAST(count(*) FILTER (WHERE tags['lit'] = 'yes') AS BIGINT) AS lit_count,
  CAST(count(*) FILTER (WHERE tags['surface'] = 'asphalt') AS BIGINT) AS asphalt_count
FROM ways WHERE tags['highway'] IS NOT NULL GROUP BY 1 ORDER BY total_length DESC"""

WAY_LENGTHS_SQL = BUILT_WAYS_CTE + "SELECT id, CAST(num_points AS INT) AS num_points, length FROM ways"

WAY_ENVELOPES_SQL = BUILT_WAYS_CTE + """
SELECT id, xmin, ymin, xmax, ymax,
  CASE WHEN xmin = xmax AND ymin = ymax THEN 'POINT'
       WHEN xmin = xmax OR ymin = ymax THEN 'LINESTRING' ELSE 'POLYGON' END AS envelope_type
FROM ways"""

WAY_CENTROIDS_SQL = BUILT_WAYS_CTE + """
SELECT id,
  CASE WHEN length > 0 THEN wx / length ELSE start_x END AS centroid_x,
  CASE WHEN length > 0 THEN wy / length ELSE start_y END AS centroid_y
FROM ways"""

WAY_START_END_POINTS_SQL = BUILT_WAYS_CTE + """
SELECT id, start_x, start_y, end_x, end_y, CAST(num_points AS INT) AS num_points FROM ways"""

# A segment meets the closed window when their boxes overlap and the window's
# corners are not all strictly on one side of the segment's line; a way meets
# it when one of its vertices or segments does.
WINDOW_FILTER_SQL = BUILT_WAYS_CTE + """,
hits AS (
  SELECT DISTINCT way_id FROM seq
  WHERE (x BETWEEN 15.94 AND 15.95 AND y BETWEEN 45.81 AND 45.83)
     OR (px IS NOT NULL
         AND least(x, px) <= 15.95 AND greatest(x, px) >= 15.94
         AND least(y, py) <= 45.83 AND greatest(y, py) >= 45.81
         AND NOT (
           ((x - px) * (45.81 - py) - (y - py) * (15.94 - px) > 0 AND (x - px) * (45.83 - py) - (y - py) * (15.94 - px) > 0
            AND (x - px) * (45.81 - py) - (y - py) * (15.95 - px) > 0 AND (x - px) * (45.83 - py) - (y - py) * (15.95 - px) > 0)
           OR
           ((x - px) * (45.81 - py) - (y - py) * (15.94 - px) < 0 AND (x - px) * (45.83 - py) - (y - py) * (15.94 - px) < 0
            AND (x - px) * (45.81 - py) - (y - py) * (15.95 - px) < 0 AND (x - px) * (45.83 - py) - (y - py) * (15.95 - px) < 0))))
SELECT w.id, w.tags['name'] AS road_name, w.tags['highway'] AS highway_type, w.length
FROM ways w JOIN hits h ON w.id = h.way_id"""

MOST_COMPLEX_WAYS_SQL = BUILT_WAYS_CTE + """
SELECT id, tags['name'] AS road_name, tags['highway'] AS highway_type, CAST(num_points AS INT) AS num_points,
  length, length / num_points AS avg_segment_length
FROM ways WHERE num_points > 10 ORDER BY num_points DESC, id LIMIT 100"""

BUILD_POINTS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn
    FROM osm_entities) WHERE rn = 1)
SELECT id, tags, location.longitude AS x, location.latitude AS y FROM cur
WHERE kind = 'node' AND location.longitude IS NOT NULL AND location.latitude IS NOT NULL"""
