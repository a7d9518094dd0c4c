"""Reference SQL (DuckDB dialect) for the distance join, by brute force.

Every pair of segments of two different named ways is compared (after a
box test that cannot drop a close pair), with the segment distance written
out in plain arithmetic.  Used by tests to check the grid join.
"""

from roadgrid.plans.roads_sql import BUILT_WAYS_CTE

NEARBY_WAY_PAIRS_ALL_SQL = BUILT_WAYS_CTE + """,
named AS (SELECT id, tags['name'] AS name FROM ways WHERE tags['name'] IS NOT NULL),
segs AS (
  SELECT s.way_id, s.px AS p1x, s.py AS p1y, s.x AS p2x, s.y AS p2y
  FROM seq s JOIN named n ON s.way_id = n.id WHERE s.px IS NOT NULL),
cand AS (
  SELECT a.way_id AS id1, b.way_id AS id2,
    a.p1x AS p1x, a.p1y AS p1y, a.p2x AS p2x, a.p2y AS p2y, b.p1x AS q1x, b.p1y AS q1y, b.p2x AS q2x, b.p2y AS q2y
  FROM segs a JOIN segs b ON a.way_id < b.way_id
   AND least(a.p1x, a.p2x) - 0.01 < greatest(b.p1x, b.p2x) AND least(b.p1x, b.p2x) - 0.01 < greatest(a.p1x, a.p2x)
   AND least(a.p1y, a.p2y) - 0.01 < greatest(b.p1y, b.p2y) AND least(b.p1y, b.p2y) - 0.01 < greatest(a.p1y, a.p2y)),
o AS (
  SELECT *,
    sign((p2x - p1x) * (q1y - p1y) - (p2y - p1y) * (q1x - p1x)) AS o1,
    sign((p2x - p1x) * (q2y - p1y) - (p2y - p1y) * (q2x - p1x)) AS o2,
    sign((q2x - q1x) * (p1y - q1y) - (q2y - q1y) * (p1x - q1x)) AS o3,
    sign((q2x - q1x) * (p2y - q1y) - (q2y - q1y) * (p2x - q1x)) AS o4
  FROM cand),
t AS (
  SELECT *,
    (o1 <> o2 AND o3 <> o4 AND o1 * o2 <= 0 AND o3 * o4 <= 0)
    OR (o1 = 0 AND q1x BETWEEN least(p1x, p2x) AND greatest(p1x, p2x) AND q1y BETWEEN least(p1y, p2y) AND greatest(p1y, p2y))
    OR (o2 = 0 AND q2x BETWEEN least(p1x, p2x) AND greatest(p1x, p2x) AND q2y BETWEEN least(p1y, p2y) AND greatest(p1y, p2y))
    OR (o3 = 0 AND p1x BETWEEN least(q1x, q2x) AND greatest(q1x, q2x) AND p1y BETWEEN least(q1y, q2y) AND greatest(q1y, q2y))
    OR (o4 = 0 AND p2x BETWEEN least(q1x, q2x) AND greatest(q1x, q2x) AND p2y BETWEEN least(q1y, q2y) AND greatest(q1y, q2y))
      AS meet,
    CASE WHEN (q2x - q1x) * (q2x - q1x) + (q2y - q1y) * (q2y - q1y) > 0
      THEN least(1.0, greatest(0.0, ((p1x - q1x) * (q2x - q1x) + (p1y - q1y) * (q2y - q1y)) / ((q2x - q1x) * (q2x - q1x) + (q2y - q1y) * (q2y - q1y))))
      ELSE 0.0 END AS ta,
    CASE WHEN (q2x - q1x) * (q2x - q1x) + (q2y - q1y) * (q2y - q1y) > 0
      THEN least(1.0, greatest(0.0, ((p2x - q1x) * (q2x - q1x) + (p2y - q1y) * (q2y - q1y)) / ((q2x - q1x) * (q2x - q1x) + (q2y - q1y) * (q2y - q1y))))
      ELSE 0.0 END AS tb,
    CASE WHEN (p2x - p1x) * (p2x - p1x) + (p2y - p1y) * (p2y - p1y) > 0
      THEN least(1.0, greatest(0.0, ((q1x - p1x) * (p2x - p1x) + (q1y - p1y) * (p2y - p1y)) / ((p2x - p1x) * (p2x - p1x) + (p2y - p1y) * (p2y - p1y))))
      ELSE 0.0 END AS tc,
    CASE WHEN (p2x - p1x) * (p2x - p1x) + (p2y - p1y) * (p2y - p1y) > 0
      THEN least(1.0, greatest(0.0, ((q2x - p1x) * (p2x - p1x) + (q2y - p1y) * (p2y - p1y)) / ((p2x - p1x) * (p2x - p1x) + (p2y - p1y) * (p2y - p1y))))
      ELSE 0.0 END AS td
  FROM o),
dist AS (
  SELECT id1, id2,
    CASE WHEN meet THEN 0.0 ELSE least(
      sqrt((p1x - (q1x + ta * (q2x - q1x))) ** 2 + (p1y - (q1y + ta * (q2y - q1y))) ** 2),
      sqrt((p2x - (q1x + tb * (q2x - q1x))) ** 2 + (p2y - (q1y + tb * (q2y - q1y))) ** 2),
      sqrt((q1x - (p1x + tc * (p2x - p1x))) ** 2 + (q1y - (p1y + tc * (p2y - p1y))) ** 2),
      sqrt((q2x - (p1x + td * (p2x - p1x))) ** 2 + (q2y - (p1y + td * (p2y - p1y))) ** 2)) END AS d
  FROM t),
pairs AS (SELECT id1, id2, min(d) AS distance FROM dist GROUP BY id1, id2 HAVING min(d) < 0.01)
SELECT p.id1 AS road1_id, n1.name AS road1_name, p.id2 AS road2_id, n2.name AS road2_name, p.distance
FROM pairs p JOIN named n1 ON p.id1 = n1.id JOIN named n2 ON p.id2 = n2.id"""
