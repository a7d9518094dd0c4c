"""Reference SQL (DuckDB dialect) for the timing analytics.

Each constant states what one timing query returns over the view
``timing_samples``; tests run them in DuckDB and compare with Spark.
``quantile_cont`` interpolates linearly at rank ``p * (n - 1)``.
"""

SAMPLES_CTE = """
WITH s AS (
  SELECT DISTINCT ON (sample_id) * FROM timing_samples WHERE seconds IS NOT NULL),
runs AS (
  SELECT run_label, CAST(row_number() OVER (ORDER BY min(run_started_at), run_label) AS INT) AS run_seq
  FROM s GROUP BY run_label),
q AS (
  SELECT run_label, query_name, count(*) AS n, avg(seconds) AS mean,
    CASE WHEN count(*) > 1 THEN stddev_samp(seconds) ELSE 0.0 END AS stdev
  FROM s GROUP BY run_label, query_name),
qc AS (
  SELECT *, CASE WHEN n > 1 AND mean > 0 THEN stdev / mean ELSE 0.0 END AS cv FROM q)
"""

TIMING_SAMPLE_ROWS_SQL = SAMPLES_CTE + """
SELECT run_label, query_name,
  CAST(row_number() OVER (PARTITION BY run_label, query_name ORDER BY execution_no, sample_id) AS INT) AS sample_no,
  execution_no, seconds
FROM s"""

TIMING_STATS_SQL = SAMPLES_CTE + """
SELECT run_label, query_name, CAST(count(*) AS BIGINT) AS count, avg(seconds) AS mean,
  quantile_cont(seconds, 0.5) AS median,
  CASE WHEN count(*) > 1 THEN stddev_samp(seconds) ELSE 0.0 END AS stdev,
  CASE WHEN count(*) > 1 THEN var_samp(seconds) ELSE 0.0 END AS variance,
  min(seconds) AS min, max(seconds) AS max, max(seconds) - min(seconds) AS range,
  quantile_cont(seconds, 0.25) AS p25, quantile_cont(seconds, 0.5) AS p50, quantile_cont(seconds, 0.75) AS p75,
  quantile_cont(seconds, 0.95) AS p95, quantile_cont(seconds, 0.99) AS p99,
  CASE WHEN count(*) > 1 AND avg(seconds) > 0 THEN stddev_samp(seconds) / avg(seconds) ELSE 0.0 END AS cv
FROM s GROUP BY run_label, query_name"""

TIMING_SUMMARY_SQL = SAMPLES_CTE + """,
pooled AS (
  SELECT run_label, CAST(count(DISTINCT query_name) AS INT) AS total_queries, CAST(count(*) AS BIGINT) AS total_executions,
    avg(seconds) AS mean, quantile_cont(seconds, 0.5) AS median, min(seconds) AS min, max(seconds) AS max
  FROM s GROUP BY run_label),
ext AS (
  SELECT run_label, arg_min(query_name, (mean, query_name)) AS fastest_query,
    arg_min(query_name, (-mean, query_name)) AS slowest_query
  FROM q GROUP BY run_label)
SELECT p.*, e.fastest_query, e.slowest_query FROM pooled p JOIN ext e USING (run_label)"""

BASELINE_COMPARE_SQL = SAMPLES_CTE + """,
base AS (SELECT q.query_name, q.mean AS baseline_mean FROM q JOIN runs r USING (run_label) WHERE r.run_seq = 1)
SELECT q.run_label, q.query_name, q.mean AS current_mean, b.baseline_mean,
  q.mean - b.baseline_mean AS difference,
  CASE WHEN b.baseline_mean > 0 THEN (q.mean - b.baseline_mean) / b.baseline_mean * 100 ELSE 0.0 END AS percent_change,
  CASE WHEN q.mean - b.baseline_mean < 0 THEN 'Faster' ELSE 'Slower' END AS faster_or_slower
FROM q JOIN runs r USING (run_label) JOIN base b USING (query_name) WHERE r.run_seq <> 1"""

QUERY_HISTORY_SQL = SAMPLES_CTE + """
SELECT s.query_name, s.run_label, r.run_seq, avg(seconds) AS mean, quantile_cont(seconds, 0.5) AS median,
  CASE WHEN count(*) > 1 THEN stddev_samp(seconds) ELSE 0.0 END AS stdev,
  quantile_cont(seconds, 0.95) AS p95,
  CASE WHEN count(*) > 1 AND avg(seconds) > 0 THEN stddev_samp(seconds) / avg(seconds) ELSE 0.0 END AS cv
FROM s JOIN runs r USING (run_label) GROUP BY s.query_name, s.run_label, r.run_seq
ORDER BY s.query_name, r.run_seq"""

QUERY_TREND_SQL = SAMPLES_CTE + """,
t AS (
  SELECT query_name, CAST(count(*) AS INT) AS runs, arg_min(mean, run_seq) AS first_mean, arg_max(mean, run_seq) AS last_mean
  FROM q JOIN runs USING (run_label) GROUP BY query_name HAVING count(*) >= 2)
SELECT query_name, runs, first_mean, last_mean,
  CASE WHEN first_mean <> 0 THEN abs((first_mean - last_mean) / first_mean * 100) END AS improvement_pct,
  CASE WHEN first_mean = 0 THEN NULL WHEN (first_mean - last_mean) / first_mean < 0 THEN 'Slower' ELSE 'Faster' END AS direction
FROM t"""

RUN_TREND_SQL = SAMPLES_CTE + """,
m AS (SELECT run_label, avg(mean) AS mean_of_means FROM q GROUP BY run_label),
o AS (SELECT m.*, r.run_seq, lag(mean_of_means) OVER (ORDER BY r.run_seq) AS prev FROM m JOIN runs r USING (run_label))
SELECT run_label, run_seq, mean_of_means,
  CASE WHEN prev <> 0 THEN (prev - mean_of_means) / prev * 100 END AS improvement_pct
FROM o"""

STABILITY_BANDS_SQL = SAMPLES_CTE + """,
b AS (
  SELECT 'query' AS level, run_label, query_name, cv FROM qc
  UNION ALL
  SELECT 'run' AS level, run_label, NULL AS query_name, avg(cv) AS cv FROM qc GROUP BY run_label)
SELECT *, CASE WHEN cv < 0.1 THEN 'excellent' WHEN cv < 0.2 THEN 'good' ELSE 'poor' END AS band FROM b"""

TIMING_RANKING_SQL = SAMPLES_CTE + """
SELECT run_label, query_name, mean, stdev,
  CAST(row_number() OVER (PARTITION BY run_label ORDER BY mean, query_name) AS INT) AS rank
FROM q"""

TIMING_BOX_SUMMARY_SQL = SAMPLES_CTE + """,
box AS (
  SELECT run_label, query_name, quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.5) AS median,
    quantile_cont(seconds, 0.75) AS q3
  FROM s GROUP BY run_label, query_name),
wh AS (
  SELECT b.run_label, b.query_name, b.q1, b.median, b.q3, b.q3 - b.q1 AS iqr,
    min(s.seconds) FILTER (WHERE s.seconds >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
    max(s.seconds) FILTER (WHERE s.seconds <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker
  FROM box b JOIN s USING (run_label, query_name) GROUP BY ALL)
SELECT w.*, CAST(count(*) FILTER (WHERE s.seconds < w.lower_whisker OR s.seconds > w.upper_whisker) AS BIGINT) AS outliers
FROM wh w JOIN s USING (run_label, query_name) GROUP BY ALL"""

TIMING_DENSITY_SQL = SAMPLES_CTE + """,
g AS (
  SELECT run_label, query_name, count(*) AS n, min(seconds) AS lo, max(seconds) AS hi, stddev_samp(seconds) AS sd
  FROM s GROUP BY run_label, query_name HAVING count(*) >= 2 AND max(seconds) > min(seconds)),
grid AS (
  SELECT g.*, CAST(p AS INT) AS point_no, lo + p * (hi - lo) / 99.0 AS x, sd * pow(n, -0.2) AS h
  FROM g, range(100) t(p))
SELECT grid.run_label, grid.query_name, point_no, x,
  sum(exp(-0.5 * ((x - s.seconds) / h) * ((x - s.seconds) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM grid JOIN s USING (run_label, query_name)
GROUP BY grid.run_label, grid.query_name, point_no, x, n, h"""

TIMING_REGRESSION_REPORT_SQL = SAMPLES_CTE + """,
j AS (SELECT qc.*, r.run_seq FROM qc JOIN runs r USING (run_label))
SELECT c.run_label, c.query_name, p.run_label AS previous_label, p.mean AS previous_mean, c.mean AS current_mean,
  CASE WHEN p.mean > 0 THEN (c.mean - p.mean) / p.mean * 100 ELSE 0.0 END AS percent_change,
  CASE WHEN c.mean < p.mean THEN 'Faster' ELSE 'Slower' END AS faster_or_slower,
  CASE WHEN c.cv < 0.1 THEN 'excellent' WHEN c.cv < 0.2 THEN 'good' ELSE 'poor' END AS band
FROM j c JOIN j p ON p.run_seq = c.run_seq - 1 AND p.query_name = c.query_name"""
