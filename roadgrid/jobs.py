"""Ready-to-run jobs over a data folder.

Every job takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the result DataFrame.  The jobs
only wire readers to the operators and plans; all logic lives there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.operators import entities as E
from roadgrid.operators import layers as L
from roadgrid.operators import road_graph
from roadgrid.operators import spatial as SP
from roadgrid.operators import timing as T
from roadgrid.plans import benchmark, catalogue, sql_joins
from roadgrid.plans import extract as EX
from roadgrid.plans import roads as R
from roadgrid.plans import runs as RUNS
from roadgrid.session import scratch_path
from roadgrid.sources import osm_xml as X
from roadgrid.sources import run_results as RR
from roadgrid.sources.result_sink import write_result_documents
from roadgrid.sources.tables import read_table
from roadgrid.streaming import jobs as ST


def _entities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "osm_entities")


def _ways(spark: SparkSession, root: str) -> DataFrame:
    return L.build_ways(_entities(spark, root))


# Layers and entity checks ----------------------------------------------------

def build_points(spark: SparkSession, root: str) -> DataFrame:
    return L.build_points(_entities(spark, root))


def build_ways(spark: SparkSession, root: str) -> DataFrame:
    return _ways(spark, root)


def build_relation_members(spark: SparkSession, root: str) -> DataFrame:
    ents = _entities(spark, root)
    return L.relation_members(ents, L.build_ways(ents))


def build_relation_way_members(spark: SparkSession, root: str) -> DataFrame:
    ents = _entities(spark, root)
    return L.relation_members(ents, L.build_ways(ents), way_members_only=True)


def relation_member_lengths(spark: SparkSession, root: str) -> DataFrame:
    ents = _entities(spark, root)
    return L.relation_member_lengths(ents, L.build_ways(ents))


def audit_dropped_entities(spark: SparkSession, root: str) -> DataFrame:
    return E.audit_dropped_entities(_entities(spark, root))


def validate_node_locations(spark: SparkSession, root: str) -> DataFrame:
    return E.validate_node_locations(_entities(spark, root))


def extract_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_quality_report(_entities(spark, root))


# Road queries ------------------------------------------------------------------

def count_ways(spark: SparkSession, root: str) -> DataFrame:
    return R.count_ways(_ways(spark, root))


def length_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.length_totals(_ways(spark, root))


def length_by_class(spark: SparkSession, root: str) -> DataFrame:
    return R.length_by_class(_ways(spark, root))


def lit_ways(spark: SparkSession, root: str) -> DataFrame:
    return R.lit_ways(_ways(spark, root))


def length_by_surface(spark: SparkSession, root: str) -> DataFrame:
    return R.length_by_surface(_ways(spark, root))


def named_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return R.named_envelopes(_ways(spark, root))


def major_ways(spark: SparkSession, root: str) -> DataFrame:
    return R.major_ways(_ways(spark, root))


def named_centroids(spark: SparkSession, root: str) -> DataFrame:
    return R.named_centroids(_ways(spark, root))


def ways_by_lanes(spark: SparkSession, root: str) -> DataFrame:
    return R.ways_by_lanes(_ways(spark, root))


def class_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.class_profile(_ways(spark, root))


def window_filter(spark: SparkSession, root: str) -> DataFrame:
    return R.window_filter(_ways(spark, root))


def stored_window_filter(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ways in a window, read from a way layer that is stored in the order of places."""
    path = out_dir or scratch_path(spark, "ways")
    EX.sink_way_layer(_entities(spark, root), path)
    return R.stored_window_filter(spark, path)


def way_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return R.way_endpoints(_ways(spark, root))


def most_complex_ways(spark: SparkSession, root: str) -> DataFrame:
    return R.most_complex_ways(_ways(spark, root))


def way_lengths(spark: SparkSession, root: str) -> DataFrame:
    return R.way_lengths(_ways(spark, root))


def way_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return R.way_envelopes(_ways(spark, root))


def way_centroids(spark: SparkSession, root: str) -> DataFrame:
    return R.way_centroids(_ways(spark, root))


def way_start_end_points(spark: SparkSession, root: str) -> DataFrame:
    return R.way_start_end_points(_ways(spark, root))


# Timing log -------------------------------------------------------------------

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_samples(read_table(spark, root, "timing_samples"))


def timing_sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return T.sample_rows(_samples(spark, root))


def timing_stats(spark: SparkSession, root: str) -> DataFrame:
    return T.timing_stats(_samples(spark, root))


def timing_summary(spark: SparkSession, root: str) -> DataFrame:
    return T.timing_summary(_samples(spark, root))


def baseline_compare(spark: SparkSession, root: str) -> DataFrame:
    return T.baseline_compare(_samples(spark, root))


def query_history(spark: SparkSession, root: str) -> DataFrame:
    return T.query_history(_samples(spark, root))


def query_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.query_trend(_samples(spark, root))


def run_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.run_trend(_samples(spark, root))


def stability_bands(spark: SparkSession, root: str) -> DataFrame:
    return T.stability_bands(_samples(spark, root))


def timing_ranking(spark: SparkSession, root: str) -> DataFrame:
    return T.timing_ranking(_samples(spark, root))


def timing_box_summary(spark: SparkSession, root: str) -> DataFrame:
    return T.timing_box_summary(_samples(spark, root))


def timing_density(spark: SparkSession, root: str) -> DataFrame:
    return T.timing_density(_samples(spark, root))


def approx_timing_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_timing_quantiles(_samples(spark, root))


def timing_regression_report(spark: SparkSession, root: str) -> DataFrame:
    return T.regression_report(_samples(spark, root))


# Stored result documents --------------------------------------------------------

def _documents(spark: SparkSession, root: str) -> DataFrame:
    return RR.documents(read_table(spark, root, "bench_result_files"))


def scan_run_results(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Result rows; files that are no result document are listed in ``quarantine_dir``."""
    bad = RR.quarantined(read_table(spark, root, "bench_result_files"))
    bad.write.parquet(quarantine_dir or scratch_path(spark, "result-quarantine"))
    return RUNS.scan_run_results(_documents(spark, root))


def sink_stats_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    rows = RUNS.stats_csv_rows(_documents(spark, root))
    RUNS.write_stats_csv(rows, out_dir or scratch_path(spark, "stats-csv"))
    return rows


def sink_run_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one result document per run of the timing log, then read the files back."""
    docs = RUNS.result_documents(_samples(spark, root))
    folder = write_result_documents(docs, out_dir or scratch_path(spark, "run-results"))
    return RUNS.scan_run_results(RR.documents(RR.read_result_files(spark, f"{folder.rstrip('/')}/*.json")))


def analyze_run(spark: SparkSession, root: str, out_dir: str | None = None, baseline: str | None = None) -> DataFrame:
    """Summarise each run; write its statistics CSV below ``out_dir/stats``.

    With the path of a ``baseline`` document, every other run's query means
    are compared with it in ``out_dir/baseline``.
    """
    out = (out_dir or scratch_path(spark, "run-analysis")).rstrip("/")
    docs = _documents(spark, root)
    RUNS.write_stats_csv(RUNS.stats_csv_rows(docs), f"{out}/stats")
    if baseline is not None:
        RUNS.compare_documents(docs, baseline).write.parquet(f"{out}/baseline")
    return RUNS.analyze_run(docs)


def compare_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """First and last mean of every query; the history of all runs goes to ``out_dir/history`` and ``out_dir/trend``."""
    out = (out_dir or scratch_path(spark, "run-comparison")).rstrip("/")
    docs = _documents(spark, root)
    RUNS.document_query_history(docs).write.parquet(f"{out}/history")
    RUNS.document_run_trend(docs).write.parquet(f"{out}/trend")
    return RUNS.compare_runs(docs)


def run_configs(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.run_configs(_documents(spark, root))


def run_memory_stats(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.run_memory_stats(_documents(spark, root))


def check_document_statistics(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.check_document_statistics(_documents(spark, root))


# Spatial joins ------------------------------------------------------------------

def _nearby(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    ents = _entities(spark, root)
    return SP.nearby_named_ways(L.build_ways(ents), distance=0.01, limit=limit, tagged=E.current_entities(ents, "way"))


def nearby_way_pairs_all(spark: SparkSession, root: str) -> DataFrame:
    return _nearby(spark, root)


def nearby_way_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _nearby(spark, root, limit=100)


def way_pairs_within(spark: SparkSession, root: str, distance: float = 0.001) -> DataFrame:
    """Every point with every way closer than ``distance`` degrees."""
    ents = _entities(spark, root)
    points = L.located_nodes(ents).withColumnRenamed("node_id", "id")
    return SP.points_near_lines(points, L.build_ways(ents), distance).withColumnRenamed("line_id", "way_id")


def build_road_graph(spark: SparkSession, root: str) -> DataFrame:
    return road_graph.build_road_graph(_entities(spark, root))


# Sources, sinks and extract jobs ------------------------------------------------

def scan_osm_xml(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Entity rows of all tiles; malformed documents are listed in ``quarantine_dir``."""
    docs = read_table(spark, root, "osm_xml_extracts")
    X.quarantined(docs).write.parquet(quarantine_dir or scratch_path(spark, "xml-quarantine"))
    return X.entities_from_documents(docs)


def xml_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return X.quarantined(read_table(spark, root, "osm_xml_extracts"))


def extract_to_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "layers")
    return EX.extract_to_layers(_entities(spark, root), out, "osm_entities.parquet")


def xml_extract_to_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "xml-layers")
    return EX.xml_extract_to_layers(read_table(spark, root, "osm_xml_extracts"), out, "osm_xml_extracts.parquet",
                                    quarantine_dir=f"{out}/_quarantine")


def map_files_to_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return EX.map_files_to_layers(read_table(spark, root, "map_files"), out_dir or scratch_path(spark, "map-layers"))


def export_point_way_wkb(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return EX.export_point_way_wkb(_entities(spark, root), out_dir or scratch_path(spark, "features"))


def sink_geoparquet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return EX.sink_way_layer(_entities(spark, root), out_dir or scratch_path(spark, "ways"))


def way_buffers(spark: SparkSession, root: str) -> DataFrame:
    return R.way_buffers(_ways(spark, root))


def major_way_buffers(spark: SparkSession, root: str) -> DataFrame:
    return R.major_way_buffers(_ways(spark, root))


# Streaming jobs, run to completion over a table read as a stream ---------------------

def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the data folder read as a file stream, whether it is one file or a folder of them.

    The braces make the path a pattern: a stream takes a single file only from a pattern.
    """
    schema = read_table(spark, root, name).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root.rstrip('/')}/{{{name}}}.parquet")


def timing_stats_stream(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    base = table or scratch_path(spark, "timing-stream")
    q = ST.timing_stats_stream(_stream_of(spark, root, "timing_samples"), base, f"{base}/_checkpoint")
    q.awaitTermination()
    return ST.read_stream_stats(spark, base)


def points_stream(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    base = table or scratch_path(spark, "points-stream")
    q = ST.points_stream(_stream_of(spark, root, "osm_entities"), f"{base}/log", f"{base}/_checkpoint")
    q.awaitTermination()
    return ST.read_points(spark, f"{base}/log")


def run_results_stream(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    base = table or scratch_path(spark, "results-stream")
    q = ST.run_results_stream(_stream_of(spark, root, "bench_result_files"), base, f"{base}/_checkpoint")
    q.awaitTermination()
    return ST.read_result_rows(spark, base)


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.run_catalogue(_ways(spark, root), read_table(spark, root, "bench_queries"))


def spatial_sql_results(spark: SparkSession, root: str) -> DataFrame:
    """All result rows of the stored spatial SQL texts."""
    return catalogue.query_results(_ways(spark, root), read_table(spark, root, "spatial_queries"))


def spatial_join_sql(spark: SparkSession, root: str, text: str = sql_joins.PLACES_NEAR_WAYS) -> DataFrame:
    """All rows of a SQL text that joins the point and way layers by distance or intersection."""
    return sql_joins.run_text(_entities(spark, root), text)


def run_benchmark(spark: SparkSession, root: str, out_dir: str | None = None, num_runs: int = 10, warmup_runs: int = 2, names: list[str] | None = None,
                  label: str = "benchmark", with_plans: bool = False, with_memory: bool = False) -> DataFrame:
    """Time the query catalogue over the way layer; see ``benchmark.run_benchmark`` for the settings."""
    out = out_dir or scratch_path(spark, "benchmark")
    return benchmark.run_benchmark(_ways(spark, root), read_table(spark, root, "bench_queries"), out, num_runs, warmup_runs, names, label, with_plans, with_memory)


# Quarantine lists and per-document comparisons -----------------------------------------

def result_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return RR.quarantined(read_table(spark, root, "bench_result_files"))


def document_query_history(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.document_query_history(_documents(spark, root))


def document_run_trend(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.document_run_trend(_documents(spark, root))


def document_baseline_compare(spark: SparkSession, root: str) -> DataFrame:
    """Every stored run against the earliest stored run (by file time, then path)."""
    docs = _documents(spark, root)
    first = docs.agg(F.min_by("file_path", F.struct("modified_at", "file_path")).alias("p")).collect()[0]["p"]
    return RUNS.compare_documents(docs, first)


def document_stability_bands(spark: SparkSession, root: str) -> DataFrame:
    return RUNS.stability_of_documents(_documents(spark, root))
