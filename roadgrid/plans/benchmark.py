"""Time a catalogue of SQL texts over the way layer and store the result document."""

from __future__ import annotations

import json
import resource
import time
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadgrid.operators.timing import timing_stats
from roadgrid.plans.catalogue import VIEW_NAME, expose_way_layer
from roadgrid.plans.sql_joins import join_by_pairs
from roadgrid.sources.result_sink import write_result_documents


def _produce(rows: DataFrame) -> int:
    """Compute every column of every row, keep none, and tell how many there were."""
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return seen.get.get("rows", 0)


def _memory_mb() -> float:
    """Peak memory of this Python process so far."""
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024


def run_benchmark(
    ways: DataFrame, catalogue: DataFrame, out_dir: str, num_runs: int = 10, warmup_runs: int = 2, names: Collection[str] | None = None,
    label: str = "benchmark", with_plans: bool = False, with_memory: bool = False,
) -> DataFrame:
    """Run the texts of ``catalogue`` in ``query_file`` order and measure their wall times.

    The way layer is stored before timing starts.  Every text runs
    ``warmup_runs`` times untimed and ``num_runs`` times timed; ``names``
    selects texts by query name.  The document ``<label>.json`` in ``out_dir``
    holds the settings and, for each text, its times, full statistics and time
    stamp, on request also its query plan and memory readings.

    Returns one row per text with its number of result rows and its main statistics.
    """
    if num_runs < 1:
        raise ValueError("num_runs must be at least 1")
    spark = ways.sparkSession
    views = {VIEW_NAME: expose_way_layer(ways)}
    chosen = catalogue if names is None else catalogue.where(F.col("query_name").isin(*names))
    samples, results, sizes = [], [], []
    for q in chosen.select("query_name", "query_file", "sql_text").orderBy("query_file").collect():
        times, memory = [], []
        for _ in range(warmup_runs):
            _produce(spark.sql(join_by_pairs(q["sql_text"], views)))
        for _ in range(num_runs):
            before, start = _memory_mb(), time.perf_counter()
            # Planned anew, as the time of a query includes its planning.
            size = _produce(spark.sql(join_by_pairs(q["sql_text"], views)))
            times.append(time.perf_counter() - start)
            after = _memory_mb()
            memory.append({"memory_before_mb": before, "memory_after_mb": after, "memory_delta_mb": after - before})
        sizes.append((q["query_file"], size))
        samples += [(label, q["query_file"], t) for t in times]
        results.append({
            "query_name": q["query_name"], "query_file": q["query_file"], "execution_times": times, "statistics": {},
            "query_plan": spark.sql("EXPLAIN FORMATTED " + join_by_pairs(q["sql_text"], views)).first()[0] if with_plans else None,
            "memory_stats": memory if with_memory else None, "timestamp": datetime.now(timezone.utc).isoformat(),
        })
    # One row for each text; the statistics group by file, as names can repeat.
    timed = spark.createDataFrame(samples, "run_label STRING, query_name STRING, seconds DOUBLE")
    stats = {r["query_name"]: r.asDict() for r in timing_stats(timed).drop("run_label").collect()}
    for result in results:
        figures = {k: v for k, v in stats[result["query_file"]].items() if k != "query_name"}
        result["statistics"] = figures | {"coefficient_of_variation": figures.pop("cv")}
    config = {"dataset": {"view_name": VIEW_NAME}, "benchmark": {"num_runs": num_runs, "warmup_runs": warmup_runs}, "output": {"directory": out_dir}}
    body = json.dumps({"config": config, "results": results})
    write_result_documents(spark.createDataFrame([(f"{label}.json", body)], "file_name STRING, body STRING"), out_dir)
    rows = [
        (r["query_name"], r["query_file"], len(r["execution_times"]), n, *(r["statistics"][k] for k in ("mean", "median", "stdev", "min", "max", "p95")))
        for r, (_, n) in zip(results, sizes)
    ]
    return spark.createDataFrame(
        rows,
        "query_name STRING, query_file STRING, execution_count INT, result_rows BIGINT, mean_s DOUBLE, median_s DOUBLE, stdev_s DOUBLE, min_s DOUBLE, max_s DOUBLE, p95_s DOUBLE",
    )
