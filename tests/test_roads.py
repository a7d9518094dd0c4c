"""The road queries and layer measures agree with independent DuckDB SQL."""

import pytest

from conftest import assert_same_rows, data_root, duck
from roadgrid import jobs
from roadgrid.plans import roads_sql as S

CASES = [
    ("count_ways", S.COUNT_WAYS_SQL),
    ("length_totals", S.LENGTH_TOTALS_SQL),
    ("length_by_class", S.LENGTH_BY_CLASS_SQL),
    ("lit_ways", S.LIT_WAYS_SQL),
    ("length_by_surface", S.LENGTH_BY_SURFACE_SQL),
    ("major_ways", S.MAJOR_WAYS_SQL),
    ("ways_by_lanes", S.WAYS_BY_LANES_SQL),
    ("class_profile", S.CLASS_PROFILE_SQL),
    ("way_lengths", S.WAY_LENGTHS_SQL),
    ("way_envelopes", S.WAY_ENVELOPES_SQL),
    ("way_centroids", S.WAY_CENTROIDS_SQL),
    ("way_start_end_points", S.WAY_START_END_POINTS_SQL),
    ("window_filter", S.WINDOW_FILTER_SQL),
    ("stored_window_filter", S.WINDOW_FILTER_SQL),
    ("build_points", S.BUILD_POINTS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, sql):
    root = data_root(data)
    got = getattr(jobs, name)(spark, root).collect()
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_most_complex_ways_in_order_with_ties_by_id(spark, data):
    root = data_root(data)
    got = jobs.most_complex_ways(spark, root).collect()
    expected = duck(root).execute(S.MOST_COMPLEX_WAYS_SQL).fetchall()
    assert_same_rows(got, expected, ordered=True)


def test_sorted_outputs_keep_their_order(spark):
    root = data_root("odd")
    lengths = [r["total_length"] for r in jobs.class_profile(spark, root).collect()]
    assert lengths == sorted(lengths, reverse=True)
    counts = [r["road_count"] for r in jobs.length_by_class(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)
    lengths = [r["length"] for r in jobs.major_ways(spark, root).collect()]
    assert lengths == sorted(lengths, reverse=True)


def test_limited_queries_return_distinct_qualifying_rows(spark):
    root = data_root("sf0.01")
    ways = {r[0]: r for r in duck(root).execute(S.BUILT_WAYS_CTE + "SELECT id, tags['name'], length, num_points FROM ways").fetchall()}
    named = {i for i, r in ways.items() if r[1] is not None}
    for fn in (jobs.named_envelopes, jobs.named_centroids):
        rows = fn(spark, root).collect()
        assert len(rows) == min(100, len(named))
        assert len({r["id"] for r in rows}) == len(rows)
        assert all(r["id"] in named and abs(r["length"] - ways[r["id"]][2]) < 1e-9 for r in rows)
    rows = jobs.way_endpoints(spark, root).collect()
    assert len(rows) == min(100, len(ways)) and len({r["id"] for r in rows}) == len(rows)
