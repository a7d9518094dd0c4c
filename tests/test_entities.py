"""Entity checks, the way layer and relation members agree with DuckDB SQL."""

import pytest

from conftest import assert_same_rows, data_root, duck
from roadgrid import jobs
from roadgrid.operators import entities as E
from roadgrid.operators import entities_sql as S

CASES = [
    ("audit_dropped_entities", S.AUDIT_DROPPED_ENTITIES_SQL),
    ("validate_node_locations", S.VALIDATE_NODE_LOCATIONS_SQL),
    ("extract_quality_report", S.EXTRACT_QUALITY_REPORT_SQL),
    ("build_relation_members", S.BUILD_RELATION_MEMBERS_SQL),
    ("build_relation_way_members", S.BUILD_RELATION_WAY_MEMBERS_SQL),
    ("relation_member_lengths", S.RELATION_MEMBER_LENGTHS_SQL),
    ("build_ways", S.BUILD_WAYS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, sql):
    root = data_root(data)
    got = getattr(jobs, name)(spark, root).collect()
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(got, expected)


def test_strict_validation_names_a_node(spark):
    ents = spark.read.parquet(f"{data_root('odd')}/osm_entities.parquet")
    with pytest.raises(ValueError, match="invalid location for node"):
        E.validate_node_locations(ents, strict=True)


def test_hand_written_entities(spark):
    # Nodes 1 (0 0), 2 (3 0), 3 (3 4) and 4 without a location; ways and relations per case.
    loc = lambda x, y: {"longitude": x, "latitude": y}
    rows = [
        (1, "node", loc(0.0, 0.0), None, None, 1), (2, "node", loc(3.0, 0.0), None, None, 1),
        (3, "node", loc(3.0, 4.0), None, None, 1), (4, "node", None, None, None, 1),
        (10, "way", None, [3, 1, 2], None, 1), (11, "way", None, [1, 2, 3, 1], None, 1),
        (12, "way", None, [1, 99, 3], None, 1), (13, "way", None, [1, 4, 2], None, 1),
        (14, "way", None, [1], None, 1), (15, "way", None, [98, 99], None, 1),
        (16, "way", None, [], None, 1), (17, "way", None, None, None, 1),
        (18, "way", None, [1, 2], None, 1), (18, "way", None, [], None, 2),
        (20, "relation", None, [10, 10, 77], ["way", "way", "way"], 1),
        (21, "relation", None, [11], ["node"], 1), (22, "relation", None, [], [], 1),
    ]
    ents = spark.createDataFrame(
        [(i, k, l, {}, r, t, v) for i, k, l, r, t, v in rows],
        "id BIGINT, kind STRING, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, "
        "refs ARRAY<BIGINT>, ref_types ARRAY<STRING>, version INT",
    )
    from roadgrid.functions import geometry as G
    from roadgrid.operators import layers as L

    ways = L.build_ways(ents)
    lengths = {r["id"]: r["l"] for r in ways.select("id", G.line_length("vertices").alias("l")).collect()}
    assert lengths == {10: 8.0, 11: 12.0, 12: 5.0, 13: 3.0}
    members = sorted((r["id"], r["member_pos"], r["ref"]) for r in L.relation_members(ents, ways).collect())
    assert members == [(20, 1, 10), (20, 2, 10), (21, 1, 11)]
    assert L.relation_members(ents, ways, way_members_only=True).filter("id = 21").count() == 0
    audit = {r["kind"]: (r["entities"], r["dropped"]) for r in E.audit_dropped_entities(ents, warn=False).collect()}
    assert audit == {"node": (4, 1), "way": (9, 3), "relation": (3, 1)}


def test_way_copies_and_old_versions_do_not_reach_the_line(spark):
    # Way 30: 5000 exact copies of version 2 plus an older version 1 with other refs.
    # Node 2 moved in version 2; only its newest location counts.
    loc = lambda x, y: {"longitude": x, "latitude": y}
    rows = [(1, "node", loc(0.0, 0.0), None, 1), (2, "node", loc(9.0, 9.0), None, 1), (2, "node", loc(3.0, 0.0), None, 2),
            (3, "node", loc(3.0, 4.0), None, 1), (30, "way", None, [3, 2, 1], 1)]
    rows += [(30, "way", None, [1, 2, 3, 2], 2)] * 5000
    rows += [(31, "way", None, [1, 3], 1), (31, "way", None, None, 2)]
    ents = spark.createDataFrame(
        [(i, k, l, {"v": str(v)}, r, v) for i, k, l, r, v in rows],
        "id BIGINT, kind STRING, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, "
        "refs ARRAY<BIGINT>, version INT",
    ).repartition(7)
    from roadgrid.operators import layers as L

    got = {r["id"]: ([(v["x"], v["y"]) for v in r["vertices"]], r["tags"]) for r in L.build_ways(ents).collect()}
    assert got == {30: ([(0.0, 0.0), (3.0, 0.0), (3.0, 4.0), (3.0, 0.0)], {"v": "2"})}
