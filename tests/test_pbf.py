"""The PBF reader on bytes assembled by hand in the test."""

import os
import struct
import zlib

import numpy as np
import pytest

from roadgrid.plans import extract
from roadgrid.session import scratch_path
from roadgrid.sources import osm_pbf


def uv(v):
    out = bytearray()
    while True:
        b, v = v & 0x7F, v >> 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def zz(v):
    return (v << 1) ^ (v >> 63)


def ld(n, p):
    return uv(n << 3 | 2) + uv(len(p)) + p


def vi(n, v):
    return uv(n << 3) + uv(v)


def packed(n, vals, signed=False):
    return ld(n, b"".join(uv(zz(v) if signed else v) for v in vals))


def frame(kind, data, compress=True):
    blob = (vi(2, len(data)) + ld(3, zlib.compress(data))) if compress else ld(1, data)
    head = ld(1, kind.encode()) + vi(3, len(blob))
    return struct.pack(">I", len(head)) + head + blob


def test_varints_and_zigzag():
    vals = [0, 1, 127, 128, 300, 2 ** 35, 2 ** 63 - 1]
    assert osm_pbf.packed_varints(b"".join(uv(v) for v in vals)).tolist() == vals
    assert osm_pbf.zigzag(np.array([0, 1, 2, 3, 4], np.uint64)).tolist() == [0, -1, 1, -2, 2]


def test_tags_may_have_values_with_number_zero():
    # A made-up block: two nodes, the first with tags whose values are text 0 of the block.
    strings = ld(1, b"".join(ld(1, s) for s in [b"", b"name", b"ref"]))
    dense = packed(1, [1, 1], True) + packed(8, [0, 0], True) + packed(9, [0, 0], True) + packed(10, [1, 0, 2, 0, 0, 1, 2, 0])
    rows = [r for batch in osm_pbf.decode_block(strings + ld(2, ld(2, dense))) for r in batch.to_pylist()]
    assert [r["tags"] for r in rows] == [[("name", ""), ("ref", "")], [("name", "ref")]]


def test_hand_made_file(spark):
    # A made-up extract: two dense nodes (one tagged), a way and a relation.
    strings = ld(1, b"".join(ld(1, s) for s in [b"", b"name", b"Ulica", b"highway", b"primary", b"outer", b"bob"]))
    dense = (packed(1, [10, 1], True)  # ids 10, 11 (delta)
             + ld(5, packed(1, [3, 1]) + packed(2, [1000, 5], True) + packed(3, [7, 1], True)
                  + packed(4, [42, 0], True) + packed(5, [6, 0], True))
             + packed(8, [455000000, 10], True) + packed(9, [159000000, -20], True)
             + packed(10, [1, 2, 0, 0]))
    way = vi(1, 100) + packed(2, [3]) + packed(3, [4]) + ld(4, vi(1, 2) + vi(2, 1000) + vi(3, 9) + vi(4, 42) + vi(5, 6)) \
        + packed(8, [10, 1, -1], True)
    rel = vi(1, 200) + ld(4, vi(1, 1)) + packed(8, [5, 0]) + packed(9, [100, -89], True) + packed(10, [1, 0])
    block = strings + ld(2, ld(2, dense)) + ld(2, ld(3, way)) + ld(2, ld(4, rel)) + vi(17, 100) + vi(18, 1000)
    data = frame("OSMHeader", ld(4, b"OsmSchema-V0.6")) + frame("OSMData", block) + frame("OSMData", block, compress=False)
    folder = scratch_path(spark, "pbf-hand")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.osm.pbf"), "wb") as f:
        f.write(data)
    rows = osm_pbf.read_pbf(spark, folder).collect()
    assert len(rows) == 8
    for split in (1, 37, 200):
        parts = spark.read.format(osm_pbf.FORMAT).option("splitBytes", split).load(folder).collect()
        assert sorted(map(repr, parts)) == sorted(map(repr, rows))
    by = {(r["kind"], r["id"]): r for r in rows}
    n10, n11 = by[("node", 10)], by[("node", 11)]
    assert n10["location"]["latitude"] == pytest.approx(45.5) and n10["location"]["longitude"] == pytest.approx(15.9)
    assert n11["location"]["latitude"] == pytest.approx(45.500001) and n11["location"]["longitude"] == pytest.approx(15.899998)
    assert n10["tags"] == {"name": "Ulica"} and n11["tags"] == {}
    assert (n10["version"], n11["version"], n10["changeset"], n11["changeset"], n10["uid"]) == (3, 1, 7, 8, 42)
    assert n10["user_name"] == "bob" and n10["edited_at"].timestamp() == 1000
    w = by[("way", 100)]
    assert w["refs"] == [10, 11, 10] and w["tags"] == {"highway": "primary"} and w["version"] == 2
    r = by[("relation", 200)]
    assert r["refs"] == [100, 11] and r["ref_types"] == ["way", "node"] and r["ref_roles"] == ["outer", ""]
    out = scratch_path(spark, "pbf-layers")
    assert dict(extract.file_to_layers(spark, f"{folder}/x.osm.pbf", out).collect()) == {"points": 2, "ways": 1}
    assert sorted(os.listdir(out)) == ["x_points", "x_ways"]
