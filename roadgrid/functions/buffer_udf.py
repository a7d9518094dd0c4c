"""Buffer functions as Spark columns, evaluated on Arrow batches.

A batch of lines arrives as one Arrow list array; its coordinates are
sliced out with numpy and the whole batch goes through one vectorized
buffer computation.  Spark decides the partitioning and batch size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgrid.functions import buffer as B


def _lines(vertices: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    if isinstance(vertices, pa.ChunkedArray):
        vertices = vertices.combine_chunks()
    off = vertices.offsets.to_numpy()
    off = off - off[0]
    flat = vertices.flatten()
    xs = flat.field("x").to_numpy(zero_copy_only=False)
    ys = flat.field("y").to_numpy(zero_copy_only=False)
    valid = vertices.is_valid().to_numpy(zero_copy_only=False)
    return [
        (xs[off[i]:off[i + 1]], ys[off[i]:off[i + 1]]) if valid[i] else (np.empty(0), np.empty(0))
        for i in range(len(vertices))
    ]


def _ring_text(ring: np.ndarray) -> str:
    return "(" + ", ".join(f"{repr(float(px))} {repr(float(py))}" for px, py in ring) + ")"


def buffer_area(vertices, radius: float, quad_segs: int = 8) -> Column:
    """Area of each line's buffer at ``radius`` (round caps and joins, holes excluded)."""

    @F.arrow_udf(T.DoubleType())
    def area(v: pa.Array) -> pa.Array:
        lines = _lines(v)
        out = B.buffer_areas(lines, radius, quad_segs)
        return pa.array(np.where(np.isnan(out), None, out) if np.isnan(out).any() else out, pa.float64())

    c = F.col(vertices) if isinstance(vertices, str) else vertices
    return area(c)


def buffer_wkt_and_area(vertices, radius: float, quad_segs: int = 8) -> Column:
    """``STRUCT<wkt, area>``: each line's buffer as WKT polygon text and its area."""
    rtype = T.StructType([T.StructField("wkt", T.StringType()), T.StructField("area", T.DoubleType())])

    @F.arrow_udf(rtype)
    def poly(v: pa.Array) -> pa.Array:
        texts, areas = [], []
        for x, y in _lines(v):
            if len(x) == 0:
                texts.append(None)
                areas.append(None)
                continue
            rings, a = B.buffer_polygon(x, y, radius, quad_segs)
            texts.append("POLYGON (" + ", ".join(_ring_text(g) for g in rings) + ")" if rings else None)
            areas.append(a)
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(areas, pa.float64())],
                                          names=["wkt", "area"])

    c = F.col(vertices) if isinstance(vertices, str) else vertices
    return poly(c)
