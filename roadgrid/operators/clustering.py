"""Order a layer by place, so that a query for a window reads few files and row groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary digits of a cell number along each axis: cells are about 0.0003 degrees wide.
DIGITS = 20
#: Boxes up to this many degrees are ordered by place alone.
ORDINARY = 0.125


def curve_position(x: Column, y: Column) -> Column:
    """The place of a location in degrees on a Z-order curve over the globe; locations beyond count as its edge."""

    def cell(value: Column, reach: float) -> Column:
        part = F.floor((value + reach) / (2 * reach) * (1 << DIGITS))
        return F.greatest(F.lit(0), F.least(F.lit((1 << DIGITS) - 1), part)).cast("long")

    def digit(cells: Column, i: Column) -> Column:
        return F.call_function("shiftright", cells, i).bitwiseAND(F.lit(1).cast("long"))

    def joined(total: Column, i: Column) -> Column:
        pair = digit(cell(x, 180.0), i) + 2 * digit(cell(y, 90.0), i)
        return total + F.call_function("shiftleft", pair, 2 * i)

    return F.aggregate(F.sequence(F.lit(0), F.lit(DIGITS - 1)), F.lit(0).cast("long"), joined)


def cluster_by_place(layer: DataFrame, box: Column, files: int | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """``layer`` in partitions along a curve, each sorted by it.

    ``box`` is a struct ``xmin, ymin, xmax, ymax``.  A row with a large box,
    such as a line to a wrong location, would widen the range of its whole
    file, so rows are ordered by size class first: each doubling beyond
    ``ORDINARY`` is a class.  Rows at one place share a partition.  Rows without a box come
    first.  Columns named in ``within`` order the rows before all else.
    """
    b = F.col("_box")
    extent = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    size = F.when(extent > ORDINARY, F.ceil(F.log2(extent / ORDINARY))).otherwise(0)
    place = curve_position((b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2)
    keyed = layer.withColumn("_box", box).withColumns({"_size": size, "_place": place}).drop("_box")
    added = ["_size", "_place"]
    keys = [*within, *added]
    ranged = keyed.repartitionByRange(files, *keys) if files else keyed.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys).drop(*added)
