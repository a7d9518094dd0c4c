"""roadgrid: map-extract analytics on Apache Spark.

The package turns decoded map extracts (nodes, ways and relations) into point
and way layers, measures and queries them with plain Spark SQL expressions,
stores them as GeoParquet, and summarises benchmark timing logs.  Everything is
a DataFrame-to-DataFrame function; nothing chooses a master or a cluster size.
"""

__version__ = "0.1.0"
