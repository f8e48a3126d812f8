"""Spark-native processing for storm-imagery archives and a small sales lake.

The package turns landed text files, an event catalog, image frames,
lightning flashes and storm reports into analysis-ready tables and
machine-learning datasets, using only Spark DataFrame operations.

Subpackages:

* ``sources``   -- reading tables and landed files, writing sinks.
* ``functions`` -- column expressions (parsing, units, projection, times).
* ``operators`` -- reusable DataFrame transforms (joins, ordinals, grids).
* ``plans``     -- end-to-end jobs built from the pieces above.
* ``streaming`` -- Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
