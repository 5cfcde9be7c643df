"""lakeloom: batch ELT, geospatial and access-review jobs on Apache Spark.

Subpackages:

* ``sources``   - readers and writers: project tables, landed CSV lines, GeoJSON
  documents, external catalog tables.
* ``functions`` - Column-level helpers (UTC calendar maths, safe ratios,
  geometry reprojection and GeoJSON text).
* ``operators`` - operators Spark lacks: the H3 grid, polygon clipping,
  tessellation and point-in-polygon joins.
* ``plans``     - the jobs themselves, one function per query.
* ``streaming`` - Structured Streaming forms of the ingest, report and
  tessellation jobs.
"""

__all__ = ["context"]
