"""tidewater: warehouse data jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   - reading landed files (CSV, JSON, whole text, listings) with lineage.
* ``functions`` - Column-level helpers (week starts, range buckets, text timestamps, ...).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (fills, ids, change
  capture, masking, flattening, spatial joins, connected components).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir, ...)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
