"""starforge: load nested job-posting feeds into an insert-only star schema on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``functions`` - column expressions (epoch conversion, calendar keys, text normalisation).
* ``sources``   - landing folders, raw JSON bodies, warehouse tables and JDBC export.
* ``operators`` - flattening, surrogate keys, dimension and fact loads, merges, sketches.
* ``plans``     - whole jobs: the multi-batch star load and the reports built on it.
* ``streaming`` - Structured Streaming versions of the ingest and of the feed monitors.
"""

from starforge import model

__all__ = ["model"]
