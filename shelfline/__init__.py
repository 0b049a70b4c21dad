"""shelfline: online-retail data jobs on Spark.

The library keeps a shop's catalog, stock, shopper, review, click-stream and
recommendation tables, and answers the shop's search, autocomplete, rollup
and recommendation queries, all as DataFrame, Structured Streaming and MLlib
jobs.

Layout:

* ``functions``  column expressions: text tokens, time buckets, CSV text.
* ``sources``    table readers, CSV line parsing, loads with quarantine, sinks.
* ``operators``  DataFrame -> DataFrame building blocks (upsert, search,
  facets, postings, suggestions, rollups, recommendation steps).
* ``plans``      named jobs over a folder of input tables; each takes
  ``(spark, root)`` and returns a DataFrame.
* ``streaming``  the streaming jobs: event archive, rollup totals, running
  counts and catalog refresh.
"""

__version__ = "0.1.0"
