"""shopfloor: Spark-native analytics for loyalty, delivery and subscription data.

Every analysis is a function from DataFrames to a DataFrame built only from
Spark's own expressions, so Catalyst can push filters into the Parquet scans,
prune columns and pick join strategies, and the work scales with the cluster.

Layout:

* ``sources``   declared table schemas, readers and table sinks
* ``functions`` column expressions: cleaning raw text, exact rounding, calendars
* ``operators`` reusable relational building blocks (lookups, top-k, histories, fits)
* ``plans``     the analyses of the three business areas
* ``streaming`` Structured Streaming versions of the ingest and running totals
* ``jobs``      entry points taking ``(spark, data_dir)`` that read the raw tables
"""

__version__ = "0.1.0"
