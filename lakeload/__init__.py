"""lakeload: load raw brokerage source files into a versioned star-schema warehouse on Spark.

Layers:

* ``sources``   – reading raw line tables, XML actions, CSV records; raw (bronze) ingest.
* ``functions`` – column expressions: field splitting, tolerant typing, file layouts.
* ``operators`` – DataFrame -> DataFrame building blocks: typed change decoding, version
  history (SCD type 2), keyed upsert, as-of joins, star-schema key resolution, quality rules.
* ``plans``     – the named jobs (typed tables, histories, dimensions, facts, checks,
  monitoring, whole batch loads), each a function of ``(spark, root)``.
* ``streaming`` – the trade history maintained by a Structured Streaming query.
"""

__all__ = ["session"]
