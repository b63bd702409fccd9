"""marketlens: marketing, web-analytics and recurring-revenue analytics on Spark.

The package is layered:

* ``sources``   - declared schemas, table readers, shard scans and report sinks.
* ``functions`` - column expressions (exact ratios, URL/UTM parsing, event
  parameter lookup, session keys, guarded correlation).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - ready-made analyses, one function per report or job, each
  taking ``(spark, root)`` where ``root`` is the folder holding the tables.
* ``streaming`` - incremental versions of some reports over Structured Streaming.
"""

__version__ = "0.1.0"
