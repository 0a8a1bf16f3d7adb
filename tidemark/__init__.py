"""tidemark: message-bus event analytics on Apache Spark.

The package reads the envelope rows of a message bus (a Kafka topic, or a
Parquet dump of one), parses the JSON bodies against a declared schema,
enriches them from a user lookup, keeps running per-key counts that survive
restarts, and reports on delivery, completeness, activity and skew.

Layout:

* ``sources``    -- typed readers for the topic, the user lookup and the
                    producer's delivery log, batch and streaming.
* ``functions``  -- column expressions: payload parsing, JSON encoding,
                    timestamp text, deterministic hashing.
* ``operators``  -- reusable DataFrame -> DataFrame steps: record
                    de-duplication, size-checked enrichment joins, skew-safe
                    ordered scans, connected components, sketches.
* ``plans``      -- the batch reports, each a function of DataFrames.
* ``streaming``  -- Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.2.0"
