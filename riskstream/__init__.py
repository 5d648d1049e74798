"""Risk-score enrichment on Spark.

The package decodes customer profiles from a key-value store's change feed, parses a
stream of fall-risk scores, joins the two on e-mail and publishes each score with the
customer's birth year. Around that core it offers the batch and streaming jobs a data
team runs on the same topics: validation and quarantine, replay removal, profile
history and the customer dimension, per-customer score series and the aggregates
behind the risk graph.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so the same code runs on batch tables and on Structured Streaming
queries, reading Kafka or files.

Modules: ``functions`` (column rules), ``sources`` (readers), ``operators``
(decoding, skew-safe scans and joins, sketches, pipeline steps), ``plans`` (the jobs,
each ``(spark, folder) -> DataFrame``), ``streaming`` (sinks, merges, streaming
forms), ``session`` (settings and the shared checkpoint folder), ``cli``
(command line).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "cli"]
