"""tidemark: raw JSON message topics to clean tables and running shop metrics on Spark.

Layers follow the bronze / silver / quarantine / gold convention:

* ``sources``   read message envelopes (Kafka or envelope Parquet), layers and tables
* ``functions`` column-level building blocks: payload decoding, strict conversions,
                ISO-8601 time, exact money sums, rule evaluation
* ``operators`` DataFrame -> DataFrame transforms that work on batch and streaming input
* ``sinks``     append / snapshot / routed writers and message publishing
* ``streaming`` incremental jobs with checkpoints (landing, refinement, gold snapshots)
* ``plans``     ready-made batch queries over a folder of message tables
"""

__version__ = "0.1.0"
