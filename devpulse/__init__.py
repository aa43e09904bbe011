"""devpulse: a Spark-native engine for developer-activity event streams.

The package turns landed feed pages and raw topic messages into a
deduplicated, enriched, day-partitioned event table, keeps time-bucketed
rollups of it current in batch and under Structured Streaming, and answers
dashboard and analysis questions over it.  Every operator is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from Spark's
own DataFrame and SQL API, so Catalyst plans and Tungsten runs all of the work.

Sub-packages:

* ``functions``  - scalar Column expressions (detail text, time parsing, text cleaning)
* ``sources``    - landed tables, feed pages and the raw topic
* ``operators``  - decoding, lookups, rollups, dashboard views and analyses
* ``plans``      - end-to-end jobs that read tables, write tables and return results
* ``streaming``  - Structured Streaming forms of the ingest jobs and rollups
"""

__version__ = "0.1.0"
