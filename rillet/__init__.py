"""rillet: sensor, people and message-log processing as PySpark DataFrame jobs.

The library turns raw event tables and streams (typed sensor readings, landed
text and reading lines, person records, code-to-label dimensions and archived
Kafka topics) into screened, routed, enriched, windowed and stateful results.
Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst plans it and the work
is partitioned across the cluster.  Order-dependent logic (previous values,
running totals, watermarks) is computed over ordered buckets of each key so
that a key holding a third of all rows is still spread over many tasks.
"""

__version__ = "0.1.0"
