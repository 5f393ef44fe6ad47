"""eventide: web event ingestion, validation and reporting on Spark.

Raw JSON events are validated with column expressions, routed to a
month-partitioned events table or a dead-letter table, checked against key
and reference rules, and summarised by reports, in batch or as a stream.
"""

__version__ = "0.1.0"
