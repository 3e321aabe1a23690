"""tidewise: event-stream analytics on Spark.

DataFrame-to-DataFrame operators for cleaning and routing records, running
aggregates, event-time windows, stream joins, timeout alerts and resumable
jobs, plus the pipelines built from them for taxi rides and fares, room
sensors, message topics and login audits.

Every operator takes and returns a ``pyspark.sql.DataFrame``; most of them
work unchanged on batch tables and on Structured Streaming sources.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
