"""eventflow: event analytics on Spark DataFrames and Structured Streaming.

Sliding-window top-N rankings, time, count and session windows, late-data
handling, running aggregates and changelogs, interval and as-of joins,
stateful alerts, log and sensor ingestion, document search and
exactly-once output, each as a plain function over DataFrames.
"""

__version__ = "0.1.0"
