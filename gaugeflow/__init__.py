"""gaugeflow: sensor time-series capture, statistics and alerting on Apache Spark.

Readings arrive as JSON topic records or as ``<series>.data`` text files.
They are decoded into typed rows ``(series, ts, value)``, kept in a
calendar-partitioned Parquet store, aggregated into fixed intervals
("buckets"), and evaluated over sliding windows whose length is configured
per series.  Window rules raise alerts when a series swings too widely,
averages too low, or falls silent.  The same DataFrame operators serve
batch history and Structured Streaming.
"""

__version__ = "0.1.0"
