"""pulsegrid: patient-telemetry analytics on Spark.

Batch jobs and Structured Streaming share one set of DataFrame operators: they
ingest readings from files and message topics, average vital signs over
event-time windows, raise and route threshold alerts, derive risk features,
score risk and sentiment, and land events in partitioned Parquet tables.
"""

__version__ = "0.1.0"
