"""Scans and sinks: Kafka topics, topic dumps in Parquet and plain log files."""
