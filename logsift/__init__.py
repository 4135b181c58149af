"""logsift: cut large application logs down to the messages that explain an error.

Raw log lines and their JSON payloads are parsed with built-in Spark
expressions, errors are separated from other traffic, the two are joined on
the tracking id, and counts by level, route and time window are reported.
Every operator is a ``DataFrame -> DataFrame`` function, so the same code
runs on batch tables and on Structured Streaming over files or Kafka.
"""

__version__ = "0.1.0"
