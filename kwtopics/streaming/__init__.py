"""Structured Streaming jobs over newly landed log lines.

Each job takes a streaming DataFrame of log rows (``source_path, line_no,
value, received_at``) from any source (files landing in a folder, Kafka, a
table), an output folder and a checkpoint folder, and runs until the input
available now is processed (``trigger(availableNow=True)``) or forever.

Running aggregations are written per micro-batch as upserts tagged with the
batch id (see :mod:`kwtopics.streaming.sinks`); a replayed batch after a
restart is recognised and not written twice, and the Spark state store
carries the running state across restarts.  Hourly counts are appended once
per hour when the hour leaves the state, and the hours still open can be read
from the state store.  Append-only outputs use Spark's file sink, which is
exactly-once with its checkpoint.
"""
