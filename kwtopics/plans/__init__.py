"""End-to-end jobs and reports.

Every public function here takes ``(spark, tables_dir)`` where ``tables_dir``
holds the Parquet tables ``bid_log``, ``bid_log_incoming``, ``topic_model`` and
``topic_weights``, and returns a DataFrame.  Jobs that write (enriched lines,
dictionaries, models, quarantine tables) write below a fresh run folder in the
session's checkpoint root and return what they wrote.
"""
