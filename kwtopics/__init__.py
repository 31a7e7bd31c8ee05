"""Keyword topic features for delimited ad-bid logs, built on Spark DataFrames.

The package turns the keyword field of U+0002-separated log lines into
dictionary statistics, hashed term frequencies, LDA topic models and 0/1 topic
flags appended to each record.  Every operator takes and returns DataFrames so
that Catalyst plans, prunes and distributes the work.

Layout:

* ``functions``  column expressions (field splitting, Java-compatible trimming,
  comma splitting and ``String.hashCode`` buckets, arrival day, event time).
* ``sources``    readers and writers for log lines, text sinks and model tables.
* ``operators``  DataFrame operators (dense ids, parsing, term frequencies,
  dictionary aggregates, sketches, EM training, variational inference,
  flag encoding).
* ``plans``      end-to-end jobs and reports that compose the operators.
* ``streaming``  Structured Streaming versions of the incoming-log jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value into Python tasks.

    Arrow-batched operators run package code on executors; pickling it by
    value means executors only need NumPy and PyArrow, not an installed copy
    of the package.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_with_closures()
