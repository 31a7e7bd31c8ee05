"""Java ``String.hashCode`` buckets as a Spark SQL expression.

Saved topic models index their terms by the Java hash of the keyword over its
UTF-16 code units (``h = 31 * h + unit`` with 32-bit wrap-around), taken
non-negative modulo the number of features.  Spark's own ``hash`` is Murmur3
and gives other buckets.  Spark SQL's ``reflect`` calls the JVM's
``java.util.Objects.hashCode`` on the keyword, which for a string is exactly
``String.hashCode``; it runs in the JVM next to the rest of the expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash name stored with every model that uses these buckets.
JAVA_STRING_HASHCODE = "java_string_hashcode"
DEFAULT_NUM_FEATURES = 1 << 20


def java_string_hash(keyword: str | Column) -> Column:
    """Java ``String.hashCode`` of ``keyword`` as a signed 32-bit integer."""
    k = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), k).cast("int")


def java_hash_bucket(keyword: str | Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Bucket of ``keyword``: Java ``String.hashCode`` non-negative modulo ``num_features``."""
    return F.pmod(java_string_hash(keyword), F.lit(num_features)).cast("int")
