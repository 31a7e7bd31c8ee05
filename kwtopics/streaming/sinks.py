"""Restart-safe sinks for streaming aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batches(output: str, transform: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: each batch's transformed rows go to ``output/batch_id=N``.

    A batch that Spark replays after a restart replaces its own folder, so its
    rows count once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def summed_rows(spark: SparkSession, output: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Totals over all batches of per-batch counts; batches may come in any order."""
    return spark.read.parquet(output).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def latest_rows(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Current result of an upserted aggregation: each key's row from its latest batch."""
    df = spark.read.parquet(output)
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).filter(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id")


def start_upserts(df: DataFrame, output: str, checkpoint: str, name: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run an aggregation in update mode into :func:`write_batches`."""
    w = (df.writeStream.outputMode("update").foreachBatch(write_batches(output))
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_batches(df: DataFrame, transform: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                  name: str, available_now: bool = True) -> StreamingQuery:
    """Apply a batch job to each micro-batch and write its rows into :func:`write_batches`."""
    w = (df.writeStream.outputMode("append").foreachBatch(write_batches(output, transform))
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_files(df: DataFrame, output: str, checkpoint: str, name: str,
                available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Append rows with Spark's exactly-once file sink."""
    w = (df.writeStream.outputMode("append").format(fmt).option("path", output)
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
