"""Keep a saved topic model current from a stream of log lines.

Each arrival hour's lines are scored under the weights that the hour before
left.  Their tokens are then added to the weights, and old counts fade, so new
keywords get topics and old ones lose their say without a full refit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType

from kwtopics.operators.inference import infer_topics, topic_totals
from kwtopics.operators.parse import scoring_lines
from kwtopics.operators.special import digamma
from kwtopics.session import materialize, new_run_dir
from kwtopics.sources.models import TopicModel, publish_model, published_model

FADE = 0.98


@F.arrow_udf(ArrayType(DoubleType()))
def _pull(counts: pa.Array) -> pa.Array:
    """How strongly a line with these topic counts draws its tokens to each topic."""
    return pa.ListArray.from_arrays(counts.offsets, pa.array(np.exp(digamma(counts.values.to_numpy()))))


def absorbed(lines: DataFrame, model: TopicModel, fade: float = FADE) -> DataFrame:
    """Weights (``term_id``, ``weights``) after the valid log lines in ``lines`` (``value``).

    A token adds one to its bucket, shared out over the topics as inference
    shares it under ``model``; in a bucket without weight so far it is shared
    as its line's topics are.  The weights meet the tokens by shuffle: a stream
    goes through many models, and none of them passes through the driver.
    """
    k = model.k
    docs = scoring_lines(lines.select("value").withColumn("doc_id", F.monotonically_increasing_id()), ["doc_id"], model.num_features)
    scored = infer_topics(docs.withColumn("tokens", F.col("term_ids")), model, keep=["tokens"], broadcast_limit_bytes=0)
    counts = F.transform("topics", lambda t: t * (F.col("n_tokens") + k * model.alpha))
    tokens = scored.select("topics", _pull(counts).alias("pull"), F.explode("tokens").alias("term_id"))
    scale = F.array(*[F.lit(1 / t if t > 0 else 0.0) for t in topic_totals(model).tolist()])
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    known = model.weights.select("term_id", "weights")
    drawn = F.zip_with(F.zip_with("weights", scale, lambda w, s: w * s), "pull", lambda b, p: b * p)
    joined = tokens.join(known.hint("merge"), "term_id", "left").select("term_id", "topics", drawn.alias("drawn"))
    joined = joined.select("term_id", "topics", "drawn", total("drawn").alias("sum"))
    shares = [F.when(F.col("sum") > 0, F.get("drawn", F.lit(i)) / F.col("sum")).otherwise(F.get("topics", F.lit(i))) for i in range(k)]
    both = joined.select("term_id", *shares).union(known.select("term_id", *[fade * F.get("weights", F.lit(i)) for i in range(k)]))
    names = [f"t{i}" for i in range(k)]
    sums = both.toDF("term_id", *names).groupBy("term_id").agg(*[F.sum(n).alias(n) for n in names])
    return sums.select("term_id", F.array(*names).alias("weights")).filter(F.greatest(*names) > 0)


def refresh_hourly(store: str, fade: float = FADE) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that carries the newest model in ``store`` over each arrival hour of a batch.

    The hours of a batch are taken in order.  Every batch leaves a version of
    its own and starts from the one before, so a batch that Spark repeats after
    a restart gives the same model.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2  # the first is the model that the stream starts from
        model = published_model(batch.sparkSession, store, before=version)
        hour = F.regexp_replace(F.regexp_extract("source_path", r"bid(\d{4}-\d{2}-\d{2}/\d{2})/", 1), "/", "-")
        folder = new_run_dir(batch.sparkSession, "refresh-hours")
        lines = batch.select("value", hour.alias("hour")).hint("rebalance", "hour")
        lines.write.partitionBy("hour").parquet(folder)
        hours = batch.sparkSession.read.schema("value string, hour string").parquet(folder)
        for row in hours.select("hour").distinct().orderBy("hour").collect():
            own = hours.filter(F.col("hour").eqNullSafe(row["hour"]))
            model = model.with_weights(materialize(absorbed(own, model, fade), "refresh-weights"))
        publish_model(model, store, version)

    return write


def run_refresh(lines: DataFrame, start: TopicModel, store: str, checkpoint: str, name: str, fade: float = FADE,
                available_now: bool = True) -> StreamingQuery:
    """Refresh ``start`` from a stream of landed log lines; hours must land in order.

    Scoring jobs load the current model with :func:`published_model`.
    """
    publish_model(start, store, 1)
    query = lines.writeStream.foreachBatch(refresh_hourly(store, fade)).option("checkpointLocation", checkpoint).queryName(name)
    query = (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query
