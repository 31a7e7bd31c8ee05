"""Saved topic models as two tables.

A model is one metadata row ``(model_id, k, num_features, hash, alpha, beta,
max_iter, seed, created_at)`` and a sparse weights table ``(model_id, term_id,
weights)`` with one row per hash bucket that held training keywords; absent
buckets weigh 0 in every topic.  ``weights`` are the K unnormalised expected
counts of the bucket in topic order.  Storing only used buckets keeps a model
far smaller than the dense ``num_features x K`` matrix.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.functions.hashing import JAVA_STRING_HASHCODE

METADATA_COLUMNS = (
    "model_id", "k", "num_features", "hash", "alpha", "beta", "max_iter", "seed", "created_at",
)


@dataclass(frozen=True)
class TopicModel:
    """Parameters of one topic model plus its sparse ``(term_id, weights)`` table."""

    model_id: int
    k: int
    num_features: int
    hash: str
    alpha: float
    beta: float
    max_iter: int
    seed: int | None
    weights: DataFrame

    def with_weights(self, weights: DataFrame) -> "TopicModel":
        return replace(self, weights=weights)

    def metadata_row(self) -> tuple:
        return (
            self.model_id, self.k, self.num_features, self.hash, float(self.alpha),
            float(self.beta), self.max_iter, self.seed,
            _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        )


def _check_weights(model: TopicModel) -> None:
    bad = model.weights.filter(
        F.col("weights").isNull() | (F.size("weights") != model.k)
    ).limit(1).count()
    if bad:
        raise ValueError(f"model {model.model_id}: weight arrays are not all of length k={model.k}")


def model_from_tables(
    topic_model: DataFrame,
    topic_weights: DataFrame,
    model_id: int,
    k: int | None = None,
    check: bool = True,
) -> TopicModel:
    """Pick one model out of the metadata and weights tables.

    Rejects an unknown id, a hash other than Java ``String.hashCode``, a
    requested ``k`` that differs from the model's, and (with ``check``) weight
    arrays whose length is not K.
    """
    rows = topic_model.filter(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {model_id}: expected one metadata row, found {len(rows)}")
    m = rows[0]
    if k is not None and int(k) != int(m["k"]):
        raise ValueError(f"requested k={k} but model {model_id} has k={m['k']}")
    if m["hash"] != JAVA_STRING_HASHCODE:
        raise ValueError(f"model {model_id}: unsupported hash {m['hash']!r}")
    weights = topic_weights.filter(F.col("model_id") == model_id).select("term_id", "weights")
    model = TopicModel(
        model_id=int(m["model_id"]), k=int(m["k"]), num_features=int(m["num_features"]),
        hash=m["hash"], alpha=float(m["alpha"]), beta=float(m["beta"]),
        max_iter=int(m["max_iter"]), seed=None if m["seed"] is None else int(m["seed"]),
        weights=weights,
    )
    if check:
        _check_weights(model)
    return model


def save_model(model: TopicModel, path: str) -> None:
    """Write ``metadata`` and ``weights`` tables below ``path``, replacing an earlier model."""
    spark = model.weights.sparkSession
    meta = spark.createDataFrame(
        [model.metadata_row()],
        "model_id bigint, k int, num_features int, hash string, alpha double, beta double, "
        "max_iter int, seed bigint, created_at timestamp",
    )
    (model.weights.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "term_id", "weights")
        .write.mode("overwrite").parquet(f"{path}/weights"))
    meta.write.mode("overwrite").parquet(f"{path}/metadata")


def load_model(spark: SparkSession, path: str, k: int | None = None, check: bool = True) -> TopicModel:
    """Read a model written by :func:`save_model`."""
    meta = spark.read.parquet(f"{path}/metadata")
    model_id = meta.select("model_id").first()["model_id"]
    return model_from_tables(meta, spark.read.parquet(f"{path}/weights"), model_id, k=k, check=check)


def model_summary(topic_model: DataFrame, topic_weights: DataFrame) -> DataFrame:
    """Per model: parameters, number of weight rows and per-topic weight totals.

    The totals are summed per (model, topic) with a partial aggregation, so a
    model with millions of buckets never meets in one task.
    """
    sized = topic_weights.join(topic_model.select("model_id", "k"), "model_id")
    elems = sized.select("model_id", "k", F.posexplode("weights").alias("topic", "w"))
    per_topic = elems.filter(F.col("topic") < F.col("k")).groupBy("model_id", "topic").agg(
        F.sum("w").alias("total")
    )
    n_terms = topic_weights.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_terms"))
    slots = topic_model.select(
        "model_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("topic")
    )
    totals = (
        slots.join(per_topic, ["model_id", "topic"], "left")
        .groupBy("model_id")
        .agg(F.sort_array(F.collect_list(F.struct("topic", F.coalesce("total", F.lit(0.0)).alias("t")))).alias("ts"))
        .select("model_id", F.transform("ts", lambda s: s["t"]).alias("topic_totals"))
    )
    return (
        topic_model.select("model_id", "k", "num_features", "hash", "alpha")
        .join(n_terms, "model_id", "left")
        .join(totals, "model_id", "left")
        .select(
            "model_id", "k", "num_features", "hash", "alpha",
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            "topic_totals",
        )
    )


def validate_models(topic_model: DataFrame, topic_weights: DataFrame) -> DataFrame:
    """Consistency report for every model id found in either table."""
    meta = topic_model.select("model_id", "k", "num_features")
    w = topic_weights.join(meta, "model_id", "left")
    bad_len = F.col("weights").isNull() | F.col("k").isNull() | (F.size("weights") != F.col("k"))
    bad_val = F.exists(
        F.coalesce("weights", F.array().cast("array<double>")),
        lambda x: x.isNull() | (x < 0) | F.isnan(x) | (x == float("inf")) | (x == float("-inf")),
    )
    out_range = F.col("term_id").isNull() | (F.col("term_id") < 0) | (
        F.col("term_id") >= F.col("num_features")
    ) | F.col("num_features").isNull()
    per_model = w.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(bad_len.cast("long")).alias("bad_length"),
        F.sum(bad_val.cast("long")).alias("bad_values"),
        F.sum(out_range.cast("long")).alias("out_of_range"),
        (F.count(F.lit(1)) - F.count_distinct("term_id")).alias("repeated_terms"),
    )
    # Topic sums over rows of the right length; models with bad lengths report 0.
    elems = w.filter(~bad_len).select("model_id", F.posexplode("weights").alias("topic", "x"))
    topic_sums = elems.groupBy("model_id", "topic").agg(F.sum("x").alias("s"))
    empty = topic_sums.groupBy("model_id").agg(F.sum((F.col("s") == 0).cast("int")).alias("zero_topics"))
    # Topics without any row of the right length also weigh 0.
    seen = topic_sums.groupBy("model_id").agg(F.count(F.lit(1)).alias("seen_topics"))
    ids = topic_model.select("model_id").union(topic_weights.select("model_id")).distinct()
    r = (
        ids.join(meta.select("model_id", "k"), "model_id", "left")
        .join(per_model, "model_id", "left")
        .join(empty, "model_id", "left")
        .join(seen, "model_id", "left")
    )
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    def zero(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    empty_topics = F.when(
        (zero("bad_length") > 0) | F.col("k").isNull(), F.lit(0)
    ).otherwise(zero("zero_topics") + F.col("k") - zero("seen_topics")).cast("int")
    out = r.select(
        "model_id", "k", rows.alias("rows"), zero("bad_length").alias("bad_length"),
        zero("bad_values").alias("bad_values"), zero("out_of_range").alias("out_of_range"),
        zero("repeated_terms").alias("repeated_terms"), empty_topics.alias("empty_topics"),
    )
    return out.withColumn(
        "valid",
        F.col("k").isNotNull() & (F.col("rows") > 0) & (F.col("bad_length") == 0)
        & (F.col("bad_values") == 0) & (F.col("out_of_range") == 0)
        & (F.col("repeated_terms") == 0) & (F.col("empty_topics") == 0),
    )


def publish_model(model: TopicModel, store: str, version: int | None = None) -> str:
    """Save ``model`` as the newest version in the folder ``store`` and return its path.

    Each version has a folder of its own, and its metadata are written last.
    :func:`published_model` only sees versions with metadata, so readers get
    the version before until the new one is complete.  A job that may repeat
    a step, such as a stream's micro-batch, names the step's ``version``: what
    an interrupted attempt left is replaced, a complete version stays.
    """
    spark = model.weights.sparkSession
    if version is None:
        newest = max([number for number, _ in _versions(spark, store, complete=False)], default=0)
        path = f"{store}/version-{newest + 1}-{uuid.uuid4().hex[:8]}"
    else:
        path = f"{store}/version-{version}-step"
        if (version, path) in _versions(spark, store):
            return path
    save_model(model, path)
    return path


def _versions(spark: SparkSession, store: str, complete: bool = True) -> list[tuple[int, str]]:
    """Number and path of the versions in a store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    found = [(int(name.split("-")[1]), f"{store}/{name}") for name in names if name.startswith("version-")]
    done = lambda path: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS"))
    return [v for v in found if not complete or done(v[1])]


def published_model(spark: SparkSession, store: str, k: int | None = None, before: int | None = None) -> TopicModel:
    """The newest complete version that :func:`publish_model` left in ``store``, or the newest one older than ``before``."""
    versions = [v for v in _versions(spark, store) if before is None or v[0] < before]
    if not versions:
        raise ValueError(f"{store}: no complete model")
    return load_model(spark, max(versions)[1], k=k)
