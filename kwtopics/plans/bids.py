"""Visits, earlier bid prices and samples of log lines: features and inputs for later models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.functions.text import SEPARATOR, event_time
from kwtopics.operators import sessions
from kwtopics.operators.asof import latest_before
from kwtopics.operators.ids import assign_dense_ids
from kwtopics.operators.parse import valid_lines
from kwtopics.operators.sampling import weighted_sample
from kwtopics.plans.common import incoming_log, training_log

_SLOT, _PRICE = 7, 11


def _field(index: int) -> Column:
    return F.get(F.split("value", SEPARATOR, -1), index)


def _price() -> Column:
    """Bid price as a whole number; null where it is not one of 1 to 18 digits."""
    return F.when(_field(_PRICE).rlike(r"^[0-9]{1,18}\z"), _field(_PRICE).cast("bigint"))


def cookie_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each cookie's lines of training and new logs, grouped into visits."""
    return sessions.cookie_sessions(training_log(spark, root).select("value").union(incoming_log(spark, root).select("value")))


def previous_bid_price(spark: SparkSession, root: str) -> DataFrame:
    """Latest earlier bid of the same ad slot for every valid new line; it never looks ahead."""
    slot = F.when(~_field(_SLOT).isin("", "\\N"), _field(_SLOT)).alias("slot")
    columns = [slot, event_time("value").alias("event_time")]
    new = valid_lines(assign_dense_ids(incoming_log(spark, root).select("source_path", "line_no", "value"))).select("doc_id", *columns)
    both = training_log(spark, root).select("value").union(incoming_log(spark, root).select("value"))
    bids = valid_lines(both).select(*columns, _price().alias("price"))
    found = latest_before(new, bids, "slot", "event_time", "price")
    return new.join(found, ["slot", "event_time"], "left").select("doc_id", "slot", "event_time", "previous_time", "previous_price")


def sample_lines_by_slot(spark: SparkSession, root: str, size: int = 50, seed: int = 0) -> DataFrame:
    """A sample of training lines of equal size per ad slot that favours high bids, with inclusion probabilities."""
    lines = valid_lines(assign_dense_ids(training_log(spark, root).select("source_path", "line_no", "value")))
    bids = lines.select("doc_id", _field(_SLOT).alias("slot"), _price().alias("price")).filter("price > 0")
    return weighted_sample(bids, "slot", "price", "doc_id", size, seed)
