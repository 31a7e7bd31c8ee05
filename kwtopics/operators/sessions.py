"""Visits of one cookie: log lines less than half an hour apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwtopics.functions.text import SEPARATOR, event_time, model_tokens
from kwtopics.operators.parse import valid_lines
from kwtopics.session import materialize

IDLE_SECONDS = 30 * 60


def cookie_sessions(lines: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """One row per session of the valid log lines in ``lines`` (``value``).

    A line that comes ``idle_seconds`` or more after the cookie's line before
    it starts a new session.  Lines without a cookie or an event time are left
    out.  ``requests`` and ``wins`` count distinct request ids, ``keywords``
    lists the distinct ones in code-point order.

    The lines are parsed once; all that follows reads the parsed fields.
    Only the distinct seconds of a cookie are put in order, so one cookie with
    very many lines is as much work as the time it covers; its lines then find
    their session by cookie and second, over many tasks.
    """
    fields = F.split("value", SEPARATOR, -1)
    parsed = valid_lines(lines.select("value")).select(
        F.get(fields, 3).alias("cookie"), event_time("value").alias("time"), F.get(fields, 0).alias("request"),
        (F.get(fields, 12) == "1").alias("won"), model_tokens("field").alias("keywords"))
    parsed = materialize(parsed.filter(~F.col("cookie").isin("", "\\N") & F.col("time").isNotNull()), "cookie-lines")

    by_time = Window.partitionBy("cookie").orderBy("time")
    seconds = parsed.select("cookie", "time").distinct()
    idle = F.unix_seconds("time") - F.unix_seconds(F.lag("time").over(by_time))
    starts = seconds.withColumn("start", F.when(idle.isNull() | (idle >= idle_seconds), F.col("time")))
    placed = starts.withColumn("session_start", F.last("start", ignorenulls=True).over(by_time)).drop("start")
    ends = placed.groupBy("cookie", "session_start").agg(F.max("time").alias("session_end"))

    session = ["cookie", "session_start"]
    found = parsed.join(placed, ["cookie", "time"])
    requests = found.groupBy(*session, "request").agg(F.max("won").alias("won")).groupBy(*session).agg(
        F.count("*").alias("requests"), F.sum(F.col("won").cast("bigint")).alias("wins"))
    words = found.select(*session, F.explode("keywords").alias("word")).filter("word <> ''").distinct()
    words = words.groupBy(*session).agg(F.array_sort(F.collect_list("word")).alias("keywords"))
    return ends.join(requests, session).join(words, session, "left").select(
        "cookie", "session_start", "session_end", "requests", "wins",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))
