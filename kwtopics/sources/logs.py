"""Log line sources.

Landed logs arrive either as a table of ``(source_path, line_no, value,
received_at)`` rows or as raw text files.  Both give one row per line,
unchanged: nothing is split, trimmed or validated at this stage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtopics.session import materialize

LOG_COLUMNS = ("source_path", "line_no", "value", "received_at")


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of landed log lines."""
    return spark.read.parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log files (a file, folder or glob on any Hadoop file system).

    Gives the table layout: ``source_path`` is the file, ``line_no`` the
    0-based line within it, and ``received_at`` the file's modification time
    (when it landed).  Line numbers are exact even when a file is split
    across tasks: lines are counted per split, the counts of earlier splits
    of the same file are summed (one row per split, so that table stays
    small), and each line adds its place within its split.  The lines are
    written once below the checkpoint folder so those places stay fixed.
    """
    # Default line ends, as Hadoop text input: LF, CR or CR LF.
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("_kw_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
        F.monotonically_increasing_id().alias("_kw_mid"),
    )
    lines = materialize(raw, "text-lines")
    splits = lines.groupBy("source_path", "_kw_block").agg(
        F.count(F.lit(1)).alias("_kw_n"), F.min("_kw_mid").alias("_kw_first")
    )
    before = F.sum("_kw_n").over(
        Window.partitionBy("source_path").orderBy("_kw_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.select("source_path", "_kw_block", "_kw_first", F.coalesce(before, F.lit(0)).alias("_kw_before"))
    # One row per file split: a size bounded by the number of tasks that read the files.
    numbered = lines.join(F.broadcast(splits), ["source_path", "_kw_block"])
    return numbered.select(
        "source_path",
        (F.col("_kw_before") + F.col("_kw_mid") - F.col("_kw_first")).alias("line_no"),
        "value",
        "received_at",
    )


def glob_to_regex(glob: str) -> str:
    """Regular expression matching a whole path against a shell-style glob.

    ``*`` and ``?`` do not cross ``/``; ``[...]`` is one character from a set or
    range (``[!...]`` negates); ``{a,b}`` is an alternative; ``**`` crosses folders.
    """
    out = ["^"]
    i, n = 0, len(glob)
    depth = 0
    while i < n:
        c = glob[i]
        if c == "*":
            if i + 1 < n and glob[i + 1] == "*":
                out.append(".*")
                i += 1
            else:
                out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 2 if i + 1 < n and glob[i + 1] in "!^" else i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            out.append("(?:")
            depth += 1
        elif c == "}" and depth:
            out.append(")")
            depth -= 1
        elif c == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    out.append("$")
    return "".join(out)


def select_glob(lines: DataFrame, glob: str, path_col: str = "source_path") -> DataFrame:
    """Keep the lines whose file path matches ``glob`` (whole-path match).

    The text before the first wildcard is a filter of its own, which prunes the scan.
    """
    literal = re.match(r"[^*?\[{\\]*", glob)[0]
    path = F.col(path_col)
    return lines.filter(path.startswith(literal) & path.rlike(glob_to_regex(glob)))
