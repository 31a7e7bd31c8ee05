"""Find credentials in texts with regular expressions and a trigram index.

Each rule's expression yields a Boolean query over trigrams: alternatives of
trigrams that every match must contain.  The index lists, for each trigram the
rules ask for, the documents that hold it; intersecting those lists leaves the
candidates on which the expression itself runs.  A rule that no trigram is
mandatory for, such as a run of hexadecimal digits, runs on every text.
"""

from __future__ import annotations


from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm.rows import fold_columns, unfold_columns, unused

_MOST_ALTERNATIVES = 512  # beyond it an expression's branches are treated as unknown text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches, and the least length of ``group`` (0: the match)."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0


#: The three base kinds.  Runs of one character class carry their least length
#: in the expression, which matches the same runs and skips shorter ones early.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further public token formats.
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Alternatives of mandatory lower-case trigrams, or None where a match may hold none.

    A text can match only if it holds every trigram of at least one alternative.
    """
    runs = _literal_runs(parser.parse(regex), [("",)])
    found = {frozenset(r[i : i + 3] for r in alternative for i in range(len(r) - 2)) for alternative in runs}
    if frozenset() in found:
        return None
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def _literal_runs(tree, runs: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend each alternative, a tuple of literal runs whose last is still open, by ``tree``."""
    # A closed run shorter than three letters holds no trigram.
    cut = lambda rs: list(dict.fromkeys((*r[:-1], "") if len(r[-1]) < 3 else (*r, "") for r in rs))
    for kind, value in tree:
        if kind is op.LITERAL:
            runs = [(*r[:-1], r[-1] + chr(value).lower()) for r in runs]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            runs = [(*r[:-1], r[-1] + chr(c).lower()) for r in runs for _, c in value]
        elif kind is op.SUBPATTERN:
            runs = _literal_runs(value[-1], runs)
        elif kind is op.BRANCH:
            runs = [r for branch in value[1] for r in _literal_runs(branch, runs)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            runs = list(dict.fromkeys(runs + _literal_runs(value[2], runs)))
        elif kind is op.MAX_REPEAT and value[0] > 0:
            runs = cut(_literal_runs(value[2], runs))
        elif kind is not op.AT:
            runs = cut(runs)
        if len(runs) > _MOST_ALTERNATIVES:
            runs = [("",)]
    return runs


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Posting lists as rows (``trigram``, ``doc_id``) for the given lower-case trigrams."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), t) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and ``kinds``, the rules of which one alternative's lists all hold the document."""
    held = index.groupBy(F.col("doc_id")).agg(F.collect_set("trigram").alias("held"))  # at most the rules' trigrams
    passes = [
        F.when(F.exists(F.array(*[F.array(*map(F.lit, sorted(a))) for a in query]),
                        lambda a: F.size(F.array_except(a, F.col("held"))) == 0), kind)
        for kind, query in queries.items()
    ]
    return held.select("doc_id", F.array_compact(F.array(*passes)).alias("kinds")).filter(F.size("kinds") > 0)


def spans_of(text: Column, rule: Rule) -> Column:
    """Array of (start, end) of the rule's leftmost non-overlapping matches, in code points, end exclusive."""
    regex = F.lit(rule.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    measured = F.regexp_extract_all(text, regex, F.lit(rule.group)) if rule.group else found
    # What lies between matches fixes their places.
    parts = F.arrays_zip(F.split(text, rule.regex, -1).alias("gap"), found.alias("hit"), measured.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        keep = F.length(x["part"]) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, add, lambda s: s["spans"])
    return F.when(F.rlike(text, regex), spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _tagged(spans: Column, order: int, kind: str) -> Column:
    tag = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    return F.transform(spans, tag)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE + MORE) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, kind, end), by start, then by the rules' order.

    A null or empty text has no secrets.  Rows that share a ``doc_id`` are
    verified one by one, each on its own text.  A column ``secrets`` that
    ``docs`` has already is replaced.
    """
    columns = [c for c in docs.columns if c != "secrets"]
    docs = fold_columns(docs.select(columns), "doc_id", "text")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.regex)) is not None}
    if queries:
        needed = sorted({t for q in queries.values() for a in q for t in a})
        listed = candidates(trigram_index(docs, needed), queries).withColumnRenamed("doc_id", "_doc_id")
        docs = docs.join(listed.withColumnRenamed("kinds", "_kinds"), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    else:
        docs = docs.withColumns({"_doc_id": F.lit(None), "_kinds": F.lit(None).cast("array<string>")})
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    each = []
    for order, rule in enumerate(rules):
        spans = _tagged(spans_of(text, rule), order, rule.kind)
        each.append(F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(nothing) if rule.kind in queries else spans)
    return unfold_columns(docs.withColumn("secrets", F.array_sort(F.concat(*each))), [*columns, "secrets"])


def as_text(secrets: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(docs: DataFrame, rules: Sequence[Rule] = BASE + MORE, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that a rule finds replaced by ``mark``; overlapping spans become one.

    Other columns stay as they are, but for ``n_chars``, which follows the text.
    """
    columns = docs.columns
    found = find_secrets(fold_columns(docs, "doc_id", "text"), rules)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        text = F.when(fresh, F.concat(state["text"], between, F.lit(mark))).otherwise(state["text"])
        return F.struct(text.alias("text"), F.greatest(state["at"], s["end"]).alias("at"))

    rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text"))
    changed = unused("_changed", columns)
    out = found.select("doc_id", clean.alias("text"), "_others", (F.size("secrets") > 0).alias(changed))
    out = unfold_columns(out, [*columns, changed])
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(changed), length).otherwise(F.col("n_chars")))
    return out.select(columns)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE]))
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE],
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"),
    )
