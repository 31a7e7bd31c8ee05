"""Command-line jobs, for ``spark-submit`` or ``python -m kwtopics``.

    train    INPUT OUTPUT MODEL K MAX_ITER ALPHA BETA   fit, flag the lines, save the model
    predict  INPUT OUTPUT MODEL K                       flag new lines with a saved model
    dictionary INPUT OUTPUT                             keyword counts as (keyword,n) lines

INPUT is a Parquet log table (``source_path, line_no, value, received_at``)
or raw log files (a file, folder or glob); ``--text`` selects the latter.
Add ``--compat`` to train or predict for the older output format, and
``--strict`` to stop on malformed lines before any output is touched.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kwtopics.plans.dictionary import build_dictionary_from
from kwtopics.plans.scoring import predict_and_enrich_job
from kwtopics.plans.training import train_and_enrich_job
from kwtopics.sources.logs import read_log_table, read_log_text
from kwtopics.sources.models import load_model


def _lines(spark: SparkSession, path: str, text: bool):
    return read_log_text(spark, path) if text else read_log_table(spark, path)


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="kwtopics", description="Keyword topic feature jobs")
    sub = ap.add_subparsers(dest="job", required=True)
    t = sub.add_parser("train", help="fit LDA by EM, flag the training lines, save the model")
    for name in ("input", "output", "model"):
        t.add_argument(name)
    t.add_argument("k", type=int)
    t.add_argument("max_iter", type=int)
    t.add_argument("alpha", type=float)
    t.add_argument("beta", type=float)
    t.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("predict", help="flag new lines with a saved model")
    for name in ("input", "output", "model"):
        p.add_argument(name)
    p.add_argument("k", type=int)
    d = sub.add_parser("dictionary", help="count keyword occurrences")
    d.add_argument("input")
    d.add_argument("output")
    for q in (t, p, d):
        q.add_argument("--text", action="store_true", help="INPUT is raw log files, not a Parquet table")
    for q in (t, p):
        q.add_argument("--compat", action="store_true", help="older output format")
        q.add_argument("--strict", action="store_true", help="stop on malformed lines before writing anything")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"kwtopics-{args.job}").getOrCreate()
    lines = _lines(spark, args.input, args.text)
    if args.job == "train":
        train_and_enrich_job(spark, lines, args.output, args.model, k=args.k, max_iter=args.max_iter,
                             alpha=args.alpha, beta=args.beta, seed=args.seed, input_path=args.input,
                             compat=args.compat, strict=args.strict)
    elif args.job == "predict":
        model = load_model(spark, args.model, k=args.k)
        predict_and_enrich_job(spark, lines, model, args.output, input_path=args.input,
                               model_path=args.model, compat=args.compat, strict=args.strict)
    else:
        build_dictionary_from(spark, lines, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
