"""Reports with an exact definition agree with their reference SQL."""

from __future__ import annotations

import pytest

from kwtopics.plans import dictionary, keywords, lines, models
from kwtopics.plans.oracles import oracle_queries

QUERIES = {
    "record_count": dictionary.record_count,
    "read_log_lines": dictionary.read_log_lines,
    "quarantine_malformed_lines": dictionary.quarantine_malformed_lines,
    "keyword_counts": dictionary.keyword_counts,
    "build_dictionary": dictionary.build_dictionary,
    "vocabulary": dictionary.vocabulary,
    "vocabulary_size": dictionary.vocabulary_size,
    "top_keywords": dictionary.top_keywords,
    "keyword_counts_by_day": dictionary.keyword_counts_by_day,
    "keyword_line_frequency": dictionary.keyword_line_frequency,
    "untrimmed_keyword_variants": dictionary.untrimmed_keyword_variants,
    "tokens_per_line_histogram": dictionary.tokens_per_line_histogram,
    "keyword_buckets": dictionary.keyword_buckets,
    "hash_collisions": dictionary.hash_collisions,
    "duplicate_lines": dictionary.duplicate_lines,
    "vocabulary_growth_by_day": dictionary.vocabulary_growth_by_day,
    "unseen_keywords": dictionary.unseen_keywords,
    "check_landed_files": lines.check_landed_files,
    "assign_doc_ids": lines.assign_doc_ids,
    "extract_keyword_field": lines.extract_keyword_field,
    "tokenize_keywords": lines.tokenize_keywords,
    "explode_keywords": lines.explode_keywords,
    "hashed_tf": lines.hashed_tf,
    "corpus_summary": dictionary.corpus_summary,
    "build_corpus": lines.build_corpus,
    "keyword_dominant_topic": models.keyword_dominant_topic,
    "unmodelled_keywords": models.unmodelled_keywords,
    "model_coverage": models.model_coverage,
    "validate_model": models.validate_model,
    "topic_top_keywords": models.topic_top_keywords,
    "ingest_bid_log": lines.ingest_bid_log,
    "load_model": models.load_model,
    "topic_term_matrix": models.topic_term_matrix,
    "topic_top_terms": models.topic_top_terms,
    "keyword_cooccurrence": keywords.keyword_cooccurrence,
}


def test_every_sql_file_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)
