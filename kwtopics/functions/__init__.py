"""Column expressions shared by every operator."""

from kwtopics.functions.text import (
    KEYWORD_FIELD,
    SEPARATOR,
    arrival_day,
    event_time,
    field_count,
    is_valid_line,
    java_split_commas,
    java_trim,
    kept_fields,
    keyword_field,
    malformed_reason,
    model_tokens,
    raw_tokens,
)
from kwtopics.functions.hashing import java_hash_bucket

__all__ = [
    "KEYWORD_FIELD",
    "SEPARATOR",
    "arrival_day",
    "event_time",
    "field_count",
    "is_valid_line",
    "java_hash_bucket",
    "java_split_commas",
    "java_trim",
    "kept_fields",
    "keyword_field",
    "malformed_reason",
    "model_tokens",
    "raw_tokens",
]
