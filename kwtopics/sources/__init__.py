"""Readers and writers: log lines, text sinks and saved topic models."""

from kwtopics.sources.logs import glob_to_regex, read_log_table, read_log_text, select_glob
from kwtopics.sources.models import TopicModel, load_model, save_model

__all__ = [
    "TopicModel",
    "glob_to_regex",
    "load_model",
    "read_log_table",
    "read_log_text",
    "save_model",
    "select_glob",
]
