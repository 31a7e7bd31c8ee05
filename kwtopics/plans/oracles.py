"""Reference SQL for the exactly-defined reports, run by DuckDB in tests.

Each file in ``sql/`` is one complete query over views named after the
tables (``bid_log``, ``bid_log_incoming``, ``topic_model``,
``topic_weights``) and returns what the Spark query of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
