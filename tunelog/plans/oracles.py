"""DuckDB SQL stating what some queries return, kept beside the queries as .sql files.

Each file is named after what it computes; the tables are views named
``poll_log``, ``topic_messages`` and ``play_history``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Streaming queries whose final result is that of a batch query's SQL.
SAME_RESULT = {
    "stream_enriched_messages": "enriched_messages",
}


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every query that has one."""
    if not SQL_DIR.is_dir():
        return {}
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for name, same in SAME_RESULT.items():
        sql[name] = sql[same]
    return sql
