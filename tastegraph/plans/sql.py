"""DuckDB SQL stating what the jobs return, one ``.sql`` file per job beside
the job modules, named after the result it computes. The tests run each
statement over the same Parquet tables (registered as views under their table
names) and compare it with the job's result."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """``{result name: SQL}`` for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
