"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

Tests compare each job's output with its query. The queries favour clear correctness over performance and share
no logic with the jobs. `terms.sql` defines the common tables available to all of them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs(sql_dir: Path = _SQL_DIR) -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in sql_dir.glob("*.sql") if path.stem != "terms")


def load_job_sql(job_name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Return a single query that produces the job's expected rows for its default parameters."""
    common_sql, query = (
        path.read_text(encoding="utf-8")
        for path in (_SQL_DIR / "terms.sql", sql_dir / f"{job_name}.sql")
    )
    return f"{common_sql}SELECT * FROM (\n{query})"
