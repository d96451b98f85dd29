"""Reference implementations of the jobs in plain SQL for DuckDB.

Each job with an exact result has a `<name>.sql` file next to it. These queries favor clarity over
performance and use the shared CTEs in `plans/terms.sql`. The tests compare each job against its query.
"""

from pathlib import Path

# The reference queries for these jobs return null where the job generates a request id.
JOBS_WITH_GENERATED_IDS = (
    "score_requests",
    "score_requests_stream",
    "answer_request_files_stream",
    "serve_and_audit_calls",
)

# The reference queries for these jobs omit the column that the job measures at runtime.
MEASURED_COLUMNS = {
    "serve_and_audit_calls": "latency_ms",
    "audit_compaction": "n_files",
}

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query`. The resulting statement runs on views named after the input tables.

    A query can use the `{terms}` placeholder to include the CTEs again over its own derived tables.
    """
    return f"{{terms}}\nSELECT * FROM (\n{query}\n)".replace(
        "{terms}", _SHARED_CTES_PATH.read_text()
    )


def load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_CTES_PATH
    }
