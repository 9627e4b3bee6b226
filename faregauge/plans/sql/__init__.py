"""Reference DuckDB queries that the tests use to verify each job's output. They are not designed to scale.

Each SQL file is named after its job and may use the common table expressions (CTEs) in `_common.sql`.
"""

from importlib.resources import files

COMMON_CTES_FILE = "_common.sql"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name != COMMON_CTES_FILE
    )


def load_query(job_name: str) -> str:
    """Load a job's reference SQL as a self-contained query over views named after the input tables."""
    return prepend_common_ctes(_read_sql_file(f"{job_name}.sql"))


def prepend_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_read_sql_file(COMMON_CTES_FILE)}SELECT * FROM (\n{query})"


def _read_sql_file(filename: str) -> str:
    return files(__name__).joinpath(filename).read_text(encoding="utf-8")
