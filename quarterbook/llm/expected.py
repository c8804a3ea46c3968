"""Reference SQL for a subset of the corpus queries, written for DuckDB over views of the corpus tables."""

from importlib.resources import files


def get_reference_statements() -> dict[str, str]:
    """Return the reference SQL statements keyed by query name."""
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }
