"""DuckDB SQL reference implementations of the queries. Tests compare both versions on the same tables."""

from importlib.resources import files


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` in a complete query that defines the CTEs from ``shared_tables.sql``."""
    return f"{_read_sql_file('shared_tables')}SELECT * FROM (\n{statement}\n)"


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a runnable query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(name))
