"""Simple DuckDB SQL reference implementations of selected queries, used to validate the Spark results."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the query ``name``. The corpus tables must be registered as views under their own names."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
