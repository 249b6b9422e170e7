"""Simple reference implementations in DuckDB SQL, used to validate the Spark query results.

The connection must use the UTC time zone and expose the archive's tables as views with the same names. If a file's
first line is ``-- uses: a, b``, then ``shared/a.sql``, ``shared/b.sql`` and their transitive dependencies are prepended
as common table expressions (CTEs) named after those files.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """List all SQL statement names. A statement named after a Spark query reproduces that query's full result."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement with the shared CTEs it needs to run."""
    return prepend_shared_definitions(
        files(__name__).joinpath(f"{name}.sql").read_text()
    )


def prepend_shared_definitions(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _parse_definitions(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _parse_definitions(sql: str) -> dict[str, str]:
    first_line = sql.partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    ctes: dict[str, str] = {}
    for name in dependencies:
        body = files(__name__).joinpath("shared", f"{name}.sql").read_text()
        ctes |= _parse_definitions(body) | {name: body}
    return ctes
