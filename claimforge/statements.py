"""Reference SQL statements that define the expected query results, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory. They deliberately favor simplicity over
scalability, and the tests compare the output of the Spark jobs against them.
"""

from importlib.resources import files


def prepend_shared_ctes(query: str) -> str:
    """Prefix a query with the shared CTEs that it may reference."""
    shared_ctes = (files("claimforge") / "claim_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def load_statement(package: str, name: str) -> str:
    """Load a query's reference SQL statement, including the shared CTEs."""
    file = files("claimforge") / package / "sql" / f"{name}.sql"
    return prepend_shared_ctes(file.read_text(encoding="utf-8"))


def list_statement_names(package: str) -> list[str]:
    """Return the sorted names of a package's queries that have a reference SQL statement."""
    sql_dir = files("claimforge") / package / "sql"
    return sorted(file.name.removesuffix(".sql") for file in sql_dir.iterdir())
