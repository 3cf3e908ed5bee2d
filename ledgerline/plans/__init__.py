"""Named jobs. Each takes a session and the folder holding the portfolio tables."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL that states what job ``name`` returns, where one exists.

    The statements read the portfolio tables as views under their table
    names and run unchanged on DuckDB; tests compare each job with its SQL.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
