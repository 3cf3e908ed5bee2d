"""Structured Streaming jobs over sheet rows and workbook listings."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL stating the final result of streaming job ``name`` over the whole table."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
