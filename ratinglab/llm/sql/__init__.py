"""DuckDB reference queries over the input tables that define the output of some corpus jobs."""

from importlib import resources


def read_sql(name: str) -> str:
    """Return the contents of `<name>.sql`."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
