"""Job registry and the reference SQL that defines each job's expected result."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ratinglab.plans import (
    effects,
    exploration,
    ingest,
    quality,
    sampling,
    tuning,
    upkeep,
)

JOB_MODULES = (
    ingest,
    quality,
    upkeep,
    sampling,
    exploration,
    effects,
    tuning,
)
SQL_PACKAGES = ("ratinglab.plans", "ratinglab.streaming")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def load_sql_definitions() -> dict[str, str]:
    """Return the contents of every `.sql` file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def build_result_sql(name: str) -> str:
    """Build a single DuckDB query that computes the result of job `name` from the input tables.

    The SQL favors readability over scalability. A file can declare dependencies with a
    `-- uses: a, b as c` line; these are included as CTEs in the order listed.
    """
    definitions = load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(sql_name: str, alias: str | None = None) -> None:
        for line in re.findall(r"^-- uses: (.+)$", definitions[sql_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or sql_name, definitions[sql_name])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
