"""Reference SQL for DuckDB stating what each named query returns.

Each ``<query>.sql`` file reads the tables as views named ``service_requests``,
``request_updates`` and ``request_export_lines``. The tests run the Spark query and
its reference SQL over the same small tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
