"""Named jobs: each takes ``(spark, root)``, reads the data set in ``root``
and returns its result as a DataFrame.  Jobs that change tables also publish
the tables' next state under the session's shared work folder."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect) stating what job ``name`` returns.

    It reads the stored tables as views under their own names and uses the
    job's default parameters.  Tests compare each job with it.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
