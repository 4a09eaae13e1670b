"""Runnable jobs.

Every ``run_<name>(spark, tables_dir)`` reads the input tables from
``tables_dir`` (``providers``, ``ratings``, ``search_responses``, ``locations``,
``place_contacts`` as Parquet), chooses its default parameters from the data
(normally the newest run) and returns its result as a DataFrame. The same
modules hold the DataFrame-level jobs that take explicit parameters.

Most jobs have a SQL statement beside their code (``<name>.sql``) that states
the same result over the input tables; the tests compare the two. The
command line (``python -m placetier job NAME TABLES_DIR OUTPUT_DIR``) runs any
of these jobs and writes its result.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """Text of ``placetier/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def query_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement beside their code."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
