"""tillroll: merchant payment ingestion and reporting on Apache Spark.

Vendor transaction (CSV) and customer (JSON) files are discovered, read, validated, cleaned and
checked against the warehouse's type, key and reference rules, then appended whole, file by
file; daily, weekly and merchant reports are computed from the stored tables with exact decimal
arithmetic. See the README for the layout and how to run the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text (DuckDB dialect) kept beside a job, by the name of what it computes."""
    for package in ("tillroll.plans", "tillroll.operators"):
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)
