"""Independent SQL statements of what several jobs return.

Each ``sql/<job>.sql`` file states a job's result in plain DuckDB SQL over
the input tables registered as views under their own names.  They are kept
beside the jobs so that tests can compare the Spark plans with a second,
single-machine formulation on small tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("nearspark.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files("nearspark.plans") / "sql" / f"{name}.sql").read_text()
